"""Tests for publishing reports from the store or its CSV exports, and for incremental store loads."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests.support import (
    Stopped,
    assert_same_rows,
    collect_column,
    list_data_files,
    rows,
    stop,
    get_write_plans,
)
from tests.tables import make_csv_line_rows, region, report, write_tables
from weekbook.cli import main
from weekbook.jobs import publish, reporting, store
from weekbook.session import build_session, clone_session
from weekbook.sources import csv_files
from weekbook.sources.schemas import OPS_FACTS, STORE_SCHEMAS
from weekbook.sources.store import IncompleteStoreError, Store

FIRST_DAY = date(2030, 1, 7)
PARAMETER_TABLES = {
    "region_params": [region("North")],
    "category_params": [
        {"category": name, "weight": 1, "return_rate": 0.5} for name in ("Mats", "Toys")
    ],
}
REPORTS = [
    report(1, revenue=2_000_000, orders=8),
    report(2, revenue=3),
    report(2, revenue=4),
    report(2, "South", revenue=6),
]
FACT_HEADER = ",".join(OPS_FACTS.names)
FACT_LINE = "1,2024-01-01,North,3000000.0" + "," * 18


def build_test_store(spark, base_dir: Path, reports: list[dict], **options) -> str:
    data_dir = write_tables(base_dir / "in", weekly_ops=reports, **PARAMETER_TABLES)
    store.build_reporting_store(
        spark, data_dir, str(base_dir / "store"), first_day=FIRST_DAY, **options
    )
    return str(base_dir / "store")


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory):
    return build_test_store(spark, tmp_path_factory.mktemp("built"), REPORTS)


def test_session_with_empty_catalog_can_query_and_publish_store(
    spark, store_dir, tmp_path
):
    new_session = spark.newSession()
    original_files = list_data_files(Path(store_dir))
    assert not new_session.catalog.listTables()
    assert rows(
        reporting.query_store(new_session, store_dir), "week_start", "total_revenue"
    )[1] == (date(2030, 1, 14), 13)
    assert collect_column(
        reporting.query_csv(
            new_session, f"{store_dir}/csv", "SELECT count(*) AS n FROM categories"
        ),
        "n",
    ) == [8]

    assert (
        collect_column(
            reporting.publish_from_store(
                new_session, store_dir, str(tmp_path), currency="$"
            ),
            "left_out",
        )
        == [False] * 18
    )
    kpi_df = spark.read.parquet(
        str(tmp_path / "dashboard" / "sheet_1" / "weekly_kpi_table")
    )
    assert min(rows(kpi_df, "week_label", "revenue_text")) == (
        "W1  2030-01-07",
        "$2.00M",
    )
    assert not any(
        "₹" in str(rows(spark.read.parquet(str(path))))
        for path in tmp_path.glob("dashboard/*/*")
    )
    assert list_data_files(Path(store_dir)) == original_files


def test_missing_store_fails_before_writing_output(spark, store_dir, tmp_path):
    reporting.open_store(spark, store_dir)
    with pytest.raises(IncompleteStoreError):
        reporting.publish_from_store(spark, str(tmp_path / "nothing"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_publish_skips_category_outputs_when_categories_are_missing(
    spark, store_dir, tmp_path
):
    reporting.publish_from_store(spark, store_dir, str(tmp_path / "out"))
    (tmp_path / "ops.csv").write_text(f"{FACT_HEADER}\n{FACT_LINE}\n")
    published_df = reporting.publish_from_csv(
        spark, str(tmp_path), str(tmp_path / "out"), currency="€"
    )
    assert (
        collect_column(published_df.filter("left_out"), "output")
        == publish.CATEGORY_OUTPUTS
    )
    assert collect_column(
        spark.read.parquet(
            str(tmp_path / "out/dashboard/sheet_3/region_scorecard_table")
        ),
        "revenue_text",
    ) == ["€3.0M"]
    assert (
        spark.read.parquet(str(tmp_path / "out/reports/category_returns")).count() == 0
    )
    with pytest.raises(AnalysisException):
        spark.table("categories")


def test_cli_accepts_currency_and_wording_options(spark, store_dir, tmp_path):
    wording = (
        '{"Category Returns": {"observation": "{category} bei {revenue} Umsatz."}}'
    )
    main(
        [
            "publish_from_csv",
            f"{store_dir}/csv",
            "--output-dir",
            str(tmp_path),
            "--currency",
            "€",
            "--wording",
            wording,
        ]
    )
    commentary_df = spark.read.parquet(
        str(tmp_path / "dashboard" / "sheet_4" / "kpi_commentary")
    )
    assert "Mats bei €0.00M Umsatz." in collect_column(commentary_df, "observation")


# Synthetic, intentionally malformed files: a renamed column, and a non-numeric value in a column no report uses.
@pytest.mark.parametrize(
    "text",
    [
        f"{FACT_HEADER.replace('cogs', 'goods')}\n{FACT_LINE}",
        f"{FACT_HEADER}\n{FACT_LINE}oops",
    ],
)
def test_malformed_facts_fail_before_writing_output(spark, tmp_path, text):
    (tmp_path / "ops.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="header|MALFORMED"):
        reporting.publish_from_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_retried_incremental_load_matches_rebuild_and_preserves_other_partitions(
    spark, tmp_path, monkeypatch
):
    store_path = build_test_store(spark, tmp_path / "extended", REPORTS)
    first_week_files = set(Path(store_path).glob("*/*/week=1/part-*"))
    # Synthetic lines; the last is intentionally malformed.
    lines = make_csv_line_rows(
        ["2,2024-01-08,North,10,,,,,,,,,"] * 2
        + ["4,2024-01-22,East,20,,,,,,,,,", "4;oops"]
    )
    data_dir = write_tables(tmp_path / "load", ops_csv_lines=lines, **PARAMETER_TABLES)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Store, "export", stop)
        store.extend_store(spark, store_path, data_dir)
    with pytest.raises(IncompleteStoreError):
        reporting.open_store(spark, store_path)
    for _ in range(2):
        summary_df = store.extend_store(spark, store_path, data_dir)
        assert sorted(
            rows(summary_df, "week_num", "ops_rows", "new_rows", "revenue")
        ) == [(1, 1, 0, 2e6), (2, 3, 2, 26), (4, 1, 1, 20)]

    expected_reports = [
        REPORTS[0],
        REPORTS[3],
        *[report(2, revenue=10)] * 2,
        report(4, "East", revenue=20),
    ]
    extended_store = Store(spark, store_path)
    rebuilt_store = Store(
        spark, build_test_store(spark, tmp_path / "rebuilt", expected_reports)
    )
    for name in STORE_SCHEMAS:
        assert_same_rows(extended_store.table(name), rebuilt_store.table(name))
        assert_same_rows(extended_store.csv(name), rebuilt_store.table(name))
    assert len(first_week_files) == 6 and first_week_files < list_data_files(
        Path(store_path)
    )
    assert rows(
        spark.read.parquet(f"{store_path}/quarantine"), "line_text", "reason"
    ) == [("4;oops", "bad_shape")]


def load_one_report(spark, store_path: str, base_dir: Path) -> None:
    # Synthetic report line.
    lines = make_csv_line_rows(["2,2024-01-08,North,10,,,,,,,,,"])
    store.extend_store(
        spark,
        store_path,
        write_tables(base_dir / "load", ops_csv_lines=lines, **PARAMETER_TABLES),
    )


@pytest.mark.parametrize(
    ("options", "ending", "opened"),
    [({}, ".gz", gzip.open), ({"plain_csv": True}, ".csv", open)],
)
def test_incremental_load_preserves_csv_compression_setting(
    spark, tmp_path, options, ending, opened
):
    load_one_report(
        spark, build_test_store(spark, tmp_path, REPORTS, **options), tmp_path
    )
    assert {file.suffix for file in list_data_files(tmp_path / "store" / "csv")} == {
        ending
    }
    (csv_path,) = list_data_files(tmp_path / "store" / "csv" / "ops" / "week=2")
    with opened(csv_path, "rt") as csv_file:
        header, *lines = csv_file.read().splitlines()
    assert header == FACT_HEADER
    assert sorted(line.split(",")[2:4] for line in lines) == [
        ["North", "10.0"],
        ["South", "6.0"],
    ]


def test_csv_export_avoids_redundant_sort(spark, tmp_path):
    original_conf = spark.conf.getAll
    load_one_report(spark, build_test_store(spark, tmp_path, REPORTS), tmp_path)
    for name in STORE_SCHEMAS:
        build_plan, load_plan = get_write_plans(
            spark, tmp_path / "store" / "csv" / name
        )
        assert "Sort" not in build_plan + load_plan
    assert spark.conf.getAll == original_conf


def test_cloned_session_inherits_conf_and_isolates_overrides(spark, no_broadcast):
    build_session(overrides={"spark.task.maxFailures": "4"})
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert cloned_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (cloned_session, spark)
    ] == ["3", "8"]


def test_category_split_is_written_without_shuffle_or_sort(spark, tmp_path):
    build_test_store(spark, tmp_path, REPORTS)
    table_path = tmp_path / "store" / "tables" / "categories"
    (plan,) = get_write_plans(spark, table_path)
    post_explode_plan = plan.split("Generate")[0]
    assert "Exchange" not in post_explode_plan and "Sort" not in post_explode_plan
    assert sorted(file.parent.name for file in list_data_files(table_path)) == [
        "week=1",
        "week=2",
    ]


def open_large_csv(spark, csv_dir: Path, monkeypatch, lines: list[str]):
    """Write the lines to ops.csv and read it with the large-file threshold and max partition size set to 1 KB."""
    (csv_dir / "ops.csv").write_text("\n".join(lines), encoding="utf-8")
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 1024)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1024)
    return reporting.open_csv(session, str(csv_dir))["ops"]


@pytest.mark.parametrize(
    ("name", "split"), [(' a "b", 東区 ', True), ("two\nlines", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, monkeypatch, name, split
):
    line = FACT_LINE.replace("North", '"' + name.replace('"', '""') + '"')
    ops_df = open_large_csv(spark, tmp_path, monkeypatch, [FACT_HEADER, *[line] * 100])
    assert rows(ops_df, "region", "revenue") == [(name, 3e6)] * 100
    assert (ops_df.rdd.getNumPartitions() > 1) == split


# Synthetic lines, intentionally malformed.
@pytest.mark.parametrize(
    ("header", "last"),
    [
        (FACT_HEADER.replace("cogs", "goods"), FACT_LINE),
        (FACT_HEADER, f"{FACT_LINE}oops"),
        (FACT_HEADER, " "),
    ],
)
def test_malformed_large_csv_fails_validation(
    spark, tmp_path, monkeypatch, header, last
):
    with pytest.raises(Py4JJavaError, match="header|MALFORMED"):
        open_large_csv(spark, tmp_path, monkeypatch, [header, *[FACT_LINE] * 100, last])

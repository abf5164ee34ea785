import csv
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import Stopped, assert_same_rows, collect_column, rows
from tests.tables import CSV_HEADER, make_csv_line_rows, make_df, report, update
from weekbook.sources import (
    catalog,
    change_log,
    csv_files,
    keyed_table,
    tables,
    workspace,
)
from weekbook.sources.csv_lines import parse_report_lines
from weekbook.sources.keyed_table import KeyedTable
from weekbook.sources.schemas import PRODUCT_DATA, WEEKLY_OPS

EDGE_CASE_NAMES = [
    " padded ",
    'a "b", c',
    '"',
    "back\\slash\\",
    '\\"',
    "#hash",
    "null",
    "東区 😀",
]
EDGE_CASE_NAMES += ["two\nlines", "cr\r\nlf", "\ttab"]


def test_csv_round_trips_and_is_readable_by_standard_parser(spark, tmp_path):
    product_df = make_df(
        spark,
        "product_data",
        [report(1, name, revenue=12_345_678, orders=2**62) for name in EDGE_CASE_NAMES],
    )
    csv_files.csv_sink(product_df, str(tmp_path / "out"))
    assert_same_rows(
        csv_files.write_csv(product_df.coalesce(1), str(tmp_path / "out")), product_df
    )

    (csv_path,) = (tmp_path / "out").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == PRODUCT_DATA.names
    assert records == [
        ["1", "2024-01-01", name, "", "12345678.0", str(2**62), ""]
        for name in EDGE_CASE_NAMES
    ]


def test_csv_preserves_timestamp_and_float_precision(spark, tmp_path):
    updates_df = make_df(
        spark,
        "ops_updates",
        [update(1, "2024-01-08 01:02:03.000004", 1, revenue=0.1 + 0.2, cogs=1e300)],
    )
    assert rows(csv_files.write_csv(updates_df, str(tmp_path / "out"))) == rows(
        updates_df
    )


# Synthetic CSV content, intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "{header}\n1,2024-01-01,A,B,1.0,many,0",
        "{header}\n1,2024-01-01,A",
        "a,b,c,d,e,f,g\n,,,,,,",
    ],
)
def test_malformed_csv_fails_on_read(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text.format(header=",".join(PRODUCT_DATA.names)))
    with pytest.raises(Py4JJavaError, match="MALFORMED|header does not conform"):
        csv_files.csv_source(spark, str(tmp_path), PRODUCT_DATA).collect()


def line(week="2", monday="2024-01-08", region="North", revenue="1.5", headcount="7"):
    """Build a synthetic report CSV line; tests override fields to make it invalid."""
    return ",".join([week, monday, region, revenue, *[""] * 8, headcount])


def test_first_failed_validation_determines_status(spark):
    lines_by_status = {
        "skipped": [None, "", CSV_HEADER, "week_num,"],
        "loaded": [
            line(),
            line(week='"002"', revenue='""'),
            line(region=" "),
            line(headcount=str(2**63 - 1)),
        ],
        "bad_shape": [
            *[" ", line() + ",", line("x", region="a,b")],
            *[line(region=text) for text in ['a"b', '"a', '"a"b']],
        ],
        "bad_value": [
            *[
                line(revenue=text)
                for text in ["1e3", "+1", ".5", "1.", " 1", '"1,000"', "NaN"]
            ],
            *[line(headcount=text) for text in ["-1", "7.0", "7\n", "٣", str(2**63)]],
            *[
                line(monday=text, region="")
                for text in ["2024-02-30", "08-01-2024", "2024-1-8"]
            ],
        ],
        "bad_key": [
            *[line(week=text) for text in ["", "3", str(2**63 - 1)]],
            *[line(monday=text) for text in ["", "2024-01-09"]],
            line(region='""'),
        ],
    }
    expected = [
        (text, status) for status, lines in lines_by_status.items() for text in lines
    ]
    parsed_df = parse_report_lines(
        make_df(
            spark, "ops_csv_lines", make_csv_line_rows([text for text, _ in expected])
        )
    )
    assert rows(parsed_df, "line_text", "status") == expected
    assert set(rows(parsed_df.filter("status != 'loaded'"), *WEEKLY_OPS.names)) == {
        (None,) * 13
    }


def test_long_quoted_field_is_not_truncated(spark):
    parsed_df = parse_report_lines(
        make_df(
            spark,
            "ops_csv_lines",
            make_csv_line_rows([line(region='"' + ' a,""' * 50_000 + '"')]),
        )
    )
    assert rows(parsed_df, *WEEKLY_OPS.names) == [
        (2, date(2024, 1, 8), ' a,"' * 50_000, 1.5, *[None] * 8, 7)
    ]


def test_existing_view_is_preserved_and_reflects_replaced_table(spark, tmp_path):
    database = catalog.ensure_database(spark, str(tmp_path))
    table = f"{database}.facts"
    view = f"{database}.total"
    catalog.table_replace(spark.range(3), table)
    assert rows(
        catalog.view_create(spark, view, f"SELECT sum(id) AS total FROM {table}")
    ) == [(3,)]
    assert catalog.table_replace(
        spark.range(5).selectExpr("id", "'x' AS extra"), table
    ).columns == ["id", "extra"]
    assert rows(catalog.view_create(spark, view, "SELECT 0 AS total")) == [(10,)]
    assert (
        collect_column(catalog.table_scan(spark, table, ["extra"]), "extra")
        == ["x"] * 5
    )


@pytest.mark.parametrize("write", [csv_files.csv_sink, tables.write_parquet])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "name",
    ["__init__.py", "part-time-staff.xlsx", "_notes", "year=2024/budget.csv", "a=b"],
)
def test_write_refuses_to_overwrite_files_resembling_spark_output(
    spark, tmp_path, name
):
    tables.write_parquet(spark.range(1), str(tmp_path))
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError, match=(tmp_path / name).name):
        tables.write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep me"


def test_change_log_compacts_and_writes_are_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "CHANGES_PER_SNAPSHOT", 2)
    log, expected = (
        change_log.ChangeLog(
            spark, str(tmp_path), make_amounts_df(spark).schema, ["week", "name"]
        ),
        {},
    )
    for batch_id in range(7):
        changes = {(batch_id, "a"): batch_id, (0, None): -batch_id}
        for _ in range(2):
            log.write(
                make_amounts_df(
                    spark, *[(*key, value) for key, value in changes.items()]
                ),
                batch_id,
            )
        assert_same_rows(
            log.read(batch_id - 1), [(*key, value) for key, value in expected.items()]
        )
        expected |= changes
    assert_same_rows(
        log.read(among=make_amounts_df(spark, (0, None, 0), (1, "a", 0))),
        [(0, None, -6), (1, "a", 1)],
    )
    assert len(list(tmp_path.glob("*=*"))) == 4


def test_unknown_table_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="unknown table 'weekly_opps'"):
        tables.read_table(spark, "anywhere", "weekly_opps")


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (
        workspace.resolve_output_dir(spark, None, "job") for _ in range(2)
    )
    assert (
        first_dir != second_dir and spark.conf.get("spark.checkpoint.dir") in first_dir
    )


def make_amounts_df(spark, *records):
    return spark.createDataFrame(records, "week long, name string, amount int")


@pytest.fixture(params=["week", None])
def table(request, spark, tmp_path):
    initial_df = make_amounts_df(
        spark, (1, "a", 1), (2, "a", 2), (2, None, 3), (2, "b", 4)
    )
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        initial_df.schema,
        ["week", "name"],
        request.param,
    )
    table.replace(initial_df)
    return table


def test_upsert_replaces_by_key_and_empty_upsert_is_noop(spark, table):
    table.upsert(make_amounts_df(spark, (2, None, 30), (3, "c", 5)))
    table.upsert(make_amounts_df(spark))
    assert_same_rows(
        table.read(),
        [(1, "a", 1), (2, "a", 2), (2, None, 30), (2, "b", 4), (3, "c", 5)],
    )


def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    spark, table, tmp_path, monkeypatch
):
    def delete_old_files_and_fail(_):
        for file in (
            tmp_path / "table" / ("week=2" if table.partition_by else "")
        ).glob("*.parquet"):
            file.unlink()
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(keyed_table.KeyedTable, "_publish", delete_old_files_and_fail)
        table.upsert(make_amounts_df(spark, (2, "a", 20)))
    table.upsert(make_amounts_df(spark, (1, "a", 10)))
    assert_same_rows(
        table.read(), [(1, "a", 10), (2, "a", 20), (2, None, 3), (2, "b", 4)]
    )


def test_write_csv_limits_records_per_file(spark, tmp_path):
    written_df = csv_files.write_csv(
        spark.range(250_001, numPartitions=1), str(tmp_path)
    )
    assert sorted(
        len(file.read_text().splitlines()[1:]) for file in tmp_path.glob("*.csv")
    ) == [1, 250_000]
    assert sorted(collect_column(written_df, "id")) == list(range(250_001))
    assert collect_column(csv_files.write_csv(spark.range(1), str(tmp_path)), "id") == [
        0
    ]

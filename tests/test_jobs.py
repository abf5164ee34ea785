"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import month, sort_array

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    list_data_files,
    rows,
    stop,
)
from tests.tables import (
    make_csv_line_rows,
    make_df,
    region,
    report,
    update,
    write_tables,
)
from weekbook.jobs import adhoc, close, csv_exchange, publish, restate, store, validate
from weekbook.jobs.running import run_stages, run_concurrently
from weekbook.registry import get_queries
from weekbook.sources import csv_files
from weekbook.sources.change_log import ChangeLog
from weekbook.sources.csv_files import csv_source
from weekbook.sources.tables import SchemaMismatchError, read_tables


def test_preview_uses_existing_view(spark, awkward_dir):
    spark.sql("CREATE DATABASE own_view")
    spark.sql(
        "CREATE VIEW own_view.v_weekly_summary AS SELECT 100 - id AS week_num FROM range(9)"
    )
    assert collect_column(
        store.weekly_summary_preview(spark, awkward_dir, "own_view"), "week_num"
    ) == [92, 93, 94, 95]


def test_summary_view_reflects_newly_written_facts(spark, tmp_path):
    for revenue, total in [(5, 5), (7, 12)]:
        data_dir = write_tables(
            tmp_path / "in", weekly_ops=[report(1, revenue=revenue)]
        )
        assert collect_column(
            store.weekly_summary_view(spark, data_dir, str(tmp_path / "out")),
            "total_revenue",
        ) == [total]


@pytest.mark.parametrize(
    ("job", "pattern", "count"),
    [
        (publish.publish_kpi_reports, "*", 11),
        (publish.publish_dashboard_datasets, "sheet_*/*", 7),
    ],
)
def test_publish_writes_complete_datasets_and_overwrites_old_output(
    spark, awkward_dir, tmp_path, job, pattern, count
):
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path), "csv"), job, awkward_dir)
    job(spark, awkward_dir, str(tmp_path))
    output_paths = list(tmp_path.glob(pattern))
    assert len(output_paths) == count
    for path in output_paths:
        assert_same_rows(
            spark.read.parquet(str(path)), get_queries()[path.name](spark, awkward_dir)
        )


@pytest.mark.parametrize("failing", ["a", "b", "c"])
def test_resumed_run_executes_each_stage_once(spark, tmp_path, failing):
    completed = []
    stages = {name: lambda name=name: completed.append(name) for name in "abc"}
    with pytest.raises(Stopped):
        run_stages(
            spark, stages | {failing: stop}, str(tmp_path / "progress"), "inputs"
        )
    for _ in range(2):
        run_stages(spark, stages, str(tmp_path / "progress"), "inputs")
    assert completed == ["a", "b", "c"]


def test_run_concurrently_propagates_step_failure(spark):
    with pytest.raises(Stopped):
        run_concurrently(spark, {"fine": lambda: 1, "broken": stop})


def test_weekly_close_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "in",
        weekly_ops=[
            report(1, revenue=1),
            report(1, revenue=2),
            report(1, "north", revenue=4),
        ],
        ops_updates=[update(1, "2024-02-01", 1, revenue=10)],
        region_params=[region("North")],
        product_data=[report(1, category="Toys", orders=4, returns=1)],
    )

    def run_close() -> list[tuple]:
        return rows(
            close.weekly_close(spark, data_dir, str(output_dir)),
            "accepted_rows",
            "rejected_rows",
            "revenue",
        )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(close, "write_dashboard", stop)
        run_close()
    files_at_failure = list_data_files(output_dir)
    assert run_close() == [(1, 1, 10)]
    assert (
        list_data_files(output_dir)
        == files_at_failure | list_data_files(output_dir / "dashboard")
        > files_at_failure
    )
    assert collect_column(
        spark.read.parquet(str(output_dir / "quarantine")), "region"
    ) == ["north"]

    write_tables(tmp_path / "in", ops_updates=[update(2, "2024-02-02", 1, revenue=20)])
    assert run_close() == [(1, 1, 20)]
    assert collect_column(
        spark.read.parquet(str(output_dir / "reports" / "weekly_kpi_summary")),
        "revenue",
    ) == [20]


def test_merge_updates_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    ops, updates = read_tables(spark, awkward_dir, "weekly_ops", "ops_updates")
    table = restate.get_facts_table(spark, str(tmp_path))
    table.replace(restate.add_null_version_columns(ops))
    is_late = month("received_at") > 4
    for batch_df in (
        updates.filter(is_late),
        updates.filter(~is_late),
        updates.filter(~is_late),
    ):
        restate.merge_updates(table, batch_df)
    assert_matches_sql(
        table.read().drop("received_at"), restate.upsert_ops_updates, awkward_dir
    )

    other_partition_files = list_data_files(tmp_path / "facts") - list_data_files(
        tmp_path / "facts" / "week_num=9"
    )
    restate.merge_updates(table, updates.filter("week_num = 9"))
    assert other_partition_files < list_data_files(tmp_path / "facts")


def test_incremental_load_refreshes_affected_weeks_and_is_idempotent(spark, tmp_path):
    ops = make_df(
        spark,
        "weekly_ops",
        [report(1, revenue=1), report(1, revenue=2), report(2, revenue=5)],
    )
    summary = restate.IncrementalSummary(ops, str(tmp_path))

    def apply_and_collect(*updates: dict) -> list[tuple]:
        summary.apply(make_df(spark, "ops_updates", list(updates)))
        return sorted(
            rows(
                summary.table.read(),
                "week_num",
                "revenue",
                "revenue_change",
                "restated_regions",
            )
        )

    summary.start()
    early_update = update(9, "2024-02-01", 1, revenue=10)
    assert apply_and_collect(early_update) == [(1, 10, 7, 1), (2, 5, 0, 0)]
    final_rows = [(1, None, None, 1), (2, 5, 0, 0), (3, 4, None, 1)]
    assert (
        apply_and_collect(
            update(2, "2024-05-01", 1), update(3, "2024-05-01", 3, revenue=4)
        )
        == final_rows
    )
    assert apply_and_collect(early_update) == final_rows

    summary.start()
    assert apply_and_collect(early_update) == [(1, 10, 7, 1), (2, 5, 0, 0)]


def test_incremental_load_writes_only_changed_rows_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    ops = make_df(
        spark,
        "weekly_ops",
        [report(week, f"R{n}", revenue=1) for week in (1, 2) for n in range(500)],
    )
    summary = restate.IncrementalSummary(ops, str(tmp_path))
    real_write = ChangeLog.write
    summary.start()
    batch_df = make_df(
        spark, "ops_updates", [update(1, "2024-02-01", 2, "R7", revenue=11)]
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            ChangeLog,
            "write",
            lambda log, *args: (stop if log is summary.table else real_write)(
                log, *args
            ),
        )
        summary.apply(batch_df)
    summary.apply(batch_df)
    assert sorted(rows(summary.table.read(), "week_num", "revenue")) == [
        (1, 500),
        (2, 510),
    ]
    assert [
        spark.read.parquet(str(path)).count() for path in tmp_path.glob("*/change=1")
    ] == [1, 1, 1]


def test_preview_leaves_no_catalog_objects_that_shadow_later_views(spark, tmp_path):
    first_dir, second_dir = (
        write_tables(tmp_path / f"in{n}", weekly_ops=[report(1, revenue=n)])
        for n in (1, 2)
    )
    databases = spark.catalog.listDatabases()
    for database in (None, "later"):
        assert collect_column(
            store.weekly_summary_preview(spark, first_dir, database), "total_revenue"
        ) == [1]
    assert spark.catalog.listDatabases() == databases and not spark.catalog.tableExists(
        "v_weekly_summary"
    )
    assert collect_column(
        store.weekly_summary_view(spark, second_dir, str(tmp_path / "out"), "later"),
        "total_revenue",
    ) == [2]


@pytest.mark.parametrize(
    "job",
    [
        close.weekly_close,
        store.build_reporting_store,
        store.weekly_summary_view,
        publish.publish_kpi_reports,
        publish.publish_dashboard_datasets,
        restate.upsert_ops_updates,
    ],
)
def test_job_fails_on_renamed_column_before_writing(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "in",
        product_data=[],
        region_params=[],
        category_params=[],
        ops_updates=[],
    )
    renamed_df = make_df(spark, "weekly_ops", [report(1)]).withColumnRenamed(
        "cogs", "cost_of_goods"
    )
    renamed_df.write.parquet(f"{data_dir}/weekly_ops.parquet")
    with pytest.raises(SchemaMismatchError, match="cogs"):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("place", [0, 1, 2, 3, 4, 5, 6])
def test_csv_export_fails_on_malformed_value_in_any_column(
    spark, tmp_path, monkeypatch, place
):
    # Deliberately corrupt a synthetic record. String columns are only malformed if they contain an unquoted delimiter.
    fields = ["1", "2024-01-01", "North", "Toys", "1.0", "2", "3"]
    fields[place] = "oops,oops" if place in (2, 3) else "oops"

    def write_corrupt_csv(df, path):
        (tmp_path / "category_facts").mkdir()
        (tmp_path / "category_facts" / "part.csv").write_text(
            f"{','.join(df.columns)}\n{','.join(fields)}\n"
        )

    monkeypatch.setattr(csv_files, "csv_sink", write_corrupt_csv)
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        csv_exchange.export_category_csv(
            spark, write_tables(tmp_path / "in", product_data=[]), str(tmp_path)
        ).collect()


def test_unlisted_regions_match_weekly_close_quarantine(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(close, "write_reports", stop)
    with pytest.raises(Stopped):
        close.weekly_close(spark, awkward_dir, str(tmp_path))
    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .groupBy("region")
        .agg(F.count("*"), F.sum("revenue"))
    )
    assert_same_rows(
        get_queries()["unlisted_regions"](spark, awkward_dir).drop("suggested_region"),
        quarantined,
    )


def test_adhoc_sql_does_not_reuse_views_from_another_data_dir(
    spark, awkward_dir, tmp_path
):
    assert "product_data" in collect_column(
        adhoc.run_sql_report(spark.newSession(), awkward_dir, "SHOW TABLES"),
        "tableName",
    )
    adhoc.run_sql_report(spark, awkward_dir)
    with pytest.raises(AnalysisException, match="weekly_ops"):
        adhoc.run_sql_report(spark, str(tmp_path / "nowhere"))


def test_malformed_csv_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic CSV lines; the second is deliberately malformed.
    lines = make_csv_line_rows(["1,2024-01-01,North,5,,,,,,,,,", "1;2024-01-01", None])
    csv_exchange.load_ops_csv(
        spark, write_tables(tmp_path / "in", ops_csv_lines=lines), str(tmp_path)
    )
    assert rows(spark.read.parquet(str(tmp_path / "loaded")), "region", "revenue") == [
        ("North", 5)
    ]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (1, "desk_1.csv", "1;2024-01-01", "bad_shape")
    ]


def test_invalid_rows_are_quarantined_with_violated_rules(spark, tmp_path):
    valid = {"revenue": 1, "orders": 1, "returns": 0}
    product = [
        report(1, category="Toys", **valid),
        *[report(1, **valid)] * 2,
        report(1, **valid | {"returns": 2}),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        weekly_ops=[],
        product_data=product,
        region_params=[region("North")],
    )
    validate.fact_quality_checks(spark, data_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "product_data"))
    assert sorted(rows(quarantine_df.select("copies", sort_array("rules")))) == [
        (1, ["conflicting_key", "null_category", "returns_over_orders"]),
        (2, ["conflicting_key", "exact_copy", "null_category"]),
    ]


@pytest.mark.parametrize(
    "columns",
    [
        ["* EXCEPT (cogs)"],
        ["*", "1 AS extra"],
        ["* EXCEPT (orders)", "int(orders) AS orders"],
    ],
)
def test_quality_checks_fail_on_schema_drift(spark, tmp_path, columns):
    data_dir = write_tables(tmp_path, product_data=[], region_params=[])
    make_df(spark, "weekly_ops", [report(1)]).selectExpr(*columns).write.parquet(
        f"{data_dir}/weekly_ops.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="weekly_ops"):
        validate.fact_quality_checks(spark, data_dir)


def test_adhoc_sql_runs_custom_query(spark, awkward_dir):
    statement = "WITH long AS (SELECT * FROM sale_calendar WHERE last_week > 50) SELECT l.sale_name AS name FROM long l"
    assert collect_column(
        adhoc.run_sql_report(spark, awkward_dir, statement), "name"
    ) == ["unfinished"]


def test_adhoc_sql_exposes_row_metrics_and_weekly_summary(spark, tmp_path):
    ops = [report(1, revenue=200, discount=9, cogs=120, opex=30)]
    data_dir = write_tables(
        tmp_path, weekly_ops=ops, product_data=[report(1, orders=8, returns=1)]
    )
    statement = (
        "SELECT w.discount, w.gpm_pct, p.return_rate_pct, s.total_ebitda "
        "FROM weekly_ops w JOIN product_data p USING (week_num) JOIN v_weekly_summary s USING (week_num)"
    )
    assert rows(adhoc.run_sql_report(spark, data_dir, statement)) == [(9, 40, 12.5, 50)]

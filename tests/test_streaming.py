"""Tests that streaming results match batch results regardless of arrival order, batching or pre-commit failures."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import Stopped, assert_matches_sql, rows
from tests.tables import generate_edge_case_tables, report, update, write_tables
from weekbook.config import Limits
from weekbook.streaming import feed, intake, kpis

SOURCE_TABLE_BY_STREAM = {
    kpis.stream_weekly_kpis: "weekly_ops",
    kpis.stream_rolling_margin: "weekly_ops",
    kpis.stream_category_risk: "product_data",
    feed.stream_latest_reports: "ops_updates",
    feed.stream_daily_arrivals: "ops_updates",
    feed.stream_cost_alerts: "ops_updates",
    intake.stream_csv_intake: "ops_csv_lines",
}


def fail_before_commit(patch, failing_batch_id: int) -> None:
    """Fail the stream after the given micro-batch is written but before Spark commits it, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise Stopped

        return original_foreach_batch(writer, write_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_STREAM)
def test_failed_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables(seed=2)
    source_table = SOURCE_TABLE_BY_STREAM[job]
    early_rows = tables[source_table][::2]
    late_rows = tables[source_table][1::2]
    data_dir = write_tables(
        tmp_path / "in",
        files=2,
        region_targets=tables["region_targets"],
        **{source_table: early_rows},
    )
    output_dir = str(tmp_path / "out")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        fail_before_commit(patch, 1)
        job(spark, data_dir, output_dir, files_per_batch=1)
    write_tables(tmp_path / "in", **{source_table: late_rows})
    result = job(spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(result, job, data_dir)

    if job is intake.stream_csv_intake:
        stored_counts = tuple(
            spark.read.parquet(f"{output_dir}/{name}").count()
            for name in ("loaded", "quarantine")
        )
        assert rows(result.groupBy().sum("loaded", "rejected")) == [stored_counts]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", weekly_ops=[report(1, revenue=1)])
    kpis.stream_weekly_kpis(spark, data_dir, str(tmp_path / "out"))
    write_tables(tmp_path / "in", weekly_ops=[report(1, revenue=2)])
    os.utime(max((tmp_path / "in").glob("*/*.parquet")), (1e9, 1e9))
    assert rows(
        kpis.stream_weekly_kpis(spark, data_dir, str(tmp_path / "out")), "revenue"
    ) == [(3,)]


def test_cost_alerts_are_deduplicated_and_never_retracted(spark, tmp_path):
    def append_and_run(*updates: dict) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / "in",
            ops_updates=list(updates),
            region_targets=[report(1, cpo_target=40)],
        )
        alerts_df = feed.stream_cost_alerts(
            spark, data_dir, str(tmp_path / "out"), limits=Limits(high_cost=60)
        )
        return sorted(rows(alerts_df, "update_id", "cost_limit", "is_default"))

    def make_cost_update(update_id: int, week: int, cost: int) -> dict:
        return update(update_id, "2024-02-01", week, fulfillment_cost=cost, orders=1)

    expected_alerts = [(1, 40, False), (3, 60, True)]
    assert (
        append_and_run(
            make_cost_update(1, 1, 41),
            make_cost_update(2, 2, 60),
            make_cost_update(3, 2, 61),
        )
        == expected_alerts
    )
    assert (
        append_and_run(make_cost_update(1, 1, 41), make_cost_update(4, 1, 40))
        == expected_alerts
    )


def test_rolling_margin_includes_late_rows_only_within_last_four_reported_weeks(
    spark, tmp_path
):
    def append_and_run(*reports: dict) -> list[tuple]:
        data_dir = write_tables(tmp_path / "in", weekly_ops=list(reports))
        return rows(kpis.stream_rolling_margin(spark, data_dir, str(tmp_path / "out")))

    assert append_and_run(
        *[report(week, revenue=100, cogs=60) for week in (9, 2, 5, 7, 1)]
    ) == [("North", 2, 9, 4, 40, 40)]
    assert append_and_run(
        report(1, revenue=100, cogs=0), report(5, revenue=100, cogs=100)
    ) == [("North", 2, 9, 4, 40, 35)]


@pytest.mark.parametrize(
    "job",
    [kpis.stream_rolling_margin, kpis.stream_category_risk, feed.stream_latest_reports],
)
def test_small_batch_writes_only_changed_rows(spark, tmp_path, job):
    def run_and_list_files(num_regions: int, first_id: int) -> set:
        measures = {"revenue": 9, "cogs": 5, "orders": 3, "returns": 1}
        updates = [
            update(first_id + n, "2024-02-01", 1, f"R{n}", **measures)
            for n in range(num_regions)
        ]
        data_dir = write_tables(
            tmp_path / "in", **{SOURCE_TABLE_BY_STREAM[job]: updates}
        )
        assert job(spark, data_dir, str(tmp_path / "out")).count() == 5000
        return set((tmp_path / "out" / "current").rglob("part-*"))

    initial_files = run_and_list_files(5000, 0)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in run_and_list_files(50, 5000) - initial_files
        )
        == 50
    )

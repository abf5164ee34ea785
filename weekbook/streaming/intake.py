"""Streaming ingestion of submitted CSV report lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from weekbook.operators.aggregates import grouped_sum, sum_columns
from weekbook.sources import files
from weekbook.sources.csv_lines import (
    LOADED,
    REJECTED_STATUSES,
    SKIPPED,
    loaded_reports,
    parse_report_lines,
    rejected_lines,
)
from weekbook.sources.tables import read_parquet, read_stream
from weekbook.sources.workspace import cached, resolve_output_dir
from weekbook.streaming.runner import write_batch_partition, run_available_batches


def stream_csv_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid lines to ``loaded`` and rejected lines to ``quarantine``, and return a per-file load summary.

    Each micro-batch also appends its own per-file counts, so the summary needs no streaming state and always
    matches the stored data.
    """
    job_dir = resolve_output_dir(spark, output_dir, "csv-intake")
    parsed = parse_report_lines(
        read_stream(spark, data_dir, "ops_csv_lines", files_per_batch)
    )
    output_transforms = {
        "loaded": loaded_reports,
        "quarantine": rejected_lines,
        "tallies": _count_statuses_by_file,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for name, transform in output_transforms.items():
                write_batch_partition(
                    transform(batch_df), files.join(job_dir, name), batch_id
                )

    run_available_batches(parsed, job_dir, write_batch)
    counts_df = read_parquet(
        spark, files.join(job_dir, "tallies"), _count_statuses_by_file(parsed).schema
    )
    return grouped_sum(
        counts_df, ["file_name"], ["skipped", "loaded", "rejected", "revenue"]
    )


def _count_statuses_by_file(parsed: DataFrame) -> DataFrame:
    status = col("status")
    return parsed.groupBy("file_name").agg(
        count_if(status == SKIPPED).alias("skipped"),
        count_if(status == LOADED).alias("loaded"),
        count_if(status.isin(REJECTED_STATUSES)).alias("rejected"),
        *sum_columns("revenue"),
    )

"""Streaming jobs for the restatement feed, which delivers duplicate and out-of-order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lit,
    to_date,
)

from weekbook.config import DEFAULT_LIMITS, Limits
from weekbook.functions import safe_ratio
from weekbook.operators.joins import lookup_join
from weekbook.plans.facts.restatements import latest_version_struct
from weekbook.plans.measures import deduplicate_targets
from weekbook.sources import files
from weekbook.sources.schemas import OPS_MEASURES, REPORT_KEY, VERSIONED_OPS
from weekbook.sources.tables import read_parquet, read_stream, read_table, stage
from weekbook.sources.workspace import cached, resolve_output_dir
from weekbook.streaming.runner import (
    write_batch_partition,
    run_available_batches,
    deduplicate_updates,
    materialise_to_table,
    materialise_to_change_log,
)

OVERDUE_DAYS = 7


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest version and the version count of each region's weekly report."""
    reports_df = (
        deduplicate_updates(
            read_stream(spark, data_dir, "ops_updates", files_per_batch).select(
                *VERSIONED_OPS.names
            )
        )
        .groupBy(*REPORT_KEY)
        .agg(
            latest_version_struct("week_start", *OPS_MEASURES).alias("latest"),
            count("*").alias("versions"),
        )
        .select(*REPORT_KEY, "latest.*", "versions")
        .select(*VERSIONED_OPS.names, "versions")
    )
    return materialise_to_change_log(
        reports_df, resolve_output_dir(spark, output_dir, "latest-reports"), REPORT_KEY
    )


def stream_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily update counts and delay statistics, with delay measured from the Monday after the report week."""
    received_day = to_date("received_at")
    delay = col("delay")
    arrivals_df = read_stream(spark, data_dir, "ops_updates", files_per_batch).select(
        "update_id",
        received_day.alias("received_day"),
        datediff(received_day, date_add("week_start", 7)).alias("delay"),
    )
    daily_stats_df = (
        deduplicate_updates(arrivals_df)
        .groupBy("received_day")
        .agg(
            count("*").alias("updates"),
            count_if(delay >= OVERDUE_DAYS).alias("overdue"),
            F.max(delay).alias("max_delay_days"),
            avg(delay).alias("mean_delay_days"),
        )
    )
    return materialise_to_table(
        daily_stats_df,
        resolve_output_dir(spark, output_dir, "daily-arrivals"),
        ["received_day"],
    )


def stream_cost_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append one alert for each update whose cost per order exceeds its region's target for that week.

    Falls back to the company-wide limit if there is no target. A later restatement does not retract an alert.
    """
    job_dir = resolve_output_dir(spark, output_dir, "cost-alerts")
    alerts_path = files.join(job_dir, "alerts")
    targets_df = read_table(spark, data_dir, "region_targets").select(
        *REPORT_KEY, "cpo_target"
    )
    cost_per_order = safe_ratio("fulfillment_cost", "orders")
    costs_df = deduplicate_updates(
        read_stream(spark, data_dir, "ops_updates", files_per_batch)
        .filter(cost_per_order.isNotNull())
        .select(
            "update_id",
            "received_at",
            *REPORT_KEY,
            cost_per_order.alias("cost_per_order"),
        )
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(spark, batch_df, f"{alerts_path}.staging")
        keys_df = batch_df.select(*REPORT_KEY).distinct()
        weeks = [
            row.week_num for row in batch_df.select("week_num").distinct().collect()
        ]
        # A batch is small relative to the targets table, so filter the targets to its keys before the shuffle.
        batch_targets_df = lookup_join(
            targets_df.filter(col("week_num").isin(weeks)),
            keys_df,
            REPORT_KEY,
            "left_semi",
        )
        with cached(deduplicate_targets(batch_targets_df)) as deduped_targets_df:
            write_batch_partition(
                _filter_over_cost_limit(
                    lookup_join(batch_df, deduped_targets_df, REPORT_KEY), limits
                ),
                alerts_path,
                batch_id,
            )

    run_available_batches(costs_df, job_dir, write_alerts)
    return read_parquet(
        spark,
        alerts_path,
        _filter_over_cost_limit(
            costs_df.withColumn("cpo_target", lit(0.0)), limits
        ).schema,
    )


def _filter_over_cost_limit(costs_df: DataFrame, limits: Limits) -> DataFrame:
    target = col("cpo_target")
    cost_limit = coalesce(target, lit(limits.high_cost))
    return (
        costs_df.withColumns({"cost_limit": cost_limit, "is_default": target.isNull()})
        .filter(col("cost_per_order") > col("cost_limit"))
        .drop("cpo_target")
    )

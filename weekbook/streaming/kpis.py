"""Streaming KPIs over the fact tables. State holds running totals, which are partially aggregated before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from weekbook.config import DEFAULT_LIMITS, ROLLING_WEEKS, Limits
from weekbook.functions import percent_change, round_half_up, safe_ratio
from weekbook.operators.aggregates import sum_columns
from weekbook.plans.measures import gross_profit, return_rate_pct, classify_return_risk
from weekbook.sources import files
from weekbook.sources.change_log import ChangeLog
from weekbook.sources.schemas import REPORT_KEY
from weekbook.sources.tables import read_stream, stage
from weekbook.sources.workspace import resolve_output_dir
from weekbook.streaming.runner import (
    run_available_batches,
    materialise_to_table,
    materialise_to_change_log,
)


def stream_weekly_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain company-wide weekly KPIs as regional reports arrive."""
    revenue = F.sum("revenue")
    budget = F.sum("budget_revenue")
    orders = F.sum("orders")
    kpis_df = (
        read_stream(spark, data_dir, "weekly_ops", files_per_batch)
        .groupBy("week_num")
        .agg(
            F.min("week_start").alias("week_start"),
            count("*").alias("reports"),
            revenue.alias("revenue"),
            budget.alias("budget"),
            orders.alias("total_orders"),
            round_half_up(percent_change(revenue, budget)).alias("budget_var_pct"),
            round_half_up(safe_ratio(F.sum(gross_profit()), revenue, 100)).alias(
                "gpm_pct"
            ),
            round_half_up(safe_ratio(F.sum("fulfillment_cost"), orders)).alias(
                "cost_per_order"
            ),
        )
    )
    return materialise_to_table(
        kpis_df, resolve_output_dir(spark, output_dir, "weekly-kpis"), ["week_num"]
    )


def stream_category_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Maintain the return rate and risk band per region and category as product data arrives."""
    risk_df = (
        read_stream(spark, data_dir, "product_data", files_per_batch)
        .groupBy("region", "category")
        .agg(*sum_columns("orders", "returns"), F.max("week_num").alias("last_week"))
        .withColumn("return_rate_pct", return_rate_pct())
        .withColumn("risk", classify_return_risk("return_rate_pct", limits))
    )
    return materialise_to_change_log(
        risk_df,
        resolve_output_dir(spark, output_dir, "category-risk"),
        ["region", "category"],
    )


def stream_rolling_margin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each region's rolling gross margin over its latest four weeks, regardless of arrival order.

    The stream aggregates by week and region. Each region's stored row keeps the margins of its latest weeks,
    which is enough to merge in a new or corrected week.
    """
    margins_df = (
        read_stream(spark, data_dir, "weekly_ops", files_per_batch)
        .filter((col("revenue") > 0) & col("cogs").isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(safe_ratio(F.sum(gross_profit()), F.sum("revenue"), 100).alias("gpm_pct"))
    )
    job_dir = resolve_output_dir(spark, output_dir, "rolling-margin")
    change_log = ChangeLog(
        spark,
        files.join(job_dir, "current"),
        _collect_latest_weeks(margins_df).schema,
        ["region"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = stage(spark, batch_df, files.join(job_dir, "current.staging"))
        change_log.write(
            _upsert_weekly_margins(
                change_log.read(batch_id - 1, among=changes_df), changes_df
            ),
            batch_id,
        )

    run_available_batches(margins_df, job_dir, upsert_batch)
    return change_log.read().drop("recent")


def _upsert_weekly_margins(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    existing_margins_df = existing_df.select("region", inline("recent"))
    return _collect_latest_weeks(
        existing_margins_df.join(changes_df, REPORT_KEY, "left_anti").unionByName(
            changes_df
        )
    )


def _collect_latest_weeks(margins_df: DataFrame) -> DataFrame:
    margins_by_week_desc = sort_array(
        collect_list(struct("week_num", "gpm_pct")), asc=False
    )
    num_weeks = size("recent")
    return (
        margins_df.groupBy("region")
        .agg(F.slice(margins_by_week_desc, 1, ROLLING_WEEKS).alias("recent"))
        .withColumns(
            {
                "first_week": array_min("recent.week_num"),
                "last_week": array_max("recent.week_num"),
                "weeks": num_weeks,
                "latest_gpm_pct": col("recent.gpm_pct")[0],
                "rolling_4wk_gpm": aggregate(
                    "recent.gpm_pct", lit(0.0), lambda acc, x: acc + x
                )
                / num_weeks,
            }
        )
    )

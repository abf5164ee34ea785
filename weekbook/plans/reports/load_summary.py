"""Summary statistics for a data load. Margins here are unweighted means of the row-level ratios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from weekbook.functions import mean_of_hundredths
from weekbook.operators.aggregates import (
    distinct_profile,
    grouped_sum,
    mean_of_period_totals,
    sum_columns,
)
from weekbook.operators.periods import latest_period_filter
from weekbook.operators.ranking import rank_within
from weekbook.plans.measures import ebitda, row_ratio, weekly_totals
from weekbook.sources.workspace import materialize


def dataset_profile(ops: DataFrame) -> DataFrame:
    """Return one row per region with its row count, plus table-level counts and the overall date range."""
    calendar_stats = weekly_totals(ops).select(
        struct(
            count("*").alias("week_count"),
            F.min("week_start").alias("first_week_start"),
            F.max("week_start").alias("last_week_start"),
        )
    )
    return (
        distinct_profile(ops, "region")
        .withColumn("calendar", calendar_stats.scalar())
        .select(
            "region",
            col("rows").alias("region_rows"),
            "calendar.week_count",
            col("distinct_count").alias("region_count"),
            "row_count",
            "calendar.first_week_start",
            "calendar.last_week_start",
        )
    )


def weekly_averages(ops: DataFrame) -> DataFrame:
    """Return a single row with average weekly revenue, orders and gross margin, and total EBITDA."""
    weekly_aggregates = {
        "avg_weekly_revenue": F.sum("revenue"),
        "avg_weekly_orders": F.sum("orders"),
        "avg_gpm_pct": mean_of_hundredths(row_ratio("gpm_pct")),
    }
    return mean_of_period_totals(
        ops, "week_num", weekly_aggregates, added={"total_ebitda": F.sum(ebitda())}
    )


def region_revenue_ranking(ops: DataFrame) -> DataFrame:
    """Rank regions by total revenue with consecutive positions, breaking ties by region name."""
    region_totals = materialize(grouped_sum(ops, ["region"], ["revenue"]))
    return rank_within(
        region_totals, [], "revenue", "position", tiebreak=["region"], sort=True
    )


def latest_week_snapshot(ops: DataFrame) -> DataFrame:
    """Return the latest week's total revenue and its mean gross margin, cost per order and budget variance."""
    ratio_names = ["gpm_pct", "cost_per_order", "budget_var_pct"]
    return (
        latest_period_filter(ops)
        .groupBy("week_num")
        .agg(
            F.min("week_start").alias("week_start"),
            *sum_columns("revenue"),
            *[mean_of_hundredths(row_ratio(name)).alias(name) for name in ratio_names],
        )
    )

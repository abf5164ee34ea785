"""Variance bridges that decompose a budget variance or period-over-period change into additive effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lag, lead, when

from weekbook.functions import quarter_of, safe_ratio
from weekbook.operators.aggregates import grouped_sum
from weekbook.operators.ranking import top_per_group
from weekbook.plans.measures import region_weeks, weekly_totals

TOP_N_MISS_DRIVERS = 10


def revenue_variance_bridge(ops: DataFrame) -> DataFrame:
    """Decompose each region's quarterly budget variance into order volume and order value effects.

    The volume effect is the order variance at the budgeted order value. Reports with a null in any of
    the four input measures are excluded.
    """
    measure_cols = ["revenue", "budget_revenue", "orders", "budget_orders"]
    revenue, budget, orders, budget_orders = map(col, measure_cols)
    complete_reports = ops.filter(
        revenue.isNotNull()
        & budget.isNotNull()
        & orders.isNotNull()
        & budget_orders.isNotNull()
    )
    volume_effect = safe_ratio((orders - budget_orders) * budget, budget_orders)
    return grouped_sum(
        complete_reports, ["region", quarter_of().alias("quarter_num")], measure_cols
    ).select(
        "region",
        "quarter_num",
        (revenue - budget).alias("revenue_variance"),
        volume_effect.alias("volume_effect"),
        (revenue - budget - volume_effect).alias("value_effect"),
    )


def margin_mix_bridge(ops: DataFrame) -> DataFrame:
    """Decompose the week-over-week change in company gross margin into four effects, in percentage points.

    ``rate_pp`` comes from margin changes within regions and ``mix_pp`` from revenue shifts between regions.
    ``entry_pp`` and ``exit_pp`` come from regions present only in the later or the earlier week, respectively.
    """
    valid_reports = ops.filter((col("revenue") > 0) & col("cogs").isNotNull())
    week = col("week_num")
    margin = safe_ratio("gross_profit", "revenue", 100)
    week_window = Window.orderBy(week)
    # One row per week, so the unpartitioned window and the broadcast both stay small.
    weeks = weekly_totals(valid_reports).select(
        week,
        col("revenue").alias("week_revenue"),
        lag(week).over(week_window).alias("week_before"),
        lead(week).over(week_window).alias("week_after"),
        (margin - lag(margin).over(week_window)).alias("change_pp"),
    )
    region_window = Window.partitionBy("region").orderBy(week)
    region_margins = (
        region_weeks(valid_reports)
        .join(broadcast(weeks), "week_num")
        .withColumns({"share": col("revenue") / col("week_revenue"), "margin": margin})
        .withColumns(
            {
                "share_before": lag("share").over(region_window),
                "margin_before": lag("margin").over(region_window),
                "stayed": lag(week).over(region_window).eqNullSafe(col("week_before")),
                "stays": lead(week).over(region_window).eqNullSafe(col("week_after")),
            }
        )
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0.0))

    share = col("share")
    in_previous_week = col("stayed")
    contribution_pp = col("share") * col("margin")
    effects = region_margins.groupBy(week, "change_pp").agg(
        sum_if(in_previous_week, share * (col("margin") - col("margin_before"))).alias(
            "rate_pp"
        ),
        sum_if(
            in_previous_week, (share - col("share_before")) * col("margin_before")
        ).alias("mix_pp"),
        sum_if(~in_previous_week, contribution_pp).alias("entry_pp"),
        sum_if(~col("stays"), -contribution_pp).alias("exit_pp"),
    )
    # The exit effect is computed on the last week before a region drops out, so shift it to the next week.
    return effects.withColumn("exit_pp", lag("exit_pp").over(week_window)).filter(
        col("exit_pp").isNotNull()
    )


def budget_miss_drivers(ops: DataFrame, n: int = TOP_N_MISS_DRIVERS) -> DataFrame:
    """Return each week's top ``n`` regions by budget shortfall, with their share of the week's total shortfall."""
    shortfalls = (
        region_weeks(ops)
        .select(
            "week_num",
            "region",
            (col("budget_revenue") - col("revenue")).alias("shortfall"),
        )
        .filter(col("shortfall") > 0)
    )
    # One row per week, so this is small enough to broadcast.
    weekly_shortfalls = shortfalls.groupBy("week_num").agg(
        F.sum("shortfall").alias("week_shortfall")
    )
    top_shortfalls = top_per_group(
        shortfalls, ["week_num"], [desc("shortfall"), "region"], n
    )
    share = safe_ratio("shortfall", "week_shortfall", 100).alias("share_pct")
    return top_shortfalls.join(broadcast(weekly_shortfalls), "week_num").select(
        "week_num", "position", "region", "shortfall", share
    )

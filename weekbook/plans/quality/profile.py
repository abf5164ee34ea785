"""Profile the fact tables, detect missing reports and compare alternative KPI definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    when,
)

from weekbook.functions import safe_ratio
from weekbook.operators.aggregates import measure_stats
from weekbook.operators.periods import latest_period
from weekbook.plans.measures import gross_profit
from weekbook.sources.schemas import OPS_MEASURES, PRODUCT_MEASURES


def global_stats(ops: DataFrame, product: DataFrame) -> DataFrame:
    """Compute counts, exact distinct counts, range and sum for every measure in both fact tables."""
    ops_stats = measure_stats(ops, OPS_MEASURES).select(
        lit("weekly_ops").alias("table_name"), "*"
    )
    product_stats = measure_stats(product, PRODUCT_MEASURES).select(
        lit("product_data").alias("table_name"), "*"
    )
    return ops_stats.unionByName(product_stats)


def missing_report_weeks(ops: DataFrame, region_params: DataFrame) -> DataFrame:
    """Find the ranges of weeks with no report for each region in ``region_params``, up to the latest week.

    Gaps are derived from adjacent reported weeks, which avoids a cross join of regions and weeks.
    """
    reported_weeks_df = ops.groupBy("region").agg(
        sort_array(collect_set("week_num")).alias("weeks")
    )
    weeks = coalesce("weeks", array())
    end_sentinel = col("end")
    adjacent_pairs = arrays_zip(
        array_prepend(weeks, lit(0).cast("long")).alias("before"),
        array_append(weeks, end_sentinel).alias("after"),
    )
    prev_week = col("before")
    next_week = col("after")
    gap_type = (
        when((prev_week == 0) & (next_week == end_sentinel), "never_reported")
        .when(prev_week == 0, "before_first")
        .when(next_week == end_sentinel, "after_last")
        .otherwise("gap")
    )
    return (
        region_params.join(reported_weeks_df, "region", "left")
        .withColumn("end", latest_period(ops) + 1)
        .select("region", "end", inline(adjacent_pairs).alias("before", "after"))
        .filter(next_week - prev_week > 1)
        .select(
            "region",
            (prev_week + 1).alias("first_week"),
            (next_week - 1).alias("last_week"),
            (next_week - prev_week - 1).alias("weeks_missing"),
            gap_type.alias("kind"),
        )
    )


def kpi_definition_gap(ops: DataFrame) -> DataFrame:
    """Compute weekly gross margin, cost per order and revenue per head under two easily confused definitions each.

    Both variants of a KPI use the same rows: those with a non-null numerator and a positive denominator.
    """

    def mask_invalid_operands(
        numerator: Column, denominator: Column
    ) -> tuple[Column, Column]:
        is_valid = numerator.isNotNull() & (denominator > 0)
        return when(is_valid, numerator), when(is_valid, denominator)

    profit, revenue = mask_invalid_operands(gross_profit(), col("revenue"))
    cost, orders = mask_invalid_operands(col("fulfillment_cost"), col("orders"))
    revenue_with_headcount, headcount = mask_invalid_operands(
        col("revenue"), col("headcount")
    )
    return ops.groupBy("week_num").agg(
        safe_ratio(F.sum(profit), F.sum(revenue), 100).alias("gpm_weighted"),
        avg(safe_ratio(profit, revenue, 100)).alias("gpm_unweighted"),
        safe_ratio(F.sum(cost), F.sum(orders)).alias("cpo_weighted"),
        avg(safe_ratio(cost, orders)).alias("cpo_unweighted"),
        safe_ratio(F.sum(revenue_with_headcount), F.sum(headcount)).alias(
            "rev_per_total_head"
        ),
        safe_ratio(F.sum(revenue_with_headcount), avg(headcount)).alias(
            "rev_per_mean_head"
        ),
    )

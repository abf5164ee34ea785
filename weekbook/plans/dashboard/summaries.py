"""Aggregates by week, region and category that feed all dashboard datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from weekbook.functions import (
    mean_of_hundredths,
    percent_of,
    round_scaled_even,
    safe_ratio,
)
from weekbook.operators.aggregates import grouped_sum, sum_columns
from weekbook.operators.ordering import sort_rows
from weekbook.plans.measures import return_rate_pct, row_ratio, weekly_totals


def weekly_master(ops: DataFrame) -> DataFrame:
    """Aggregate company-wide totals by week and compute ratios from those totals."""
    budget_variance = col("revenue") - col("budget_revenue")
    return (
        weekly_totals(ops)
        .select(
            "week_num",
            "week_start",
            "revenue",
            col("budget_revenue").alias("budget"),
            "gross_profit",
            "ebitda",
            "opex",
            col("orders").alias("total_orders"),
            "fulfillment_cost",
            "avg_headcount",
            round_scaled_even(percent_of("gross_profit", "revenue")).alias("gpm_pct"),
            round_scaled_even(percent_of("ebitda", "revenue")).alias("ebitda_pct"),
            round_scaled_even(percent_of("opex", "revenue")).alias("opex_pct"),
            round_scaled_even(percent_of(budget_variance, "budget_revenue")).alias(
                "budget_var_pct"
            ),
            round_scaled_even(safe_ratio("fulfillment_cost", "orders")).alias("cpo"),
            round_scaled_even(safe_ratio("revenue", "avg_headcount"), 0).alias(
                "rev_per_hc"
            ),
        )
        .orderBy("week_num")
    )


def region_scorecard(ops: DataFrame) -> DataFrame:
    """Aggregate by region, sorted by revenue descending. Ratios are unweighted means of row-level ratios."""

    def mean_ratio(ratio_name: str) -> Column:
        return mean_of_hundredths(row_ratio(ratio_name), rounded=True)

    regions = ops.groupBy("region").agg(
        *sum_columns("revenue"),
        mean_ratio("gpm_pct").alias("gpm_pct"),
        mean_ratio("ebitda_margin_pct").alias("ebitda_pct"),
        *sum_columns("orders"),
        mean_ratio("cost_per_order").alias("cost_per_order"),
        mean_ratio("budget_var_pct").alias("budget_var"),
    )
    return sort_rows(regions, ["-revenue", "region"])


def category_summary(product: DataFrame) -> DataFrame:
    """Aggregate by category across all weeks and regions, sorted by return rate descending."""
    categories = grouped_sum(
        product, ["category"], ["orders", "returns", "revenue"]
    ).select(
        "category",
        "orders",
        "returns",
        return_rate_pct().alias("return_rate_pct"),
        "revenue",
    )
    return sort_rows(categories, ["-return_rate_pct", "category"])

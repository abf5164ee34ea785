"""Return rates compared with benchmarks and across regions. The data may be heavily skewed by category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from weekbook.config import DEFAULT_LIMITS, DEFAULT_PLAN, Limits, PlanAssumptions
from weekbook.functions import safe_ratio
from weekbook.operators.aggregates import grouped_sum, ratio_of_sums, sum_columns
from weekbook.operators.joins import lookup_join, parameter_lookup
from weekbook.operators.periods import latest_period
from weekbook.operators.ranking import rank_within, top_per_group
from weekbook.plans.measures import (
    filter_valid_return_rows,
    return_rate_pct,
    classify_return_risk,
)
from weekbook.sources.schemas import REPORT_KEY
from weekbook.sources.workspace import materialize

TOP_N_HOTSPOTS = 5


def with_benchmark_rate(
    df: DataFrame, category_params_df: DataFrame, plan: PlanAssumptions
) -> DataFrame:
    """Add the category's ``benchmark_rate``, falling back to the default, and an ``is_known`` flag."""
    benchmarks_df = category_params_df.select(
        "category", col("return_rate").alias("benchmark_rate")
    )
    return parameter_lookup(
        df,
        benchmarks_df,
        "category",
        defaults={"benchmark_rate": plan.default_return_rate},
    )


def category_rate_lookup(
    product_df: DataFrame,
    category_params_df: DataFrame,
    plan: PlanAssumptions = DEFAULT_PLAN,
) -> DataFrame:
    """Compare each region's returns per category with those expected at the benchmark rate."""
    non_null_df = product_df.filter(
        col("orders").isNotNull() & col("returns").isNotNull()
    )
    region_totals_df = grouped_sum(
        non_null_df, ["region", "category"], ["orders", "returns"]
    )
    expected_returns = col("orders") * col("benchmark_rate")
    return with_benchmark_rate(region_totals_df, category_params_df, plan).select(
        "region",
        "category",
        "benchmark_rate",
        (~col("is_known")).alias("is_default"),
        "orders",
        "returns",
        expected_returns.alias("expected_returns"),
        safe_ratio("returns", expected_returns).alias("return_index"),
    )


def latest_week_returns(
    product_df: DataFrame, ops_df: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each category's return rate for the week shown on the KPI cards, alongside its rate over all weeks.

    The dashboard's risk bands cover all weeks, so they are slow to reflect a new problem. Every dashboard category
    has a row, with its dashboard rate as ``usual_rate_pct``. Weekly metrics are null if it had no sales that week.
    """
    week_totals = struct(
        *[
            F.sum(when(col("in_week"), col(name))).alias(name)
            for name in ("orders", "returns")
        ]
    )
    return (
        product_df.withColumn("in_week", col("week_num") == latest_period(ops_df))
        .groupBy("category")
        .agg(week_totals.alias("week"), *sum_columns("orders", "returns"))
        .select("category", "week", return_rate_pct().alias("usual_rate_pct"))
        .select("category", "week.*", "usual_rate_pct")
        .select(
            "category",
            "orders",
            "returns",
            return_rate_pct().alias("return_rate_pct"),
            "usual_rate_pct",
        )
        .withColumn("risk", classify_return_risk("return_rate_pct", limits))
    )


def return_hotspots(product_df: DataFrame, n: int = TOP_N_HOTSPOTS) -> DataFrame:
    """Find each category's top ``n`` regions by returns in excess of those expected at its overall rate."""
    region_totals_df = materialize(
        grouped_sum(
            filter_valid_return_rows(product_df),
            ["category", "region"],
            ["orders", "returns"],
        )
    )
    category_totals_df = region_totals_df.groupBy("category").agg(
        F.sum("orders").alias("all_orders"), F.sum("returns").alias("all_returns")
    )

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(18,0)")

    # Scaling the excess by the category's orders makes it an integer, so sign checks and ties are exact.
    scaled_excess = to_decimal("returns") * to_decimal("all_orders") - to_decimal(
        "orders"
    ) * to_decimal("all_returns")
    excess_df = (
        lookup_join(region_totals_df, category_totals_df, ["category"])
        .withColumn("excess", scaled_excess)
        .filter(col("excess") > 0)
    )
    hotspots_df = top_per_group(excess_df, ["category"], [desc("excess"), "region"], n)
    excess_returns = safe_ratio("excess", "all_orders").alias("excess_returns")
    return hotspots_df.select(
        "category", "position", "region", "orders", "returns", excess_returns
    )


def return_rate_standing(product_df: DataFrame) -> DataFrame:
    """Compute each weekly regional return rate's exact percentile: the percent of its category's rates at or below it."""
    group_keys = [*REPORT_KEY, "category"]
    aggregated_df = ratio_of_sums(
        filter_valid_return_rows(product_df),
        group_keys,
        "returns",
        "orders",
        100,
        "return_rate_pct",
    )
    rates_df = materialize(aggregated_df.drop("returns", "orders"))
    peer_counts_df = materialize(
        rates_df.groupBy("category").agg(count("*").alias("peers"))
    )
    ranked_df = rank_within(rates_df, ["category"], "return_rate_pct")
    count_at_or_below = col("peers") - col("rank") + 1
    return lookup_join(ranked_df, peer_counts_df, ["category"], source=rates_df).select(
        *rates_df.columns,
        "peers",
        safe_ratio(count_at_or_below, "peers", 100).alias("standing_pct")
    )

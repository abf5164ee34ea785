"""Estimate return rates by category and region as an alternative to the fixed benchmarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, zeroifnull

from weekbook.config import DEFAULT_PLAN, PlanAssumptions
from weekbook.operators.aggregates import grouped_sum
from weekbook.operators.joins import lookup_join
from weekbook.operators.periods import collect_latest_period
from weekbook.plans.categories.returns import with_benchmark_rate
from weekbook.plans.measures import filter_valid_return_rows
from weekbook.sources.schemas import REPORT_KEY
from weekbook.sources.workspace import materialize

HOLDOUT_WEEKS = 8
# Smoothing pseudo-count: the parent level's rate carries the weight of this many observed orders.
PRIOR_ORDERS = 200


def _smoothed_rate(level: str, prior: Column) -> Column:
    returns = zeroifnull(f"{level}_returns")
    orders = zeroifnull(f"{level}_orders")
    return (returns + PRIOR_ORDERS * prior) / (orders + PRIOR_ORDERS)


def predict_category_returns(
    product: DataFrame,
    category_params: DataFrame,
    plan: PlanAssumptions = DEFAULT_PLAN,
    held_out_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Predict returns for the latest ``held_out_weeks``, with actuals and the benchmark for comparison.

    Each region-category rate is shrunk toward the category rate, which is in turn shrunk toward the benchmark.
    Fewer orders mean stronger shrinkage, so keys unseen in training fall back to the parent level's rate.
    """
    valid_df = filter_valid_return_rows(product)
    is_training = col("week_num") <= collect_latest_period(product) - held_out_weeks
    region_category_totals = materialize(
        valid_df.filter(is_training)
        .groupBy("region", "category")
        .agg(
            F.sum("orders").alias("pair_orders"), F.sum("returns").alias("pair_returns")
        )
    )
    category_totals = region_category_totals.groupBy("category").agg(
        F.sum("pair_orders").alias("category_orders"),
        F.sum("pair_returns").alias("category_returns"),
    )
    holdout_df = grouped_sum(
        valid_df.filter(~is_training), [*REPORT_KEY, "category"], ["orders", "returns"]
    )
    rate = _smoothed_rate("pair", _smoothed_rate("category", col("benchmark_rate")))
    return (
        lookup_join(
            with_benchmark_rate(holdout_df, category_params, plan),
            category_totals,
            ["category"],
        )
        .join(region_category_totals, ["region", "category"], "left")
        .select(
            *holdout_df.columns,
            (col("orders") * col("benchmark_rate")).alias("baseline"),
            (col("orders") * least(rate, lit(1.0))).alias("predicted_returns"),
        )
    )

"""Allocate revenue targets and marketing budgets across categories and regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from weekbook.config import WEEKS_PER_QUARTER
from weekbook.functions import quarter_of
from weekbook.operators.aggregates import grouped_sum
from weekbook.operators.allocation import fit_to_margins, split_with_caps
from weekbook.operators.joins import lookup_join
from weekbook.operators.periods import collect_latest_period
from weekbook.plans.measures import deduplicate_targets, ebitda
from weekbook.sources.workspace import materialize

BALANCING_ITERATIONS = 10
SPEND_CAP_FACTOR = 1.25


def balance_category_plan(
    product: DataFrame,
    targets: DataFrame,
    mix_weeks: int = WEEKS_PER_QUARTER,
    iterations: int = BALANCING_ITERATIONS,
) -> DataFrame:
    """Allocate each region's future revenue targets across the categories it sells.

    The allocation is seeded with the region's historical revenue and iteratively fitted to the company-wide
    category mix of the last ``mix_weeks`` weeks. Categories with no revenue in that period are excluded.
    Each region's allocations sum to its total target.
    """
    week = col("week_num")
    latest_week = collect_latest_period(product)
    region_targets = (
        deduplicate_targets(targets.filter(week > latest_week))
        .groupBy("region")
        .agg(F.sum("revenue_target").alias("row_goal"))
        .filter(col("row_goal") > 0)
    )
    history_df = materialize(
        product.filter(col("category").isNotNull() & (col("revenue") > 0))
        .withColumn("recent", when(week > latest_week - mix_weeks, col("revenue")))
        .groupBy("region", "category")
        .agg(F.sum("revenue").alias("amount"), F.sum("recent").alias("recent"))
        .join(region_targets, "region")
    )
    category_mix = materialize(
        grouped_sum(history_df, ["category"], ["recent"]).filter(
            col("recent").isNotNull()
        )
    )
    seed_df = lookup_join(
        history_df, category_mix.select("category"), ["category"], "left_semi"
    )
    total_target = (
        seed_df.select("region", "row_goal")
        .distinct()
        .select(F.sum("row_goal"))
        .scalar()
    )
    share = col("recent") / category_mix.select(F.sum("recent")).scalar()
    category_targets = materialize(
        category_mix.select("category", (share * total_target).alias("column_goal"))
    )
    return fit_to_margins(
        seed_df, "region", "category", category_targets, iterations, "planned_revenue"
    )


def capped_budget_allocation(
    ops: DataFrame, cap_factor: float = SPEND_CAP_FACTOR
) -> DataFrame:
    """Reallocate each quarter's marketing spend pro rata by EBITDA among regions with positive spend and EBITDA.

    Each allocation is capped at ``cap_factor`` times the region's spend; the excess is redistributed to the others.
    """
    if cap_factor < 1:
        raise ValueError("with a cap factor below 1 the caps cannot hold all the money")
    spend = col("spend")
    eligible_df = materialize(
        ops.groupBy(quarter_of().alias("quarter_num"), "region")
        .agg(F.sum("marketing_spend").alias("spend"), F.sum(ebitda()).alias("ebitda"))
        .filter((spend > 0) & (col("ebitda") > 0))
    )
    return split_with_caps(
        eligible_df, ["quarter_num"], spend, "ebitda", cap_factor * spend, "allocation"
    )

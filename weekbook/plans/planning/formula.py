"""Formula-based planning: apply linear growth to each region's base values, with no sale uplift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from weekbook.config import DEFAULT_PLAN, FIRST_MONDAY, PlanAssumptions
from weekbook.functions import (
    linear_growth,
    round_exact_even,
    safe_ratio,
    truncate_count,
    week_start_date,
)
from weekbook.operators.joins import parameter_lookup
from weekbook.operators.periods import period_entity_grid
from weekbook.plans.measures import aggregate_region_week_revenue, region_weeks

GROWTH_RATES_PER_MILLE = (3, 5, 7, 9, 11)
FACTORS_PCT = (96, 98, 100, 102)


def _planned_amount(
    base_col: str, growth_rate: float | Column, budget_factor: float | Column
) -> Column:
    return col(base_col) * linear_growth("week_num", growth_rate) * budget_factor


def plan_targets(
    region_params: DataFrame,
    num_weeks: int | Column,
    plan: PlanAssumptions = DEFAULT_PLAN,
    start_date: date = FIRST_MONDAY,
) -> DataFrame:
    """Generate targets for every region in ``region_params`` for weeks 1 to ``num_weeks``, reported or not."""
    growth_rate = plan.weekly_growth
    budget_factor = plan.budget_factor
    return period_entity_grid(region_params, num_weeks).select(
        "week_num",
        week_start_date("week_num", start_date).alias("week_start"),
        "region",
        round_exact_even(
            _planned_amount("base_rev", growth_rate, budget_factor), 0
        ).alias("revenue_target"),
        truncate_count(
            _planned_amount("base_orders", growth_rate, budget_factor)
        ).alias("orders_target"),
        lit(float(plan.gpm_target_pct)).alias("gpm_target_pct"),
        round_exact_even(col("cost_factor") * plan.base_cost_per_order).alias(
            "cpo_target"
        ),
        lit(float(plan.ebitda_target_pct)).alias("ebitda_target_pct"),
    )


def plan_scenarios(
    ops: DataFrame,
    region_params: DataFrame,
    growth_rates_per_mille: Sequence[int] = GROWTH_RATES_PER_MILLE,
    factors_pct: Sequence[int] = FACTORS_PCT,
) -> DataFrame:
    """Backtest each combination of growth rate and budget factor, returning how often it was met and its error.

    Scenarios are exploded after the shuffle and partially aggregated in the same stage, so the exploded rows
    are never shuffled.
    """
    scenario_keys = ["growth_per_mille", "factor_pct"]

    def explode_scenarios(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "growth_per_mille", explode(lit(list(growth_rates_per_mille)))
        ).withColumn("factor_pct", explode(lit(list(factors_pct))))

    actuals_df = aggregate_region_week_revenue(ops).join(
        region_params.select("region", "base_rev"), "region"
    )
    unrounded_plan = _planned_amount(
        "base_rev", col("growth_per_mille") / 1000, col("factor_pct") / 100
    )
    actual, plan = col("revenue"), col("plan")
    scenario_metrics = (
        explode_scenarios(actuals_df)
        .withColumn("plan", round_exact_even(unrounded_plan, 0))
        .groupBy(*scenario_keys)
        .agg(
            count("*").alias("cells"),
            count_if(actual >= plan).alias("cells_met"),
            F.sum(plan).alias("plan_total"),
            safe_ratio(F.sum(F.abs(actual - plan)), F.sum(F.abs(actual)), 100).alias(
                "error_pct"
            ),
        )
    )
    all_scenarios = explode_scenarios(
        ops.sparkSession.range(1, numPartitions=1)
    ).select(*scenario_keys)
    return all_scenarios.join(scenario_metrics, scenario_keys, "left").fillna(
        0, ["cells", "cells_met"]
    )


def region_parameter_lookup(
    ops: DataFrame,
    region_params: DataFrame,
    plan: PlanAssumptions = DEFAULT_PLAN,
    strict: bool = False,
) -> DataFrame:
    """Index each region's weekly actuals against the values expected from its parameters, where 1 is on plan.

    Regions missing from ``region_params`` get null indexes, or raise ``UnknownKeyError`` if ``strict`` is set.
    """
    enriched_df = parameter_lookup(
        region_weeks(ops), region_params, "region", strict=strict, source=ops
    )
    expected_revenue = col("base_rev") * linear_growth("week_num", plan.weekly_growth)
    expected_cost = col("orders") * float(plan.base_cost_per_order) * col("cost_factor")
    return enriched_df.select(
        "week_num",
        "region",
        "is_known",
        safe_ratio("revenue", expected_revenue).alias("revenue_index"),
        safe_ratio("fulfillment_cost", expected_cost).alias("cost_index"),
        safe_ratio("avg_headcount", "base_headcount").alias("staff_index"),
    )

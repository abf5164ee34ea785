"""Company-level reports with one row per week.

All reports build on ``weekly_totals``, so their windows process one row per week, and a job that caches that
aggregate scans the fact table only once for all of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weekbook.config import DEFAULT_LIMITS, ROLLING_WEEKS, Limits
from weekbook.functions import percent_change, round_half_up, safe_ratio, threshold_band
from weekbook.operators.aggregates import variance
from weekbook.operators.trends import (
    period_change,
    rolling_deviation,
    rolling_mean_of_aggregate,
)
from weekbook.plans.measures import build_ops_aggregates, weekly_totals

# Display labels for a week's revenue status relative to plan.
ABOVE_PLAN = "✅ Above Plan"
ON_PLAN = "⚠️ On Plan"
BELOW_PLAN = "🔴 Below Plan"


def weekly_kpi_summary(ops: DataFrame) -> DataFrame:
    """Build the main KPI report: revenue, budget variance, margins, unit cost, productivity and order value.

    Ratios are computed from weekly totals. ``rev_per_headcount`` divides by the mean headcount across
    reports rather than the total; ``kpi_definition_gap`` compares both definitions.
    """
    return (
        weekly_totals(ops)
        .select(
            "week_num",
            "week_start",
            "revenue",
            col("budget_revenue").alias("budget"),
            round_half_up(percent_change("revenue", "budget_revenue")).alias(
                "budget_var_pct"
            ),
            "gross_profit",
            round_half_up(safe_ratio("gross_profit", "revenue", 100)).alias("gpm_pct"),
            "ebitda",
            round_half_up(safe_ratio("ebitda", "revenue", 100)).alias(
                "ebitda_margin_pct"
            ),
            round_half_up(safe_ratio("opex", "revenue", 100)).alias("opex_pct"),
            col("orders").alias("total_orders"),
            round_half_up(safe_ratio("fulfillment_cost", "orders")).alias(
                "cost_per_order"
            ),
            round_half_up(safe_ratio("revenue", "avg_headcount"), 0).alias(
                "rev_per_headcount"
            ),
            round_half_up(safe_ratio("revenue", "orders")).alias("avg_order_value"),
        )
        .orderBy("week_num")
    )


def revenue_vs_budget(ops: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compare weekly revenue with budget. Status uses the unrounded variance percentage; null counts as below plan."""
    tolerance = limits.plan_tolerance_pct
    status_rules = [(">=", tolerance, ABOVE_PLAN), (">=", -tolerance, ON_PLAN)]
    return (
        variance(weekly_totals(ops), "revenue", "budget_revenue")
        .select(
            "week_num",
            "week_start",
            col("revenue").alias("actual_revenue"),
            "budget_revenue",
            col("variance").alias("variance_inr"),
            round_half_up("variance_pct").alias("variance_pct"),
            threshold_band("variance_pct", status_rules, BELOW_PLAN).alias("status"),
        )
        .orderBy("week_num")
    )


def revenue_growth(ops: DataFrame) -> DataFrame:
    """Compute the change in revenue since the previous available week."""
    return (
        period_change(weekly_totals(ops), "revenue", "week_num")
        .select(
            "week_num",
            "week_start",
            col("revenue").alias("total_rev"),
            col("previous").alias("prev_week_rev"),
            col("change").alias("wow_change"),
            round_half_up("change_pct").alias("wow_growth_pct"),
        )
        .orderBy("week_num")
    )


def rolling_revenue(ops: DataFrame, n: int = ROLLING_WEEKS) -> DataFrame:
    """Return revenue, its rolling mean over the last ``n`` available weeks and its deviation from the unrounded mean."""
    return (
        rolling_deviation(weekly_totals(ops), "revenue", "week_num", n)
        .select(
            "week_num",
            "week_start",
            col("revenue").alias("actual_revenue"),
            round_half_up("rolling_mean", 0).alias(f"rolling_{n}wk_avg"),
            round_half_up("deviation", 0).alias("deviation_from_avg"),
        )
        .orderBy("week_num")
    )


def ebitda_margin_trend(ops: DataFrame, n: int = ROLLING_WEEKS) -> DataFrame:
    """Compute the weekly EBITDA margin and the unweighted rolling mean of the last ``n`` weekly margins."""
    weekly_metrics = rolling_mean_of_aggregate(
        ops, "week_num", build_ops_aggregates(), safe_ratio("ebitda", "revenue"), n
    )
    return weekly_metrics.select(
        "week_num",
        "week_start",
        "revenue",
        "ebitda",
        round_half_up(safe_ratio("ebitda", "revenue", 100)).alias("ebitda_margin_pct"),
        round_half_up(col("rolling_mean") * 100.0).alias("rolling_ebitda_margin"),
    ).orderBy("week_num")

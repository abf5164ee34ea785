"""The five KPI checks from the dashboard commentary, evaluated per region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by

from weekbook.config import DEFAULT_LIMITS, Limits
from weekbook.functions import percent_change, round_half_up, safe_ratio
from weekbook.operators.aggregates import grouped_sum
from weekbook.operators.ranking import top_per_group
from weekbook.plans.dashboard.verdicts import holds, build_verdicts
from weekbook.plans.measures import region_weeks, return_rate_pct


def region_kpi_verdicts(
    ops: DataFrame, product: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate KPI checks on each region's latest week and on its category with the highest overall return rate."""
    measures = [
        "revenue",
        "budget_revenue",
        "gross_profit",
        "ebitda",
        "fulfillment_cost",
        "orders",
    ]
    latest_kpis = (
        region_weeks(ops)
        .groupBy("region")
        .agg(
            F.max("week_num").alias("week_num"),
            *[max_by(name, "week_num").alias(name) for name in measures]
        )
        .withColumns(
            {
                "budget_var_pct": round_half_up(
                    percent_change("revenue", "budget_revenue")
                ),
                "gpm_pct": round_half_up(safe_ratio("gross_profit", "revenue", 100)),
                "cpo": round_half_up(safe_ratio("fulfillment_cost", "orders")),
                "ebitda_pct": round_half_up(safe_ratio("ebitda", "revenue", 100)),
            }
        )
    )
    return_rates = (
        grouped_sum(
            product.filter(col("category").isNotNull()),
            ["region", "category"],
            ["orders", "returns"],
        )
        .select("region", "category", return_rate_pct().alias("return_rate_pct"))
        .filter(col("return_rate_pct").isNotNull())
    )
    worst_categories = top_per_group(
        return_rates, ["region"], [desc("return_rate_pct"), "category"], 1
    )
    checks = build_verdicts(limits)
    return latest_kpis.join(worst_categories, "region", "left").select(
        "region",
        "week_num",
        holds(checks.budget).alias("budget_good"),
        holds(checks.gross_margin).alias("gpm_good"),
        holds(checks.cost).alias("cpo_good"),
        holds(checks.ebitda).alias("ebitda_good"),
        col("category").alias("worst_category"),
        col("return_rate_pct").alias("worst_rate_pct"),
        holds(checks.returns).alias("returns_good"),
    )

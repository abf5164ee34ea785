"""Shared definitions of the profit metrics, row-level ratios and aggregates used by the reports.

These depend only on source columns, so reports accept either raw ``weekly_ops`` or stored fact tables.
Spark prunes any aggregates a report does not use, all the way down to the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from weekbook.config import Limits
from weekbook.functions import (
    ColumnOrName,
    floored_ratio,
    named,
    percent_of,
    round_exact_even,
    round_half_up,
    safe_ratio,
    threshold_band,
)
from weekbook.sources.schemas import REPORT_KEY


def gross_profit() -> Column:
    """Return gross revenue minus the cost of goods sold."""
    return col("revenue") - col("cogs")


def ebitda() -> Column:
    """Return gross profit minus operating expenses. Discounts, marketing and fulfilment are not deducted."""
    return gross_profit() - col("opex")


_ROW_RATIOS = {
    "avg_order_value": lambda: safe_ratio("revenue", "orders"),
    "cost_per_order": lambda: safe_ratio("fulfillment_cost", "orders"),
    "gpm_pct": lambda: percent_of(gross_profit(), "revenue"),
    "ebitda_margin_pct": lambda: percent_of(ebitda(), "revenue"),
    "opex_pct": lambda: percent_of("opex", "revenue"),
    "budget_var_pct": lambda: percent_of(
        col("revenue") - col("budget_revenue"), "budget_revenue"
    ),
}
ROW_RATIO_NAMES = list(_ROW_RATIOS)


def row_ratio(name: str) -> Column:
    """Return the named ratio from ``ROW_RATIO_NAMES``, rounded to two decimals as stored on each report row."""
    return round_exact_even(_ROW_RATIOS[name]())


def category_order_value() -> Column:
    """Return revenue per order as stored on a category row. A row with no orders is treated as having one."""
    return round_exact_even(floored_ratio("revenue", "orders"))


def return_rate_pct() -> Column:
    """Return total ``returns`` as a percentage of total ``orders``, rounded to two decimals."""
    return round_half_up(safe_ratio("returns", "orders", 100))


def classify_return_risk(rate_pct: ColumnOrName, limits: Limits) -> Column:
    """Classify a return rate as ``high``, ``medium`` or ``low``. A null rate is classified as ``low``."""
    rules = [
        (">", limits.high_return_pct, "high"),
        (">", limits.medium_return_pct, "medium"),
    ]
    return threshold_band(rate_pct, rules, "low")


def build_ops_aggregates() -> dict[str, Column]:
    """Build the aggregate expressions for rolling up report rows, keyed by output column name.

    Profits are computed per row before summing, so a row with a null cost contributes no profit. Headcount is
    non-additive and is averaged. ``week_start`` is aggregated rather than used as a grouping key, so that a row
    with an incorrect date cannot split a week into two groups.
    """
    sum_cols = [
        "revenue",
        "budget_revenue",
        "opex",
        "marketing_spend",
        "fulfillment_cost",
        "orders",
        "budget_orders",
    ]
    return {
        "week_start": F.min("week_start"),
        "reports": count("*"),
        **{name: F.sum(name) for name in sum_cols},
        "gross_profit": F.sum(gross_profit()),
        "ebitda": F.sum(ebitda()),
        "avg_headcount": avg("headcount"),
    }


def weekly_totals(ops: DataFrame) -> DataFrame:
    """Aggregate reports to one company-wide row per week. The result size is bounded by the number of weeks."""
    return ops.groupBy("week_num").agg(*named(build_ops_aggregates()))


def region_weeks(ops: DataFrame) -> DataFrame:
    """Aggregate reports to one row per week and region, however many reports the region submitted that week."""
    return ops.groupBy(*REPORT_KEY).agg(*named(build_ops_aggregates()))


def aggregate_region_week_revenue(ops: DataFrame) -> DataFrame:
    """Sum ``revenue`` by week and region, excluding rows with null revenue."""
    return (
        ops.filter(col("revenue").isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(F.sum("revenue").alias("revenue"))
    )


def deduplicate_targets(targets: DataFrame) -> DataFrame:
    """Deduplicate targets by week and region. Rows sharing a key are exact duplicates, so any one can be kept."""
    value_cols = [
        name for name in targets.columns if name not in (*REPORT_KEY, "week_start")
    ]
    return targets.groupBy(*REPORT_KEY).agg(
        *[F.max(name).alias(name) for name in value_cols]
    )


def filter_valid_return_rows(product: DataFrame) -> DataFrame:
    """Keep rows usable for return rates: non-null category and returns, and a positive order count."""
    return product.filter(
        col("category").isNotNull() & col("returns").isNotNull() & (col("orders") > 0)
    )

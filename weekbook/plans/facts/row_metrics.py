"""Row-level profit metrics and ratios. None of these transformations shuffle the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weekbook.functions import (
    floored_ratio,
    round_exact_even,
    safe_ratio,
    truncate_count,
)
from weekbook.operators.allocation import split_by_weight
from weekbook.plans.measures import (
    ROW_RATIO_NAMES,
    category_order_value,
    ebitda,
    gross_profit,
    row_ratio,
)
from weekbook.sources.schemas import CATEGORY_FACTS, OPS_FACTS


def add_profit_metrics(ops: DataFrame) -> DataFrame:
    """Add ``net_revenue``, ``gross_profit`` and ``ebitda`` to each report."""
    return ops.withColumns(
        {
            "net_revenue": col("revenue") - col("discount"),
            "gross_profit": gross_profit(),
            "ebitda": ebitda(),
        }
    )


def with_row_metrics(ops: DataFrame) -> DataFrame:
    """Add profit metrics, margins, unit costs and budget variance to each report."""
    ratios = {name: row_ratio(name) for name in ROW_RATIO_NAMES}
    ratios["rev_per_headcount"] = round_exact_even(
        safe_ratio("revenue", "headcount"), 0
    )
    return add_profit_metrics(ops).withColumns(ratios)


def ops_row_metrics(ops: DataFrame) -> DataFrame:
    """Build the main fact table of reports and their metrics. Discounts only affect ``net_revenue``."""
    return with_row_metrics(ops).select(*OPS_FACTS.names)


def category_row_metrics(product: DataFrame) -> DataFrame:
    """Add net orders, return rate and average order value. Ratios use a denominator of 1 for zero orders."""
    metrics = {
        "net_orders": col("orders") - col("returns"),
        "return_rate_pct": round_exact_even(floored_ratio("returns", "orders") * 100.0),
        "avg_order_value": category_order_value(),
    }
    return product.withColumns(metrics).select(*CATEGORY_FACTS.names)


def weighted_allocation(ops: DataFrame, category_params: DataFrame) -> DataFrame:
    """Allocate each report to categories by planned weight, estimating returns from benchmark rates."""
    allocations = split_by_weight(
        ops.select("week_num", "week_start", "region", "revenue", "orders"),
        category_params.select("category", "weight", "return_rate"),
        "weight",
        amounts=["revenue"],
        counts=["orders"],
    )
    expected_returns = truncate_count(col("orders") * col("return_rate"))
    return category_row_metrics(allocations.withColumn("returns", expected_returns))

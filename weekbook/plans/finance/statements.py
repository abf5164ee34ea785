"""Profit statement, cost structure checks and fulfillment cost allocation by category."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    grouping_id,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from weekbook.functions import quarter_of, range_check, safe_ratio
from weekbook.operators.aggregates import grouped_sum, sum_columns
from weekbook.operators.allocation import split_exactly
from weekbook.plans.facts.row_metrics import add_profit_metrics
from weekbook.sources.schemas import REPORT_KEY

# Aggregation levels, indexed by Spark's grouping_id() over quarter and region.
_GRAINS = ["detail", "quarter", "region", "total"]

# Expected range of each cost line, as a percentage of gross revenue.
EXPECTED_COST_PCT_RANGES = {
    "cogs": (58, 65),
    "opex": (18, 24),
    "marketing_spend": (4, 8),
    "discount": (2, 4),
}


def quarterly_profit_rollup(ops: DataFrame) -> DataFrame:
    """Aggregate profit by quarter and region, with subtotals for each and a grand total.

    ``loaded_profit`` is EBITDA less discounts, marketing and fulfillment costs. The cube runs on
    pre-aggregated detail rows, so the facts are aggregated once rather than four times.
    """
    measure_cols = ["revenue", "net_revenue", "gross_profit", "ebitda", "loaded_profit"]
    loaded_profit = (
        col("ebitda")
        - col("discount")
        - col("marketing_spend")
        - col("fulfillment_cost")
    )
    profit_metrics = add_profit_metrics(ops).withColumns(
        {"quarter_num": quarter_of(), "loaded_profit": loaded_profit}
    )
    return (
        grouped_sum(profit_metrics, ["quarter_num", "region"], measure_cols)
        .cube("quarter_num", "region")
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            *sum_columns(*measure_cols)
        )
        .select("grain", "quarter_num", "region", *measure_cols)
        .withColumn("loaded_margin_pct", safe_ratio("loaded_profit", "revenue", 100))
    )


def cost_structure_check(
    ops: DataFrame,
    expected_ranges: Mapping[str, tuple[float, float]] = EXPECTED_COST_PCT_RANGES,
) -> DataFrame:
    """Check each cost line's share of a region's quarterly revenue against its expected range.

    Each share only includes reports with positive revenue and a non-null value for that cost.
    """

    def check_cost_line(cost_line: str) -> Column:
        revenue = F.sum(when(col(cost_line).isNotNull(), col("revenue")))
        share = safe_ratio(F.sum(cost_line), revenue, 100)
        range_status = range_check(share, *expected_ranges[cost_line])
        return struct(
            lit(cost_line).alias("cost_line"),
            share.alias("share_pct"),
            range_status.alias("standing"),
        )

    return (
        ops.filter(col("revenue") > 0)
        .groupBy("region", quarter_of().alias("quarter_num"))
        .agg(array(*map(check_cost_line, expected_ranges)).alias("lines"))
        .select("region", "quarter_num", inline("lines"))
    )


def fulfillment_cost_allocation(ops: DataFrame, product: DataFrame) -> DataFrame:
    """Allocate each region's weekly fulfillment cost to categories by order count.

    Allocations are whole units that sum exactly to the total. If no non-null category has orders,
    the full cost goes to a single row with a null category.
    """
    costs = (
        ops.filter(col("fulfillment_cost").isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(F.sum(col("fulfillment_cost").cast("long")).alias("cost"))
    )
    category_orders = grouped_sum(
        product.filter(col("category").isNotNull()),
        [*REPORT_KEY, "category"],
        ["orders"],
    )
    costs_with_weights = costs.join(
        category_orders.filter(col("orders") > 0), REPORT_KEY, "left"
    ).withColumns(
        {"weight": coalesce("orders", lit(1)), "orders": zeroifnull("orders")}
    )
    return split_exactly(
        costs_with_weights, REPORT_KEY, "cost", "weight", "category", "allocated_cost"
    ).drop("cost", "weight")

"""Query entry points that build the finance datasets from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.finance import bridges, statements
from weekbook.sources.tables import read_table, read_tables


def revenue_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's quarterly budget variance into order volume and order value effects."""
    return bridges.revenue_variance_bridge(read_table(spark, data_dir, "weekly_ops"))


def margin_mix_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week gross margin change into rate, mix, region entry and region exit effects."""
    return bridges.margin_mix_bridge(read_table(spark, data_dir, "weekly_ops"))


def budget_miss_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten regions by budget shortfall."""
    return bridges.budget_miss_drivers(read_table(spark, data_dir, "weekly_ops"))


def quarterly_profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit statement by quarter and region, with subtotals."""
    return statements.quarterly_profit_rollup(read_table(spark, data_dir, "weekly_ops"))


def cost_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each region's quarterly cost lines, as percentages of revenue, against their expected ranges."""
    return statements.cost_structure_check(read_table(spark, data_dir, "weekly_ops"))


def fulfillment_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate fulfillment cost to categories by order count, in whole units that sum to the total."""
    return statements.fulfillment_cost_allocation(
        *read_tables(spark, data_dir, "weekly_ops", "product_data")
    )

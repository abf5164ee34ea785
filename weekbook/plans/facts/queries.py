"""Query entry points that build the derived fact tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.facts import row_metrics
from weekbook.sources.tables import read_table, read_tables


def ops_row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with its profit metrics, margins, unit costs and budget variance."""
    return row_metrics.ops_row_metrics(read_table(spark, data_dir, "weekly_ops"))


def category_row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category row with its net orders, return rate and average order value."""
    return row_metrics.category_row_metrics(read_table(spark, data_dir, "product_data"))


def weighted_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each report to categories by planned weight, estimating returns from benchmark rates."""
    return row_metrics.weighted_allocation(
        *read_tables(spark, data_dir, "weekly_ops", "category_params")
    )

"""Category queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.categories import mix, returns
from weekbook.sources.tables import read_table, read_tables


def category_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's returns per category with the benchmark rate."""
    return returns.category_rate_lookup(
        *read_tables(spark, data_dir, "product_data", "category_params")
    )


def latest_week_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's return rate and risk for the latest reported week, alongside its overall rate."""
    return returns.latest_week_returns(
        *read_tables(spark, data_dir, "product_data", "weekly_ops")
    )


def return_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's top five regions by returns in excess of its overall rate."""
    return returns.return_hotspots(read_table(spark, data_dir, "product_data"))


def return_rate_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile of each weekly regional return rate within its category."""
    return returns.return_rate_standing(read_table(spark, data_dir, "product_data"))


def category_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's weekly revenue share and rolling return rate."""
    return mix.category_mix_trend(read_table(spark, data_dir, "product_data"))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct regions each category sold in: weekly, over four weeks and to date."""
    return mix.approx_category_reach(read_table(spark, data_dir, "product_data"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to region and category pairs by cumulative revenue."""
    return mix.revenue_concentration(read_table(spark, data_dir, "product_data"))

"""Entry points that run the regional queries against an input directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.regions import costs, revenue, verdicts
from weekbook.sources.tables import read_table, read_tables


def region_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's week-over-week growth and four-week rolling mean, including missing weeks."""
    return revenue.region_revenue_trend(read_table(spark, data_dir, "weekly_ops"))


def smoothed_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's smoothed revenue and the forecast for its next report."""
    return revenue.smoothed_revenue_trend(read_table(spark, data_dir, "weekly_ops"))


def region_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue KPI card for each region, with the trend since its previous report."""
    return revenue.region_headlines(read_table(spark, data_dir, "weekly_ops"))


def quarterly_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per employee by region and quarter."""
    return revenue.quarterly_productivity(read_table(spark, data_dir, "weekly_ops"))


def revenue_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's weekly revenue rank and its week-over-week rank change."""
    return revenue.revenue_rank_movers(read_table(spark, data_dir, "weekly_ops"))


def below_plan_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions that were below plan for at least three consecutive weeks."""
    return revenue.below_plan_streaks(read_table(spark, data_dir, "weekly_ops"))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a region's cost per order was an outlier relative to its own median."""
    return costs.cost_outliers(read_table(spark, data_dir, "weekly_ops"))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of cost per order, by week and overall."""
    return costs.approx_cost_quantiles(read_table(spark, data_dir, "weekly_ops"))


def region_kpi_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five KPI checks from the dashboard commentary for each region."""
    return verdicts.region_kpi_verdicts(
        *read_tables(spark, data_dir, "weekly_ops", "product_data")
    )

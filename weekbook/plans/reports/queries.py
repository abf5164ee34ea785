"""Entry points that run the standard reports against an input directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.reports import company, detail, load_summary
from weekbook.sources.tables import read_table


def weekly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main KPI report: weekly revenue, variance, margins, unit cost, productivity and order value."""
    return company.weekly_kpi_summary(read_table(spark, data_dir, "weekly_ops"))


def revenue_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly revenue with budget and label each week as above, on or below plan."""
    return company.revenue_vs_budget(read_table(spark, data_dir, "weekly_ops"))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in company revenue."""
    return company.revenue_growth(read_table(spark, data_dir, "weekly_ops"))


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly revenue with its four-week rolling mean."""
    return company.rolling_revenue(read_table(spark, data_dir, "weekly_ops"))


def ebitda_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly EBITDA margin and its four-week rolling mean."""
    return company.ebitda_margin_trend(read_table(spark, data_dir, "weekly_ops"))


def gross_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's gross margin and the rolling mean over the region's last four reports."""
    return detail.gross_margin_trend(read_table(spark, data_dir, "weekly_ops"))


def headcount_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's revenue per employee and the rolling mean over the region's last four reports."""
    return detail.headcount_productivity(read_table(spark, data_dir, "weekly_ops"))


def cost_per_order_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and flag each week's reports by fulfillment cost per order."""
    return detail.cost_per_order_ranking(read_table(spark, data_dir, "weekly_ops"))


def latest_region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest week's reports by revenue and by gross margin."""
    return detail.latest_region_scorecard(read_table(spark, data_dir, "weekly_ops"))


def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categories by return rate, with their revenue and average order value."""
    return detail.category_returns(read_table(spark, data_dir, "product_data"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a data load: regions, week count, row counts and date range."""
    return load_summary.dataset_profile(read_table(spark, data_dir, "weekly_ops"))


def weekly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weekly revenue, orders and gross margin, and total EBITDA."""
    return load_summary.weekly_averages(read_table(spark, data_dir, "weekly_ops"))


def region_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total revenue, highest first."""
    return load_summary.region_revenue_ranking(
        read_table(spark, data_dir, "weekly_ops")
    )


def latest_week_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's total revenue and its KPI ratios averaged across reports."""
    return load_summary.latest_week_snapshot(read_table(spark, data_dir, "weekly_ops"))

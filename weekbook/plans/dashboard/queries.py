"""Query entry points that build the dashboard datasets from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.dashboard import commentary, display, root_cause, summaries
from weekbook.sources.tables import read_table, read_tables


def weekly_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly totals and ratios that feed the cards, tables, charts and commentary."""
    return summaries.weekly_master(read_table(spark, data_dir, "weekly_ops"))


def region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's totals and mean ratios across all weeks."""
    return summaries.region_scorecard(read_table(spark, data_dir, "weekly_ops"))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders, returns and revenue per category."""
    return summaries.category_summary(read_table(spark, data_dir, "product_data"))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six KPI cards for the latest week."""
    return display.kpi_cards(weekly_master(spark, data_dir))


def weekly_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly KPIs formatted for display, with budget and cost flags."""
    return display.weekly_kpi_table(weekly_master(spark, data_dir))


def revenue_budget_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart series for revenue and budget in millions, with week-over-week growth."""
    return display.revenue_budget_series(weekly_master(spark, data_dir))


def margin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart series for gross margin, EBITDA margin and operating expense ratio."""
    return display.margin_series(weekly_master(spark, data_dir))


def region_scorecard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region scorecard formatted for display, with budget and cost flags."""
    return display.region_scorecard_table(region_scorecard(spark, data_dir))


def category_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category summary formatted for display, with a return risk band."""
    return display.category_risk_table(category_summary(spark, data_dir))


def kpi_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict, an observation and an action for each of five KPIs in the latest week."""
    return commentary.kpi_commentary(
        weekly_master(spark, data_dir), category_summary(spark, data_dir)
    )


def kpi_root_cause_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions, categories and weeks that explain most of each failing KPI's miss."""
    tables = read_tables(
        spark, data_dir, "weekly_ops", "product_data", "region_targets"
    )
    return root_cause.kpi_root_cause_search(*tables)

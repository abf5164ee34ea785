"""Model queries that read their tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.models import (
    budget_miss,
    growth,
    peer_groups,
    return_rates,
    seasonality,
)
from weekbook.sources.tables import read_table, read_tables


def fit_region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's base revenue and weekly growth rate from its history."""
    return growth.fit_region_growth(
        *read_tables(spark, data_dir, "weekly_ops", "sale_calendar")
    )


def forecast_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's revenue for the latest eight weeks, which are held out from training."""
    return growth.forecast_region_revenue(
        *read_tables(spark, data_dir, "weekly_ops", "sale_calendar")
    )


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's revenue forecast for the next eight weeks with its agreed targets."""
    ops, sale_calendar, targets = read_tables(
        spark, data_dir, "weekly_ops", "sale_calendar", "region_targets"
    )
    return growth.revenue_outlook(ops, sale_calendar, targets)


def fit_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a company-wide weekly demand index, controlling for which regions reported."""
    return seasonality.fit_seasonal_index(read_table(spark, data_dir, "weekly_ops"))


def predict_budget_miss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each region's probability of missing its budget in each of the latest thirteen weeks."""
    return budget_miss.predict_budget_miss(
        *read_tables(spark, data_dir, "weekly_ops", "sale_calendar")
    )


def predict_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict returns for the latest eight weeks from fitted rates, with the benchmark for comparison."""
    product, category_params = read_tables(
        spark, data_dir, "product_data", "category_params"
    )
    return return_rates.predict_category_returns(product, category_params)


def cluster_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into four peer groups by gross margin, opex ratio, cost per order and order value."""
    return peer_groups.cluster_regions(
        *read_tables(spark, data_dir, "weekly_ops", "region_params")
    )


def peer_group_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's gross margin, opex ratio, cost per order and order value with its peer group mean."""
    return peer_groups.peer_group_gaps(cluster_regions(spark, data_dir))

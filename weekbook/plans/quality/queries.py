"""Data quality queries that read their tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.facts.restatements import add_null_version_columns, restate
from weekbook.plans.quality import profile, reconciliation
from weekbook.sources.tables import read_table, read_tables


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, distinct counts, range and sum for every measure in both fact tables."""
    return profile.global_stats(
        *read_tables(spark, data_dir, "weekly_ops", "product_data")
    )


def missing_report_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of weeks with no report for each listed region."""
    return profile.missing_report_weeks(
        *read_tables(spark, data_dir, "weekly_ops", "region_params")
    )


def kpi_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly KPIs computed as ratios of totals and as means of ratios."""
    return profile.kpi_definition_gap(read_table(spark, data_dir, "weekly_ops"))


def category_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of each region's category rows with its weekly report."""
    return reconciliation.category_reconciliation(
        *read_tables(spark, data_dir, "weekly_ops", "product_data")
    )


def budget_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the booked budget and the agreed target."""
    ops, targets = read_tables(spark, data_dir, "weekly_ops", "region_targets")
    return reconciliation.budget_target_reconciliation(ops, targets)


def unlisted_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region names that the weekly close would reject, and suggest the likely match among listed regions."""
    ops, updates, region_params = read_tables(
        spark, data_dir, "weekly_ops", "ops_updates", "region_params"
    )
    return reconciliation.unlisted_regions(
        restate(add_null_version_columns(ops), updates), region_params
    )

"""Usage examples for the files, tables and views in ``weekbook.sources``. Output goes to a new shared directory."""

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.measures import deduplicate_targets
from weekbook.sources import catalog, csv_files
from weekbook.sources.tables import read_table
from weekbook.sources.workspace import resolve_output_dir


def _create_example_database(spark: SparkSession) -> str:
    return catalog.ensure_database(spark, resolve_output_dir(spark, None, "example"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read two columns of the restatement feed by its catalog table name."""
    table_name = catalog.register_input_table(
        spark, data_dir, "ops_updates", _create_example_database(spark)
    )
    return catalog.table_scan(spark, table_name, ["update_id", "note"])


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct restated weeks per region with Spark SQL."""
    statement = "SELECT region, count(DISTINCT week_num) AS restated_weeks FROM ops_updates GROUP BY region"
    return catalog.sql_query(
        spark, statement, {"ops_updates": read_table(spark, data_dir, "ops_updates")}
    )


def view_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of the reports that show a loss."""
    database = _create_example_database(spark)
    ops_table = catalog.register_input_table(spark, data_dir, "weekly_ops", database)
    return catalog.view_create(
        spark,
        f"{database}.losses",
        f"SELECT * FROM {ops_table} WHERE revenue < cogs + opex",
    )


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the region targets and save them as a table."""
    targets = deduplicate_targets(read_table(spark, data_dir, "region_targets"))
    return catalog.table_replace(
        targets, f"{_create_example_database(spark)}.agreed_targets"
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the region targets as CSV and read them back."""
    targets = read_table(spark, data_dir, "region_targets")
    path = resolve_output_dir(spark, None, "example")
    csv_files.csv_sink(targets, path)
    return csv_files.csv_source(spark, path, targets.schema)

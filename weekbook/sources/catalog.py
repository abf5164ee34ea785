"""Helpers for managing tables and views in the session catalog and querying them with SQL."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekbook.sources import files
from weekbook.sources.schemas import get_schema
from weekbook.sources.tables import table_path


def ensure_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create a database at ``location`` if it does not exist, and return its name.

    The default name is derived from a hash of the location, so runs with the same location share tables and
    runs with different locations are isolated.
    """
    name = name or f"weekbook_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [name, location]
    )
    return name


def register_input_table(
    spark: SparkSession, data_dir: str, table: str, database: str
) -> str:
    """Register an input table as an external table, without copying its data, and return its qualified name."""
    qualified_name = f"{database}.{table}"
    spark.catalog.createTable(
        qualified_name,
        files.qualify_path(spark, table_path(data_dir, table)),
        "parquet",
        get_schema(table),
    )
    return qualified_name


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    """Create or replace an external table over all Parquet files found recursively under ``path``, and return it."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [name])
    return spark.catalog.createTable(
        name, path, "parquet", schema, recursiveFileLookup="true"
    )


def table_scan(
    spark: SparkSession, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read a table or view by name, selecting all columns by default."""
    return spark.table(name).select(*columns)


def table_replace(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Overwrite a table's schema and data, and return it. Without ``path``, it is saved as a managed table."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        files.check_safe_to_overwrite(df.sparkSession, path)
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return table_scan(df.sparkSession, name)


def view_create(spark: SparkSession, name: str, statement: str) -> DataFrame:
    """Create a view if it does not exist, and return it. An existing definition is left unchanged."""
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {statement}")
    return table_scan(spark, name)


def sync_temp_views(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> None:
    """Register each DataFrame as a temporary view, and drop any existing view whose name maps to None."""
    for name, df in tables.items():
        if df is None:
            spark.catalog.dropTempView(name)
        else:
            df.createOrReplaceTempView(name)


def sql_query(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame | None] | None = None,
) -> DataFrame:
    """Run a SQL statement against the catalog after registering ``tables`` as temporary views."""
    sync_temp_views(spark, tables or {})
    return spark.sql(statement)

"""Parquet table I/O. Each input table is a file or directory named ``<table>.parquet`` in the data directory."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekbook.sources import files
from weekbook.sources.schemas import get_schema


class SchemaMismatchError(ValueError):
    """Raised when a stored table's columns or types do not match its declared schema."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(get_schema(table)).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_validated_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read input tables, failing on missing columns or type mismatches. Use in jobs that overwrite outputs."""
    for table in tables:
        validate_schema(spark, data_dir, table, allow_extra=True)
    return read_tables(spark, data_dir, *tables)


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    # By default Spark ignores a new file whose timestamp is more than a week older than the latest file's.
    reader = spark.readStream.schema(get_schema(table)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source path cannot be a single file, but a glob matches both files and directories.
    escaped_dir = re.sub(r"([\[\]{}*?\\])", r"\\\1", str(data_dir))
    return reader.parquet(files.join(escaped_dir, f"{{{table}.parquet}}"))


def validate_schema(
    spark: SparkSession, data_dir: str, table: str, allow_extra: bool = False
) -> None:
    """Raise if the stored table does not match its declared schema. ``allow_extra`` permits additional columns.

    A plain read would not detect a missing column; Spark would fill it with nulls.
    """
    expected_fields = {
        (field.name, field.dataType.simpleString()) for field in get_schema(table)
    }
    actual_fields = set(spark.read.parquet(table_path(data_dir, table)).dtypes)
    if expected_fields - actual_fields or (
        actual_fields - expected_fields and not allow_extra
    ):
        raise SchemaMismatchError(
            f"{table} lacks {sorted(expected_fields - actual_fields)} and has undeclared {sorted(actual_fields - expected_fields)}"
        )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an output directory with columns in schema order, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gathered: bool = False
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads the written files.

    Partitioned output is rebalanced first. Set ``gathered`` to skip that shuffle if ``df`` is already
    partitioned by the ``partition_by`` columns.
    """
    files.check_safe_to_overwrite(df.sparkSession, path)
    output_df = (
        df.hint("rebalance", *partition_by) if partition_by and not gathered else df
    )
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path, partitionBy=list(partition_by) or None)
    return read_parquet(df.sparkSession, path, df.schema)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` to a reusable staging directory and read it back in the ``spark`` session.

    This also detaches a micro-batch from its streaming session, where adaptive query execution is disabled.
    """
    return read_parquet(spark, path, write_parquet(df, path).schema)

"""Round-trip CSV I/O: UTF-8, a header row, ISO dates, nulls as empty fields and quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, rint, when
from pyspark.sql.types import StructType

from weekbook.functions import uses_all
from weekbook.sources import files
from weekbook.sources.csv_lines import is_complete_record

# Multiline CSV files are not splittable (one task reads the whole file), so cap the size of each output file.
ROWS_PER_FILE = 250_000
# At or above this size, it is worth an extra scan to check whether a file can be split across tasks.
LARGE_FILE_BYTES = 128 * 2**20

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_plain_decimal(name: str) -> Column:
    """Format whole numbers as ``12189881.0``, avoiding Spark's scientific notation (``1.2189881E7``) from 1e7 up."""
    amount = col(name)
    is_whole_number = (amount == rint(amount)) & (F.abs(amount) < 1e18)
    return when(is_whole_number, concat(amount.cast("long"), lit(".0"))).otherwise(
        amount.cast("string")
    )


def csv_sink(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    compression: str | None = None,
) -> None:
    """Write CSV files with headers, overwriting the whole directory or only the partitions present in ``df``."""
    files.check_safe_to_overwrite(df.sparkSession, path)
    formatted_cols = {
        name: _format_plain_decimal(name)
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    writer = (
        df.withColumns(formatted_cols)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )
    writer = writer.options(
        **_CSV_OPTIONS,
        partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path, compression=compression)


def csv_source(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files recursively with an explicit schema, failing on a mismatched header or a malformed line.

    Every column is parsed, because column pruning would otherwise hide bad values in unused columns. If no field
    contains a line break, pass ``multi_line=False`` so that large files can be split across tasks.
    """
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            mode="FAILFAST",
            enforceSchema=False,
            multiLine=multi_line,
            recursiveFileLookup=True,
        )
        .csv(path)
        .filter(uses_all(*schema.names))
    )


def should_split(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Return whether any file under ``path`` is too large for one task and all non-empty lines are complete records."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    if files_df.filter(col("length") >= LARGE_FILE_BYTES).isEmpty():
        return False
    line = col("value")
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .filter((line != "") & ~is_complete_record(line, len(schema)))
        .isEmpty()
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV and return a DataFrame that reads the written files."""
    csv_sink(df, path)
    return csv_source(df.sparkSession, path, df.schema)

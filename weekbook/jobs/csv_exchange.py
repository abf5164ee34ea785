"""CSV import and export: load the reports submitted by regional teams, and export the category facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest

from weekbook.jobs.running import run_concurrently
from weekbook.operators.aggregates import sum_columns
from weekbook.sources import files
from weekbook.sources.csv_files import write_csv
from weekbook.sources.csv_lines import (
    loaded_reports,
    parse_report_lines,
    rejected_lines,
)
from weekbook.sources.schemas import PRODUCT_MEASURES, WEEKLY_OPS
from weekbook.sources.tables import read_table, write_parquet
from weekbook.sources.workspace import materialize, resolve_output_dir


def load_ops_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse submitted CSV lines into ``loaded`` and ``quarantine``, and return each line's status and values."""
    base_dir = resolve_output_dir(spark, output_dir, "csv-load")
    parsed = materialize(
        parse_report_lines(read_table(spark, data_dir, "ops_csv_lines"))
    )
    run_concurrently(
        spark,
        {
            "loaded": lambda: write_parquet(
                loaded_reports(parsed), files.join(base_dir, "loaded")
            ),
            "quarantine": lambda: write_parquet(
                rejected_lines(parsed), files.join(base_dir, "quarantine")
            ),
        },
    )
    return parsed.select("line_id", "status", *WEEKLY_OPS.names)


def export_category_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the category facts as CSV and return control totals per region and category from the written files."""
    path = files.join(
        resolve_output_dir(spark, output_dir, "csv-export"), "category_facts"
    )
    exported = write_csv(read_table(spark, data_dir, "product_data"), path)
    return exported.groupBy("region", "category").agg(
        count("*").alias("row_count"),
        count_if(greatest(*[col(name).isNull() for name in PRODUCT_MEASURES])).alias(
            "incomplete_rows"
        ),
        *sum_columns(*PRODUCT_MEASURES),
        F.max("week_start").alias("last_week_start"),
    )

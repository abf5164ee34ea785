"""Publish all reports and dashboard datasets from an existing store or exported CSV facts, in any Spark session."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from weekbook.config import CURRENCY, DEFAULT_LIMITS, Limits
from weekbook.jobs.adhoc import replace_temp_views
from weekbook.jobs.publish import CATEGORY_OUTPUTS, write_dashboard, write_reports
from weekbook.jobs.store import build_reporting_store, compute_weekly_store_totals
from weekbook.plans.dashboard.commentary import DEFAULT_TEMPLATES, Wording
from weekbook.plans.reports.summary_view import VIEW_NAME, weekly_summary
from weekbook.sources import files
from weekbook.sources.csv_files import csv_source, should_split
from weekbook.sources.schemas import STORE_SCHEMAS
from weekbook.sources.store import Store
from weekbook.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

# Monday of the first week of the financial year starting in April 2025.
FINANCIAL_YEAR_START = date(2025, 3, 31)
_OUTPUT_SUMMARY_SCHEMA = "output string, row_count long, left_out boolean"


def open_store(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return a store's ``ops``, ``categories``, ``targets`` and ``v_weekly_summary`` and register them as temp views."""
    return _register_views(spark, Store(spark, folder).open())


def open_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Like ``open_store``, but read each table from a ``<name>`` directory or ``<name>.csv``. Only ``ops`` is required.

    The files are parsed once, eagerly and in full, so a missing column or a malformed line fails fast. A large file
    is split across tasks, unless a field in its dataset contains a line break.
    """
    tables = {}
    for name, schema in STORE_SCHEMAS.items():
        paths = [
            path
            for suffix in ("", ".csv")
            if files.exists(spark, path := files.join(folder, name + suffix))
        ]
        if paths:
            multi_line = not should_split(spark, paths[0], schema)
            tables[name] = materialize(csv_source(spark, paths[0], schema, multi_line))
    if "ops" not in tables:
        raise FileNotFoundError(f"{folder} holds neither ops nor ops.csv")
    return _register_views(spark, tables)


def query_store(
    spark: SparkSession, store_dir: str, statement: str = f"SELECT * FROM {VIEW_NAME}"
) -> DataFrame:
    """Run a Spark SQL query against a store's ``ops``, ``categories``, ``targets`` and ``v_weekly_summary``."""
    open_store(spark, store_dir)
    return spark.sql(statement)


def query_csv(
    spark: SparkSession, csv_dir: str, statement: str = f"SELECT * FROM {VIEW_NAME}"
) -> DataFrame:
    """Run a Spark SQL query against exported CSV facts, using the same table names as a store."""
    open_csv(spark, csv_dir)
    return spark.sql(statement)


def publish_from_store(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    limits: Limits = DEFAULT_LIMITS,
    currency: str = CURRENCY,
    wording: Mapping[str, Wording] = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Write all reports and dashboard datasets from a store without modifying it, and return their row counts."""
    return _publish(
        open_store(spark, store_dir), output_dir, file_format, limits, currency, wording
    )


def publish_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    limits: Limits = DEFAULT_LIMITS,
    currency: str = CURRENCY,
    wording: Mapping[str, Wording] = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Write all reports and dashboard datasets from exported CSV facts and return their row counts.

    If the category facts are missing, the outputs that depend on them are skipped and flagged as ``left_out``.
    """
    return _publish(
        open_csv(spark, csv_dir), output_dir, file_format, limits, currency, wording
    )


def report_from_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FINANCIAL_YEAR_START,
) -> DataFrame:
    """Build a store on the financial-year calendar, reopen it, publish from it and reconcile the outputs by week."""
    base_dir = resolve_output_dir(spark, output_dir, "store-to-report")
    build_reporting_store(
        spark, data_dir, files.join(base_dir, "store"), first_day=first_day
    )
    publish_from_store(spark, files.join(base_dir, "store"), base_dir)

    store_totals = compute_weekly_store_totals(
        spark.table(VIEW_NAME), {name: spark.table(name) for name in STORE_SCHEMAS}
    )
    ranking = spark.read.parquet(
        files.join(base_dir, "reports", "cost_per_order_ranking")
    )
    kpi_table = spark.read.parquet(
        files.join(base_dir, "dashboard", "sheet_1", "weekly_kpi_table")
    )
    return (
        store_totals.drop("ops_rows", "category_rows")
        .join(
            ranking.groupBy("week_num").agg(count("*").alias("ranked_rows")),
            "week_num",
            "left",
        )
        .join(kpi_table.select("week_num", "week_label"), "week_num", "left")
    )


def _register_views(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    tables = tables | {VIEW_NAME: weekly_summary(tables["ops"])}
    replace_temp_views(spark, tables)
    return tables


def _publish(
    tables: Mapping[str, DataFrame],
    output_dir: str | None,
    file_format: str,
    limits: Limits,
    currency: str,
    wording: Mapping[str, Wording],
) -> DataFrame:
    facts = (tables["ops"], tables.get("categories"))
    spark = tables["ops"].sparkSession
    base_dir = resolve_output_dir(spark, output_dir, "published")
    written = write_reports(
        *facts, files.join(base_dir, "reports"), file_format, limits
    )
    written |= write_dashboard(
        *facts,
        files.join(base_dir, "dashboard"),
        file_format,
        limits,
        currency,
        wording,
    )
    if skipped := [name for name in CATEGORY_OUTPUTS if name not in written]:
        log.warning("left out for want of category facts: %s", ", ".join(skipped))
    row_counts = [
        df.agg(lit(name), count("*"), lit(False)) for name, df in written.items()
    ]
    skipped_df = spark.createDataFrame(
        [(name, None, True) for name in skipped], _OUTPUT_SUMMARY_SCHEMA
    )
    return reduce(DataFrame.union, row_counts, skipped_df)

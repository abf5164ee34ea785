"""Load jobs that build the fact tables and the summary view over them."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64, zeroifnull

from weekbook.config import DEFAULT_PLAN, FIRST_MONDAY, PlanAssumptions
from weekbook.functions import week_start_date
from weekbook.jobs.running import run_concurrently
from weekbook.operators.periods import latest_period
from weekbook.plans.facts import order_rollup, row_metrics
from weekbook.plans.planning.formula import plan_targets
from weekbook.plans.reports import load_summary, summary_view
from weekbook.sources import files
from weekbook.sources.catalog import (
    register_external_table,
    ensure_database,
    table_scan,
)
from weekbook.sources.csv_files import write_csv
from weekbook.sources.csv_lines import (
    loaded_reports,
    parse_report_lines,
    rejected_lines,
)
from weekbook.sources.schemas import STORE_SCHEMAS
from weekbook.sources.store import Store
from weekbook.sources.tables import (
    read_validated_tables,
    read_table,
    read_tables,
    write_parquet,
)
from weekbook.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

FACTS_TABLE = "ops"

_PARAMETER_TABLES = ["category_params", "region_params"]
_WEEKLY_TOTALS_SQL = """
    WITH o AS (SELECT week_num, count(*) AS ops_rows FROM {ops} GROUP BY week_num),
         c AS (SELECT week_num, count(*) AS pieces, sum(revenue) AS category_revenue
               FROM {categories} GROUP BY week_num),
         t AS (SELECT week_num, sum(revenue_target) AS revenue_target FROM {targets} GROUP BY week_num)
    SELECT week_num, week_start, total_revenue AS revenue, total_ebitda AS ebitda, category_revenue, revenue_target,
           ops_rows, zeroifnull(pieces) AS category_rows
    FROM {summary} JOIN o USING (week_num) LEFT JOIN c USING (week_num) LEFT JOIN t USING (week_num)
"""
# Column summed as the control total when reconciling each dataset.
_CONTROL_COLUMNS = {
    FACTS_TABLE: "ebitda",
    "categories": "revenue",
    "targets": "revenue_target",
    "summary": "total_revenue",
}
_RUN_SUMMARIES = {
    "dataset_profile": load_summary.dataset_profile,
    "weekly_averages": load_summary.weekly_averages,
    "region_revenue_ranking": load_summary.region_revenue_ranking,
    "latest_week_snapshot": load_summary.latest_week_snapshot,
}


def build_reporting_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    plan: PlanAssumptions = DEFAULT_PLAN,
    first_day: date | None = None,
    plain_csv: bool = False,
) -> DataFrame:
    """Write the facts, category allocation and plan targets as tables and CSV, and create the summary view.

    If ``first_day`` is given, week start dates are recomputed with week 1 starting on that day. CSV files are gzipped
    unless ``plain_csv`` is set; uncompressed, they are over three times the size of the tables. The run summary is
    written to ``run_summary``. Returns each output's row count and control total, computed by reading it back.
    """
    ops, category_params, region_params = read_validated_tables(
        spark, data_dir, "weekly_ops", *_PARAMETER_TABLES
    )
    ops = _rebase_week_start(ops, first_day)
    compression = None if plain_csv else "gzip"
    store = Store(spark, resolve_output_dir(spark, output_dir, "store"))
    database = ensure_database(spark, files.join(store.folder, "tables"), database)
    targets = plan_targets(
        region_params, latest_period(ops), plan, first_day or FIRST_MONDAY
    )

    def write_facts() -> None:
        # Shuffle by week once, before the metrics add columns and the category allocation multiplies the rows.
        store.replace(
            FACTS_TABLE,
            row_metrics.ops_row_metrics(ops.hint("rebalance", "week_num")),
            gathered=True,
        )
        store.derive(
            "categories",
            FACTS_TABLE,
            lambda facts: row_metrics.weighted_allocation(facts, category_params),
        )

    def register_and_export(name: str) -> DataFrame:
        table = _register_table(store, database, name)
        store.export(name, compression=compression)
        return _compute_control_totals(store.csv(name), name, "csv").unionByName(
            _compute_control_totals(table, name, "table")
        )

    store.begin(rebuild=True)
    steps = {
        "facts": write_facts,
        "targets": partial(store.replace, "targets", targets),
    }
    run_concurrently(
        spark, steps | {"run_summary": partial(_emit_run_summary, ops, store.folder)}
    )
    control_totals = run_concurrently(
        spark, {name: partial(register_and_export, name) for name in STORE_SCHEMAS}
    )
    store.finish(plan, first_day, compression)
    view = summary_view.weekly_summary_view(spark, database, FACTS_TABLE)
    return reduce(
        DataFrame.unionByName,
        [*control_totals.values(), _compute_control_totals(view, "summary", "view")],
    )


def extend_store(
    spark: SparkSession, store_dir: str, data_dir: str, database: str | None = None
) -> DataFrame:
    """Incrementally load the reports in ``ops_csv_lines`` into a store, rewriting only the affected weeks.

    Reports are upserted by week and region, and the targets are extended to the new last week. Invalid lines are
    written to ``quarantine``. The load is idempotent and can be rerun after success or failure. Returns each week's
    row counts and totals, read back from the store.
    """
    store = Store(spark, files.qualify_path(spark, store_dir))
    plan, first_day = store.settings()
    lines, category_params, region_params = read_validated_tables(
        spark, data_dir, "ops_csv_lines", *_PARAMETER_TABLES
    )
    parsed = materialize(parse_report_lines(lines))
    reports = _rebase_week_start(loaded_reports(parsed), first_day)
    new_row_counts = reports.groupBy("week_num").agg(count("*").alias("new_rows"))

    reported_weeks = [row.week_num for row in new_row_counts.collect()]
    last_planned_week = store.last_week()
    last_week = max([last_planned_week, *reported_weeks])
    targets = plan_targets(
        region_params, last_week, plan, first_day or FIRST_MONDAY
    ).filter(col("week_num") > last_planned_week)

    def upsert_and_export(name: str, df: DataFrame, weeks: list[int]) -> None:
        store.upsert(name, df)
        store.export(name, weeks, store.csv_compression())

    # Partition the quarantine by content hash so that a rerun overwrites only its own rejected lines.
    digest = parsed.agg(F.hex(zeroifnull(bit_xor(xxhash64(*lines.columns))))).first()[0]
    write_parquet(
        rejected_lines(parsed),
        files.join(store.folder, "quarantine", f"load=x{digest}"),
    )
    store.begin()
    steps = {
        name: partial(upsert_and_export, name, df, reported_weeks)
        for name, df in _build_fact_tables(reports, category_params).items()
    }
    run_concurrently(
        spark,
        steps
        | {
            "targets": partial(
                upsert_and_export,
                "targets",
                targets,
                list(range(last_planned_week + 1, last_week + 1)),
            )
        },
    )
    store.finish(plan, first_day)

    database = ensure_database(spark, files.join(store.folder, "tables"), database)
    tables = {name: _register_table(store, database, name) for name in STORE_SCHEMAS}
    summary = summary_view.weekly_summary_view(spark, database, FACTS_TABLE)
    weekly_totals = (
        compute_weekly_store_totals(summary, tables)
        .join(new_row_counts, "week_num", "left")
        .fillna({"new_rows": 0})
    )
    count_columns = ["ops_rows", "new_rows", "category_rows"]
    return weekly_totals.select(
        "week_num",
        *count_columns,
        "revenue",
        "ebitda",
        "category_revenue",
        "revenue_target",
    )


def compute_weekly_store_totals(
    summary: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each reported week's summary view totals with its row counts and totals from the stored tables."""
    return summary.sparkSession.sql(
        _WEEKLY_TOTALS_SQL,
        summary=summary,
        **{name: tables[name] for name in STORE_SCHEMAS},
    )


def weekly_summary_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the facts table and return the weekly summary view over it.

    Any existing store in that directory is marked incomplete, since its other tables would no longer match the facts.
    """
    (ops,) = read_validated_tables(spark, data_dir, "weekly_ops")
    store = Store(spark, resolve_output_dir(spark, output_dir, "store"))
    database = ensure_database(spark, files.join(store.folder, "tables"), database)
    store.begin(rebuild=True)
    _replace_table(store, database, FACTS_TABLE, row_metrics.ops_row_metrics(ops))
    return summary_view.weekly_summary_view(spark, database, FACTS_TABLE)


def weekly_summary_preview(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the first four weeks of the weekly summary view.

    Unless the view exists in ``database``, a temporary view is created over the input files and dropped afterwards.
    """
    view_name = summary_view.VIEW_NAME
    if database and spark.catalog.tableExists(f"{database}.{view_name}"):
        return summary_view.weekly_summary_preview(
            table_scan(spark, f"{database}.{view_name}")
        )
    summary_view.weekly_summary(
        read_table(spark, data_dir, "weekly_ops")
    ).createOrReplaceTempView(view_name)
    try:
        return summary_view.weekly_summary_preview(table_scan(spark, view_name))
    finally:
        spark.catalog.dropTempView(view_name)


def weekly_facts_from_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate order lines by week, region and category into the ``weekly_facts`` table, and return it."""
    lineitem, orders, part = read_tables(spark, data_dir, "lineitem", "orders", "part")
    regions = order_rollup.get_customer_regions(
        *read_tables(spark, data_dir, "customer", "nation", "region")
    )
    facts = order_rollup.roll_up_order_lines(lineitem, orders, regions, part)
    return write_parquet(
        facts,
        files.join(resolve_output_dir(spark, output_dir, "orders"), "weekly_facts"),
    )


def _rebase_week_start(ops: DataFrame, first_day: date | None) -> DataFrame:
    return (
        ops.withColumn("week_start", week_start_date("week_num", first_day))
        if first_day
        else ops
    )


def _build_fact_tables(
    ops: DataFrame, category_params: DataFrame
) -> dict[str, DataFrame]:
    return {
        FACTS_TABLE: row_metrics.ops_row_metrics(ops),
        "categories": row_metrics.weighted_allocation(ops, category_params),
    }


def _replace_table(store: Store, database: str, name: str, df: DataFrame) -> DataFrame:
    store.replace(name, df)
    return _register_table(store, database, name)


def _register_table(store: Store, database: str, name: str) -> DataFrame:
    return register_external_table(
        store.spark, f"{database}.{name}", store.path(name), STORE_SCHEMAS[name]
    )


def _compute_control_totals(
    df: DataFrame, dataset: str, output_format: str
) -> DataFrame:
    return df.agg(
        lit(dataset).alias("dataset"),
        lit(output_format).alias("form"),
        count("*").alias("row_count"),
        F.sum(_CONTROL_COLUMNS[dataset]).alias("control_total"),
    )


def _emit_run_summary(ops: DataFrame, folder: str) -> None:
    """Write the four load summaries as CSV and log the two single-row ones."""

    def write_summary(name: str) -> DataFrame:
        return write_csv(
            _RUN_SUMMARIES[name](ops), files.join(folder, "run_summary", name)
        )

    summaries = run_concurrently(
        ops.sparkSession,
        {name: partial(write_summary, name) for name in _RUN_SUMMARIES},
    )
    for name in ("weekly_averages", "latest_week_snapshot"):
        if log.isEnabledFor(logging.INFO) and (row := summaries[name].first()):
            log.info("%s: %s", name, row.asDict())

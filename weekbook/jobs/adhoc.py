"""Run ad hoc SQL queries against the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from weekbook.plans.facts.row_metrics import category_row_metrics, with_row_metrics
from weekbook.plans.reports.summary_view import VIEW_NAME, weekly_summary
from weekbook.sources import files
from weekbook.sources.catalog import sync_temp_views
from weekbook.sources.schemas import SCHEMAS, STORE_SCHEMAS
from weekbook.sources.tables import read_table, table_path

_DERIVED_VIEWS = {
    "weekly_ops": ("weekly_ops", with_row_metrics),
    "product_data": ("product_data", category_row_metrics),
    VIEW_NAME: ("weekly_ops", weekly_summary),
}

BEST_WEEK_PER_REGION = """
    WITH region_weeks AS (
        SELECT region, week_num, min(week_start) AS week_start, sum(revenue) AS revenue
        FROM weekly_ops
        WHERE revenue IS NOT NULL
        GROUP BY region, week_num
    ),
    regions AS (
        SELECT w.region,
               max_by(struct(w.week_num, w.week_start), struct(w.revenue, -w.week_num)) AS best,
               max(w.revenue) AS best_revenue,
               count(*) AS weeks,
               avg(w.revenue) AS mean_revenue
        FROM region_weeks AS w
        GROUP BY w.region
    )
    SELECT region, best.week_num, best.week_start, best_revenue, weeks, mean_revenue FROM regions
"""


def run_sql_report(
    spark: SparkSession, data_dir: str, statement: str = BEST_WEEK_PER_REGION
) -> DataFrame:
    """Run a Spark SQL query against the input tables. The default returns each region's highest-revenue week.

    Both fact tables include their row metrics, such as ``ebitda`` and ``gpm_pct``, and the weekly summary
    is available as ``v_weekly_summary``. A table missing from ``data_dir`` cannot be queried, even if an
    earlier call registered it.
    """
    tables = {}
    for name in [*SCHEMAS, VIEW_NAME]:
        source, transform = _DERIVED_VIEWS.get(name, (name, lambda df: df))
        if files.exists(spark, table_path(data_dir, source)):
            tables[name] = transform(read_table(spark, data_dir, source))
    replace_temp_views(spark, tables)
    return spark.sql(statement)


def replace_temp_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register ``tables`` as temp views and drop stale views from any other input directory or store."""
    sync_temp_views(
        spark, {**dict.fromkeys([*SCHEMAS, *STORE_SCHEMAS, VIEW_NAME]), **tables}
    )

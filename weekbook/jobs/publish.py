"""Write the standard reports and the dashboard datasets, each to its own directory."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from weekbook.config import CURRENCY, DEFAULT_LIMITS, Limits
from weekbook.jobs.running import run_concurrently
from weekbook.plans.dashboard import display, summaries
from weekbook.plans.dashboard.commentary import (
    DEFAULT_TEMPLATES,
    Wording,
    kpi_commentary,
)
from weekbook.plans.measures import weekly_totals
from weekbook.plans.reports import company, detail, summary_view
from weekbook.sources import files
from weekbook.sources.csv_files import write_csv
from weekbook.sources.schemas import PRODUCT_DATA
from weekbook.sources.tables import read_validated_tables, write_parquet
from weekbook.sources.workspace import cached, resolve_output_dir

WRITERS = {"parquet": write_parquet, "csv": write_csv}

# Name of the actual revenue column in each report that has one.
_REVENUE_COLUMNS = {
    "revenue_vs_budget": "actual_revenue",
    "revenue_growth": "total_rev",
    "rolling_revenue": "actual_revenue",
    "headcount_productivity": "revenue",
    "ebitda_margin_trend": "revenue",
    "weekly_kpi_summary": "revenue",
    "latest_region_scorecard": "revenue",
    "category_returns": "total_revenue",
    "weekly_summary_preview": "total_revenue",
}

SHEET_BY_DATASET = {
    "kpi_cards": 1,
    "weekly_kpi_table": 1,
    "revenue_budget_series": 2,
    "margin_series": 2,
    "region_scorecard_table": 3,
    "kpi_commentary": 4,
    "category_risk_table": 5,
}
CATEGORY_OUTPUTS = ["category_returns", "kpi_commentary", "category_risk_table"]


def write_reports(
    ops: DataFrame,
    product: DataFrame | None,
    folder: str,
    file_format: str = "parquet",
    limits: Limits = DEFAULT_LIMITS,
) -> dict[str, DataFrame]:
    """Write the eleven reports and return them as read back from storage. The six weekly reports share one scan.

    If ``product`` is None, the category report is skipped.
    """
    product, skipped = _resolve_product_data(ops.sparkSession, product)
    reports = {
        "gross_margin_trend": lambda: detail.gross_margin_trend(ops),
        "cost_per_order_ranking": lambda: detail.cost_per_order_ranking(ops, limits),
        "headcount_productivity": lambda: detail.headcount_productivity(ops),
        "latest_region_scorecard": lambda: detail.latest_region_scorecard(ops),
        "category_returns": lambda: detail.category_returns(product),
        "revenue_vs_budget": lambda: company.revenue_vs_budget(ops, limits),
        "revenue_growth": lambda: company.revenue_growth(ops),
        "rolling_revenue": lambda: company.rolling_revenue(ops),
        "ebitda_margin_trend": lambda: company.ebitda_margin_trend(ops),
        "weekly_kpi_summary": lambda: company.weekly_kpi_summary(ops),
        "weekly_summary_preview": lambda: summary_view.weekly_summary_preview(
            summary_view.weekly_summary(ops)
        ),
    }
    with cached(weekly_totals(ops)):
        paths = {name: files.join(folder, name) for name in reports}
        return _write_outputs(ops.sparkSession, reports, paths, file_format, skipped)


def write_dashboard(
    ops: DataFrame,
    product: DataFrame | None,
    folder: str,
    file_format: str = "parquet",
    limits: Limits = DEFAULT_LIMITS,
    currency: str = CURRENCY,
    wording: Mapping[str, Wording] = DEFAULT_TEMPLATES,
) -> dict[str, DataFrame]:
    """Write the seven dashboard datasets, grouped by sheet, and return them as read back from storage.

    If ``product`` is None, the two datasets that depend on category facts are skipped.
    """
    product, skipped = _resolve_product_data(ops.sparkSession, product)
    regions = summaries.region_scorecard(ops)
    with cached(summaries.weekly_master(ops)) as master, cached(
        summaries.category_summary(product)
    ) as categories:
        datasets = {
            "kpi_cards": lambda: display.kpi_cards(master, limits, currency),
            "weekly_kpi_table": lambda: display.weekly_kpi_table(
                master, limits, currency
            ),
            "revenue_budget_series": lambda: display.revenue_budget_series(master),
            "margin_series": lambda: display.margin_series(master),
            "region_scorecard_table": lambda: display.region_scorecard_table(
                regions, limits, currency
            ),
            "kpi_commentary": lambda: kpi_commentary(
                master, categories, limits, wording, currency
            ),
            "category_risk_table": lambda: display.category_risk_table(
                categories, limits, currency
            ),
        }
        paths = {
            name: files.join(folder, f"sheet_{sheet}", name)
            for name, sheet in SHEET_BY_DATASET.items()
        }
        return _write_outputs(ops.sparkSession, datasets, paths, file_format, skipped)


def publish_kpi_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Write the eleven standard reports and return the row count and revenue total of each written report."""
    ops, product = read_validated_tables(spark, data_dir, "weekly_ops", "product_data")
    written = write_reports(
        ops,
        product,
        resolve_output_dir(spark, output_dir, "reports"),
        file_format,
        limits,
    )
    control_totals = [
        report.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            F.sum(_REVENUE_COLUMNS.get(name, lit(None).cast("double"))).alias(
                "revenue_total"
            ),
        )
        for name, report in written.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)


def publish_dashboard_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    limits: Limits = DEFAULT_LIMITS,
    currency: str = CURRENCY,
    wording: Mapping[str, Wording] = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Write the datasets for the five dashboard sheets and return the row count of each written dataset."""
    ops, product = read_validated_tables(spark, data_dir, "weekly_ops", "product_data")
    folder = resolve_output_dir(spark, output_dir, "dashboard")
    written = write_dashboard(
        ops, product, folder, file_format, limits, currency, wording
    )
    control_totals = [
        dataset.agg(
            lit(name).alias("dataset"),
            lit(SHEET_BY_DATASET[name]).alias("sheet"),
            count("*").alias("row_count"),
        )
        for name, dataset in written.items()
    ]
    latest_week = (
        written["kpi_commentary"]
        .select(F.max(struct("week_num", "week_start")))
        .scalar()
    )
    totals_with_week = reduce(DataFrame.unionByName, control_totals).withColumn(
        "week", latest_week
    )
    return totals_with_week.select("dataset", "sheet", "row_count", "week.*")


def _write_outputs(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    paths: Mapping[str, str],
    file_format: str,
    skipped: Sequence[str],
) -> dict[str, DataFrame]:
    if file_format not in WRITERS:
        raise ValueError(
            f"unknown file format {file_format!r}; use one of {', '.join(WRITERS)}"
        )

    def write_output(name: str) -> DataFrame:
        df = builders[name]()
        return WRITERS[file_format](df.limit(0) if name in skipped else df, paths[name])

    # Truncate any skipped output that an earlier run wrote, so stale data is not mistaken for current results.
    names_to_write = [
        name
        for name in builders
        if name not in skipped or files.exists(spark, paths[name])
    ]
    written = run_concurrently(
        spark, {name: partial(write_output, name) for name in names_to_write}
    )
    return {name: df for name, df in written.items() if name not in skipped}


def _resolve_product_data(
    spark: SparkSession, product: DataFrame | None
) -> tuple[DataFrame, Sequence[str]]:
    return (
        (spark.createDataFrame([], PRODUCT_DATA), CATEGORY_OUTPUTS)
        if product is None
        else (product, [])
    )

"""The weekly close pipeline, from applying restatements to publishing reports.

Each stage reads the persisted output of earlier stages, so an interrupted run resumes at the first
incomplete stage. If an input file or a setting changes, the pipeline restarts from the beginning.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from weekbook.config import CURRENCY, DEFAULT_LIMITS, Limits
from weekbook.functions import percent_change, round_half_up
from weekbook.jobs.publish import write_dashboard, write_reports
from weekbook.jobs.running import fingerprint_paths, run_stages
from weekbook.operators.joins import parameter_lookup
from weekbook.plans.dashboard.commentary import DEFAULT_TEMPLATES, Wording
from weekbook.plans.facts.restatements import add_null_version_columns, restate
from weekbook.plans.facts.row_metrics import ops_row_metrics
from weekbook.sources import files
from weekbook.sources.tables import read_validated_tables, table_path, write_parquet
from weekbook.sources.workspace import resolve_output_dir

_INPUT_TABLES = ["weekly_ops", "ops_updates", "region_params", "product_data"]


def weekly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    limits: Limits = DEFAULT_LIMITS,
    currency: str = CURRENCY,
    wording: Mapping[str, Wording] = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Restate, validate and persist the facts, publish all outputs and return weekly control totals."""
    base_dir = resolve_output_dir(spark, output_dir, "close")
    ops, updates, region_params, product = read_validated_tables(
        spark, data_dir, *_INPUT_TABLES
    )

    def read_stage(name: str) -> DataFrame:
        return spark.read.parquet(files.join(base_dir, name))

    def write_stage(name: str, df: DataFrame) -> None:
        write_parquet(df, files.join(base_dir, name))

    def merge_updates() -> DataFrame:
        restated = restate(add_null_version_columns(ops), updates)
        return parameter_lookup(
            restated, region_params.select("region"), "region", source=ops
        )

    def publish(writer: Callable, name: str, *display_args: object) -> None:
        writer(
            read_stage("facts"),
            product,
            files.join(base_dir, name),
            file_format,
            limits,
            *display_args,
        )

    stages = {
        "merge": lambda: write_stage("merged", merge_updates()),
        "quarantine": lambda: write_stage(
            "quarantine", read_stage("merged").filter(~col("is_known")).drop("is_known")
        ),
        "facts": lambda: write_stage(
            "facts", ops_row_metrics(read_stage("merged").filter("is_known"))
        ),
        "reports": lambda: publish(write_reports, "reports"),
        "dashboard": lambda: publish(write_dashboard, "dashboard", currency, wording),
    }
    input_fingerprint = fingerprint_paths(
        spark, [table_path(data_dir, table) for table in _INPUT_TABLES]
    )
    settings = f"as {file_format}, by {limits}, in {currency!r}, worded {dict(wording)}"
    run_stages(
        spark,
        stages,
        files.join(base_dir, "progress"),
        f"{input_fingerprint}, {settings}",
    )
    return compute_close_totals(read_stage("facts"), read_stage("quarantine"))


def compute_close_totals(facts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return each week's accepted and rejected row counts, with totals for the accepted rows."""
    accepted = facts.withColumn("accepted", lit(True))
    rejected = quarantine.select("week_num", "week_start", lit(False).alias("accepted"))
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("week_num")
        .agg(
            F.min("week_start").alias("week_start"),
            count_if("accepted").alias("accepted_rows"),
            count_if(~col("accepted")).alias("rejected_rows"),
            F.sum("revenue").alias("revenue"),
            F.sum("budget_revenue").alias("budget"),
            F.sum("ebitda").alias("ebitda"),
        )
        .withColumn(
            "budget_var_pct", round_half_up(percent_change("revenue", "budget"))
        )
    )

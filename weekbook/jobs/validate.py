"""Data quality checks that run on the fact tables before reporting."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weekbook.jobs.running import run_concurrently
from weekbook.plans.quality.rules import (
    count_violations,
    ops_breaches,
    product_breaches,
)
from weekbook.sources import files
from weekbook.sources.tables import validate_schema, read_table, write_parquet
from weekbook.sources.workspace import resolve_output_dir

_CHECKS_BY_TABLE = {"weekly_ops": ops_breaches, "product_data": product_breaches}


def fact_quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine fact rows that violate a rule, and return violation counts per table, week and rule.

    Raises ``SchemaMismatchError`` before writing anything if a table does not match its declared schema.
    """
    for table in [*_CHECKS_BY_TABLE, "region_params"]:
        validate_schema(spark, data_dir, table)
    quarantine_dir = files.join(
        resolve_output_dir(spark, output_dir, "quality"), "quarantine"
    )
    region_params = read_table(spark, data_dir, "region_params")

    def check_table(table: str) -> DataFrame:
        violations = _CHECKS_BY_TABLE[table](
            read_table(spark, data_dir, table), region_params
        )
        quarantined = write_parquet(violations, files.join(quarantine_dir, table))
        return count_violations(quarantined).select(lit(table).alias("table_name"), "*")

    violation_counts = run_concurrently(
        spark, {table: partial(check_table, table) for table in _CHECKS_BY_TABLE}
    )
    return reduce(DataFrame.unionByName, violation_counts.values())

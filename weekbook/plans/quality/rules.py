"""Row-level data quality rules for the two fact tables. A row can violate multiple rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from weekbook.operators.joins import lookup_join, parameter_lookup
from weekbook.sources.schemas import OPS_MEASURES, PRODUCT_MEASURES, REPORT_KEY
from weekbook.sources.workspace import materialize

EXACT_COPY = "exact_copy"
_DENOMINATOR_COLUMNS = ["revenue", "budget_revenue", "orders", "headcount"]


def ops_breaches(ops: DataFrame, region_params: DataFrame) -> DataFrame:
    """Return ops rows that violate a common rule or have a zero in a denominator column."""
    rules = {
        "zero_divisor": greatest(*[col(name) == 0 for name in _DENOMINATOR_COLUMNS])
    }
    return _find_violations(ops, region_params, REPORT_KEY, OPS_MEASURES, rules)


def product_breaches(product: DataFrame, region_params: DataFrame) -> DataFrame:
    """Return product rows that violate a common rule, have a null category or have more returns than orders."""
    rules = {
        "null_category": col("category").isNull(),
        "returns_over_orders": col("returns") > col("orders"),
    }
    return _find_violations(
        product, region_params, [*REPORT_KEY, "category"], PRODUCT_MEASURES, rules
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count ``bad_rows`` per week and rule. The first occurrence of a row is not counted as a duplicate."""
    bad_row_count = col("copies") - (col("rule") == EXACT_COPY).cast("long")
    return (
        violations.select("week_num", "copies", explode("rules").alias("rule"))
        .groupBy("week_num", "rule")
        .agg(F.sum(bad_row_count).alias("bad_rows"))
    )


def _find_violations(
    facts: DataFrame,
    region_params: DataFrame,
    key_columns: Sequence[str],
    measures: Sequence[str],
    table_rules: Mapping[str, Column],
) -> DataFrame:
    """Return each distinct invalid row with its occurrence count (``copies``) and the ``rules`` it violates.

    Duplicate keys are detected with an aggregation rather than a window, so neither a heavily duplicated row nor
    a key with many versions skews a single task. Only flagged rows are then compared across all columns.
    """
    key_row_count = col("key_rows")
    occurrence_count = col("copies")
    key_counts = facts.groupBy(*key_columns).agg(count("*").alias("key_rows"))
    is_unknown_region = ~col("is_known")
    enriched_keys = parameter_lookup(
        key_counts, region_params.select("region"), "region", source=facts
    )
    flagged_keys = materialize(
        enriched_keys.filter((key_row_count > 1) | is_unknown_region)
    )
    row_rules = {
        "null_measure": greatest(*[col(name).isNull() for name in measures]),
        "negative_measure": least(*measures) < 0,
        "unknown_region": is_unknown_region,
        **table_rules,
    }
    rules = row_rules | {
        EXACT_COPY: occurrence_count > 1,
        "conflicting_key": key_row_count > occurrence_count,
    }
    violated_rules = array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    return (
        lookup_join(facts, flagged_keys, key_columns, nulls_match=True)
        .filter(key_row_count.isNotNull() | greatest(*row_rules.values()))
        .groupBy(*facts.columns, key_row_count, "is_known")
        .agg(count("*").alias("copies"))
        .select(*facts.columns, occurrence_count, violated_rules.alias("rules"))
    )

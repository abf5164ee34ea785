"""Cross-table reconciliation checks. Fact tables are aggregated before they are joined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, regexp_replace, trim, when

from weekbook.operators.periods import latest_period
from weekbook.plans.measures import deduplicate_targets, region_weeks
from weekbook.sources.schemas import REPORT_KEY


def category_reconciliation(ops: DataFrame, product: DataFrame) -> DataFrame:
    """Reconcile category and ops totals per week and region, allowing under one unit of rounding per category row."""

    def aggregate_totals(facts: DataFrame, prefix: str) -> DataFrame:
        return facts.groupBy(*REPORT_KEY).agg(
            count("*").alias(f"{prefix}_rows"),
            F.sum("revenue").alias(f"{prefix}_revenue"),
            F.sum("orders").alias(f"{prefix}_orders"),
        )

    revenue_gap = col("category_revenue") - col("ops_revenue")
    status = (
        when(col("ops_rows") == 0, "no_ops")
        .when(col("category_rows") == 0, "no_categories")
        .when(revenue_gap.isNull(), "unknown")
        .when(F.abs(revenue_gap) < col("category_rows"), "matched")
        .otherwise("mismatched")
    )
    return (
        aggregate_totals(ops, "ops")
        .join(aggregate_totals(product, "category"), REPORT_KEY, "full")
        .fillna(0, ["ops_rows", "category_rows"])
        .select(
            *REPORT_KEY,
            "ops_rows",
            "category_rows",
            "ops_revenue",
            "category_revenue",
            revenue_gap.alias("revenue_gap"),
            (col("category_orders") - col("ops_orders")).alias("orders_gap"),
            status.alias("status"),
        )
    )


def budget_target_reconciliation(ops: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the weeks and regions whose reported budget does not match the target, excluding future weeks."""
    targets_to_date = deduplicate_targets(
        targets.filter(col("week_num") <= latest_period(ops))
    ).withColumn("agreed", lit(True))
    revenue_matches = col("budget_revenue").eqNullSafe(col("revenue_target"))
    orders_match = col("budget_orders").eqNullSafe(col("orders_target"))
    issue = (
        when(col("agreed").isNull(), "no_target")
        .when(col("reports").isNull(), "no_report")
        .when(~(revenue_matches & orders_match), "differs")
    )
    return (
        region_weeks(ops)
        .join(targets_to_date, REPORT_KEY, "full")
        .select(
            *REPORT_KEY,
            issue.alias("issue"),
            "budget_revenue",
            "revenue_target",
            "budget_orders",
            "orders_target",
        )
        .filter(col("issue").isNotNull())
    )


def unlisted_regions(ops: DataFrame, region_params: DataFrame) -> DataFrame:
    """Return regions missing from ``region_params``, with their report count, revenue and a suggested match.

    A known region is suggested only if it is the sole match after normalizing case and extra spaces.
    """
    normalized_region = lower(trim(regexp_replace("region", " +", " "))).alias(
        "spelling"
    )
    suggestions = (
        region_params.groupBy(normalized_region)
        .agg(F.min("region").alias("suggested_region"), count("*").alias("matches"))
        .filter(col("matches") == 1)
    )
    unmatched_regions = (
        ops.groupBy("region")
        .agg(count("*").alias("reports"), F.sum("revenue").alias("revenue"))
        .join(region_params, "region", "left_anti")
    )
    return (
        unmatched_regions.select("*", normalized_region)
        .join(suggestions, "spelling", "left")
        .select(*unmatched_regions.columns, "suggested_region")
    )

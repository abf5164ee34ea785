"""Convert a failing KPI's miss into an amount that is additive across weeks, regions and categories.

Ratios are not additive across regions, but the amount (money or returns) by which they miss a threshold is:
a margin of 36% against a minimum of 38% is a *gap* of 2% of revenue. Each output row has:

- ``gap``: the miss against the company threshold, negative if the row outperforms it;
- ``target_gap``: the miss against the region's agreed target, null if it has none;
- ``base``: the row's volume, measured in the KPI's denominator;
- ``incomplete``: whether an input measure is null, which the company totals treat as zero;
- ``judged``: whether the row is in the verdict's evaluation period. Earlier weeks are only used to count
  consecutive misses, so their ``target_gap`` and ``base`` are null.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    median,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from weekbook.config import Limits
from weekbook.functions import safe_ratio
from weekbook.operators.aggregates import grouped_sum
from weekbook.operators.skew import compute_skew_slices
from weekbook.plans.dashboard.commentary import (
    COST,
    EBITDA,
    GROSS_MARGIN,
    RETURNS,
    REVENUE,
)
from weekbook.plans.measures import deduplicate_targets, region_weeks
from weekbook.sources.schemas import REPORT_KEY

# Allocating revenue to categories sorts each partition several times, so keep partitions small enough to avoid spill.
ROWS_PER_TASK = 250_000


def compute_kpi_gaps(
    verdict: Row, ops: DataFrame, product: DataFrame, targets: DataFrame, limits: Limits
) -> DataFrame:
    """Compute the gap rows for one KPI commentary row, across all weeks."""
    if verdict.kpi == RETURNS:
        gaps = _compute_return_gaps(product, verdict.category, limits).withColumn(
            "judged", lit(True)
        )
    else:
        is_evaluated = col("week_num") == verdict.week_num
        region_totals = region_weeks(ops).join(
            deduplicate_targets(targets.filter(is_evaluated)), REPORT_KEY, "left"
        )
        if verdict.kpi == REVENUE:
            gaps = _compute_revenue_gaps(
                region_totals, product, _estimate_num_partitions(ops, product)
            )
        else:
            gaps = _compute_ratio_gaps(region_totals, verdict, limits)
        gaps = gaps.withColumn("judged", is_evaluated)
    return gaps.select(
        lit(verdict.kpi).alias("kpi"),
        *REPORT_KEY,
        col("category").cast("string"),
        col("gap").cast("double"),
        *[
            when(col("judged"), col(name).cast("double")).alias(name)
            for name in ("target_gap", "base")
        ],
        "incomplete",
        "judged",
    )


def _estimate_num_partitions(ops: DataFrame, product: DataFrame) -> int:
    min_partitions = (ops.count() + product.count()) // ROWS_PER_TASK + 1
    return max(min_partitions, ops.sparkSession.sparkContext.defaultParallelism)


def _flag_incomplete_rows(df: DataFrame, amount: str, base: str) -> DataFrame:
    return df.withColumn("incomplete", col(amount).isNull() | col(base).isNull())


def _compute_return_gaps(
    product: DataFrame, category: str, limits: Limits
) -> DataFrame:
    """Compute returns in excess of the threshold for the category named in the commentary."""
    sales = product.filter(col("category") == category)
    totals = _flag_incomplete_rows(
        grouped_sum(sales, [*REPORT_KEY, "category"], ["orders", "returns"]),
        "returns",
        "orders",
    )
    orders = zeroifnull("orders")
    gap = zeroifnull("returns") - orders * limits.high_return_pct / 100
    return totals.withColumns({"gap": gap, "target_gap": lit(None), "base": orders})


def _compute_ratio_gaps(
    region_totals: DataFrame, verdict: Row, limits: Limits
) -> DataFrame:
    """Compute margin or unit cost gaps. Costs are not reported by category, so ``category`` is null."""
    too_high = verdict.metric > limits.gross_margin_high_pct
    margin_limit = (
        limits.gross_margin_high_pct if too_high else limits.gross_margin_low_pct
    )
    amount, base, limit, target, is_upper_bound = {
        GROSS_MARGIN: (
            "gross_profit",
            "revenue",
            margin_limit / 100,
            col("gpm_target_pct") / 100,
            too_high,
        ),
        EBITDA: (
            "ebitda",
            "revenue",
            limits.ebitda_margin_pct / 100,
            col("ebitda_target_pct") / 100,
            False,
        ),
        COST: ("fulfillment_cost", "orders", limits.high_cost, col("cpo_target"), True),
    }[verdict.kpi]
    if verdict.kpi == GROSS_MARGIN and too_high:
        # A region's margin target is a lower bound, so it does not apply when the margin is too high.
        target = lit(None)

    def compute_gap(threshold: float | Column) -> Column:
        excess = zeroifnull(amount) - zeroifnull(base) * threshold
        return excess if is_upper_bound else -excess

    return _flag_incomplete_rows(region_totals, amount, base).withColumns(
        {
            "category": lit(None),
            "gap": compute_gap(limit),
            "target_gap": compute_gap(target),
            "base": zeroifnull(base),
        }
    )


def _build_weekly_revenue_map(product: DataFrame, num_partitions: int) -> DataFrame:
    """Build a week-to-revenue map for each region and category, partitioned by region."""
    keys = [*REPORT_KEY, "category"]
    sales = product.filter(col("category").isNotNull() & (col("revenue") > 0)).select(
        *keys, "revenue"
    )
    # Pre-aggregating adds a second shuffle, which is only worthwhile when the data is skewed by region.
    if compute_skew_slices(sales, ["region"]):
        sales = grouped_sum(sales, keys, ["revenue"])
    return (
        grouped_sum(sales.repartition(num_partitions, "region"), keys, ["revenue"])
        .groupBy("region", "category")
        .agg(
            map_from_entries(collect_list(struct("week_num", "revenue"))).alias(
                "by_week"
            )
        )
    )


def _compute_revenue_gaps(
    region_totals: DataFrame, product: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute the revenue shortfall against budget by category.

    Budgets have no category breakdown, so a region's budget is allocated by its baseline category mix and
    its revenue by that week's mix. The baseline uses median shares so that outlier weeks do not distort it.
    Category gaps sum to the region's gap even when the two fact tables do not reconcile.
    """
    report_window = Window.partitionBy(*REPORT_KEY)

    def share_of(amount: str) -> Column:
        return safe_ratio(zeroifnull(amount), F.sum(amount).over(report_window))

    baseline_share = col("usual")
    budget = zeroifnull("budget_revenue") * baseline_share
    revenue = zeroifnull("revenue") * coalesce("share", baseline_share)
    return (
        _flag_incomplete_rows(region_totals, "revenue", "budget_revenue")
        .repartition(num_partitions, "region")
        .join(_build_weekly_revenue_map(product, num_partitions), "region", "left")
        .withColumn("sold", try_element_at("by_week", "week_num"))
        .withColumn("share", share_of("sold"))
        .withColumn(
            "median", median("share").over(Window.partitionBy("region", "category"))
        )
        .withColumn(
            "usual",
            coalesce(share_of("median"), "share", 1 / count("*").over(report_window)),
        )
        .withColumns(
            {
                "gap": budget - revenue,
                "target_gap": col("revenue_target") * baseline_share - revenue,
                "base": budget,
            }
        )
    )

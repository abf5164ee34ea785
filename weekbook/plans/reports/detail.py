"""Row-level regional reports and the category report.

Input rows are not deduplicated, so a week or region can have any number of rows. Ranks and rolling means
use skew-resistant operators that split large groups across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weekbook.config import DEFAULT_LIMITS, ROLLING_WEEKS, Limits
from weekbook.functions import (
    mean_of_hundredths,
    round_half_up,
    safe_ratio,
    threshold_band,
)
from weekbook.operators.aggregates import sum_columns
from weekbook.operators.ordering import sort_rows, top_one
from weekbook.operators.ranking import multi_rank, rank_within
from weekbook.operators.trends import rolling_mean
from weekbook.plans.measures import (
    category_order_value,
    gross_profit,
    return_rate_pct,
    row_ratio,
)
from weekbook.sources.schemas import REPORT_KEY

# Display labels for the cost per order bands in the ranking.
HIGH_COST = "🔴 High"
MEDIUM_COST = "🟡 Medium"
LOW_COST = "✅ Low"

_REPORT_ID_COLUMNS = ["week_num", "week_start", "region"]


def gross_margin_trend(ops: DataFrame, n: int = ROLLING_WEEKS) -> DataFrame:
    """Compute each report's gross margin and the rolling mean over the region's last ``n`` reports."""
    margins = ops.select(
        *_REPORT_ID_COLUMNS, safe_ratio(gross_profit(), "revenue", 100).alias("margin")
    )
    return rolling_mean(
        margins, "margin", ["region"], ["week_num", "margin"], n, sort_by=REPORT_KEY
    ).select(
        *_REPORT_ID_COLUMNS,
        round_half_up("margin").alias("gpm_pct"),
        round_half_up("rolling_mean").alias(f"rolling_{n}wk_gpm"),
    )


def headcount_productivity(ops: DataFrame, n: int = ROLLING_WEEKS) -> DataFrame:
    """Compute each report's revenue per employee and the rolling mean over the region's last ``n`` reports."""
    reports = ops.select(*_REPORT_ID_COLUMNS, "revenue", "headcount")
    revenue_per_head = safe_ratio("revenue", "headcount")
    order_columns = ["week_num", "revenue", "headcount"]
    return rolling_mean(
        reports, revenue_per_head, ["region"], order_columns, n, sort_by=REPORT_KEY
    ).select(
        *reports.columns,
        round_half_up(revenue_per_head, 0).alias("rev_per_hc"),
        round_half_up("rolling_mean", 0).alias("rolling_rev_per_hc"),
    )


def cost_per_order_ranking(
    ops: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Rank each week's reports by cost per order, highest first. The rank and flag use the unrounded value."""
    reports = ops.select(*_REPORT_ID_COLUMNS, "orders", "fulfillment_cost")
    cost_per_order = safe_ratio("fulfillment_cost", "orders")
    flag_rules = [
        (">", limits.high_cost, HIGH_COST),
        (">", limits.medium_cost, MEDIUM_COST),
    ]
    return rank_within(
        reports, ["week_num"], cost_per_order, "cost_rank", sort=True
    ).select(
        *reports.columns,
        round_half_up(cost_per_order).alias("cost_per_order"),
        "cost_rank",
        threshold_band(cost_per_order, flag_rules, LOW_COST).alias("cost_flag"),
    )


def latest_region_scorecard(ops: DataFrame) -> DataFrame:
    """Rank the latest week's reports by revenue and by gross margin rounded to two decimals."""
    latest_week, n_rows = top_one(
        ops.groupBy("week_num").count(), "week_num"
    ).first() or (None, 0)
    latest_reports = ops.filter(col("week_num") == latest_week).select(
        "region",
        "revenue",
        row_ratio("gpm_pct").alias("gpm_pct"),
        row_ratio("ebitda_margin_pct").alias("ebitda_margin_pct"),
        "orders",
        row_ratio("cost_per_order").alias("cost_per_order"),
        row_ratio("budget_var_pct").alias("vs_budget_pct"),
    )
    rank_columns = {"revenue_rank": "revenue", "profitability_rank": "gpm_pct"}
    return multi_rank(
        latest_reports, rank_columns, sort_by="revenue_rank", n_rows=n_rows
    )


def category_returns(product: DataFrame) -> DataFrame:
    """List categories by return rate, highest first. Order value is the unweighted mean of the row-level values."""
    category_totals = product.groupBy("category").agg(
        *sum_columns("orders", "returns", "revenue"),
        mean_of_hundredths(category_order_value(), rounded=True).alias(
            "avg_order_value"
        ),
    )
    report = category_totals.select(
        "category",
        col("orders").alias("total_orders"),
        col("returns").alias("total_returns"),
        return_rate_pct().alias("return_rate_pct"),
        col("revenue").alias("total_revenue"),
        "avg_order_value",
    )
    return sort_rows(report, ["-return_rate_pct", "category"])

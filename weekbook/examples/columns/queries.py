"""Usage examples for the column functions in ``weekbook.functions``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from weekbook import functions as fn
from weekbook.plans.measures import gross_profit
from weekbook.sources.schemas import REPORT_KEY
from weekbook.sources.tables import read_table


def _select_per_report(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return read_table(spark, data_dir, "weekly_ops").select(
        *REPORT_KEY, *fn.named(columns)
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounts as a percentage of each report's revenue; null if revenue is zero or null."""
    return _select_per_report(
        spark, data_dir, discount_pct=fn.safe_ratio("discount", "revenue", 100)
    )


def floored_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute marketing spend per order. A report with zero orders returns its full spend."""
    return _select_per_report(
        spark,
        data_dir,
        marketing_per_order=fn.floored_ratio("marketing_spend", "orders"),
    )


def truncate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders per employee, truncated to an integer."""
    return _select_per_report(
        spark,
        data_dir,
        orders_per_head=fn.truncate_count(fn.safe_ratio("orders", "headcount")),
    )


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operating expense per employee, using the rounding convention for reports."""
    return _select_per_report(
        spark,
        data_dir,
        opex_per_head=fn.round_half_up(fn.safe_ratio("opex", "headcount")),
    )


def round_scaled_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue in thousands, using the rounding convention for charts."""
    return _select_per_report(
        spark, data_dir, revenue_k=fn.round_scaled_even(col("revenue") / 1000)
    )


def round_exact_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute marketing spend as a percentage of revenue, using the rounding convention for stored ratios."""
    return _select_per_report(
        spark,
        data_dir,
        marketing_pct=fn.round_exact_even(fn.percent_of("marketing_spend", "revenue")),
    )


def threshold_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report as large, medium or small by order count."""
    size = fn.threshold_band(
        "orders", [(">=", 10_000, "large"), (">=", 1_000, "medium")], "small"
    )
    return _select_per_report(spark, data_dir, size=size)


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report's gross margin as below, within or above the 38-42% range."""
    margin = fn.safe_ratio(gross_profit(), "revenue", 100)
    return _select_per_report(
        spark, data_dir, margin_standing=fn.range_check(margin, 38, 42)
    )


def linear_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each report's revenue to week 1 by dividing out the planned growth."""
    return _select_per_report(
        spark, data_dir, week_one_revenue=col("revenue") / fn.linear_growth("week_num")
    )


def week_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's due date: the Monday after its reporting week."""
    return _select_per_report(
        spark, data_dir, due_on=fn.week_start_date(col("week_num") + 1)
    )


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's revenue as a currency string, both in full and in millions."""
    in_full = fn.format_money("revenue", 0, grouped=True)
    in_millions = fn.format_money("revenue", 2, millions=True)
    return _select_per_report(spark, data_dir, in_full=in_full, in_millions=in_millions)


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's order variance from budget as a signed percentage."""
    variance = fn.percent_change("orders", "budget_orders")
    return _select_per_report(
        spark, data_dir, orders_variance=fn.format_percent(variance, signed=True)
    )


def format_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's order count with thousands separators."""
    return _select_per_report(spark, data_dir, orders_text=fn.format_count("orders"))


def text_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a title for each report from a template."""
    title = fn.text_template("{region}, {week} from {week_start}", week=fn.week_label())
    return _select_per_report(spark, data_dir, title=title)


def trend_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's revenue variance from budget as an arrow and a percentage."""
    return _select_per_report(
        spark,
        data_dir,
        against_budget=fn.trend_marker("revenue", "budget_revenue", "%"),
    )


def marker_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report's orders-versus-budget trend marker as good, bad or neutral."""
    return _select_per_report(
        spark, data_dir, tone=fn.marker_tone(fn.trend_marker("orders", "budget_orders"))
    )

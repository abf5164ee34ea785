"""KPI cards, formatted tables and chart series built from the dashboard summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, struct, when

from weekbook.config import CURRENCY, DEFAULT_LIMITS, Limits
from weekbook.functions import (
    format_count,
    format_money,
    format_percent,
    marker_tone,
    percent_of,
    round_exact_even,
    round_scaled_even,
    text_template,
    threshold_band,
    trend_marker,
    week_label,
)
from weekbook.operators.ordering import sort_rows
from weekbook.operators.trends import latest_vs_previous, period_change
from weekbook.plans.dashboard.verdicts import build_verdicts
from weekbook.plans.measures import classify_return_risk


def _build_flag_columns(
    variance_pct_col: str, cost_per_order_col: str, limits: Limits
) -> list[Column]:
    return [
        threshold_band(variance_pct_col, [(">=", 0, "good")], "bad").alias(
            "budget_flag"
        ),
        threshold_band(
            cost_per_order_col, [(">", limits.high_cost, "bad")], "good"
        ).alias("cost_flag"),
    ]


def _build_kpi_card(
    label: str, value: Column, subtitle: Column, is_good: Column | None = None
) -> Column:
    accent = lit("fixed") if is_good is None else when(is_good, "good").otherwise("bad")
    return struct(
        lit(label).alias("label"),
        value.alias("value_text"),
        subtitle.alias("subtitle"),
        accent.alias("accent"),
    )


def _format_wow_trend(metric_col: str, unit: str | None = None) -> Column:
    return text_template(
        "{marker} WoW", marker=trend_marker(metric_col, f"previous_{metric_col}", unit)
    )


def _choose_by_verdict(verdict: Column, if_good: str, if_bad: str) -> Column:
    return when(verdict, if_good).otherwise(if_bad)


def kpi_cards(
    weekly_summary: DataFrame, limits: Limits = DEFAULT_LIMITS, currency: str = CURRENCY
) -> DataFrame:
    """Build the six KPI cards for the latest week. Trend subtitles are null if there is only one week."""
    verdicts = build_verdicts(limits)
    # Card subtitles and labels, as displayed on the dashboard.
    margin_note = lit(
        f"Target: {limits.gross_margin_low_pct:g}–{limits.gross_margin_high_pct:g}%"
    )
    budget_note = _choose_by_verdict(verdicts.budget, "Above plan ✓", "Below plan ✗")
    cost_note = _choose_by_verdict(
        verdicts.cost, "✓ Within limit", f"⚠ Above {currency}{limits.high_cost:g} limit"
    )
    cards = array(
        _build_kpi_card(
            "WEEKLY REVENUE",
            format_money("revenue", millions=True, currency=currency),
            _format_wow_trend("revenue", "%"),
        ),
        _build_kpi_card(
            "GROSS MARGIN",
            format_percent("gpm_pct"),
            margin_note,
            verdicts.gross_margin,
        ),
        _build_kpi_card(
            "EBITDA MARGIN",
            format_percent("ebitda_pct"),
            _format_wow_trend("ebitda_pct", "pp"),
        ),
        _build_kpi_card(
            "VS BUDGET",
            format_percent("budget_var_pct", signed=True),
            budget_note,
            verdicts.budget,
        ),
        _build_kpi_card(
            "COST / ORDER",
            format_money("cpo", currency=currency),
            cost_note,
            verdicts.cost,
        ),
        _build_kpi_card(
            "TOTAL ORDERS",
            format_count("total_orders"),
            _format_wow_trend("total_orders"),
        ),
    )
    return (
        latest_vs_previous(
            weekly_summary, "week_num", ["revenue", "ebitda_pct", "total_orders"]
        )
        .select(posexplode(cards).alias("index", "card"))
        .select(
            (col("index") + 1).alias("position"),
            "card.*",
            marker_tone("card.subtitle").alias("tone"),
        )
    )


def weekly_kpi_table(
    weekly_summary: DataFrame, limits: Limits = DEFAULT_LIMITS, currency: str = CURRENCY
) -> DataFrame:
    """Format the weekly KPIs for display, with flags for budget variance and cost per order."""
    return weekly_summary.select(
        "week_num",
        text_template("{week}  {week_start}", week=week_label()).alias("week_label"),
        format_money("revenue", 2, millions=True, currency=currency).alias(
            "revenue_text"
        ),
        format_percent("budget_var_pct", 2, signed=True).alias("variance_text"),
        format_percent("gpm_pct").alias("gpm_text"),
        format_percent("ebitda_pct").alias("ebitda_text"),
        format_money("cpo", currency=currency).alias("cpo_text"),
        format_count("total_orders").alias("orders_text"),
        *_build_flag_columns("budget_var_pct", "cpo", limits),
    ).orderBy("week_num")


def region_scorecard_table(
    scorecard: DataFrame, limits: Limits = DEFAULT_LIMITS, currency: str = CURRENCY
) -> DataFrame:
    """Format the region scorecard for display, sorted by revenue descending, with budget and cost flags."""
    return sort_rows(scorecard, ["-revenue", "region"]).select(
        "region",
        format_money("revenue", millions=True, currency=currency).alias("revenue_text"),
        format_percent("gpm_pct").alias("gpm_text"),
        format_percent("ebitda_pct").alias("ebitda_text"),
        format_count("orders").alias("orders_text"),
        format_money("cost_per_order", currency=currency).alias("cpo_text"),
        format_percent("budget_var", signed=True).alias("variance_text"),
        *_build_flag_columns("budget_var", "cost_per_order", limits),
    )


def category_risk_table(
    categories: DataFrame, limits: Limits = DEFAULT_LIMITS, currency: str = CURRENCY
) -> DataFrame:
    """Format the category summary for display, sorted by return rate descending, with a risk band."""
    return sort_rows(categories, ["-return_rate_pct", "category"]).select(
        "category",
        format_count("orders").alias("orders_text"),
        format_count("returns").alias("returns_text"),
        format_percent("return_rate_pct", 2).alias("rate_text"),
        format_money("revenue", millions=True, currency=currency).alias("revenue_text"),
        classify_return_risk("return_rate_pct", limits).alias("risk"),
    )


def revenue_budget_series(weekly_summary: DataFrame) -> DataFrame:
    """Build the bar chart series: revenue and budget in millions, and week-over-week growth."""
    return (
        period_change(weekly_summary, "revenue", "week_num")
        .select(
            "week_num",
            week_label().alias("week_label"),
            round_scaled_even(col("revenue") / 1e6).alias("actual_m"),
            round_scaled_even(col("budget") / 1e6).alias("budget_m"),
            round_exact_even(percent_of("change", "previous")).alias("wow_growth_pct"),
        )
        .orderBy("week_num")
    )


def margin_series(weekly_summary: DataFrame) -> DataFrame:
    """Build the line chart series: gross margin, EBITDA margin and operating expense ratio."""
    return weekly_summary.select(
        "week_num",
        week_label().alias("week_label"),
        "gpm_pct",
        "ebitda_pct",
        "opex_pct",
    ).orderBy("week_num")

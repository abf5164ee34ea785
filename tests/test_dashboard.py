import re
from dataclasses import replace

import pytest
from pyspark.sql import Row

from tests.support import assert_same_rows, collect_column, get_physical_plan, rows
from tests.tables import make_df, report
from weekbook.config import Limits
from weekbook.plans.dashboard import commentary, display, gaps, summaries
from weekbook.plans.dashboard.root_cause import kpi_root_cause_search
from weekbook.sources.tables import read_tables

# Every KPI in this report is exactly at its threshold.
REPORT_AT_THRESHOLDS = {
    "revenue": 1_000_000,
    "budget_revenue": 1_000_000,
    "cogs": 620_000,
    "opex": 230_000,
    "fulfillment_cost": 52_000,
    "orders": 1000,
}


def master(spark, *reports):
    return summaries.weekly_master(make_df(spark, "weekly_ops", list(reports)))


def categories(spark, **returns):
    sales_rows = [
        report(1, category=name, orders=10_000, returns=count)
        for name, count in returns.items()
    ]
    return summaries.category_summary(
        make_df(spark, "product_data", [*sales_rows, report(1, orders=1, returns=1)])
    )


def test_cards_compare_latest_week_with_previous_available_week(spark):
    overrides = {
        "revenue": 1_100_000,
        "budget_revenue": 1_200_000,
        "fulfillment_cost": 52_010,
    }
    latest_report = report(7, **REPORT_AT_THRESHOLDS | overrides)
    assert rows(
        display.kpi_cards(
            master(spark, report(2, **REPORT_AT_THRESHOLDS), latest_report)
        )
    ) == [
        (1, "WEEKLY REVENUE", "₹1.1M", "▲ 10.0% WoW", "fixed", "good"),
        (2, "GROSS MARGIN", "43.6%", "Target: 38–42%", "bad", "neutral"),
        (3, "EBITDA MARGIN", "22.7%", "▲ 7.7pp WoW", "fixed", "good"),
        (4, "VS BUDGET", "-8.3%", "Below plan ✗", "bad", "bad"),
        (5, "COST / ORDER", "₹52.0", "⚠ Above ₹52 limit", "bad", "bad"),
        (6, "TOTAL ORDERS", "1,000", "▼ WoW", "fixed", "bad"),
    ]


def test_single_week_has_no_trend_and_checks_thresholds_after_rounding(spark):
    near_thresholds = REPORT_AT_THRESHOLDS | {
        "fulfillment_cost": 52_001,
        "revenue": 999_999,
    }
    cards_df = display.kpi_cards(master(spark, report(1, **near_thresholds)))
    assert collect_column(cards_df, "subtitle") == [
        None,
        "Target: 38–42%",
        None,
        "Above plan ✓",
        "✓ Within limit",
        None,
    ]
    assert collect_column(cards_df, "value_text")[3] == "+0.0%"


def test_cards_handle_null_metrics(spark):
    cards_df = display.kpi_cards(
        master(spark, report(1, **REPORT_AT_THRESHOLDS), report(2))
    )
    assert set(collect_column(cards_df, "value_text")) == {None}
    assert collect_column(cards_df, "subtitle") == [
        None,
        "Target: 38–42%",
        None,
        "Below plan ✗",
        "⚠ Above ₹52 limit",
        None,
    ]
    assert collect_column(cards_df, "tone") == [
        "neutral",
        "neutral",
        "neutral",
        "bad",
        "bad",
        "neutral",
    ]
    assert collect_column(cards_df, "accent") == [
        "fixed",
        "bad",
        "fixed",
        "bad",
        "bad",
        "fixed",
    ]


def test_display_text_applies_double_rounding(spark):
    kpi_df = display.weekly_kpi_table(
        master(spark, report(7, fulfillment_cost=477_485, orders=10_000))
    )
    assert rows(kpi_df, "week_label", "cpo_text") == [("W7  2024-02-12", "₹47.8")]
    assert rows(kpi_df, "budget_flag", "cost_flag") == [("bad", "good")]


def test_risk_bands_exclude_lower_bound(spark):
    risk_df = display.category_risk_table(
        categories(spark, a=1001, b=1000, c=501, d=500, e=None)
    )
    assert collect_column(risk_df, "risk") == [
        "high",
        "high",
        "medium",
        "medium",
        "low",
        "low",
    ]


def test_commentary_treats_threshold_as_good_and_breaks_ties_by_name(spark):
    weekly_df = master(spark, report(1), report(3, **REPORT_AT_THRESHOLDS))
    comments_df = commentary.kpi_commentary(
        weekly_df, categories(spark, b=1000, B=1000)
    )
    assert rows(
        comments_df,
        "position",
        "week_num",
        "kpi",
        "metric",
        "good",
        "action_code",
        "category",
    ) == [
        (1, 3, "Revenue vs Budget", 0, True, "maintain", None),
        (2, 3, "Gross Profit Margin", 38, True, "maintain", None),
        (3, 3, "Cost per Order", 52, True, "maintain", None),
        (4, 3, "EBITDA Margin", 15, True, "maintain", None),
        (5, 3, "Category Returns", 10, True, "review_category", "B"),
    ]
    expected_values = ["+0.00%", "38.00%", "₹52.00", "15.00%", "10.00%"]
    assert all(
        value in text
        for value, text in zip(
            expected_values, collect_column(comments_df, "observation"), strict=True
        )
    )


def test_commentary_recommends_action_just_past_each_threshold(spark):
    measures = REPORT_AT_THRESHOLDS | {
        "budget_revenue": 1_000_100,
        "cogs": 620_100,
        "fulfillment_cost": 52_010,
    }
    comments_df = commentary.kpi_commentary(
        master(spark, report(1, **measures)), categories(spark, a=1001)
    )
    action_codes = [
        "investigate_demand",
        "review_cogs",
        "escalate_logistics",
        "review_opex",
        "review_category",
    ]
    assert rows(comments_df, "good", "action_code") == [
        (False, code) for code in action_codes
    ]
    assert all(collect_column(comments_df, "action_text"))


@pytest.mark.parametrize(
    ("cogs", "code"), [(580_000, "maintain"), (579_900, "validate_pricing")]
)
def test_commentary_flags_gross_margin_above_upper_bound(spark, cogs, code):
    comments_df = commentary.kpi_commentary(
        master(spark, report(1, revenue=1e6, cogs=cogs)), categories(spark)
    )
    assert collect_column(comments_df, "action_code")[1] == code


def test_commentary_uses_custom_fallback_text_for_null_metrics(spark):
    templates = {
        kpi: replace(template, no_figure="Unbekannt.")
        for kpi, template in commentary.DEFAULT_TEMPLATES.items()
    }
    comments_df = commentary.kpi_commentary(
        master(spark, report(1)), categories(spark, a=None), wording=templates
    )
    assert (
        rows(comments_df, "metric", "good", "category", "observation")
        == [(None, False, None, "Unbekannt.")] * 5
    )


def run_root_cause_search(
    spark,
    spoil_report=lambda week, region: {},
    spoil_sales=lambda week, region, category: {},
    weeks=6,
):
    """Run the root cause search on twelve healthy regions, applying per-row overrides from the two callbacks."""
    baseline_ops = REPORT_AT_THRESHOLDS | {"cogs": 600_000}
    keys = [(week, f"R{n}") for week in range(1, weeks + 1) for n in range(12)]
    baseline_sales = {"revenue": 500_000, "orders": 500, "returns": 45}
    ops = [report(*key, **baseline_ops | spoil_report(*key)) for key in keys]
    product = [
        report(*key, category=c, **baseline_sales | spoil_sales(*key, c))
        for key in keys
        for c in ("Mats", "Toys")
    ]
    targets = [report(*key, revenue_target=1e6, cpo_target=90) for key in keys]
    tables = {"weekly_ops": ops, "product_data": product, "region_targets": targets}
    return kpi_root_cause_search(
        *[make_df(spark, name, table) for name, table in tables.items()]
    )


def test_healthy_week_returns_no_causes_with_same_schema(spark):
    healthy_df = run_root_cause_search(spark)
    assert healthy_df.count() == 0
    assert (
        healthy_df.dtypes
        == run_root_cause_search(spark, lambda week, region: {"orders": 900}).dtypes
    )


def test_detects_category_that_stopped_selling_in_one_region(spark):
    halved_measures = {"revenue": 500_000, "cogs": 300_000, "opex": 115_000}
    cause, remainder = run_root_cause_search(
        spark,
        lambda week, region: halved_measures if region == "R3" and week > 4 else {},
        lambda week, region, category: (
            {"revenue": 0} if (region, category) == ("R3", "Toys") and week > 4 else {}
        ),
    ).collect()
    assert (cause.kpi, cause.region, cause.category) == (
        "Revenue vs Budget",
        "R3",
        "Toys",
    )
    assert (cause.gap, cause.share_pct, cause.weeks_running) == (500_000, 100, 2)
    assert cause.explanation.startswith(
        "Toys in R3 was ₹500,000 short of budget in week 6"
    )
    assert remainder.is_remainder and remainder.gap == 0


def test_high_cost_regions_are_ranked_and_compared_with_regional_targets(spark):
    costs = {"R5": {"fulfillment_cost": 112_000}, "R9": {"fulfillment_cost": 72_000}}
    causes_df = run_root_cause_search(spark, lambda week, region: costs.get(region, {}))
    assert rows(causes_df, "kpi", "position", "region", "share_pct", "target_gap")[
        :2
    ] == [
        ("Cost per Order", 1, "R5", 75, 22_000),
        ("Cost per Order", 2, "R9", 25, -18_000),
    ]


def test_long_miss_streak_is_counted_from_first_week(spark):
    cause = run_root_cause_search(
        spark,
        lambda week, region: {"orders": 900} if region == "R2" and week > 5 else {},
        weeks=35,
    ).first()
    assert (
        cause.weeks_running == 30
        and "That makes 30 weeks in a row." in cause.explanation
    )


def test_null_kpi_explanation_names_missing_measure(spark):
    (cause,) = run_root_cause_search(
        spark, lambda week, region: {"fulfillment_cost": None} if week == 6 else {}
    ).collect()
    assert (cause.kpi, cause.gap) == ("Cost per Order", None)
    assert cause.explanation.startswith("Week 6 has no fulfilment cost, so")


def test_detects_single_week_spike_in_returns(spark):
    overrides = {(2, "Mats"): {"returns": 200}}
    causes_df = run_root_cause_search(
        spark,
        spoil_sales=lambda week, region, category: overrides.get((week, category), {}),
    )
    top_cause = rows(causes_df, "kpi", "region", "category", "first_week", "last_week")[
        0
    ]
    assert top_cause == ("Category Returns", None, "Mats", 2, 2)


def test_null_revenue_is_attributed_to_missing_data(spark):
    cause = run_root_cause_search(
        spark,
        lambda week, region: {"revenue": None} if (week, region) == (6, "R1") else {},
    ).first()
    assert (cause.region, cause.category, cause.missing_data_gap) == (
        "R1",
        None,
        1_000_000,
    )
    assert "not reported" in cause.explanation


@pytest.mark.parametrize("cogs", [500_000, 700_000])
def test_uniform_miss_is_attributed_entirely_to_remainder(spark, cogs):
    causes_df = run_root_cause_search(spark, lambda week, region: {"cogs": cogs})
    assert set(rows(causes_df, "is_remainder", "share_pct")) == {(True, 100)}
    assert min(collect_column(causes_df, "gap")) > 0


def test_causes_sum_to_each_kpi_gap_on_edge_case_tables(spark, awkward_dir):
    ops_df, product_df, targets_df = read_tables(
        spark, awkward_dir, "weekly_ops", "product_data", "region_targets"
    )
    latest_week = summaries.weekly_master(ops_df).collect()[-1]
    expected_gaps = {
        "Revenue vs Budget": latest_week.budget - latest_week.revenue,
        "Gross Profit Margin": 0.9 * latest_week.revenue - latest_week.gross_profit,
        "Cost per Order": latest_week.fulfillment_cost - latest_week.total_orders,
        "EBITDA Margin": 0.9 * latest_week.revenue - latest_week.ebitda,
    }
    unattainable_limits = Limits(
        gross_margin_low_pct=90,
        gross_margin_high_pct=95,
        ebitda_margin_pct=90,
        high_cost=1,
        high_return_pct=100,
    )
    causes_df = kpi_root_cause_search(
        ops_df, product_df, targets_df, unattainable_limits
    )
    assert dict(rows(causes_df.groupBy("kpi").sum("gap"))) == pytest.approx(
        expected_gaps, abs=0.05
    )
    assert all(collect_column(causes_df, "explanation"))


def compute_revenue_gaps(spark, copies=1):
    """Compute revenue gaps for forty regions over three weeks, splitting each R0 sales row into `copies` rows."""
    keys = [(week, f"R{n}") for week in (1, 2, 3) for n in range(40)]
    num_splits = {key: copies if key[1] == "R0" else 1 for key in keys}
    tables = {
        "weekly_ops": [report(*key, revenue=80, budget_revenue=100) for key in keys],
        "product_data": [
            report(*key, category=category, revenue=1000 / num_splits[key])
            for key in keys
            for category in ["Mats", "Toys"] * num_splits[key]
        ],
        "region_targets": [report(*key, revenue_target=90) for key in keys],
    }
    input_dfs = [make_df(spark, name, table) for name, table in tables.items()]
    return gaps.compute_kpi_gaps(
        Row(kpi=commentary.REVENUE, week_num=3), *input_dfs, Limits()
    )


def find_category_shuffles(df):
    return re.findall(r"hashpartitioning\([^)]*category", get_physical_plan(df))


def test_sales_are_shuffled_once_into_bounded_partitions(
    spark, no_broadcast, default_floor, monkeypatch
):
    assert not find_category_shuffles(compute_revenue_gaps(spark))
    monkeypatch.setattr(gaps, "ROWS_PER_TASK", 10)
    gaps_df = compute_revenue_gaps(spark)
    assert gaps_df.rdd.getNumPartitions() > 36
    expected = [(1, 10, None, None), (2, 10, None, None), (3, 10, 5, 50)] * 80
    assert_same_rows(gaps_df.select("week_num", "gap", "target_gap", "base"), expected)


def test_skewed_region_sales_are_pre_aggregated(spark, no_broadcast):
    skewed_df = compute_revenue_gaps(spark, copies=500)
    assert find_category_shuffles(skewed_df)
    assert_same_rows(skewed_df, compute_revenue_gaps(spark))

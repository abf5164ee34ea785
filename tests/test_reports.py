"""Tests for report boundary conditions and row ordering."""

import pytest

from tests.support import assert_same_rows, collect_column, connect_duckdb, rows
from tests.tables import make_df, region, report, make_sale_event
from weekbook.config import Limits
from weekbook.operators.joins import UnknownKeyError
from weekbook.plans.facts import row_metrics
from weekbook.plans.planning import formula, sales
from weekbook.plans.reports import company, detail
from weekbook.sources.schemas import CATEGORY_FACTS, OPS_FACTS
from weekbook.sources.tables import read_tables

SORT_KEYS_BY_QUERY = {
    **dict.fromkeys(
        "weekly_kpi_summary revenue_vs_budget revenue_growth rolling_revenue ebitda_margin_trend weekly_master "
        "weekly_summary_view weekly_summary_preview weekly_kpi_table revenue_budget_series margin_series".split(),
        ("week_num",),
    ),
    "gross_margin_trend": ("week_num", "region"),
    "headcount_productivity": ("week_num", "region"),
    "cost_per_order_ranking": ("week_num", "cost_rank"),
    "latest_region_scorecard": ("revenue_rank",),
    "region_revenue_ranking": ("position",),
    "category_returns": ("return_rate_pct",),
    "category_summary": ("return_rate_pct",),
    "category_risk_table": ("category",),
    "region_scorecard": ("revenue",),
    "region_scorecard_table": ("region",),
}


def test_plan_status_uses_unrounded_variance(spark):
    cases = [(102_000, 1e5), (101_999, 1e5), (98_000, 1e5), (97_999, 1e5), (5, 0)]
    ops = make_df(
        spark,
        "weekly_ops",
        [report(n + 1, revenue=r, budget_revenue=b) for n, (r, b) in enumerate(cases)],
    )
    on_plan = "⚠️ On Plan"
    assert rows(company.revenue_vs_budget(ops), "variance_pct", "status") == [
        (2, "✅ Above Plan"),
        (2, on_plan),
        (-2, on_plan),
        (-2, "🔴 Below Plan"),
        (None, "🔴 Below Plan"),
    ]
    assert (
        collect_column(
            company.revenue_vs_budget(ops, Limits(plan_tolerance_pct=3)), "status"
        )[:4]
        == [on_plan] * 4
    )


def test_cost_rank_leaves_gaps_after_ties_and_puts_nulls_last(spark):
    cases = [
        (52_001, 1000),
        (52_000, 1000),
        (52, 1),
        (46_001, 1000),
        (46_000, 1000),
        (9, 0),
        (None, 5),
    ]
    ops = make_df(
        spark,
        "weekly_ops",
        [report(1, fulfillment_cost=cost, orders=orders) for cost, orders in cases],
    )
    ranking = detail.cost_per_order_ranking(ops)
    assert collect_column(ranking, "cost_rank") == [1, 2, 2, 4, 5, 6, 6]
    assert collect_column(ranking, "cost_flag") == [
        "🔴 High",
        *["🟡 Medium"] * 3,
        *["✅ Low"] * 3,
    ]


def test_rolling_mean_and_deviation_are_rounded_independently(spark):
    ops = make_df(spark, "weekly_ops", [report(1, revenue=10), report(2, revenue=11)])
    assert rows(
        company.rolling_revenue(ops), "rolling_4wk_avg", "deviation_from_avg"
    ) == [(10, 0), (11, 1)]


def test_kpi_summary_uses_mean_headcount_and_row_level_profit(spark):
    reports = [
        report(1, "A", revenue=1000, cogs=600, headcount=10),
        report(1, "B", revenue=1000, headcount=10),
    ]
    summary = company.weekly_kpi_summary(make_df(spark, "weekly_ops", reports))
    assert rows(summary, "rev_per_headcount", "gross_profit", "gpm_pct", "ebitda") == [
        (200, 400, 20, None)
    ]


def test_inconsistent_week_start_does_not_split_week(spark):
    reports = [report(1, revenue=1), report(2, revenue=2) | {"week_num": 1}]
    assert rows(
        company.weekly_kpi_summary(make_df(spark, "weekly_ops", reports)),
        "week_num",
        "revenue",
    ) == [(1, 3)]


def test_scorecard_ranks_rounded_margins_and_excludes_regions_missing_latest_week(
    spark,
):
    reports = [
        report(2, "A", revenue=1e6, cogs=600_001),
        report(2, "B", revenue=10, cogs=6),
        report(1, "C", revenue=9),
    ]
    scorecard = detail.latest_region_scorecard(make_df(spark, "weekly_ops", reports))
    assert rows(scorecard, "region", "revenue_rank", "profitability_rank") == [
        ("A", 1, 1),
        ("B", 2, 1),
    ]


def test_fact_tables_match_declared_schemas_and_produce_same_reports(
    spark, awkward_dir
):
    ops, product = read_tables(spark, awkward_dir, "weekly_ops", "product_data")
    facts = row_metrics.ops_row_metrics(ops)
    assert facts.schema == OPS_FACTS
    assert row_metrics.category_row_metrics(product).schema == CATEGORY_FACTS
    assert_same_rows(company.weekly_kpi_summary(facts), company.weekly_kpi_summary(ops))


def test_targets_grow_linearly_and_orders_are_truncated(spark):
    params = make_df(
        spark,
        "region_params",
        [region("A", 1_000_000, base_orders=1000, cost_factor=1.05)],
    )
    targets = rows(
        formula.plan_targets(params, 3), "revenue_target", "orders_target", "cpo_target"
    )
    assert targets == [(980_000, 980, 50.4), (986_860, 986, 50.4), (993_720, 993, 50.4)]


def test_strict_lookup_error_names_unknown_region(spark):
    ops = make_df(spark, "weekly_ops", [report(1, "A"), report(1, "a ")])
    with pytest.raises(UnknownKeyError, match="region 'a '"):
        formula.region_parameter_lookup(
            ops, make_df(spark, "region_params", [region("A")]), strict=True
        )


def test_sale_lift_baseline_excludes_other_sale_weeks(spark):
    ops = make_df(
        spark, "weekly_ops", [report(week, revenue=2**week) for week in range(1, 11)]
    )
    calendar = make_df(
        spark,
        "sale_calendar",
        [
            make_sale_event("first", 1, 1),
            make_sale_event("middle", 5, 7),
            make_sale_event("last", 10, 10),
        ],
    )
    lifts = sales.sale_period_lift(ops, calendar).select("sale_name", "baseline_mean")
    assert_same_rows(
        lifts,
        [
            ("first", None),
            ("middle", (4 + 8 + 16) / 3),
            ("last", (8 + 16 + 256 + 512) / 4),
        ],
    )

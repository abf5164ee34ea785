"""Query tests with hand-calculated results, covering ties, gaps, nulls, division by zero and thresholds."""

from datetime import datetime

import pytest

from tests.support import assert_same_rows
from tests.tables import (
    generate_edge_case_tables,
    get_week_start,
    region,
    report,
    make_sale_event,
    update,
    write_tables,
)
from weekbook.registry import get_examples, get_queries

QUERIES = get_queries() | get_examples()
EMPTY_TABLES = {table: [] for table in generate_edge_case_tables()}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on the given input tables and selects the requested columns."""

    def run_query(name: str, columns: str, weekly_ops=(), **tables):
        data_dir = write_tables(
            tmp_path_factory.mktemp(name),
            **EMPTY_TABLES | {"weekly_ops": list(weekly_ops)} | tables,
        )
        return QUERIES[name](spark, data_dir).select(*columns.split())

    return run_query


def revenues(
    revenue_by_week: dict[int, float | None], name: str = "North", **values
) -> list[dict]:
    return [
        report(week, name, revenue=revenue, **values)
        for week, revenue in revenue_by_week.items()
    ]


def sold(
    week: int,
    name: str,
    category: str | None,
    orders: int | None,
    returns: int | None,
    revenue=None,
) -> dict:
    return report(
        week, name, category=category, orders=orders, returns=returns, revenue=revenue
    )


def test_revenue_growth_skips_missing_weeks_and_rounds_half_away_from_zero(run):
    result = run(
        "revenue_growth",
        "week_num wow_change wow_growth_pct",
        revenues({1: 800, 4: 799, 5: 0, 6: 5, 7: None}),
    )
    assert_same_rows(
        result,
        [
            (1, None, None),
            (4, -1, -0.13),
            (5, -799, -100),
            (6, 5, None),
            (7, None, None),
        ],
    )


def test_rolling_ebitda_margin_is_unweighted_four_row_average(run):
    measures_by_week = {
        1: (800, 799),
        2: (10, 5),
        5: (0, 0),
        6: (100, 90),
        7: (100, 70),
    }
    ops = [
        report(week, revenue=revenue, cogs=cogs, opex=0)
        for week, (revenue, cogs) in measures_by_week.items()
    ]
    result = run(
        "ebitda_margin_trend", "week_num ebitda_margin_pct rolling_ebitda_margin", ops
    )
    assert_same_rows(
        result,
        [
            (1, 0.13, 0.13),
            (2, 50, 25.06),
            (5, None, 25.06),
            (6, 10, 20.04),
            (7, 30, 30),
        ],
    )


def test_zero_headcount_row_counts_toward_rolling_productivity_window(run):
    measures = [(5, 2), (9, 0), (20, 1), (30, 1), (40, 1)]
    ops = [
        report(week, revenue=revenue, headcount=headcount)
        for week, (revenue, headcount) in enumerate(measures, 1)
    ]
    result = run(
        "headcount_productivity", "week_num rev_per_hc rolling_rev_per_hc", ops
    )
    assert_same_rows(
        result, [(1, 3, 3), (2, None, 3), (3, 20, 11), (4, 30, 18), (5, 40, 30)]
    )


def test_category_returns_treats_zero_orders_as_one_only_for_avg_order_value(run):
    product_rows = [
        sold(1, "A", "Toys", 800, 1, 100),
        sold(2, "A", "Toys", 0, None, 7),
        sold(1, "A", None, 0, 2),
    ]
    result = run(
        "category_returns",
        "category return_rate_pct avg_order_value",
        product_data=product_rows,
    )
    assert_same_rows(result, [("Toys", 0.13, 3.56), (None, None, None)])


def test_dataset_profile_counts_duplicates_and_is_case_sensitive(run):
    result = run("dataset_profile", "*", [report(2), report(2), report(9, "north")])
    assert_same_rows(
        result,
        [
            ("North", 2, 2, 2, 3, get_week_start(2), get_week_start(9)),
            ("north", 1, 2, 2, 3, get_week_start(2), get_week_start(9)),
        ],
    )


def test_weekly_averages_and_snapshot_use_mean_of_rounded_row_ratios(run):
    ops = [
        report(1, revenue=100, cogs=90, opex=4, orders=7),
        report(
            3, revenue=300, cogs=200, orders=8, fulfillment_cost=1, budget_revenue=0
        ),
        report(
            3,
            revenue=100,
            cogs=50,
            opex=10,
            orders=0,
            fulfillment_cost=9,
            budget_revenue=80,
        ),
    ]
    assert_same_rows(
        run("weekly_averages", "*", ops), [(250, 7.5, (10 + 41.665) / 2, 46)]
    )
    assert_same_rows(
        run("latest_week_snapshot", "*", ops),
        [(3, get_week_start(3), 400, 41.665, 0.12, 25)],
    )


def test_region_ranking_breaks_ties_by_name_and_sorts_nulls_last(run):
    ops = [
        report(1, "b", revenue=5),
        report(1, "B", revenue=5),
        report(1, "A"),
        report(1, "C", revenue=-1),
    ]
    assert_same_rows(
        run("region_revenue_ranking", "position region", ops), enumerate("BbCA", 1)
    )


def test_scorecard_flags_at_and_just_past_thresholds(run):
    ops = [
        report(
            1,
            "On",
            revenue=250_000,
            budget_revenue=250_000,
            fulfillment_cost=5200,
            orders=100,
        ),
        report(
            1,
            "Over",
            revenue=9999,
            budget_revenue=10_000,
            fulfillment_cost=5201,
            orders=100,
        ),
        report(1, "Blank"),
    ]
    assert_same_rows(
        run(
            "region_scorecard_table",
            "region revenue_text variance_text budget_flag cost_flag",
            ops,
        ),
        [
            ("On", "₹0.2M", "+0.0%", "good", "good"),
            ("Over", "₹0.0M", "-0.0%", "bad", "bad"),
            ("Blank", None, None, "bad", "good"),
        ],
    )


def test_chart_series_round_half_to_even(run):
    ops = [
        report(1, revenue=800_000, budget_revenue=125_000, cogs=799_000, opex=3000),
        *revenues({3: 801_000, 4: 0}, opex=1),
    ]
    revenue_df = run(
        "revenue_budget_series", "week_label actual_m budget_m wow_growth_pct", ops
    )
    assert_same_rows(
        revenue_df,
        [("W1", 0.8, 0.12, None), ("W3", 0.8, None, 0.12), ("W4", 0, None, -100)],
    )
    margin_df = run("margin_series", "week_label gpm_pct ebitda_pct opex_pct", ops)
    assert_same_rows(
        margin_df,
        [("W1", 0.12, -0.25, 0.38), ("W3", None, None, 0), ("W4", None, None, None)],
    )


def test_revenue_equal_to_plan_counts_as_met(run):
    ops = [*revenues({1: 1000, 11: 1040, 12: None}), report(1, "Unlisted", revenue=5)]
    result = run("plan_scenarios", "*", ops, region_params=[region("North")]).filter(
        "factor_pct = 100 AND growth_per_mille < 7"
    )
    assert_same_rows(
        result, [(3, 100, 2, 2, 2030, 1000 / 2040), (5, 100, 2, 1, 2050, 1000 / 2040)]
    )


def test_target_attainment_is_inclusive_and_skips_null_values(run):
    target_values = {
        "revenue_target": 100,
        "orders_target": 2,
        "gpm_target_pct": 40,
        "ebitda_target_pct": 15,
        "cpo_target": 5,
    }
    ops = [
        report(1, revenue=100, orders=2, cogs=60, opex=25, fulfillment_cost=10),
        report(2, revenue=99, orders=0, cogs=60, opex=25, fulfillment_cost=10),
        report(3, revenue=100),
    ]
    targets = [report(week, **target_values) for week in (1, 1, 2)]
    result = run(
        "target_attainment",
        "week_num met_cpo targets_judged targets_met",
        ops,
        region_targets=targets,
    )
    assert_same_rows(result, [(1, True, 5, 5), (2, None, 4, 0), (3, None, 0, 0)])


def test_budget_pacing_resets_each_quarter_and_floors_required_revenue_at_zero(run):
    ops = revenues({9: 20, 12: 90, 13: 10, 14: 5}, budget_revenue=40)
    targets = [report(week, revenue_target=50) for week in (1, 1, 13)]
    result = run(
        "budget_pacing",
        "week_num qtd_revenue qtd_var_pct needed_per_week",
        ops,
        region_targets=targets,
    )
    assert_same_rows(
        result,
        [
            (9, 20, -50, 20),
            (12, 110, 37.5, 0),
            (13, 120, 0, None),
            (14, 5, -87.5, None),
        ],
    )


def test_variance_bridge_excludes_incomplete_reports(run):
    common_values = {"budget_revenue": 100, "orders": 12}
    ops = [
        *revenues({13: 108}, budget_orders=10, **common_values),
        *revenues({14: 90}, budget_orders=0, **common_values),
        report(1, revenue=9),
    ]
    assert_same_rows(
        run("revenue_variance_bridge", "*", ops),
        [("North", 1, 8, 20, -12), ("North", 2, -10, None, None)],
    )


def test_profit_rollup_computes_margin_from_totals_at_each_grain(run):
    costs = {
        "cogs": 50,
        "opex": 20,
        "discount": 1,
        "marketing_spend": 2,
        "fulfillment_cost": 7,
    }
    result = run(
        "quarterly_profit_rollup",
        "grain quarter_num loaded_margin_pct",
        [*revenues({13: 100}, **costs), report(14, revenue=300)],
    )
    quarterly_rows = [
        (grain, *values)
        for grain in ("detail", "quarter")
        for values in [(1, 20), (2, None)]
    ]
    assert_same_rows(result, [*quarterly_rows, ("region", None, 5), ("total", None, 5)])


def test_cost_share_range_bounds_are_inclusive(run):
    result = run(
        "cost_structure_check",
        "cost_line standing",
        revenues({1: 100}, cogs=65, opex=25, marketing_spend=3) + revenues({2: 900}),
    )
    assert_same_rows(
        result,
        [
            ("cogs", "within"),
            ("opex", "above"),
            ("marketing_spend", "below"),
            ("discount", None),
        ],
    )


def test_restatement_history_breaks_timestamp_ties_by_update_id(run):
    earlier_ts = datetime(2024, 2, 1)
    later_ts = datetime(2024, 3, 1)
    updates = [
        update(1, "2024-03-01", 1),
        *(update(update_id, "2024-02-01", 1, revenue=5) for update_id in (8, 7, 7)),
    ]
    result = run(
        "restatement_history",
        "update_id version valid_to revenue_change changed",
        ops_updates=updates,
    )
    assert_same_rows(
        result,
        [
            (7, 1, earlier_ts, None, True),
            (8, 2, later_ts, 0, False),
            (1, 3, None, None, True),
        ],
    )


def test_weekly_facts_keep_lines_missing_region_or_part_and_drop_lines_missing_date(
    run,
):
    order_dates = {1: datetime(1995, 1, 8), 2: datetime(1995, 1, 16), 3: None}
    orders = [
        {"o_orderkey": key, "o_orderdate": order_date}
        for key, order_date in order_dates.items()
    ]
    return_flags = [(1, "R"), (1, "R"), (2, "r"), (3, "R"), (4, "R")]
    line_items = [
        {
            "l_orderkey": key,
            "l_extendedprice": 10,
            "l_discount": 0.5,
            "l_returnflag": flag,
        }
        for key, flag in return_flags
    ]
    result = run(
        "weekly_facts_from_orders",
        "week_num region revenue discount orders returns",
        orders=orders,
        lineitem=line_items,
    )
    assert_same_rows(result, [(1, None, 20, 10, 1, 1), (3, None, 10, 5, 1, 0)])


def test_region_trend_includes_missing_weeks_and_smoothed_trend_skips_them(run):
    ops = revenues({1: 10, 2: 20, 5: 40})
    result = run(
        "region_revenue_trend", "week_num reported wow_growth_pct rolling_4wk_avg", ops
    )
    assert_same_rows(
        result,
        [
            (1, True, None, 10),
            (2, True, 100, 15),
            (3, False, None, 15),
            (4, False, None, 15),
            (5, True, None, 30),
        ],
    )
    smoothed_df = run("smoothed_revenue_trend", "week_num level next_revenue", ops)
    assert_same_rows(
        smoothed_df, [(1, 10.0, 10.0), (2, 14.0, 14.4), (5, 24.64, 26.064)]
    )


def test_unchanged_headline_shows_down_arrow_and_zero_headcount_rows_add_only_revenue(
    run,
):
    ops = [
        *revenues({1: 1200}, headcount=4),
        *revenues({4: 1200, 5: None}, headcount=0),
    ]
    assert_same_rows(
        run("region_headlines", "*", ops), [("North", 4, 1, "₹1,200", "▼ 0.0%", "bad")]
    )
    assert_same_rows(
        run("quarterly_productivity", "quarter_num revenue_per_head", ops), [(1, 600)]
    )


def test_rank_change_compares_only_with_previous_calendar_week(run):
    ops = [
        *revenues({1: 5, 2: 1, 4: 1}, "A"),
        *revenues({1: 5}, "B"),
        *revenues({1: 4, 2: 9}, "C"),
    ]
    result = run(
        "revenue_rank_movers", "week_num region revenue_rank places_gained", ops
    ).filter("week_num > 1")
    assert_same_rows(result, [(2, "A", 2, -1), (2, "C", 1, 2), (4, "A", 1, None)])


def test_week_exactly_two_percent_below_plan_ends_streak(run):
    ops = revenues(
        {1: 97, 2: 97, 3: 98, 4: 97, 5: 90, 6: 97, 8: 0, 9: 0, 10: 0},
        budget_revenue=100,
    )
    assert_same_rows(
        run("below_plan_streaks", "*", ops),
        [("North", 4, 6, 3, 16, False), ("North", 8, 10, 3, 300, True)],
    )


def test_cost_outliers_require_eight_weeks_and_nonzero_mad(run):
    costs_by_region = {
        "Spiky": [49, 49, 50, 50, 51, 51, 45, 56],
        "Short": [49, 49, 50, 51, 51, 50, 99],
        "Flat": [50] * 8 + [99],
    }
    ops = [
        report(week, name, fulfillment_cost=cost, orders=1)
        for name, costs in costs_by_region.items()
        for week, cost in enumerate(costs, 1)
    ]
    assert_same_rows(
        run("cost_outliers", "*", ops), [(8, "Spiky", 56, 50, 1, 6 / 1.4826)]
    )


def test_region_kpi_verdicts_pass_at_threshold_and_fail_on_null(run):
    ops = [
        report(
            1,
            "On",
            revenue=100,
            budget_revenue=100,
            cogs=58,
            opex=27,
            fulfillment_cost=52,
            orders=1,
        ),
        report(2, "Blank"),
    ]
    product_rows = [
        sold(1, "On", "b", 10, 1),
        sold(1, "On", "a", 20, 2),
        sold(1, "On", None, 1, 1),
    ]
    expected = [
        ("On", 1, *[True] * 4, "a", 10, True),
        ("Blank", 2, *[False] * 4, None, None, False),
    ]
    assert_same_rows(
        run("region_kpi_verdicts", "*", ops, product_data=product_rows), expected
    )


def test_latest_week_returns_include_all_categories_with_dashboard_return_rate(run):
    product_rows = [
        sold(1, "A", "Toys", 0, 3),
        sold(2, "A", "Toys", 10, 1),
        sold(2, "A", None, 9, 1),
        sold(1, "A", "Old", 4, 4),
    ]
    assert_same_rows(
        run("latest_week_returns", "*", [report(2)], product_data=product_rows),
        [
            ("Toys", 10, 1, 10, 40, "medium"),
            (None, 9, 1, 11.11, 11.11, "high"),
            ("Old", None, None, None, 100, "low"),
        ],
    )


def test_return_benchmarks_hotspots_and_percentiles_with_tied_regions(run):
    product_rows = [
        sold(1, "A", "Toys", 10, 4),
        sold(1, "B", "Toys", 10, 4),
        sold(1, "C", "Toys", 20, 0),
        sold(1, "A", None, 40, 1),
    ]
    tables = {
        "product_data": product_rows,
        "category_params": [{"category": "Toys", "return_rate": 0}],
    }
    lookup_df = (
        run("category_rate_lookup", "*", **tables)
        .filter("region = 'A'")
        .select("category", "is_default", "return_index")
    )
    assert_same_rows(lookup_df, [("Toys", False, None), (None, True, 0.5)])
    assert_same_rows(
        run("return_hotspots", "position region excess_returns", **tables),
        [(1, "A", 2), (2, "B", 2)],
    )
    assert_same_rows(
        run("return_rate_standing", "region standing_pct", **tables),
        [("A", 100), ("B", 100), ("C", 100 / 3)],
    )


def test_rolling_return_rate_spans_four_calendar_weeks(run):
    product_rows = [
        sold(1, "A", "Toys", 10, 9, 30),
        sold(1, "A", None, 0, 0, 10),
        sold(4, "A", "Toys", 10, 1, 0),
        sold(5, "B", "Toys", 30, 1, 5),
    ]
    result = run(
        "category_mix_trend",
        "week_num share_pct rolling_return_rate_pct",
        product_data=product_rows,
    )
    assert_same_rows(result, [(1, 75, 90), (1, 25, None), (4, None, 50), (5, 100, 5)])


def test_abc_class_uses_cumulative_share_of_preceding_rows(run):
    product_rows = [
        sold(1, name, "Toys", 1, 0, revenue)
        for name, revenue in {"W": 80, "X": 15, "Y": 5, "Z": 0}.items()
    ]
    result = run(
        "revenue_concentration",
        "region cumulative_pct abc_class",
        product_data=product_rows,
    )
    assert_same_rows(result, [("W", 80, "A"), ("X", 95, "B"), ("Y", 100, "C")])


def test_global_stats_and_kpi_definition_gap_ignore_nulls(run):
    ops = [
        report(1, revenue=100, cogs=50, headcount=1),
        *[report(1, revenue=200, cogs=160, headcount=2)] * 2,
        report(1),
    ]
    stats_df = run("global_stats", "*", ops).filter(
        "table_name = 'weekly_ops' AND measure = 'revenue'"
    )
    assert_same_rows(stats_df, [("weekly_ops", "revenue", 3, 1, 2, 100, 200, 500)])
    assert_same_rows(
        run("kpi_definition_gap", "*", ops), [(1, 26.0, 30.0, None, None, 100.0, 300.0)]
    )


def test_missing_weeks_are_classified_and_grid_extends_to_latest_week(run):
    tables = {
        "weekly_ops": [report(2), report(5), report(60, "Unlisted")],
        "region_params": [region("North"), region("Mute")],
    }
    missing_df = run("missing_report_weeks", "first_week last_week kind", **tables)
    assert_same_rows(
        missing_df,
        [
            (1, 1, "before_first"),
            (3, 4, "gap"),
            (6, 60, "after_last"),
            (1, 60, "never_reported"),
        ],
    )
    assert run("period_entity_grid", "*", **tables).count() == 120


def test_reconciliation_flags_difference_of_one_unit_per_category_row(run):
    product_rows = [sold(week, "North", "Toys", 1, 0, 5) for week in (1, 1, 2, 2, 3, 5)]
    result = run(
        "category_reconciliation",
        "week_num status",
        revenues({1: 11, 2: 12, 3: None, 4: 1}),
        product_data=product_rows,
    )
    assert_same_rows(
        result,
        enumerate(["matched", "mismatched", "unknown", "no_categories", "no_ops"], 1),
    )


def test_budget_reconciliation_is_null_safe_and_ignores_future_weeks(run):
    targets = [report(1), report(2, revenue_target=5), report(3), report(9)]
    result = run(
        "budget_target_reconciliation",
        "week_num issue",
        map(report, (1, 2, 4)),
        region_targets=targets,
    )
    assert_same_rows(result, [(2, "differs"), (3, "no_report"), (4, "no_target")])


def test_unlisted_regions_include_regions_found_only_in_updates(run):
    updates = [
        update(1, "2024-02-01", 1, "north ", revenue=7),
        update(2, "2024-02-01", 1, "Elsewhere"),
    ]
    result = run(
        "unlisted_regions",
        "*",
        [report(1, "north ", revenue=1)] * 2,
        ops_updates=updates,
        region_params=[region("North")],
    )
    assert_same_rows(result, [("north ", 1, 7, "North"), ("Elsewhere", 1, None, None)])


def test_budget_miss_share_uses_total_shortfall_before_top_ten_limit(run):
    ops = [
        report(1, f"R{n:02}", revenue=9 + n // 20, budget_revenue=10) for n in range(22)
    ]
    assert_same_rows(
        run("budget_miss_drivers", "position region share_pct", ops),
        [(n + 1, f"R{n:02}", 5) for n in range(10)],
    )


def test_overlapping_sale_uplifts_are_summed_with_inclusive_bounds(run):
    sale_events = [make_sale_event("a", 1, 2, 0.25), make_sale_event("b", 2, 3, 0.75)]
    result = run(
        "season_uplift",
        "week_num sale_count adjusted_revenue",
        revenues({1: 100, 2: 100, 4: 100}),
        sale_calendar=sale_events,
    )
    assert_same_rows(result, [(1, 1, 80), (2, 2, 50), (4, 0, 100)])

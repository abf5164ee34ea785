"""Property-based tests for invariants that must hold for any input reports."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, collect_column, rows
from tests.tables import make_df, report
from weekbook.plans.dashboard import summaries
from weekbook.plans.facts.row_metrics import weighted_allocation
from weekbook.plans.finance import bridges, statements
from weekbook.plans.reports import company, detail

MONEY_STRATEGY = st.none() | st.integers(-1000, 10**9)
REPORTS_STRATEGY = st.lists(
    st.builds(
        report,
        st.integers(1, 6),
        st.sampled_from(["North", "north", "South"]),
        revenue=MONEY_STRATEGY,
        cogs=MONEY_STRATEGY,
        fulfillment_cost=MONEY_STRATEGY,
        orders=st.none() | st.integers(0, 10**6),
        category=st.sampled_from(["Toys", "Mats", None]),
    ),
    min_size=45,
    max_size=60,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def total(values) -> float:
    return sum(value or 0 for value in values)


@HYPOTHESIS_SETTINGS
@given(REPORTS_STRATEGY)
def test_results_are_independent_of_row_order_and_partitioning(spark, reports):
    ops = make_df(spark, "weekly_ops", reports)
    shuffled = make_df(spark, "weekly_ops", reports[::-1]).repartition(3)
    for build_report in (detail.gross_margin_trend, summaries.region_scorecard):
        assert_same_rows(build_report(ops), build_report(shuffled))


@HYPOTHESIS_SETTINGS
@given(REPORTS_STRATEGY)
def test_weekly_and_regional_aggregates_preserve_total_revenue(spark, reports):
    ops = make_df(spark, "weekly_ops", reports)
    for build_report in (company.weekly_kpi_summary, summaries.region_scorecard):
        assert total(collect_column(build_report(ops), "revenue")) == total(
            row["revenue"] for row in reports
        )


@HYPOTHESIS_SETTINGS
@given(REPORTS_STRATEGY)
def test_allocated_costs_sum_exactly_to_total_cost(spark, reports):
    ops = make_df(spark, "weekly_ops", reports)
    product = make_df(spark, "product_data", reports[10:])
    allocated = collect_column(
        statements.fulfillment_cost_allocation(ops, product), "allocated_cost"
    )
    assert sum(allocated) == total(row["fulfillment_cost"] for row in reports)


@HYPOTHESIS_SETTINGS
@given(REPORTS_STRATEGY)
def test_margin_bridge_effects_sum_to_margin_change(spark, reports):
    for _, change, *effects in rows(
        bridges.margin_mix_bridge(make_df(spark, "weekly_ops", reports))
    ):
        assert sum(effects) == pytest.approx(
            change, abs=1e-9 * max(100, *map(abs, effects))
        )


@HYPOTHESIS_SETTINGS
@given(st.integers(0, 10**9), st.lists(st.floats(0.01, 100), min_size=1, max_size=8))
def test_weighted_allocation_rounding_error_is_at_most_one_per_category(
    spark, amount, weights
):
    ops = make_df(spark, "weekly_ops", [report(1, revenue=amount, orders=amount)])
    params = [
        {"category": f"c{n}", "weight": weight, "return_rate": 0.1}
        for n, weight in enumerate(weights)
    ]
    allocated_df = weighted_allocation(ops, make_df(spark, "category_params", params))
    for measure in ("revenue", "orders"):
        assert abs(sum(collect_column(allocated_df, measure)) - amount) <= len(weights)

"""Test the two iterative budget allocations against pandas reference implementations."""

import pandas as pd
import pytest

from tests.support import assert_same_rows, connect_duckdb
from tests.tables import make_df, report
from weekbook.plans.planning import budgets, queries


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


def test_category_plan_matches_iterative_proportional_fitting(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        product = connection.sql("FROM product_data").df()
        targets = connection.sql("SELECT DISTINCT * FROM region_targets").df()
    last_week = product.week_num.max()
    region_targets = (
        targets[targets.week_num > last_week].groupby("region").revenue_target.sum()
    )
    sales = product[
        product.category.notna()
        & (product.revenue > 0)
        & (product.region.map(region_targets) > 0)
    ]
    recent_revenue = (
        sales[sales.week_num >= last_week - 12].groupby("category").revenue.sum()
    )
    plan = (
        sales[sales.category.isin(recent_revenue.index)]
        .groupby(["region", "category"], as_index=False)
        .revenue.sum()
    )
    category_targets = (
        recent_revenue
        / recent_revenue.sum()
        * region_targets[plan.region.unique()].sum()
    )
    for _ in range(10):
        for dimension, marginals in (
            ("category", category_targets),
            ("region", region_targets),
        ):
            plan["revenue"] *= plan[dimension].map(marginals) / plan.groupby(
                dimension
            ).revenue.transform("sum")
    assert_same_rows(
        queries.balance_category_plan(spark, data_dir), plan.itertuples(index=False)
    )


def reference_capped_allocation(quarter_pdf: pd.DataFrame) -> pd.DataFrame:
    cap = 1.25 * quarter_pdf.spend
    is_capped = pd.Series(False, quarter_pdf.index)
    while True:
        rate = (quarter_pdf.spend.sum() - cap[is_capped].sum()) / quarter_pdf.ebitda[
            ~is_capped
        ].sum()
        exceeds_cap = ~is_capped & (rate * quarter_pdf.ebitda > cap)
        if not exceeds_cap.any():
            return quarter_pdf.assign(
                allocation=cap.where(is_capped, rate * quarter_pdf.ebitda)
            )
        is_capped |= exceeds_cap


def test_capped_allocation_matches_iterative_redistribution(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        regions = connection.sql(
            "SELECT (week_num + 12) // 13 AS quarter_num, region, sum(marketing_spend) AS spend, "
            "sum(revenue - cogs - opex) AS ebitda FROM weekly_ops GROUP BY ALL HAVING spend > 0 AND ebitda > 0"
        ).df()
    expected = pd.concat(
        reference_capped_allocation(quarter_pdf)
        for _, quarter_pdf in regions.groupby("quarter_num")
    )
    assert_same_rows(
        queries.capped_budget_allocation(spark, data_dir),
        expected.itertuples(index=False),
    )


def test_redistributed_excess_can_cap_another_region(spark):
    revenue_by_region = {"A": 1000, "B": 90, "C": 10, "Loss": -5}
    costs = {"cogs": 0, "opex": 0, "marketing_spend": 100}
    ops_df = make_df(
        spark,
        "weekly_ops",
        [
            report(1, name, revenue=amount, **costs)
            for name, amount in revenue_by_region.items()
        ],
    )
    allocations_df = budgets.capped_budget_allocation(ops_df).select(
        "region", "allocation"
    )
    assert_same_rows(allocations_df, [("A", 125.0), ("B", 125.0), ("C", 50.0)])

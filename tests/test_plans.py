"""Tests for physical plan structure and query behavior on empty input."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tests.tables import generate_edge_case_tables, write_tables
from weekbook.plans.measures import weekly_totals
from weekbook.plans.reports import company, summary_view
from weekbook.registry import get_queries
from weekbook.sources.tables import read_table
from weekbook.sources.workspace import cached

QUERIES = get_queries()

EMPTY_INPUT_ROW_COUNTS = {
    "weekly_averages": 1,
    "plan_scenarios": 20,
    "global_stats": 13,
    "build_reporting_store": 7,
    "publish_kpi_reports": 11,
    "publish_dashboard_datasets": 7,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{table: [] for table in generate_edge_case_tables()}
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_scan_prunes_unused_columns(spark, awkward_dir):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(QUERIES["revenue_growth"](spark, awkward_dir)),
    )
    assert schema == "week_num:bigint,week_start:date,revenue:double"


def test_filters_are_pushed_down_to_scan(spark, awkward_dir):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(orders,0\)",
        get_physical_plan(QUERIES["cost_outliers"](spark, awkward_dir)),
    )


@pytest.mark.parametrize("name", ["ops_row_metrics", "category_row_metrics"])
def test_row_metrics_need_no_shuffle(spark, awkward_dir, name):
    assert "Exchange" not in get_physical_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "gross_margin_trend",
        "headcount_productivity",
        "cost_per_order_ranking",
        "latest_region_scorecard",
    ],
)
def test_hot_keys_stay_salted_through_final_sort(spark, awkward_dir, name):
    # A reused exchange appears twice in the plan with different IDs, so strip the IDs.
    plan = re.sub(
        r"(?<=[#=])\d+", "", get_physical_plan(QUERIES[name](spark, awkward_dir))
    )
    (final_sort,) = set(re.findall(r"rangepartitioning.*", plan))
    assert "_slice#" in final_sort and "_lane#" in final_sort


def test_cost_ranking_ranks_and_sorts_in_one_shuffle(spark, sample_dir):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_physical_plan(QUERIES["cost_per_order_ranking"](spark, sample_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "gross_margin_trend",
        "headcount_productivity",
        "cost_per_order_ranking",
        "latest_region_scorecard",
    ],
)
def test_groups_below_skew_threshold_are_not_split_and_match_sql(
    spark, awkward_dir, default_floor, name
):
    result = QUERIES[name](spark, awkward_dir)
    assert "_slice" not in get_physical_plan(result)
    assert_matches_sql(result, QUERIES[name], awkward_dir)


@pytest.mark.parametrize(
    "name", ["gross_margin_trend", "headcount_productivity", "cost_per_order_ranking"]
)
def test_combining_slices_reuses_exchange(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    result.collect()
    final_plan = get_physical_plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan


def test_weekly_reports_reuse_cached_totals(spark, awkward_dir):
    ops = read_table(spark, awkward_dir, "weekly_ops")
    report_builders = [
        company.weekly_kpi_summary,
        company.revenue_vs_budget,
        company.revenue_growth,
        company.rolling_revenue,
        company.ebitda_margin_trend,
        summary_view.weekly_summary,
    ]
    with cached(weekly_totals(ops)):
        assert all(
            "InMemoryTableScan" in get_physical_plan(build_report(ops))
            for build_report in report_builders
        )

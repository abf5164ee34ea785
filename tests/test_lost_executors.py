"""Tests that results stay correct when lost shuffle output is recomputed, as after an executor failure."""

import pytest

from tests.support import assert_matches_sql, simulate_shuffle_loss, get_shuffle_ids
from weekbook.registry import get_queries


@pytest.mark.parametrize(
    "name",
    [
        "gross_margin_trend",
        "cost_per_order_ranking",
        "latest_region_scorecard",
        "return_rate_standing",
        "revenue_concentration",
        "region_parameter_lookup",
    ],
)
def test_result_is_correct_after_shuffle_output_loss(
    spark, awkward_dir, no_broadcast, name
):
    query = get_queries()[name]
    existing_shuffle_ids = get_shuffle_ids(spark)
    result = query(spark, awkward_dir)
    assert_matches_sql(result, query, awkward_dir)
    assert get_shuffle_ids(spark) - existing_shuffle_ids
    simulate_shuffle_loss(spark, get_shuffle_ids(spark) - existing_shuffle_ids)
    assert_matches_sql(result, query, awkward_dir)

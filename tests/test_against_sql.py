"""Test every query, job and example against the reference SQL stored alongside its code."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from weekbook.registry import get_examples, get_queries, get_duckdb_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in get_queries().items()
    if get_duckdb_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query, sample_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables_without_broadcast(
    spark, awkward_dir, no_broadcast, query
):
    result_df = query(spark, awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, query, awkward_dir)


@pytest.mark.parametrize("example", get_examples().values())
def test_example_matches_sql_on_edge_case_tables(spark, awkward_dir, example):
    assert_matches_sql(example(spark, awkward_dir), example, awkward_dir)

"""Test approximate quantiles and distinct counts against exact results."""

import numpy as np
from pyspark.sql.functions import explode, lit

from tests.support import connect_duckdb, rows
from weekbook.plans.categories.mix import approx_category_reach
from weekbook.plans.regions.costs import approx_cost_quantiles
from weekbook.sources.tables import read_table


def assert_quantile_ranks_within_tolerance(ops_df):
    valid_df = ops_df.where("fulfillment_cost is not null and orders > 0")
    costs = valid_df.selectExpr(
        "week_num", "fulfillment_cost / orders AS cost"
    ).toPandas()
    groups = {0: costs, **dict(list(costs.groupby("week_num")))}
    estimates = sorted(rows(approx_cost_quantiles(ops_df)))
    assert [row[:2] for row in estimates] == [
        (week, percentile) for week in groups for percentile in (50, 90, 99)
    ]
    for week, percentile, count, estimate in estimates:
        values = np.sort(groups[week].cost)
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.005 * count + 1


def test_approx_quantiles_on_edge_case_tables(spark, awkward_dir):
    assert_quantile_ranks_within_tolerance(read_table(spark, awkward_dir, "weekly_ops"))


def test_approx_quantiles_beyond_sketch_capacity(spark):
    ops_df = spark.range(300_000, numPartitions=20).selectExpr(
        "id % 2 + 1 AS week_num",
        "double(pmod(hash(id), 99991) + id) AS fulfillment_cost",
        "id % 7 AS orders",
    )
    assert_quantile_ranks_within_tolerance(ops_df)


def test_approx_reach_on_edge_case_tables(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as connection:
        exact = connection.sql(
            "SELECT DISTINCT week_num, category, sum(orders) OVER (PARTITION BY category, week_num), "
            "count(DISTINCT region) OVER (PARTITION BY category, week_num), "
            "count(DISTINCT region) OVER (PARTITION BY category ORDER BY week_num RANGE 3 PRECEDING), "
            "count(DISTINCT region) OVER (PARTITION BY category ORDER BY week_num) "
            "FROM product_data WHERE category IS NOT NULL AND orders > 0"
        ).fetchall()
    assert sorted(
        rows(approx_category_reach(read_table(spark, awkward_dir, "product_data")))
    ) == sorted(exact)


def test_approx_reach_beyond_sketch_capacity(spark):
    """Each week has 60,000 regions, half of which overlap with the previous calendar week."""
    product_df = (
        spark.range(60_000)
        .select("id", explode(lit([1, 2, 3, 6])).alias("week_num"))
        .selectExpr(
            "bigint(week_num) AS week_num",
            "'Toys' AS category",
            "string(id + 30000 * week_num) AS region",
            "1L AS orders",
        )
    )
    estimates = [row[3:] for row in sorted(rows(approx_category_reach(product_df)))]
    exact = np.array([(2, 2, 2), (2, 3, 3), (2, 4, 4), (2, 4, 6)]) * 30_000
    np.testing.assert_allclose(estimates, exact, rtol=0.05)

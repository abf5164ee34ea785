"""Tests that skew-aware operators match plain windows and joins while keeping partitions small."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc_nulls_last,
    lag,
    lead,
    lit,
    raise_error,
    rand,
    rank,
    repeat,
    when,
    xxhash64,
    zeroifnull,
)

from tests.support import assert_same_rows, collect_column, get_physical_plan, rows
from weekbook.operators import skew, trends
from weekbook.operators.joins import fits_broadcast, lookup_join, without_keys
from weekbook.operators.ranking import (
    multi_rank,
    number_within,
    preceding_totals,
    rank_within,
    top_per_group,
)
from weekbook.operators.skew import compute_skew_slices
from weekbook.sources.workspace import materialize

ROWS = 9_000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return skewed rows: a third are exact duplicates, a third share one hot key, and the rest span many keys."""
    rng = random.Random(3)

    def make_row(row_id: int) -> tuple:
        if row_id % 3 == 0:
            return "copies", 46.0, 0, datetime(2024, 1, 1)
        group = (
            rng.choice(["😀", "Ｗ", None, f"g{row_id % 400}"])
            if row_id % 3 == 1
            else 'hot "one"'
        )
        value = rng.choice(
            [
                None,
                0.0,
                -0.0,
                52.0,
                rng.randint(-999, 999) / 8,
                rng.randint(0, 10**6) / 8,
            ]
        )
        return (
            group,
            value,
            row_id,
            datetime(2024, 1, 1) + timedelta(microseconds=rng.randint(0, 5000)),
        )

    path = str(tmp_path_factory.mktemp("skewed") / "rows")
    df = spark.createDataFrame(
        map(make_row, range(ROWS)), "g string, v double, id long, at timestamp_ntz"
    )
    df.repartition(16).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_rank_within_matches_plain_window(skewed, by):
    expected_rank = rank().over(Window.partitionBy(*by).orderBy(desc_nulls_last("v")))
    assert_same_rows(
        rank_within(skewed, by, "v"), skewed.withColumn("rank", expected_rank)
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_rank_within_sorts_output_when_requested(skewed, by):
    ranked_df = rank_within(skewed, by, "v", sort=True)
    assert rows(ranked_df, *by, "rank") == rows(
        rank_within(skewed, by, "v").orderBy(*by, "rank"), *by, "rank"
    )


def test_multi_rank_computes_independent_ranks(skewed):
    ranks = {
        f"by_{name}": rank().over(Window.orderBy(desc_nulls_last(name), "g"))
        for name in ("v", "id")
    }
    assert_same_rows(
        multi_rank(skewed, {"by_v": "v", "by_id": "id"}, tiebreak=["g"]),
        skewed.withColumns(ranks),
    )


def test_row_number_by_timestamp_matches_plain_window(skewed):
    distinct_df = skewed.filter("id > 0")
    row_number = F.row_number().over(Window.partitionBy("g").orderBy("at", "id"))
    assert_same_rows(
        number_within(distinct_df, ["g"], ["at", "id"], "n"),
        distinct_df.withColumn("n", row_number),
    )


def test_preceding_totals_exclude_ties(skewed):
    order_key = coalesce((col("v") * 8).cast("long"), lit(-9999))
    window = (
        Window.partitionBy("g")
        .orderBy(order_key)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn("before", zeroifnull(F.sum("id").over(window)))
    assert_same_rows(preceding_totals(skewed, ["g"], ["v"], {"before": "id"}), expected)


@pytest.mark.parametrize("n", [1, 4, 300])
def test_rolling_mean_spans_slice_boundaries(skewed, n):
    frame = Window.partitionBy("g").orderBy("id").rowsBetween(1 - n, 0)
    assert_same_rows(
        trends.rolling_mean(skewed, "v", ["g"], ["id"], n),
        skewed.withColumn("m", avg("v").over(frame)),
    )


def test_rolling_mean_matches_plain_window_on_duplicate_rows(skewed):
    values_df = skewed.select("v")
    expected = values_df.withColumn(
        "m", avg("v").over(Window.orderBy("v").rowsBetween(-3, 0))
    )
    assert_same_rows(trends.rolling_mean(values_df, "v", [], ["v"]), expected)


@pytest.mark.parametrize("rows_per_block", [1, 7])
def test_lag_and_lead_span_block_boundaries(skewed, monkeypatch, rows_per_block):
    monkeypatch.setattr(trends, "ROWS_PER_BLOCK", rows_per_block)
    window = Window.partitionBy("g").orderBy("id")
    numbered_df = skewed.filter("id > 0").withColumn("n", F.row_number().over(window))
    expected = numbered_df.select("*", lag("v").over(window), lead("v").over(window))
    assert_same_rows(trends.with_neighbours(numbered_df, ["g"], "n", ["v"]), expected)


@pytest.mark.parametrize("order", [[], ["v"], ["at", "id"]])
def test_salted_partition_size_is_bounded(skewed, order):
    sizes_df = (
        compute_skew_slices(skewed, ["g"], order)
        .deal(skewed.coalesce(1))
        .groupBy("g", "_slice", "_lane")
        .count()
    )
    assert max(collect_column(sizes_df, "count")) < ROWS / 8


def test_salt_assignment_is_independent_of_row_order(skewed):
    slices = compute_skew_slices(skewed, ["g"])
    first_df, second_df = (
        materialize(skewed.coalesce(1).sortWithinPartitions(rand(seed)))
        for seed in (1, 2)
    )
    assert_same_rows(slices.deal(first_df), slices.deal(second_df))


def test_small_groups_are_not_split_at_high_parallelism(
    spark, default_floor, monkeypatch
):
    monkeypatch.setattr(skew, "shuffle_tasks", lambda _: 20_000)
    regions_df = spark.range(400_000).selectExpr("if(id < 200000, id DIV 56, -1) AS g")
    assert compute_skew_slices(regions_df.filter("g >= 0"), ["g"]) is None
    assert compute_skew_slices(regions_df, ["g"]).cuts == [{"k0": -1}]


def test_uniform_groups_are_not_split(spark):
    assert (
        compute_skew_slices(
            spark.range(ROWS).select((col("id") % 500).alias("g")), ["g"]
        )
        is None
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.createDataFrame(
        [("copies", 1), ("g7", 2), ("absent", 3), (None, 4)], "g string, found int"
    )
    result = lookup_join(skewed, lookup_df, ["g"], how)
    assert "_lane" in get_physical_plan(
        result
    ) and "Broadcast" not in get_physical_plan(result)
    assert_same_rows(result, skewed.join(lookup_df, "g", how))


def test_anti_join_is_null_safe(spark, skewed, no_broadcast):
    keys_df = spark.createDataFrame([("copies",), (None,)], "g string")
    assert_same_rows(
        without_keys(skewed, keys_df, ["g"]), skewed.filter("g != 'copies'")
    )


def test_broadcast_check_uses_byte_size_not_row_count(spark):
    assert fits_broadcast(spark.range(1000).select(repeat(lit("x"), 10).alias("text")))
    assert not fits_broadcast(
        spark.range(1000).select(repeat(lit("x"), 20_000).alias("text"))
    )


def test_broadcast_check_rejects_large_table_without_scanning(spark, tmp_path):
    spark.range(2_000_000).select(xxhash64("id").alias("noise")).write.parquet(
        str(tmp_path / "large")
    )
    fail_on_read = when(
        col("noise").isNotNull(), raise_error("the table was read")
    ).otherwise(col("noise"))
    assert not fits_broadcast(
        spark.read.parquet(str(tmp_path / "large")).select(
            fail_on_read.cast("string").alias("text")
        )
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(top_per_group(skewed, ["g"], ["v"], 3))

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tests.support import assert_same_rows, collect_column, rows
from tests.tables import make_df, make_sale_event
from weekbook.operators import aggregates, ordering, periods, trends
from weekbook.operators.joins import UnknownKeyError, parameter_lookup


@pytest.fixture
def series(spark):
    points = [
        ("a", 1, 10),
        ("a", 2, 20),
        ("a", 5, 30),
        ("a", 6, 40),
        ("a", 9, 50),
        ("b", 3, 7),
    ]
    return spark.createDataFrame(points, "name string, week_num long, v long")


def test_window_frames_count_rows_not_weeks(series):
    rolling_df = trends.rolling_deviation(series, "v", "week_num", by=["name"]).orderBy(
        "name", "week_num"
    )
    assert rows(rolling_df, "rolling_mean", "deviation") == [
        (10, 0),
        (15, 5),
        (20, 10),
        (25, 15),
        (35, 15),
        (7, 0),
    ]
    change_df = trends.period_change(series, "v", "week_num", by=["name"]).orderBy(
        "name", "week_num"
    )
    assert collect_column(change_df, "previous") == [None, 10, 20, 30, 40, None]


def test_latest_vs_previous_returns_last_two_values_per_series(series):
    latest_df = trends.latest_vs_previous(series, "week_num", ["v"], by=["name"])
    assert_same_rows(latest_df, [("a", 9, 50, 40), ("b", 3, 7, None)])


def test_latest_period_is_global_not_per_group(series):
    assert rows(periods.latest_period_filter(series)) == [("a", 9, 50)]
    assert rows(periods.latest_period_join(series, series.filter("week_num < 4"))) == [
        ("b", 3, 7)
    ]


def test_period_entity_grid_is_empty_for_zero_periods(series):
    assert periods.period_entity_grid(series.select("v"), 3).count() == 18
    assert periods.period_entity_grid(series.select("v"), 0).count() == 0


def test_season_factor_sums_overlapping_and_open_ended_sales(spark):
    sales = make_df(
        spark,
        "sale_calendar",
        [make_sale_event("a", 2, 3, 0.25), make_sale_event("b", 3, 2**62, 0.5)],
    )
    weeks = periods.with_season_factor(spark.range(1, 5).toDF("week_num"), sales)
    assert_same_rows(weeks, [(1, 0, 1.0), (2, 1, 1.25), (3, 2, 1.75), (4, 1, 1.5)])


def test_ratio_of_sums_differs_from_mean_of_ratios(spark):
    df = spark.createDataFrame(
        [(100, 50, 50, 10), (900, 90, 10, 10)],
        "revenue int, profit int, pct int, staff int",
    )
    assert collect_column(
        aggregates.ratio_of_sums(df, [], "profit", "revenue", 100), "ratio"
    ) == [14]
    assert collect_column(aggregates.grouped_mean(df, [], ["pct"]), "pct") == [30]
    assert collect_column(
        aggregates.sum_over_mean(df, [], "revenue", "staff"), "ratio"
    ) == [100]


def test_distinct_counts_are_exact_beyond_double_precision(spark):
    df = spark.createDataFrame(
        [(2**60, 0.0, None), (2**60 + 1, -0.0, None)],
        "n long, x double, nothing double",
    )
    stats = aggregates.measure_stats(df, df.columns).select(
        "measure", "null_count", "distinct_count"
    )
    assert_same_rows(stats, [("n", 0, 2), ("x", 0, 1), ("nothing", 2, 0)])


def test_descending_sort_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [("b", 5), ("c", None), ("a", 5), ("d", 1)], "name string, v int"
    )
    assert collect_column(ordering.sort_rows(df, ["-v", "name"]), "name") == [
        "a",
        "b",
        "d",
        "c",
    ]
    assert rows(ordering.top_one(df, "v", ["name"])) == [("a", 5)]
    assert rows(ordering.top_one(df.filter("v is null"), "v")) == []


def test_unmatched_lookup_key_uses_default_or_raises_when_strict(spark):
    df = spark.createDataFrame([("Toys",), ("Mats",)], "category string")
    params = spark.createDataFrame([("Toys", 0.14)], "category string, rate double")
    result = parameter_lookup(df, params, "category", {"rate": 0.05})
    assert_same_rows(result, [("Toys", 0.14, True), ("Mats", 0.05, False)])
    with pytest.raises(UnknownKeyError, match="category 'Mats'"):
        parameter_lookup(df, params, "category", strict=True)


def test_mean_of_period_totals_weights_periods_equally(series):
    result = aggregates.mean_of_period_totals(
        series, "name", {"mean": avg("v")}, {"total": F.sum("v")}
    )
    assert rows(result) == [(18.5, 157)]

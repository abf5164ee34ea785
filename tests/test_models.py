"""Tests that compare model fits with exact solutions and evaluate predictions on holdout weeks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, collect_column, connect_duckdb, rows
from tests.tables import make_df, region, report, make_sale_event
from weekbook.operators.clustering import k_means
from weekbook.plans.models import (
    budget_miss,
    growth,
    peer_groups,
    queries,
    return_rates,
    seasonality,
)
from weekbook.sources.tables import read_table, read_tables


def perturb_later_weeks(df, after_week, measure):
    """Alter `measure` for weeks after `after_week` and repartition the result."""
    perturbed = when(col("week_num") > after_week, col(measure) * 3 + 1).otherwise(
        col(measure)
    )
    return df.withColumn(measure, perturbed).repartition(5)


def compute_error_ratio(
    result: pd.DataFrame, actual_col: str, predicted_col: str
) -> float:
    return (result[actual_col] - result[predicted_col]).abs().sum() / (
        result[actual_col] - result.baseline
    ).abs().sum()


@pytest.mark.parametrize(
    ("query", "model_column", "statement"),
    [
        (
            queries.predict_budget_miss,
            "miss_probability",
            """SELECT region, week_num, (sum(revenue) - sum(budget_revenue)) * 100 / sum(budget_revenue) < -2
               FROM weekly_ops WHERE week_num > (SELECT max(week_num) - 13 FROM weekly_ops)
               GROUP BY ALL HAVING sum(budget_revenue) > 0 AND count(revenue) > 0""",
        ),
        (
            queries.predict_category_returns,
            "predicted_returns",
            """SELECT week_num, region, category, sum(orders), sum(returns),
                      sum(orders) * coalesce(max(return_rate), 0.05)
               FROM product_data LEFT JOIN category_params USING (category)
               WHERE week_num > (SELECT max(week_num) - 8 FROM product_data)
                 AND category IS NOT NULL AND returns IS NOT NULL AND orders > 0 GROUP BY ALL""",
        ),
        (
            queries.cluster_regions,
            "peer_group",
            """SELECT region, sum(revenue - cogs) * 100 / sum(revenue), sum(opex) * 100 / sum(revenue),
                      sum(fulfillment_cost) / sum(orders), sum(revenue) / sum(orders)
               FROM weekly_ops SEMI JOIN region_params USING (region)
               WHERE revenue > 0 AND orders > 0 AND cogs + opex + fulfillment_cost IS NOT NULL GROUP BY region""",
        ),
    ],
    ids=["budget_miss", "returns", "peer_groups"],
)
def test_model_scores_exactly_the_eligible_rows(
    spark, awkward_dir, query, model_column, statement
):
    result = query(spark, awkward_dir)
    with connect_duckdb(awkward_dir) as connection:
        assert_same_rows(
            result.drop(model_column), connection.sql(statement).fetchall()
        )
    assert None not in collect_column(result, model_column)


def test_seasonal_index_matches_least_squares_solution(spark, awkward_dir):
    ops = read_table(spark, awkward_dir, "weekly_ops")
    totals = (
        ops.toPandas()
        .groupby(["week_num", "region"], as_index=False)
        .revenue.sum()
        .query("revenue > 0")
    )
    weeks = pd.get_dummies(totals.week_num)
    regions = pd.get_dummies(totals.region)
    effects = np.linalg.lstsq(
        np.hstack([weeks, regions]).astype(float), np.log(totals.revenue)
    )[0][: weeks.shape[1]]
    expected = zip(
        weeks.columns, weeks.sum(), np.exp(effects - effects.mean()), strict=True
    )
    assert_same_rows(seasonality.fit_seasonal_index(ops), expected)


def test_seasonal_index_normalizes_disconnected_weeks_separately(spark):
    records = [(1, "A", 10), (2, "A", 20), (2, "B", 700), (3, "B", 1400)]
    records += [(5, "C", 9), (6, "C", 1), (8, "D", 5), (9, "D", -5)]
    ops = make_df(
        spark,
        "weekly_ops",
        [report(week, name, revenue=revenue) for week, name, revenue in records],
    )
    expected = [
        (1, 1, 0.5),
        (2, 2, 1.0),
        (3, 1, 2.0),
        (5, 1, 3.0),
        (6, 1, 1 / 3),
        (8, 1, 1.0),
    ]
    assert_same_rows(seasonality.fit_seasonal_index(ops), expected)


def test_seasonal_index_satisfies_normal_equations_for_3000_weeks(spark):
    rng = np.random.default_rng(0)
    keys = [
        (week, f"R{n}") for n in range(6) for week in range(400 * n + 1, 400 * n + 1001)
    ]
    totals = pd.DataFrame(keys, columns=["week_num", "region"]).assign(
        revenue=rng.integers(100, 900, len(keys))
    )
    ops = make_df(
        spark,
        "weekly_ops",
        [report(week, name, revenue=value) for week, name, value in totals.values],
    )
    index = (
        seasonality.fit_seasonal_index(ops).toPandas().set_index("week_num").week_index
    )
    log_deseasonalized = np.log(totals.revenue / totals.week_num.map(index))
    residuals = log_deseasonalized - log_deseasonalized.groupby(
        totals.region
    ).transform("mean")
    assert len(index) == 3000 and abs(np.log(index).mean()) < 1e-12
    assert residuals.groupby(totals.week_num).sum().abs().max() < 1e-9


def test_growth_fit_adjusts_for_sale_lift(spark):
    reports = [
        report(week, revenue=(1000 + 10 * (week - 1)) * (1.5 if week == 4 else 1))
        for week in range(1, 9)
    ]
    ops = make_df(
        spark,
        "weekly_ops",
        reports + [report(week, "Short", revenue=5) for week in range(1, 8)],
    )
    fit = growth.fit_region_growth(
        ops, make_df(spark, "sale_calendar", [make_sale_event("a", 4, 4, 0.5)])
    )
    assert_same_rows(fit, [("North", 8, 1000.0, 0.01, 0.0)])


def test_forecast_beats_mean_baseline_without_holdout_leakage(spark, sample_dir):
    ops, sales = read_tables(spark, sample_dir, "weekly_ops", "sale_calendar")
    result = growth.forecast_region_revenue(ops, sales)
    forecasts = result.toPandas()
    history = (
        ops.toPandas()
        .dropna(subset="revenue")
        .groupby(["region", "week_num"])
        .revenue.sum()
    )
    training = (
        history.loc[:, :44].groupby("region").agg(["mean", "size"]).query("size >= 8")
    )
    keys = [(name, week) for name in training.index for week in range(45, 53)]
    expected = [
        (name, week, history.get((name, week)), training["mean"][name])
        for name, week in keys
    ]
    assert_same_rows(result.drop("forecast"), expected)
    assert compute_error_ratio(forecasts, "actual", "forecast") < 0.9

    perturbed_result = growth.forecast_region_revenue(
        perturb_later_weeks(ops, 44, "revenue"), sales
    )
    assert sorted(rows(perturbed_result.drop("actual"))) == sorted(
        rows(result.drop("actual"))
    )


def test_forecasts_are_non_negative_for_edge_case_histories(spark):
    histories = {
        "Falling": range(1700, 0, -100),
        "Refunds": [-5] * 17,
        "Zero": [0] * 17,
        "Split": [1, 9999] * 8 + [None],
    }
    reports = [
        report(n, name, revenue=value)
        for name, values in histories.items()
        for n, value in enumerate(values, 1)
    ]
    ops = make_df(spark, "weekly_ops", reports)
    no_sales = make_df(spark, "sale_calendar", [])
    result = growth.forecast_region_revenue(ops, no_sales, held_out_weeks=0)
    forecasts = collect_column(result, "forecast")
    assert len(forecasts) == 4 * 8 and all(
        0 <= forecast < 10_000 for forecast in forecasts
    )


def test_outlook_extrapolates_trend_and_applies_upcoming_sale_lift(spark):
    ops = make_df(
        spark,
        "weekly_ops",
        [report(week, revenue=1000 + 10 * week) for week in [*range(1, 11), 5]],
    )
    sales = make_df(spark, "sale_calendar", [make_sale_event("a", 12, 12, 0.5)])
    targets = make_df(spark, "region_targets", [report(11, revenue_target=1000)] * 2)
    outlook = growth.revenue_outlook(ops, sales, targets, weeks_ahead=2)
    expected = [
        ("North", 11, 1110.0, 1000.0, 11.0, 10, False),
        ("North", 12, 1680.0, None, None, 10, False),
    ]
    assert_same_rows(outlook, expected)


def test_outlook_keeps_all_upcoming_targets_and_flags_inactive_regions(spark):
    histories = {"Gone": range(1, 11), "Late": range(1, 12), "New": [18], "Never": []}
    ops = make_df(
        spark,
        "weekly_ops",
        [
            report(w, name, revenue=100)
            for name, weeks in histories.items()
            for w in weeks
        ],
    )
    targets = make_df(
        spark,
        "region_targets",
        [report(w, name, revenue_target=80) for name in histories for w in (18, 19)],
    )
    assert_same_rows(
        growth.revenue_outlook(
            ops, make_df(spark, "sale_calendar", []), targets, weeks_ahead=1
        ).drop("week_num"),
        [
            ("Gone", 100.0, 80.0, 25.0, 10, True),
            ("Late", 100.0, 80.0, 25.0, 11, False),
            ("New", None, 80.0, None, 18, False),
            ("Never", None, 80.0, None, None, True),
        ],
    )


def test_budget_miss_model_meets_auc_threshold_without_target_leakage(
    spark, sample_dir
):
    ops, sales = read_tables(spark, sample_dir, "weekly_ops", "sale_calendar")
    result = budget_miss.predict_budget_miss(ops, sales)
    scored = result.toPandas()
    num_missed = scored.missed.sum()
    num_met = (~scored.missed).sum()
    concordant_pairs = (
        scored.miss_probability.rank()[scored.missed].sum()
        - num_missed * (num_missed + 1) / 2
    )
    assert concordant_pairs / (num_missed * num_met) > 0.7
    assert scored.miss_probability.between(0, 1).all()

    perturbed_result = budget_miss.predict_budget_miss(
        perturb_later_weeks(ops, 44, "revenue"), sales
    )
    expected, actual = (
        sorted(rows(df.where("week_num <= 45").drop("missed")))
        for df in (result, perturbed_result)
    )
    assert expected == actual


@pytest.mark.parametrize("revenues", [[100] * 16, [100, 50] * 8, [50]])
def test_budget_miss_probabilities_are_valid_for_degenerate_histories(spark, revenues):
    ops = make_df(
        spark,
        "weekly_ops",
        [report(n + 1, revenue=r, budget_revenue=100) for n, r in enumerate(revenues)],
    )
    probs = collect_column(
        budget_miss.predict_budget_miss(ops, make_df(spark, "sale_calendar", [])),
        "miss_probability",
    )
    assert len(probs) == min(len(revenues), 13) and all(
        0 <= prob <= 1 for prob in probs
    )


def test_return_rate_model_beats_benchmark_without_holdout_leakage(spark, sample_dir):
    product, params = read_tables(spark, sample_dir, "product_data", "category_params")
    result = return_rates.predict_category_returns(product, params)
    assert compute_error_ratio(result.toPandas(), "returns", "predicted_returns") < 0.85
    perturbed_result = return_rates.predict_category_returns(
        perturb_later_weeks(product, 44, "returns"), params
    )
    assert sorted(rows(perturbed_result.drop("returns"))) == sorted(
        rows(result.drop("returns"))
    )


def test_unseen_categories_use_benchmark_and_returns_are_capped_at_orders(spark):
    records = [(1, "Odd", 9000), (9, "Odd", 0), (9, "New", 0)]
    product = make_df(
        spark,
        "product_data",
        [report(w, category=c, orders=100, returns=r) for w, c, r in records],
    )
    result = return_rates.predict_category_returns(
        product, make_df(spark, "category_params", [])
    )
    predictions = result.select("category", "baseline", "predicted_returns")
    assert_same_rows(predictions, [("Odd", 5.0, 100.0), ("New", 5.0, 5.0)])


def test_peer_groups_are_compact_and_deterministic_with_mean_centered_gaps(
    spark, sample_dir
):
    ops, params = read_tables(spark, sample_dir, "weekly_ops", "region_params")
    result = peer_groups.cluster_regions(ops, params)
    regions = result.toPandas()
    features = regions[peer_groups.FEATURES]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(regions.peer_group).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == regions.peer_group).all()
    assert distances.min(axis=1).sum() < 0.45 * (points**2).sum().sum()
    assert sorted(
        rows(peer_groups.cluster_regions(ops.repartition(7), params))
    ) == sorted(rows(result))

    gaps = peer_groups.peer_group_gaps(result).drop("peer_group")
    expected = features - features.groupby(regions.peer_group).transform("mean")
    assert_same_rows(gaps, expected.set_index(regions.region).itertuples())


def test_identical_regions_share_one_cluster(spark):
    measures = {"revenue": 9, "orders": 3, "cogs": 1, "opex": 1, "fulfillment_cost": 1}
    ops = make_df(spark, "weekly_ops", [report(1, name, **measures) for name in "ABC"])
    result = peer_groups.cluster_regions(
        ops, make_df(spark, "region_params", [region("A"), region("B")])
    )
    assert_same_rows(result.select("region", "peer_group"), [("A", 1), ("B", 1)])


def test_k_means_assigns_rare_outliers_to_separate_cluster(spark):
    points = spark.range(50_000).selectExpr(
        "id", "if(id < 3, 5000D, id % 2 * 10 + id / 50000) AS x"
    )
    cluster_sizes = k_means(points, "id", ["x"], 3, "group").groupBy("group").count()
    assert sorted(collect_column(cluster_sizes, "count")) == [3, 24_998, 24_999]


def test_k_means_converges_fully_with_zero_tolerance(spark):
    points = spark.range(1, 600, numPartitions=2).selectExpr("id", "log(id) AS x")
    labeled = k_means(points, "id", ["x"], 4, "group", unsettled=0).toPandas()
    centroids = labeled.groupby("group").x.mean()
    assert (
        np.abs(labeled.x.to_numpy()[:, None] - centroids.to_numpy()).argmin(axis=1) + 1
        == labeled.group
    ).all()

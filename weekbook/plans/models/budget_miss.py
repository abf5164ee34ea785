"""Predict the probability that a region misses its weekly budget, using features known before the week starts."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    zeroifnull,
)

from weekbook.config import DEFAULT_LIMITS, WEEKS_PER_QUARTER, Limits
from weekbook.functions import percent_change
from weekbook.operators.periods import collect_latest_period, with_season_factor
from weekbook.plans.measures import region_weeks
from weekbook.sources.workspace import materialize

# Rolling window sizes for mean attainment, counted in prior reported weeks. Each produces one feature.
LOOKBACK_WEEKS = (1, 4, 13)
# Clip ratios to [1 / factor, factor] so that a single bad record cannot dominate a feature.
RATIO_CLIP_FACTOR = 1.6
# Minimal regularisation to keep the coefficients finite under perfect separation.
REGULARIZATION = 1e-5


def predict_budget_miss(
    ops: DataFrame,
    sale_calendar: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    held_out_weeks: int = WEEKS_PER_QUARTER,
) -> DataFrame:
    """Return each region's ``miss_probability`` and actual ``missed`` label for the latest ``held_out_weeks``.

    A logistic regression is trained on the preceding weeks. Its features are the region's past budget
    attainment, the planned sale uplift, and the change in budget since the previous reported week.
    """
    labelled_df = materialize(_build_labelled_features(ops, sale_calendar, limits))
    is_training = col("week_num") <= collect_latest_period(ops) - held_out_weeks
    log_odds = _fit_logistic_regression(labelled_df.filter(is_training))
    return labelled_df.filter(~is_training).select(
        "region",
        "week_num",
        "missed",
        (1 / (1 + exp(-log_odds))).alias("miss_probability"),
    )


def _clipped_log_ratio(ratio: Column) -> Column:
    return log(
        least(
            greatest(coalesce(ratio, lit(1.0)), lit(1 / RATIO_CLIP_FACTOR)),
            lit(RATIO_CLIP_FACTOR),
        )
    )


def _build_labelled_features(
    ops: DataFrame, sale_calendar: DataFrame, limits: Limits
) -> DataFrame:
    """Build the label and features for each week and region with a positive budget and non-null revenue."""
    revenue = col("revenue")
    budget = col("budget_revenue")
    season_factor = col("season_factor")
    region_window = Window.partitionBy("region").orderBy("week_num")
    features = array(
        *[
            zeroifnull(avg("attainment").over(region_window.rowsBetween(-lookback, -1)))
            for lookback in LOOKBACK_WEEKS
        ],
        log(season_factor),
        _clipped_log_ratio(budget / lag(budget).over(region_window)),
    )
    valid_df = with_season_factor(
        region_weeks(ops).filter((budget > 0) & revenue.isNotNull()), sale_calendar
    )
    return valid_df.withColumn(
        "attainment", _clipped_log_ratio(revenue / season_factor / budget)
    ).select(
        "region",
        "week_num",
        (percent_change(revenue, budget) < -limits.plan_tolerance_pct).alias("missed"),
        features.alias("features"),
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return its log-odds expression. Fall back to the smoothed base rate if a class is missing."""
    missed_count, met_count = train_df.agg(
        count_if("missed"), count_if(~col("missed"))
    ).first()
    if not (missed_count and met_count):
        return log(lit((missed_count + 1) / (met_count + 1)))
    vectorised_df = train_df.select(
        array_to_vector("features"), col("missed").cast("double")
    ).toDF("features", "label")
    # With so few features, iteratively reweighted least squares needs far fewer passes than gradient descent.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-2
    ).fit(vectorised_df)
    # Round the coefficients so that probabilities are deterministic regardless of task completion order.
    terms = [
        col("features")[index] * round(float(weight), 4)
        for index, weight in enumerate(model.coefficients)
    ]
    return sum(terms, lit(round(model.intercept, 4)))

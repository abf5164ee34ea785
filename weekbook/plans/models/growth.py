"""Estimate each region's base revenue and growth after removing the planned sale uplift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    rint,
    sqrt,
    when,
    zeroifnull,
)

from weekbook.functions import percent_change, safe_ratio, week_range
from weekbook.operators.periods import collect_latest_period, with_season_factor
from weekbook.plans.measures import deduplicate_targets, aggregate_region_week_revenue
from weekbook.sources.schemas import REPORT_KEY
from weekbook.sources.workspace import materialize

MIN_HISTORY_WEEKS = 8
FORECAST_WEEKS = 8
INACTIVITY_THRESHOLD_WEEKS = 8

# Weeks beyond this factor above or below the region's median are outliers, likely duplicate or partial postings.
OUTLIER_FACTOR = 1.7
# Weight of the company-wide growth prior, equivalent to about 39 weeks of a region's own history.
GROWTH_PRIOR_WEIGHT = 5_000
# Weekly exponential decay of an observation's weight in the level estimate.
LEVEL_DECAY = 0.9


def _deseasonalise_revenue(ops: DataFrame, sale_calendar: DataFrame) -> DataFrame:
    weekly_df = with_season_factor(aggregate_region_week_revenue(ops), sale_calendar)
    return weekly_df.withColumn("normal", col("revenue") / col("season_factor"))


def fit_region_growth(
    ops: DataFrame, sale_calendar: DataFrame, min_weeks: int = MIN_HISTORY_WEEKS
) -> DataFrame:
    """Estimate planning parameters per region with a least-squares fit over its weeks of positive revenue.

    ``base_rev`` is the fitted value in week 1 and ``growth_rate`` is the slope as a fraction of ``base_rev``.
    """
    region_window = Window.partitionBy("region")
    x = col("week_num") - 1
    y = col("normal")
    intercept = col("base_rev")
    slope = col("slope")
    return (
        _deseasonalise_revenue(ops, sale_calendar)
        .filter(col("revenue") > 0)
        .withColumns(
            {
                "base_rev": regr_intercept(y, x).over(region_window),
                "slope": regr_slope(y, x).over(region_window),
            }
        )
        .groupBy("region", intercept, slope)
        .agg(
            count("*").alias("weeks"),
            sqrt(avg((y - intercept - slope * x) ** 2)).alias("rmse"),
        )
        .filter(col("weeks") >= min_weeks)
        .select(
            "region",
            "weeks",
            intercept,
            when(intercept > 0, slope / intercept).alias("growth_rate"),
            "rmse",
        )
    )


def _fit_trends(history_df: DataFrame, min_weeks: int) -> DataFrame:
    """Estimate each region's ``level`` at week ``centre``, its ``slope``, and its mean revenue as ``baseline``.

    The trend excludes outliers, and the level is exponentially weighted toward recent weeks. The slope is shrunk
    toward the company-wide relative growth rate, with less shrinkage for longer histories.
    """
    region_window = Window.partitionBy("region")
    week = col("week_num")
    adjusted_revenue = col("normal")
    median = col("median")
    y = when(
        adjusted_revenue.between(median / OUTLIER_FACTOR, median * OUTLIER_FACTOR),
        adjusted_revenue,
    )
    weight = when(y.isNotNull(), F.pow(LEVEL_DECAY, col("last_week") - week))
    region_stats = materialize(
        history_df.withColumns(
            {
                "median": F.median(adjusted_revenue).over(region_window),
                "last_week": F.max(week).over(region_window),
            }
        )
        .groupBy("region")
        .agg(
            count("*").alias("weeks"),
            avg("revenue").alias("baseline"),
            avg(y).alias("mean"),
            regr_sxx(y, week).alias("sxx"),
            regr_sxy(y, week).alias("sxy"),
            safe_ratio(F.sum(weight * y), F.sum(weight)).alias("level"),
            safe_ratio(F.sum(weight * week), F.sum(weight)).alias("centre"),
        )
        .filter(col("weeks") >= min_weeks)
    )
    # Round so that forecasts are deterministic regardless of floating-point summation order.
    pooled_growth = F.round(
        safe_ratio(F.sum(col("sxy") / col("mean")), F.sum("sxx")), 6
    )
    company_growth = (
        region_stats.filter(col("mean") > 0).select(zeroifnull(pooled_growth)).scalar()
    )
    prior = GROWTH_PRIOR_WEIGHT * company_growth * col("mean")
    return region_stats.withColumn(
        "slope", (col("sxy") + prior) / (col("sxx") + GROWTH_PRIOR_WEIGHT)
    )


def forecast_region_revenue(
    ops: DataFrame,
    sale_calendar: DataFrame,
    weeks_ahead: int = FORECAST_WEEKS,
    held_out_weeks: int = FORECAST_WEEKS,
    min_weeks: int = MIN_HISTORY_WEEKS,
) -> DataFrame:
    """Forecast each region's revenue in whole units, with actuals and the historical mean for comparison.

    The latest ``held_out_weeks`` are excluded from training so that the model can be evaluated on them.
    Set it to 0 to forecast future weeks.
    """
    week = col("week_num")
    cutoff = collect_latest_period(ops) - held_out_weeks
    trends = _fit_trends(
        _deseasonalise_revenue(ops.filter(week <= cutoff), sale_calendar), min_weeks
    )
    horizon_df = trends.withColumn(
        "ahead", week_range(cutoff + 1, cutoff + weeks_ahead)
    ).withColumn("week_num", explode("ahead"))
    trend_forecast = coalesce(
        col("level") + col("slope") * (week - col("centre")), "baseline"
    )
    return (
        with_season_factor(horizon_df, sale_calendar)
        .join(
            aggregate_region_week_revenue(ops.filter(week > cutoff)), REPORT_KEY, "left"
        )
        .select(
            "region",
            "week_num",
            col("revenue").alias("actual"),
            "baseline",
            rint(greatest(lit(0.0), trend_forecast * col("season_factor"))).alias(
                "forecast"
            ),
        )
    )


def revenue_outlook(
    ops: DataFrame,
    sale_calendar: DataFrame,
    targets: DataFrame,
    weeks_ahead: int = FORECAST_WEEKS,
) -> DataFrame:
    """Full outer join revenue forecasts with the agreed targets for future weeks.

    Regions with insufficient history have targets but a null forecast. ``is_silent`` flags regions that have never
    reported revenue or have reported none for at least ``INACTIVITY_THRESHOLD_WEEKS``; their forecasts are valid
    only if they are still trading.
    """
    week = col("week_num")
    latest_week = collect_latest_period(ops)
    forecasts = forecast_region_revenue(
        ops, sale_calendar, weeks_ahead, held_out_weeks=0
    )
    future_targets = deduplicate_targets(
        targets.filter(week.between(latest_week + 1, latest_week + weeks_ahead))
    )
    last_reported_df = (
        ops.dropna(subset="revenue")
        .groupBy("region")
        .agg(F.max(week).alias("last_reported_week"))
    )
    return (
        forecasts.join(future_targets, REPORT_KEY, "full")
        .join(last_reported_df, "region", "left")
        .select(
            "region",
            "week_num",
            "forecast",
            "revenue_target",
            percent_change("forecast", "revenue_target").alias("expected_var_pct"),
            "last_reported_week",
            coalesce(
                latest_week - col("last_reported_week") >= INACTIVITY_THRESHOLD_WEEKS,
                lit(True),
            ).alias("is_silent"),
        )
    )

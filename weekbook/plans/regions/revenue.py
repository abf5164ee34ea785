"""Per-region revenue time series: trends, smoothing, rankings and below-plan streaks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lag,
    lead,
    lit,
    nullifzero,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from weekbook.config import DEFAULT_LIMITS, ROLLING_WEEKS, Limits
from weekbook.functions import (
    format_money,
    marker_tone,
    percent_change,
    quarter_of,
    trend_marker,
    week_range,
)
from weekbook.operators.aggregates import sum_over_mean
from weekbook.operators.periods import latest_period
from weekbook.operators.ranking import rank_within
from weekbook.operators.trends import latest_vs_previous, period_change
from weekbook.plans.measures import aggregate_region_week_revenue, region_weeks
from weekbook.sources.workspace import materialize

LEVEL_SMOOTHING_FACTOR = 0.4
TREND_SMOOTHING_FACTOR = 0.1
STREAK_WEEKS = 3


def _region_window() -> WindowSpec:
    return Window.partitionBy("region").orderBy("week_num")


def region_revenue_trend(ops: DataFrame, n: int = ROLLING_WEEKS) -> DataFrame:
    """Compute growth and a rolling mean over calendar weeks, gap-filling missing weeks with null revenue."""
    week = col("week_num")
    weeks_until_next_report = week_range(
        week, coalesce(lead(week).over(_region_window()) - 1, week)
    )
    is_reported = col("offset") == 0
    gap_filled = (
        region_weeks(ops)
        .select("region", "revenue", weeks_until_next_report.alias("weeks"))
        .select("region", "revenue", posexplode("weeks").alias("offset", "week_num"))
        .select(
            "region",
            week,
            is_reported.alias("reported"),
            when(is_reported, col("revenue")).alias("revenue"),
        )
    )
    rolling_window = _region_window().rowsBetween(1 - n, Window.currentRow)
    return period_change(gap_filled, "revenue", "week_num", by=["region"]).select(
        *gap_filled.columns,
        col("change_pct").alias("wow_growth_pct"),
        avg("revenue").over(rolling_window).alias(f"rolling_{n}wk_avg"),
        count("revenue").over(rolling_window).cast("int").alias("weeks_in_avg"),
    )


def smoothed_revenue_trend(
    ops: DataFrame,
    level_weight: float = LEVEL_SMOOTHING_FACTOR,
    trend_weight: float = TREND_SMOOTHING_FACTOR,
) -> DataFrame:
    """Apply Holt's linear smoothing to each region's weekly revenue and forecast its next report.

    Window functions cannot express the recurrence, so each region's weeks are collected into an array and folded.
    """

    def build_state(level: Column, trend: Column) -> Column:
        return struct(level.alias("level"), trend.alias("trend"))

    def append_next_state(states: Column, point: Column) -> Column:
        previous = try_element_at(states, lit(-1))
        level = level_weight * point["revenue"] + (1 - level_weight) * (
            previous["level"] + previous["trend"]
        )
        trend = (
            trend_weight * (level - previous["level"])
            + (1 - trend_weight) * previous["trend"]
        )
        initial = build_state(point["revenue"], lit(0.0))
        return concat(
            states,
            array(
                when(previous.isNull(), initial).otherwise(build_state(level, trend))
            ),
        )

    empty_states = array().cast("array<struct<level:double,trend:double>>")
    return (
        aggregate_region_week_revenue(ops)
        .groupBy("region")
        .agg(sort_array(collect_list(struct("week_num", "revenue"))).alias("point"))
        .withColumn("state", aggregate("point", empty_states, append_next_state))
        .select("region", inline(arrays_zip("point", "state")))
        .select(
            "region",
            "point.*",
            "state.level",
            (col("state.level") + col("state.trend")).alias("next_revenue"),
        )
    )


def region_headlines(ops: DataFrame) -> DataFrame:
    """Build each region's revenue KPI card, comparing its two most recent weeks with non-null revenue."""
    latest = latest_vs_previous(
        aggregate_region_week_revenue(ops),
        "week_num",
        ["week_num", "revenue"],
        by=["region"],
    )
    trend = trend_marker("revenue", "previous_revenue", "%")
    return latest.select(
        "region",
        "week_num",
        "previous_week_num",
        format_money("revenue", 0, grouped=True).alias("revenue_text"),
        trend.alias("trend_text"),
        marker_tone(trend).alias("tone"),
    )


def quarterly_productivity(ops: DataFrame) -> DataFrame:
    """Divide each region's quarterly revenue by its mean headcount. Zero-headcount rows count toward revenue only."""
    ops_with_headcount = ops.withColumn("mean_headcount", nullifzero("headcount"))
    group_keys = ["region", quarter_of().alias("quarter_num")]
    return sum_over_mean(
        ops_with_headcount, group_keys, "revenue", "mean_headcount", "revenue_per_head"
    )


def revenue_rank_movers(ops: DataFrame) -> DataFrame:
    """Rank regions by weekly revenue and compute the rank change since the previous calendar week."""
    ranked = rank_within(
        materialize(aggregate_region_week_revenue(ops)),
        ["week_num"],
        "revenue",
        "revenue_rank",
    )
    is_consecutive = lag("week_num").over(_region_window()) == col("week_num") - 1
    return ranked.withColumn(
        "previous_rank",
        when(is_consecutive, lag("revenue_rank").over(_region_window())),
    ).withColumn("places_gained", col("previous_rank") - col("revenue_rank"))


def below_plan_streaks(
    ops: DataFrame, limits: Limits = DEFAULT_LIMITS, min_weeks: int = STREAK_WEEKS
) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive weeks below plan. A week with missing data ends a streak."""
    is_below_plan = (col("budget_revenue") > 0) & (
        percent_change("revenue", "budget_revenue") < -limits.plan_tolerance_pct
    )
    return (
        region_weeks(ops)
        .filter(is_below_plan)
        # Gaps and islands: week number minus row number is constant across consecutive weeks.
        .withColumn("run", col("week_num") - row_number().over(_region_window()))
        .groupBy("region", "run")
        .agg(
            F.min("week_num").alias("first_week"),
            F.max("week_num").alias("last_week"),
            count("*").alias("weeks"),
            F.sum(col("budget_revenue") - col("revenue")).alias("shortfall"),
        )
        .filter(col("weeks") >= min_weeks)
        .withColumn("ongoing", col("last_week") == latest_period(ops))
        .drop("run")
    )

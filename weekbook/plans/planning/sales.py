"""Apply the sale calendar's planned weekly uplift and measure the actual lift of each sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from weekbook.config import MAX_WEEK_NUM
from weekbook.functions import week_range
from weekbook.operators.joins import lookup_join
from weekbook.operators.periods import sale_weeks, with_season_factor
from weekbook.plans.measures import aggregate_region_week_revenue, region_weeks
from weekbook.sources.schemas import REPORT_KEY
from weekbook.sources.workspace import materialize

BASELINE_WEEKS = 4


def season_uplift(ops: DataFrame, sale_calendar: DataFrame) -> DataFrame:
    """Remove the planned uplift from revenue and apply it to the budget for each week and region."""
    return with_season_factor(region_weeks(ops), sale_calendar).select(
        *REPORT_KEY,
        "revenue",
        col("budget_revenue").alias("budget"),
        "sale_count",
        "season_factor",
        (col("revenue") / col("season_factor")).alias("adjusted_revenue"),
        (col("budget_revenue") * col("season_factor")).alias("seasonal_budget"),
    )


def _get_baseline_weeks(sale_calendar: DataFrame, num_weeks: int) -> DataFrame:
    """Return one row per sale for each of the last ``num_weeks`` non-sale weeks before it.

    Every baseline week falls at most ``num_weeks`` before the start of some sale, so only those weeks are
    candidates. Non-sale candidates are numbered with a running count, and each sale is joined to the last
    ``num_weeks`` numbers as of its first week.
    """
    first_week = least("first_week", lit(MAX_WEEK_NUM))
    candidate_weeks = sale_calendar.select(
        explode(week_range(greatest(first_week - num_weeks, lit(1)), first_week)).alias(
            "week_num"
        )
    )
    numbered_weeks = (
        candidate_weeks.withColumn("free", lit(True))
        .unionByName(
            sale_weeks(sale_calendar).select("week_num", lit(False).alias("free"))
        )
        .groupBy("week_num")
        .agg(bool_and("free").alias("free"))
        .withColumn("number", count_if("free").over(Window.orderBy("week_num")))
    )
    running_counts = numbered_weeks.select(
        col("week_num").alias("first_week"), col("number").alias("reached")
    )
    return (
        sale_calendar.join(running_counts, "first_week")
        .withColumn(
            "number", explode(sequence(col("reached") - (num_weeks - 1), "reached"))
        )
        .join(numbered_weeks.filter("free"), "number")
        .select(*sale_calendar.columns, "week_num")
    )


def sale_period_lift(
    ops: DataFrame, sale_calendar: DataFrame, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Compute lift per sale and region: mean weekly sale revenue divided by the mean of the preceding non-sale weeks."""
    comparison_weeks = materialize(
        sale_weeks(sale_calendar)
        .withColumn("in_sale", lit(True))
        .unionByName(
            _get_baseline_weeks(sale_calendar, baseline_weeks).withColumn(
                "in_sale", lit(False)
            )
        )
        .select("sale_name", "uplift", "week_num", "in_sale")
    )
    in_sale = col("in_sale")
    revenue = col("revenue")
    baseline = col("baseline_mean")
    return (
        lookup_join(
            aggregate_region_week_revenue(ops),
            comparison_weeks,
            ["week_num"],
            "inner",
            source=ops,
        )
        .groupBy("sale_name", "uplift", "region")
        .agg(
            count_if(in_sale).alias("sale_weeks"),
            avg(when(in_sale, revenue)).alias("sale_mean"),
            avg(when(~in_sale, revenue)).alias("baseline_mean"),
        )
        .filter(col("sale_weeks") > 0)
        .withColumns(
            {
                "lift_factor": when(baseline > 0, col("sale_mean") / baseline),
                "planned_factor": 1 + col("uplift"),
            }
        )
        .drop("uplift")
    )

"""Cost per order percentiles and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    median,
    percentile_approx,
    posexplode,
)

from weekbook.functions import safe_ratio
from weekbook.operators.aggregates import ratio_of_sums
from weekbook.sources.schemas import REPORT_KEY

OUTLIER_SCORE_THRESHOLD = 3.5
OUTLIER_MIN_WEEKS = 8
# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826

PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
ALL_WEEKS_SENTINEL = 0


def _filter_valid_cost_rows(ops: DataFrame) -> DataFrame:
    return ops.filter(col("fulfillment_cost").isNotNull() & (col("orders") > 0))


def cost_outliers(
    ops: DataFrame,
    threshold: float = OUTLIER_SCORE_THRESHOLD,
    min_weeks: int = OUTLIER_MIN_WEEKS,
) -> DataFrame:
    """Return the weeks whose cost per order is an outlier for the region, using a MAD-based robust z-score.

    Regions with fewer than ``min_weeks`` weeks, or a zero MAD (the same cost in most weeks), produce no rows.
    """
    region_window = Window.partitionBy("region")
    cost = col("cost_per_order")
    return (
        ratio_of_sums(
            _filter_valid_cost_rows(ops),
            REPORT_KEY,
            "fulfillment_cost",
            "orders",
            name="cost_per_order",
        )
        .withColumns(
            {
                "weeks": count("*").over(region_window),
                "median_cost": median(cost).over(region_window),
            }
        )
        .withColumn("mad", median(F.abs(cost - col("median_cost"))).over(region_window))
        .withColumn(
            "score", safe_ratio(cost - col("median_cost"), MAD_TO_SIGMA * col("mad"))
        )
        .filter((col("weeks") >= min_weeks) & (F.abs("score") > threshold))
        .select(*REPORT_KEY, "cost_per_order", "median_cost", "mad", "score")
    )


def approx_cost_quantiles(
    ops: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Compute approximate percentiles of report-level cost per order, by week and overall (as week 0).

    Each task shuffles only one small quantile sketch per week.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        safe_ratio("fulfillment_cost", "orders"), fractions, accuracy
    )
    return (
        _filter_valid_cost_rows(ops)
        .rollup("week_num")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "week_num",
            "value_count",
            posexplode("estimates").alias("index", "cost_per_order"),
        )
        .select(
            coalesce("week_num", lit(ALL_WEEKS_SENTINEL)).alias("week_num"),
            get(lit(list(percentiles)), "index").alias("percent_level"),
            "value_count",
            "cost_per_order",
        )
    )

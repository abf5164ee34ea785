"""Distribution of revenue across categories, and of categories across regions."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from weekbook.config import ROLLING_WEEKS
from weekbook.functions import percent_of, safe_ratio, threshold_band
from weekbook.operators.aggregates import grouped_sum, sum_columns
from weekbook.operators.ranking import preceding_totals
from weekbook.sources.workspace import materialize

CLASS_A_PCT = 80
CLASS_B_PCT = 95
# 2**14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_PRECISION = 14


def _category_window() -> WindowSpec:
    return Window.partitionBy("category").orderBy("week_num")


def category_mix_trend(product_df: DataFrame, n: int = ROLLING_WEEKS) -> DataFrame:
    """Compute each category's weekly revenue share, return rate and rolling return rate over ``n`` calendar weeks."""
    weekly_df = product_df.groupBy("week_num", "category").agg(
        *sum_columns("revenue", "orders", "returns"),
        count_distinct("region").alias("regions"),
    )
    weekly_totals_df = weekly_df.groupBy("week_num").agg(
        F.sum("revenue").alias("week_revenue")
    )
    window = _category_window().rangeBetween(1 - n, Window.currentRow)
    return weekly_df.join(weekly_totals_df, "week_num").select(
        "week_num",
        "category",
        "revenue",
        safe_ratio("revenue", "week_revenue", 100).alias("share_pct"),
        "regions",
        safe_ratio("returns", "orders", 100).alias("return_rate_pct"),
        safe_ratio(
            F.sum("returns").over(window), F.sum("orders").over(window), 100
        ).alias("rolling_return_rate_pct"),
    )


def approx_category_reach(
    product_df: DataFrame, n: int = ROLLING_WEEKS, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate the number of distinct regions each category sold in: weekly, over the last ``n`` weeks, and to date.

    One HyperLogLog sketch per week and category is merged across weeks, which avoids shuffling lists of regions.
    """
    weekly_df = (
        product_df.filter(col("category").isNotNull() & (col("orders") > 0))
        .select("week_num", "category", "orders", xxhash64("region").alias("region"))
        .groupBy("week_num", "category")
        .agg(
            *sum_columns("orders"), hll_sketch_agg("region", precision).alias("sketch")
        )
    )

    def estimate_region_count(frame_start: int) -> Column:
        window = _category_window().rangeBetween(frame_start, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return weekly_df.select(
        "week_num",
        "category",
        "orders",
        hll_sketch_estimate("sketch").alias("regions_week"),
        estimate_region_count(1 - n).alias(f"regions_{n}wk"),
        estimate_region_count(Window.unboundedPreceding).alias("regions_to_date"),
    )


def revenue_concentration(
    product_df: DataFrame,
    class_a_pct: float = CLASS_A_PCT,
    class_b_pct: float = CLASS_B_PCT,
) -> DataFrame:
    """Assign ABC classes to region and category pairs by cumulative revenue.

    The pair that crosses a class threshold is included in that class.
    """
    revenue_df = materialize(
        grouped_sum(
            product_df.filter(col("category").isNotNull()),
            ["region", "category"],
            ["revenue"],
        ).filter(col("revenue") > 0)
    )
    order = [-col("revenue"), "region", "category"]
    cumulative_df = preceding_totals(
        revenue_df, [], order, {"rows_before": lit(1), "revenue_before": "revenue"}
    )
    class_thresholds = [("<", class_a_pct, "A"), ("<", class_b_pct, "B")]
    return cumulative_df.withColumn(
        "total", revenue_df.select(F.sum("revenue")).scalar()
    ).select(
        *revenue_df.columns,
        (col("rows_before") + 1).alias("position"),
        percent_of(col("revenue_before") + col("revenue"), "total").alias(
            "cumulative_pct"
        ),
        threshold_band(
            safe_ratio("revenue_before", "total", 100), class_thresholds, "C"
        ).alias("abc_class"),
    )

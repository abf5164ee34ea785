"""Grouped sums, means and column profiles. All use map-side partial aggregation before the shuffle.

Sums and means ignore nulls, and are null if there are no non-null values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when
from pyspark.sql.types import IntegralType

from weekbook.functions import (
    ColumnOrName,
    as_column,
    named,
    percent_change,
    safe_ratio,
)


def sum_columns(*measures: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(measure).alias(measure) for measure in measures]


def grouped_sum(
    df: DataFrame, keys: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Return the sum of each measure per group."""
    return df.groupBy(*keys).agg(*sum_columns(*measures))


def grouped_mean(
    df: DataFrame, keys: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Return the unweighted mean of each measure per group."""
    return df.groupBy(*keys).agg(*[avg(measure).alias(measure) for measure in measures])


def ratio_of_sums(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    numerator: str,
    denominator: str,
    scale: float = 1,
    name: str = "ratio",
) -> DataFrame:
    """Return both sums per group and their ratio. Unlike a mean of ratios, this weights rows by their denominator."""
    summed = grouped_sum(df, keys, [numerator, denominator])
    return summed.withColumn(name, safe_ratio(numerator, denominator, scale))


def sum_over_mean(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    sum_column: str,
    mean_column: str,
    name: str = "ratio",
) -> DataFrame:
    """Return the sum of one column (e.g. revenue), the mean of another (e.g. headcount) and their ratio per group."""
    grouped = df.groupBy(*keys).agg(
        *sum_columns(sum_column), avg(mean_column).alias(mean_column)
    )
    return grouped.withColumn(name, safe_ratio(sum_column, mean_column))


def mean_of_period_totals(
    df: DataFrame,
    period: str,
    averaged: Mapping[str, Column],
    added: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate per period, then return one row with the mean of ``averaged`` and sum of ``added`` across periods."""
    added = added or {}
    per_period = df.groupBy(period).agg(*named({**averaged, **added}))
    return per_period.agg(
        *[avg(name).alias(name) for name in averaged], *sum_columns(*added)
    )


def variance(df: DataFrame, actual: ColumnOrName, plan: ColumnOrName) -> DataFrame:
    """Add ``variance`` (actual minus plan) and ``variance_pct`` (the variance as an unrounded percentage of plan)."""
    return df.withColumns(
        {
            "variance": as_column(actual) - as_column(plan),
            "variance_pct": percent_change(actual, plan),
        }
    )


def distinct_profile(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value with its count (``rows``) and the table-wide ``distinct_count`` and ``row_count``."""
    value_counts = df.groupBy(column).agg(count("*").alias("rows"))
    overall = value_counts.select(
        struct(count(column).alias("distinct_count"), F.sum("rows").alias("row_count"))
    )
    return value_counts.withColumn("_overall", overall.scalar()).select(
        column, "rows", "_overall.*"
    )


def measure_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its non-null, null and exact distinct counts, min, max and sum.

    All columns share one scan and one shuffle. The shuffle is keyed by value, so no column is confined to one task.
    """
    # Keep integers in a separate long field, since distinct large values can collide when cast to double.
    measure_structs = [
        struct(
            lit(index).alias("place"),
            col(measure).cast("double").alias("value"),
            (
                col(measure)
                if isinstance(df.schema[measure].dataType, IntegralType)
                else lit(None)
            )
            .cast("long")
            .alias("whole"),
        )
        for index, measure in enumerate(measures)
    ]
    value, row_count = col("value"), col("count")
    stats = (
        df.select(inline(array(*measure_structs)))
        .groupBy("place", "value", "whole")
        .count()
        .groupBy("place")
        .agg(
            F.sum(when(value.isNotNull(), row_count)).alias("value_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value * row_count).alias("total"),
        )
    )
    measure_names = df.sparkSession.tvf.posexplode(lit(list(measures))).toDF(
        "place", "measure"
    )
    count_columns = ["value_count", "null_count", "distinct_count"]
    return (
        measure_names.join(stats, "place", "left")
        .drop("place")
        .fillna(0, count_columns)
    )

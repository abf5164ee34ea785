"""Operators on the period column: latest-period filters, dense period grids and sale ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    zeroifnull,
)

from weekbook.config import MAX_WEEK_NUM
from weekbook.functions import decimal_total, week_range


def latest_period(df: DataFrame, period: str = "week_num") -> Column:
    """Return the table's latest period as a scalar subquery, usable in any other DataFrame."""
    return df.select(F.max(period)).scalar()


def collect_latest_period(df: DataFrame, period: str = "week_num") -> Column:
    """Eagerly compute the latest period as a literal. A subquery would rerun in each job that uses it."""
    return lit(df.agg(F.max(period)).first()[0]).cast(df.schema[period].dataType)


def latest_period_join(
    df: DataFrame, reference_df: DataFrame, period: str = "week_num"
) -> DataFrame:
    """Filter ``df`` to the latest period of ``reference_df``. Spark pushes the predicate down to the scan."""
    return df.filter(col(period) == latest_period(reference_df, period))


def latest_period_filter(df: DataFrame, period: str = "week_num") -> DataFrame:
    """Filter to the table-wide latest period. Entities with no row in that period are dropped."""
    return latest_period_join(df, df, period)


def period_entity_grid(
    entities_df: DataFrame, last_period: int | Column, period: str = "week_num"
) -> DataFrame:
    """Return one row per entity and period from 1 to ``last_period``, using explode instead of a join."""
    return entities_df.withColumn(
        "_periods", week_range(lit(1), lit(last_period))
    ).select(explode("_periods").alias(period), *entities_df.columns)


def sale_weeks(sales_df: DataFrame) -> DataFrame:
    """Explode each sale to one row per ``week_num`` from ``first_week`` to ``last_week``, clamped to the calendar."""
    weeks = week_range(
        greatest("first_week", lit(1)), least("last_week", lit(MAX_WEEK_NUM))
    )
    return sales_df.withColumn("week_num", explode(weeks))


def with_season_factor(df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Add ``sale_count`` and ``season_factor``, which is 1 plus the total uplift of the sales active that week.

    The ranges are first aggregated to one row per week. That turns a range join into an equi-join, keeps
    overlapping sales from duplicating rows, and bounds the broadcast side by the number of calendar weeks.
    """
    weekly_uplift_df = (
        sale_weeks(sales_df)
        .groupBy("week_num")
        .agg(count("*").alias("sale_count"), decimal_total("uplift").alias("_uplift"))
    )
    return df.join(broadcast(weekly_uplift_df), "week_num", "left").select(
        *df.columns,
        zeroifnull("sale_count").alias("sale_count"),
        (1 + zeroifnull("_uplift")).alias("season_factor"),
    )

"""Rolling means and period-over-period changes. Window frames are row-based, so missing periods are skipped.

``rolling_mean`` and ``with_neighbours`` take raw rows and handle a series of any length. The others
take a *period series*: at most one row per period and ``by`` group, so the calendar bounds every window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lag,
    lead,
    sequence,
    struct,
    when,
)

from weekbook.config import ROLLING_WEEKS
from weekbook.functions import ColumnOrName, as_column, named, percent_change
from weekbook.operators.skew import RangeSlices, compute_skew_slices

ROWS_PER_BLOCK = 4_096


def _trailing_window(window: WindowSpec, n: int) -> WindowSpec:
    if n < 1:
        raise ValueError(f"a rolling frame needs at least one row, not {n}")
    return window.rowsBetween(1 - n, Window.currentRow)


def rolling_mean(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str],
    order: Sequence[str],
    n: int = ROLLING_WEEKS,
    name: str = "rolling_mean",
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Add the mean of ``value`` over the current row and up to ``n - 1`` preceding rows in its group.

    Values are summed oldest first. Nulls count towards the frame size but not the mean. Ties on ``order`` are
    broken by the remaining columns, so the result never depends on how the rows are stored.

    A skewed group is split into slices, each processed by its own task. ``sort_by`` sorts the result while
    keeping those slices separate; a later ``orderBy`` would send all rows with equal keys to one task.
    """
    order = [*order, *[column for column in df.columns if column not in (*by, *order)]]
    if slices := compute_skew_slices(df, by, order):
        rolling_df = _add_sliced_rolling_mean(df, slices, value, by, order, n, name)
        slice_keys = ["_slice", "_lane"]
    else:
        window = _trailing_window(Window.partitionBy(*by).orderBy(*order), n)
        rolling_df = df.withColumn(name, avg(value).over(window))
        slice_keys = []
    return (
        rolling_df.orderBy(*sort_by, *slice_keys) if sort_by else rolling_df
    ).select(*df.columns, name)


def _add_sliced_rolling_mean(
    df: DataFrame,
    slices: RangeSlices,
    value: ColumnOrName,
    by: Sequence[str],
    order: Sequence[str],
    n: int,
    name: str,
) -> DataFrame:
    """Compute the rolling mean per slice, then correct the rows whose frame crosses a slice boundary.

    Only the first rows of a slice depend on earlier slices, and only on their last rows. These boundary rows are
    read from the same shuffle and averaged separately. The corrected means are broadcast back: fewer than ``n``
    for each of the two groups that a salted slice can share with its neighbours.
    """
    slice_window = Window.partitionBy("_slice", "_lane", *by).orderBy(*order)
    sliced_df = slices.deal(df).withColumn("_value", as_column(value))
    rolling_df = sliced_df.withColumns(
        {
            "_place": F.row_number().over(slice_window),
            "_closes": lead("_slice", n - 1).over(slice_window).isNull(),
            "_mean": avg("_value").over(_trailing_window(slice_window, n)),
        }
    )
    is_slice_head = col("_place") < n
    row_key = struct(*by, "_slice", "_lane", "_place")
    cross_slice_window = _trailing_window(
        Window.partitionBy(*by).orderBy("_slice", "_lane", "_place"), n
    )
    boundary_df = rolling_df.filter(
        when(is_slice_head | col("_closes"), slices.is_split(by))
    )
    corrected_df = boundary_df.select(
        row_key.alias("_row"), avg("_value").over(cross_slice_window).alias("_mended")
    )
    joined_df = rolling_df.join(
        broadcast(corrected_df.filter(col("_row._place") < n)),
        row_key == col("_row"),
        "left",
    )
    return joined_df.withColumn(name, coalesce("_mended", "_mean"))


def with_neighbours(
    df: DataFrame, by: Sequence[str], position: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>`` to rows numbered 1, 2, 3, ... within their group.

    The window is partitioned by blocks of positions instead of whole groups. Each block's first and last rows
    are replicated to the adjacent block, where they only supply lag and lead values.
    """
    row_number = col(position)
    prev_row_block, own_block, next_row_block = (
        floor((row_number + offset) / ROWS_PER_BLOCK) for offset in (-1, 0, 1)
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(position)
    neighbour_columns = {
        f"{prefix}_{column}": shift_fn(column).over(block_window)
        for column in columns
        for prefix, shift_fn in (("previous", lag), ("next", lead))
    }
    return (
        df.withColumn("_block", explode(sequence(prev_row_block, next_row_block)))
        .withColumns(neighbour_columns)
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def rolling_deviation(
    series_df: DataFrame,
    value: ColumnOrName,
    period: str,
    n: int = ROLLING_WEEKS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rolling_mean`` over the last ``n`` available periods, and the value's ``deviation`` from it."""
    window = _trailing_window(Window.partitionBy(*by).orderBy(period), n)
    rolling_df = series_df.withColumn("rolling_mean", avg(value).over(window))
    return rolling_df.withColumn("deviation", as_column(value) - col("rolling_mean"))


def rolling_mean_of_aggregate(
    df: DataFrame,
    period: str,
    aggregates: Mapping[str, ColumnOrName],
    value: ColumnOrName,
    n: int = ROLLING_WEEKS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate raw rows per period, then add the ``rolling_mean`` of ``value``, computed from the aggregates."""
    series_df = df.groupBy(*by, period).agg(*named(aggregates))
    return rolling_deviation(series_df, value, period, n, by).drop("deviation")


def period_change(
    series_df: DataFrame, value: str, period: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``, ``change`` and ``change_pct`` relative to the previous available period."""
    lagged_df = series_df.withColumn(
        "previous", lag(value).over(Window.partitionBy(*by).orderBy(period))
    )
    return lagged_df.withColumns(
        {
            "change": col(value) - col("previous"),
            "change_pct": percent_change(value, "previous"),
        }
    )


def latest_vs_previous(
    series_df: DataFrame, period: str, values: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's latest row, with ``previous_<value>`` from the preceding row, or null if there is none."""
    latest_first_window = Window.partitionBy(*by).orderBy(desc(period))
    return (
        series_df.withColumns(
            {
                f"previous_{value}": lead(value).over(latest_first_window)
                for value in values
            }
        )
        .withColumn("_age", F.row_number().over(latest_first_window))
        .filter(col("_age") == 1)
        .drop("_age")
    )

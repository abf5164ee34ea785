"""Exact ranks and running totals over groups of any size, including the whole table.

A skewed group is range-partitioned into slices by its sort order. Each slice is ranked in its own task
and then offset by the totals of the preceding slices. The input is read several times, so pass a scan or
a materialized DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    rank,
    row_number,
    struct,
    when,
    zeroifnull,
)

from weekbook.functions import ColumnOrName, as_column, uses_all
from weekbook.operators.skew import (
    RangeSlices,
    compute_skew_slices,
    get_skew_row_threshold,
)
from weekbook.sources.workspace import materialize


def descending_sort_keys(value: ColumnOrName) -> list[Column]:
    """Return keys that, sorted ascending, put the largest number first and nulls last."""
    value = as_column(value)
    return [value.isNull(), -value]


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    name: str = "rank",
    tiebreak: Sequence[str] = (),
    sort: bool = False,
) -> DataFrame:
    """Rank each group's rows by a numeric value, descending with nulls last.

    Ties share a rank and leave a gap (1, 1, 3) unless broken by the ascending ``tiebreak`` columns.
    With ``sort``, the output is ordered by group and rank, reusing the single shuffle that ranks it.
    """
    order = [*descending_sort_keys(value), *tiebreak]
    return _add_rank(df, compute_skew_slices(df, by, order), by, order, name, sort)


def multi_rank(
    df: DataFrame,
    values: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    sort_by: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add one independent rank column per entry of ``values``, ordering the output by the ``sort_by`` rank.

    Pass ``n_rows`` if the row count is already known. Input above the skew threshold is materialized first.
    """
    n_rows = df.count() if n_rows is None else n_rows
    ranked_df = df = (
        materialize(df) if n_rows > get_skew_row_threshold(df.sparkSession) else df
    )
    for name in sorted(values, key=lambda name: name == sort_by):
        order = [*descending_sort_keys(values[name]), *tiebreak]
        ranked_df = _add_rank(
            ranked_df,
            compute_skew_slices(df, by, order, n_rows),
            by,
            order,
            name,
            name == sort_by,
        )
    return ranked_df.select(*df.columns, *values)


def number_within(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number per group, ascending by ``order``, which must be unique within the group."""
    return _add_rank(df, compute_skew_slices(df, by, order), by, order, name)


def preceding_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add the totals of ``amounts`` over the group's rows that sort strictly before each row; 0 if none."""
    return _add_preceding_totals(
        df, compute_skew_slices(df, by, order), by, order, amounts, _sum_preceding_rows
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    name: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle, so a skewed
    group stays small. For larger ``n``, filter the output of ``number_within`` instead.
    """
    numbered_df = df.withColumn(
        name, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return numbered_df.filter(col(name) <= n)


def _add_rank(
    df: DataFrame,
    slices: RangeSlices | None,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    sort: bool = False,
) -> DataFrame:
    counted_df = _add_preceding_totals(
        df, slices, by, order, {name: lit(1)}, _count_preceding_rows, sort
    )
    return counted_df.withColumn(name, col(name) + 1)


def _count_preceding_rows(_: ColumnOrName, window: WindowSpec) -> Column:
    return rank().over(window).cast("long") - 1


def _sum_preceding_rows(amount: ColumnOrName, window: WindowSpec) -> Column:
    total = F.sum(zeroifnull(as_column(amount)))
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return total.over(window) - total.over(ties_window)


def _add_preceding_totals(
    df: DataFrame,
    slices: RangeSlices | None,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    window_fn: Callable[[ColumnOrName, WindowSpec], Column],
    sort: bool = False,
) -> DataFrame:
    """Add ``window_fn(amount, window)`` to ``df`` as if each group were a single window partition."""
    partition_keys = [*by, "_slice", "_lane"] if slices else list(by)
    sliced_df = slices.deal(df) if slices else df
    if sort and partition_keys:
        sliced_df = sliced_df.repartitionByRange(*partition_keys)
    elif slices:
        sliced_df = sliced_df.repartition(*partition_keys)
    window = Window.partitionBy(*partition_keys).orderBy(*order)
    result_df = sliced_df.withColumns(
        {name: window_fn(amount, window) for name, amount in amounts.items()}
    )
    if slices:
        offsets_df = broadcast(_compute_slice_offsets(sliced_df, by, amounts))
        adjusted_totals = {
            name: col(name) + zeroifnull(col("_carried")[name]) for name in amounts
        }
        result_df = result_df.join(
            offsets_df, struct(*by, "_slice") == col("_into"), "left"
        ).withColumns(adjusted_totals)
    if sort:
        result_df = result_df.orderBy(*partition_keys, *order)
    return result_df.select(*df.columns, *amounts)


def _compute_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], amounts: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Compute each group's totals over its preceding slices, keyed by group and slice in ``_into``.

    A group only crosses slices at a range boundary, so the result has at most two rows per boundary. The totals
    reference every column so that Spark reuses the shuffle that feeds the window instead of rescanning the input.
    """
    uses_all_columns = uses_all(*sliced_df.columns)
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_df.groupBy(*by, "_slice")
        .agg(
            *[
                F.sum(when(uses_all_columns, as_column(amount))).alias(name)
                for name, amount in amounts.items()
            ]
        )
        .select(
            struct(*by, "_slice").alias("_into"),
            count("*").over(preceding_window).alias("_earlier"),
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in amounts]
            ).alias("_carried"),
        )
        .filter(col("_earlier") > 0)
    )

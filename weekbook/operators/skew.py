"""Detect skewed groups that are too large for one task, and split them by range partitioning and salting.

A window or a join sends all rows of a key to one task. To avoid that for a hot key, a bounded sample of
the sort keys gives evenly spaced range boundaries (``cuts``). They divide the sort order into *slices* of
about equal size. Rows equal to a boundary form their own slice; as their order does not matter, they can be
salted across several buckets (``lanes``), which handles any number of ties and exact duplicates.

Sampling only affects how work is split, never the result. The boundaries are embedded in the plan as
literals, so a task retried after executor loss assigns every row to the same slice.
"""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    equal_null,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegerType

from weekbook.functions import ColumnOrName, named
from weekbook.session import shuffle_tasks

# A group with fewer rows fits in one task and is never split. The session config overrides the default.
MIN_HOT_ROWS_SETTING = "spark.weekbook.minHotRows"
MIN_HOT_ROWS = 100_000
SLICES_PER_TASK = 4
MIN_SLICES = 64
MAX_SLICES = 32_768
SAMPLED_ROWS_PER_SLICE = 20


@dataclass(frozen=True)
class RangeSlices:
    """Ascending range boundaries (``cuts``) of a sort ``key``, with the salt bucket count (``lanes``) for each."""

    key: Column
    key_type: DataType
    cuts: list[dict]
    lanes: list[int]

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_slice`` index, which increases with the key, and its salt bucket count, ``_lanes``.

        This is a binary search with one projection per step, which keeps it within Spark's code generation.
        """
        node, key = col("_node"), col("_sort_key")
        search_df = df.withColumns(
            {"_sort_key": self.key.cast(self.key_type), "_node": lit(0)}
        )
        for depth in reversed(range(len(self.cuts).bit_length())):
            pivots = _array_literal(
                self.cuts[2**depth - 1 :: 2 ** (depth + 1)], self.key_type
            )
            search_df = search_df.withColumn(
                "_node", 2 * node + when(get(pivots, node) < key, 1).otherwise(0)
            )
        on_boundary = get(_array_literal(self.cuts, self.key_type), node).eqNullSafe(
            key
        )
        salt_count = when(
            on_boundary, get(_array_literal(self.lanes, IntegerType()), node)
        ).otherwise(1)
        return search_df.select(
            *df.columns,
            (2 * node + on_boundary.cast("int")).alias("_slice"),
            salt_count.alias("_lanes"),
        )

    def is_split(self, by: Sequence[str]) -> Column:
        """Return whether a row's group matches either boundary around its slice. Requires the ``_slice`` column."""
        boundaries = _array_literal(self.cuts, self.key_type)
        upper_index = shiftright("_slice", 1)

        def matches_group(boundary: Column) -> Column:
            conditions = [
                equal_null(name, boundary[f"k{index}"]) for index, name in enumerate(by)
            ]
            return reduce(operator.and_, conditions, boundary.isNotNull())

        return matches_group(get(boundaries, upper_index)) | matches_group(
            get(boundaries, upper_index - 1)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add each row's ``_slice`` index and its salt, ``_lane``.

        Exact duplicates differ only by position, so salts are assigned round-robin. Each partition is sorted
        first to make this deterministic; otherwise a retried task could assign different salts, dropping some
        rows and duplicating others.
        """
        if max(self.lanes) > 1:
            df = df.sortWithinPartitions(xxhash64(*df.columns), *df.columns)
        row_index = monotonically_increasing_id() + spark_partition_id()
        return (
            self.locate(df)
            .withColumn("_lane", (row_index % col("_lanes")).cast("int"))
            .drop("_lanes")
        )


def get_skew_row_threshold(spark: SparkSession) -> int:
    """Return the maximum row count for which skew detection is skipped."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))


def compute_skew_slices(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName] = (),
    n_rows: int | None = None,
) -> RangeSlices | None:
    """Compute range slices for the skewed ``by`` groups in ascending ``order``, or None if no group is skewed.

    A group is skewed once it has about half the rows of an average shuffle task, but never below ``MIN_HOT_ROWS``.
    So a large week in a year of data is not skewed with 8 tasks, but is with 1,000. This counts ``df`` unless
    ``n_rows`` is given, and samples it if skew is possible, so pass a scan or a materialized DataFrame.
    """
    row_threshold = get_skew_row_threshold(df.sparkSession)
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= row_threshold:
        return None
    fields = {f"k{index}": column for index, column in enumerate([*by, *order])}
    key = struct(*named(fields))
    keys_df = df.select(key.alias("key"))
    group_fields = list(fields)[: len(by)]

    n_tasks = shuffle_tasks(df.sparkSession)
    target_slices = SLICES_PER_TASK * min(n_tasks, n_rows // max(row_threshold, 1))
    quantiles = _select_range_boundaries(
        keys_df, n_rows, min(max(target_slices, MIN_SLICES), MAX_SLICES)
    )
    skew_threshold = max(
        2, len(quantiles) / n_tasks / 2, len(quantiles) * row_threshold / n_rows
    )
    boundaries, salt_counts = [], []
    for _, group_quantiles in groupby(
        quantiles, lambda quantile: [quantile.get(name) for name in group_fields]
    ):
        boundary_counts = [
            (boundary, len(list(duplicates)))
            for boundary, duplicates in groupby(group_quantiles)
        ]
        if sum(count for _, count in boundary_counts) >= skew_threshold:
            boundaries += [boundary for boundary, _ in boundary_counts]
            salt_counts += [
                count if count >= skew_threshold else 1 for _, count in boundary_counts
            ]
    return (
        RangeSlices(
            key, keys_df.schema["key"].dataType.toNullable(), boundaries, salt_counts
        )
        if boundaries
        else None
    )


def _select_range_boundaries(
    keys_df: DataFrame, n_rows: int, target_count: int
) -> list[dict]:
    """Return about ``target_count`` sorted keys (at most twice that) with similar row counts between them."""
    sample_size = SAMPLED_ROWS_PER_SLICE * target_count
    fraction = min(1.0, sample_size / n_rows)
    sample_df = keys_df.sample(fraction, seed=0).orderBy("key").limit(2 * sample_size)
    boundaries_df = (
        sample_df.withColumn("place", monotonically_increasing_id() + 1)
        .filter(col("place") % SAMPLED_ROWS_PER_SLICE == 0)
        .select(to_json("key"))
    )
    return [json.loads(row[0]) for row in boundaries_df.collect()]


def _array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal from JSON, which takes one JVM call instead of one per element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))

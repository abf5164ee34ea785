"""Estimate a weekly demand index that is robust to regions opening, closing or skipping reports.

Log revenue is modelled with two-way fixed effects for region and week. Demeaning by region removes the region
effects and leaves normal equations with one unknown per week. These are solved by matrix-free conjugate gradient:
each iteration makes one pass over the regions and collects one value per week to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    log,
    sort_array,
    struct,
)

from weekbook.plans.measures import aggregate_region_week_revenue
from weekbook.sources.workspace import materialize

# Convergence tolerance, relative to the initial residual.
TOLERANCE = 1e-12

_SCHEMA = pa.schema(
    [("week_num", pa.int64()), ("regions", pa.int64()), ("week_index", pa.float64())]
)


def fit_seasonal_index(ops: DataFrame) -> DataFrame:
    """Return each week's index, normalised to a geometric mean of 1, and its count of regions with positive revenue.

    Weeks are connected when they share a region. Separate connected components are not comparable, so each is
    normalised independently.
    """
    observation = struct("week_num", log("revenue").alias("value"))
    region_series = materialize(
        aggregate_region_week_revenue(ops)
        .filter(col("revenue") > 0)
        .groupBy("region")
        .agg(
            sort_array(collect_list(observation)).alias("cells"),
            avg(log("revenue")).alias("mean"),
        )
    )
    by_week = region_series.select(inline("cells"), "mean").groupBy("week_num")
    totals = (
        by_week.agg(count("*"), F.sum(col("value") - col("mean")))
        .toArrow()
        .sort_by("week_num")
    )
    weeks, counts, deviations = (column.to_numpy() for column in totals.columns)

    # Regions that reported the same set of weeks contribute identical terms, so process each pattern once.
    patterns_df = materialize(
        region_series.groupBy(col("cells.week_num").alias("weeks")).count()
    )
    component_ids = _find_connected_components(patterns_df, weeks)

    def demean(values: np.ndarray) -> np.ndarray:
        return (
            values
            - np.bincount(component_ids, values)[component_ids]
            / np.bincount(component_ids)[component_ids]
        )

    effects = _solve_conjugate_gradient(
        lambda x: demean(_apply_normal_matrix(patterns_df, weeks, x)),
        demean(deviations),
        counts,
    )
    return ops.sparkSession.createDataFrame(
        pa.table([weeks, counts, np.exp(demean(effects))], schema=_SCHEMA)
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / preconditioner
    error = initial_error = residual @ direction
    while error > TOLERANCE**2 * max(initial_error, 1):
        matvec_result = matvec(direction)
        step_size = error / (direction @ matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
        error, previous_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + error / previous_error * direction
    return solution


def _apply_normal_matrix(
    patterns_df: DataFrame, weeks: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Multiply ``effects`` by the normal matrix: demean the week effects within each region, then sum by week."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weeks))
        for batch in batches:
            pattern_idx = batch["weeks"].value_parent_indices().to_numpy()
            week_idx = np.searchsorted(weeks, batch["weeks"].flatten().to_numpy())
            means = np.bincount(pattern_idx, effects[week_idx]) / np.bincount(
                pattern_idx
            )
            sums += np.bincount(
                week_idx,
                (effects[week_idx] - means[pattern_idx])
                * batch["count"].to_numpy()[pattern_idx],
                len(weeks),
            )
        yield pa.record_batch({"week_num": weeks, "total": sums})

    totals = (
        patterns_df.mapInArrow(sum_partition, "week_num long, total double")
        .groupBy("week_num")
        .sum("total")
    )
    return totals.toArrow().sort_by("week_num")[1].to_numpy()


def _find_connected_components(patterns_df: DataFrame, weeks: np.ndarray) -> np.ndarray:
    """Label each week with the index of the earliest week connected to it through shared regions."""
    component_ids = np.arange(len(weeks))

    def find_min_neighbour_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_ids = component_ids.copy()
        for batch in batches:
            offsets = batch["weeks"].offsets.to_numpy()
            batch_ids = component_ids[
                np.searchsorted(weeks, batch["weeks"].flatten().to_numpy())
            ]
            np.minimum.at(
                min_ids,
                batch_ids,
                np.repeat(
                    np.minimum.reduceat(batch_ids, offsets[:-1]), np.diff(offsets)
                ),
            )
        yield pa.record_batch({"week_num": weeks, "lowest": min_ids})

    while component_ids.any():
        min_ids_df = (
            patterns_df.mapInArrow(find_min_neighbour_ids, "week_num long, lowest long")
            .groupBy("week_num")
            .min("lowest")
        )
        merged_ids = min_ids_df.toArrow().sort_by("week_num")[1].to_numpy()
        while (merged_ids[merged_ids] != merged_ids).any():
            merged_ids = merged_ids[merged_ids]
        if (merged_ids == component_ids).all():
            break
        component_ids = merged_ids
    return component_ids

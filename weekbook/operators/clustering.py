"""Deterministic k-means that produces the same clusters regardless of partitioning.

MLlib's k-means samples its initial centroids per partition, so the same rows in a different file layout can
yield different clusters. Here each initial centroid is sampled from all rows by hashing their ids, weighted as in
greedy k-means++ (Arthur and Vassilvitskii, 2007), so a small cluster of outliers is not missed. Lloyd's iterations
then run over all rows as plain Spark aggregations until convergence.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    min_by,
    pmod,
    stddev_pop,
    try_divide,
    xxhash64,
)

DRAWS_PER_SEED = 6
CONVERGENCE_THRESHOLD = 1e-4


def k_means(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    output_column: str,
    unsettled: float = CONVERGENCE_THRESHOLD,
) -> DataFrame:
    """Assign each row to a cluster, 1 to ``k``, by distance over the standardised features, which must be non-null.

    ``unsettled`` is the convergence tolerance: the maximum fraction of rows left closer to another cluster's
    centroid than to their own. Every iteration that reassigns a row lowers the total distance, so convergence is
    guaranteed. Every iteration also rereads the input, so pass a materialized DataFrame.
    """
    standardised_df = df.withColumn("_point", _standardise_features(df, features))
    feature_means = [avg(col("_point")[axis]) for axis in range(len(features))]
    prev_centroids = None
    centroids = _init_centroids(standardised_df, id_column, len(features), k)
    while True:
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else _nearest_centroid(centroids) != _nearest_centroid(prev_centroids)
        )
        clusters = (
            standardised_df.groupBy(_nearest_centroid(centroids))
            .agg(count("*"), count_if(is_reassigned), *feature_means)
            .collect()
        )
        if prev_centroids is not None and sum(
            row[2] for row in clusters
        ) <= unsettled * sum(row[1] for row in clusters):
            return standardised_df.select(
                *df.columns, _nearest_centroid(prev_centroids).alias(output_column)
            )
        prev_centroids = centroids
        centroids = centroids.copy()
        for cluster_id, _, _, *mean in clusters:
            centroids[cluster_id - 1] = np.round(mean, 9)


def _standardise_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the features as an array scaled to mean 0 and variance 1. A constant feature becomes 0."""
    means, stddevs = df.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    return array(
        *[
            (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(features, means, stddevs, strict=True)
        ]
    )


def _squared_distance(centre: Sequence[float]) -> Column:
    return sum(
        (col("_point")[axis] - float(value)) ** 2 for axis, value in enumerate(centre)
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = array(*map(_squared_distance, centroids))
    return array_position(distances, array_min(distances)).cast("int")


def _init_centroids(
    standardised_df: DataFrame, id_column: str, n_features: int, k: int
) -> np.ndarray:
    """Choose up to ``k`` initial centroids with greedy k-means++.

    Each is the best of a few candidates, sampled in proportion to their squared distance from the nearest
    centroid chosen so far.
    """
    centroids, min_distance = [], lit(None).cast("double")
    for seed in range(k):
        # Weighted sampling: a row has the smallest exponential variate with probability proportional to its rate.
        hashes = [
            xxhash64(id_column, lit(seed), lit(draw)) for draw in range(DRAWS_PER_SEED)
        ]
        uniforms = [(pmod(value, 2**40) + 1) / 2**40 for value in hashes]
        exponentials = [
            try_divide(-log(uniform), coalesce(min_distance, lit(1.0)))
            for uniform in uniforms
        ]
        candidates = standardised_df.agg(
            *[min_by("_point", exponential) for exponential in exponentials]
        ).first()
        if candidates[0] is None:
            break
        candidate_distances = [
            least(min_distance, _squared_distance(point)) for point in candidates
        ]
        best_index = int(
            np.argmin(
                np.round(standardised_df.agg(*map(avg, candidate_distances)).first(), 9)
            )
        )
        centroids, min_distance = [
            *centroids,
            candidates[best_index],
        ], candidate_distances[best_index]
    return np.round(sorted(centroids) or np.zeros((1, n_features)), 9)

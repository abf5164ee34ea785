"""Chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018) on MinHash sketches.

Each run starts with all sets in one bucket. A bucket samples 1/threshold sketch positions on average and, for each
position, partitions its members by their token there. A pair at the threshold is therefore expected to collide in
one child bucket, while less similar pairs are pruned. Small buckets are compared exhaustively and large ones are
split recursively. Runs are repeated until the probability of missing a pair is low enough.

Each bucket emits a spanning forest of its similar pairs instead of every pair.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from weekbook.llm.batches import sizes_to_offsets
from weekbook.llm.components import local_components
from weekbook.llm.joins import SkewAwareLookup, persist_without_stats
from weekbook.llm.shingles import BYTES_PER_TOKEN, SKETCH_TOKENS
from weekbook.sources.workspace import materialize

# Buckets up to this multiple of the size limit are split within a single task to avoid another shuffle.
_BUCKETS_PER_TASK = 4
_EXPECTED_DEPTH = 6
_STANDARD_ERRORS = 4


def find_candidate_edges(
    sets: DataFrame, threshold: float, recall: float, bucket_limit: int
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting each pair at or above the threshold with probability ``recall``.

    ``sets`` must be a materialized table with a unique ``doc_id``, ``tokens`` and ``sketch``. The edges include
    false positives, so the candidates must be verified with an exact comparison.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and bucket_limit > 1):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and a bucket must hold two sets"
        )
    # Maximum Hamming distance between the sketches of a pair at the threshold, exceeded about once in 10,000 pairs.
    expected_distance = SKETCH_TOKENS * (1 - threshold)
    radius = int(
        expected_distance + _STANDARD_ERRORS * math.sqrt(expected_distance * threshold)
    )
    all_edges = []
    completed_runs = 0
    depth = _EXPECTED_DEPTH
    while completed_runs < (
        required_runs := compute_required_runs(threshold, recall, depth)
    ):
        edges, reached_depth = _execute_runs(
            sets, range(completed_runs, required_runs), threshold, radius, bucket_limit
        )
        all_edges = [*all_edges, *edges]
        completed_runs = required_runs
        depth = max(depth, reached_depth)
    return reduce(DataFrame.union, all_edges)


def compute_required_runs(threshold: float, recall: float, depth: int) -> int:
    """Return the runs needed for a pair at the threshold to survive ``depth`` splits with probability ``recall``."""
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    miss_prob = 0.0
    for _ in range(depth):
        child_miss_prob = 1 - threshold * (1 - miss_prob)
        miss_prob = child_miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    return math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1


def _execute_runs(
    sets: DataFrame, runs: range, threshold: float, radius: int, bucket_limit: int
) -> tuple[list[DataFrame], int]:
    """Execute several runs together, level by level. Return their edges and the maximum depth reached."""
    roots = sets.withColumn("path", explode(lit(list(runs))))
    first_level = _split_buckets(roots, threshold, _get_minhash_token).select(
        "doc_id", "path"
    )
    # Nearly all first-level buckets are singletons, so filter them out before shuffling any sketches.
    bucket_sizes = (
        first_level.groupBy("path")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    non_singletons = (
        SkewAwareLookup(bucket_sizes, ["path"], weight="size")
        .extend(first_level, spread_by="doc_id")
        .dropna(subset="size")
    )
    members = non_singletons.join(sets, "doc_id")

    leaves, edges = [], []
    while True:
        members = persist_without_stats(members.select("doc_id", "sketch", "path"))
        pivot = min_by(struct("doc_id", "sketch"), xxhash64("doc_id", "path")).alias(
            "pivot"
        )
        buckets = members.groupBy("path").agg(count("*").alias("size"), pivot)
        large_buckets = SkewAwareLookup(
            buckets.filter(col("size") > _BUCKETS_PER_TASK * bucket_limit),
            ["path"],
            weight="size",
        )
        joined = large_buckets.extend(members, spread_by="doc_id")
        leaf_members = joined.filter(col("size").isNull()).select(*members.columns)
        leaves.append(leaf_members.withColumn("depth", lit(len(leaves) + 1)))
        if large_buckets.is_empty:
            break
        remaining, dense_edges = _extract_dense_groups(
            joined.dropna(subset="size").drop("size"), radius, bucket_limit
        )
        edges.append(dense_edges)
        members = _split_buckets(remaining, threshold, _get_sketch_byte)

    leaf_edges = materialize(
        _cluster_small_buckets(
            reduce(DataFrame.union, leaves), threshold, radius, bucket_limit
        )
    )
    return [*edges, leaf_edges.drop("depth")], max(
        len(leaves), leaf_edges.agg(F.max("depth")).first()[0] or 0
    )


def _split_buckets(
    members: DataFrame, threshold: float, get_token: Callable[[Column], Column]
) -> DataFrame:
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    num_children = int(min_children) + (
        pmod(xxhash64("path"), lit(1 << 20)) < extra_child_prob * (1 << 20)
    ).cast("int")
    position = pmod(xxhash64("path", "child"), lit(SKETCH_TOKENS)).cast("int")
    exploded = members.withColumn("child", explode(sequence(lit(1), num_children)))
    return exploded.withColumn("path", xxhash64("path", "child", get_token(position)))


def _get_minhash_token(position: Column) -> Column:
    return substring("tokens", position * BYTES_PER_TOKEN + 1, BYTES_PER_TOKEN)


def _get_sketch_byte(position: Column) -> Column:
    return call_function(
        "shiftright", col("sketch")[shiftright(position, 3)], position % 8 * 8
    ).bitwiseAND(0xFF)


def _extract_dense_groups(
    members: DataFrame, radius: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Remove dense groups of near-duplicates around each bucket's random ``pivot``, as splitting cannot shrink them.

    The pivot is connected to every group member, and to every set that could be similar to one by the triangle
    inequality, so no pair is missed. Returns the remaining members and those edges.
    """
    with_distance = members.withColumn(
        "distance", _hamming_distance("sketch", "pivot.sketch")
    )
    is_near_pivot = col("distance") <= radius
    bucket_stats = with_distance.groupBy("path").agg(
        count("*").alias("size"),
        count_if(is_near_pivot).alias("crowd"),
        F.max(when(is_near_pivot, col("distance"))).alias("rim"),
    )
    dense_buckets = SkewAwareLookup(
        bucket_stats.filter(2 * col("crowd") > bucket_limit), ["path"], weight="size"
    )
    with_stats = dense_buckets.extend(with_distance, spread_by="doc_id")
    candidates = with_stats.filter(col("distance") <= col("rim") + radius)
    return with_stats.filter(col("rim").isNull() | ~is_near_pivot), candidates.select(
        "doc_id", "pivot.doc_id"
    ).toDF("node", "other")


def _hamming_distance(left: str, right: str) -> Column:
    """Count the bytes that differ between two sketches."""

    def count_differing_bytes(left_word: Column, right_word: Column) -> Column:
        bits = left_word.bitwiseXOR(right_word)
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(shiftrightunsigned(bits, shift))
        return bit_count(bits.bitwiseAND(0x0101010101010101))

    return aggregate(
        zip_with(left, right, count_differing_bytes), lit(0), lambda acc, x: acc + x
    )


def _cluster_small_buckets(
    members: DataFrame, threshold: float, radius: int, bucket_limit: int
) -> DataFrame:
    """Build spanning forests for buckets that fit in one task. Each bucket's first row records the ``depth`` reached."""

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketches = batch["members"].flatten().flatten()
            tokens = (
                sketches.flatten().to_numpy().view(np.uint8).reshape(-1, SKETCH_TOKENS)
            )
            offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
            roots = np.arange(len(ids))
            depths = np.zeros(len(ids), np.int64)
            for (start, end), path, depth in zip(
                pairwise(offsets), batch["path"], batch["depth"], strict=True
            ):
                local_roots, local_depth = _cluster_bucket_in_memory(
                    tokens[start:end],
                    abs(path.as_py()),
                    threshold,
                    radius,
                    bucket_limit,
                )
                roots[start:end], depths[start] = (
                    start + local_roots,
                    depth.as_py() + local_depth,
                )
            edges = pa.record_batch(
                {"node": ids, "other": ids.take(roots), "depth": depths}
            )
            yield edges.filter((roots != np.arange(len(ids))) | (depths > 1))

    sorted_members = sort_array(collect_list(struct("doc_id", "sketch"))).alias(
        "members"
    )
    buckets = (
        members.groupBy("path", "depth").agg(sorted_members).filter(size("members") > 1)
    )
    return buckets.mapInArrow(
        build_spanning_forests, "node long, other long, depth long"
    )


def _cluster_bucket_in_memory(
    tokens: np.ndarray, seed: int, threshold: float, radius: int, bucket_limit: int
) -> tuple[np.ndarray, int]:
    """Run the chosen-path recursion on one bucket in memory. Return each sketch's root and the maximum split depth."""
    if (
        len(tokens) <= bucket_limit
        or 2 * _is_within_radius(tokens, seed % len(tokens), radius).sum()
        > bucket_limit
    ):
        return _find_component_roots(tokens, radius), 0
    rng = np.random.default_rng(seed)
    members = [[0]]
    roots = [[0]]
    max_depth = 0
    for position in rng.integers(SKETCH_TOKENS, size=int(1 / threshold + rng.random())):
        for token in np.flatnonzero(np.bincount(tokens[:, position]) > 1):
            child = np.flatnonzero(tokens[:, position] == token)
            child_roots, child_depth = _cluster_bucket_in_memory(
                tokens[child], rng.integers(1 << 62), threshold, radius, bucket_limit
            )
            members = [*members, child]
            roots = [*roots, child[child_roots]]
            max_depth = max(max_depth, child_depth)
    return (
        local_components(len(tokens), np.concatenate(members), np.concatenate(roots)),
        max_depth + 1,
    )


def _is_within_radius(tokens: np.ndarray, row: int, radius: int) -> np.ndarray:
    return (tokens != tokens[row]).sum(axis=1, dtype=np.uint8) <= radius


def _find_component_roots(tokens: np.ndarray, radius: int) -> np.ndarray:
    """For each sketch in a bucket, return the lowest index in its connected component of similar sketches."""
    is_near_first = _is_within_radius(tokens, 0, radius)
    if is_near_first.all():
        return np.zeros(len(tokens), np.int64)
    # Sketches within the radius of the first are already connected through it, so only compare the rest.
    adjacency = np.zeros((len(tokens), len(tokens)), bool)
    adjacency[0] = is_near_first
    for row in np.flatnonzero(~is_near_first):
        adjacency[row] = _is_within_radius(tokens, row, radius)
    return local_components(len(tokens), *adjacency.nonzero())

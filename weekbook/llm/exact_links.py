"""Count exact Jaccard similarity links within candidate groups without materializing a row per pair.

Shingle sets are compared block by block, which is quadratic in the group size. Large clusters of near-duplicates avoid
that cost. For any set C, |A ∩ B| >= |A ∩ C| + |B ∩ C| - |C|. With the group's consensus (its majority shingles) as C,
this bound proves that all sets close to the consensus, the *core*, are linked to each other. Those links are simply
counted, and only the remaining sets, the *fringe*, are compared against the whole group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from weekbook.llm.batches import offsets_to_parent_indices, to_utf8_bytes
from weekbook.llm.components import local_components
from weekbook.llm.joins import SkewAwareLookup, persist_without_stats
from weekbook.llm.shingles import shingle_set

_BYTES_PER_SHINGLE = 8
_SHINGLES_PER_BLOCK = 400_000
_COLUMNS_PER_PRODUCT = 2048
# Approximate number of sets sampled for a group's consensus. The sample affects performance only, never the links.
_MAJORITY_SAMPLE_SIZE = 15


def find_exact_links(
    sets: DataFrame, threshold: float, shingle_width: int, block_limit: int
) -> DataFrame:
    """Return one or more rows per linked set: its ``node`` id, an ``other`` in its component and partial ``n_links``.

    ``sets`` is a materialized table with a unique ``doc_id``, its ``group``, ``text``, ``n_shingles`` and the number
    of ``copies`` it represents. ``block_limit`` is the approximate maximum number of sets per block.
    """
    core = persist_without_stats(
        find_cores(sets, threshold, shingle_width, block_limit)
    )
    core_flags = core.select("doc_id", lit(True).alias("in_core"))
    flagged_sets = sets.join(core_flags.hint("shuffle_hash"), "doc_id", "left").fillna(
        {"in_core": False}
    )
    return _links_within_cores(core).union(
        _compare_tiles(
            build_comparison_tiles(flagged_sets, shingle_width, block_limit), threshold
        )
    )


def find_cores(
    sets: DataFrame, threshold: float, shingle_width: int, block_limit: int
) -> DataFrame:
    """Return ``doc_id``, ``group`` and ``copies`` for the core sets of each group too large for one block."""
    group_sizes = sets.groupBy("group").agg(
        count("*").alias("size"), _count_blocks(lit(True), block_limit).alias("lanes")
    )
    large_groups = SkewAwareLookup(
        group_sizes.filter(col("lanes") > 1), ["group"], weight="size"
    )
    members = large_groups.extend(sets, spread_by="doc_id").filter(
        col("size").isNotNull()
    )

    sampled_members = members.filter(
        pmod(xxhash64("doc_id"), "size") < _MAJORITY_SAMPLE_SIZE
    )
    sampled_shingles = sampled_members.select(
        "group", "lanes", shingle_set("text", shingle_width).alias("shingles")
    )
    group_samples = sampled_shingles.groupBy("group", "lanes").agg(
        collect_list("shingles").alias("votes")
    )
    consensus = group_samples.select(
        "group",
        "lanes",
        arrow_udf(_find_majority_shingles, "binary")("votes").alias("consensus"),
    )
    replicated_consensus = consensus.select(
        "group", "consensus", explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    )

    salted_members = members.withColumn("lane", pmod(xxhash64("doc_id"), "lanes"))
    joined = salted_members.join(replicated_consensus.hint("merge"), ["group", "lane"])
    consensus_overlap = arrow_udf(_count_shared_shingles, "long")(
        shingle_set("text", shingle_width), "consensus"
    )
    # Lower bound on the intersection of two sets with this size and consensus overlap. The bound for two different
    # sets lies between their individual bounds.
    min_shared = 2 * consensus_overlap - octet_length("consensus") / _BYTES_PER_SHINGLE
    return joined.filter(
        min_shared / (2 * col("n_shingles") - min_shared) >= threshold
    ).select("doc_id", "group", "copies")


def build_comparison_tiles(
    sets: DataFrame, shingle_width: int, block_limit: int
) -> DataFrame:
    """Collect the ``members`` of each tile: a fringe block paired with itself (``alone``) or another in its group.

    ``sets`` must also have an ``in_core`` flag. A group's fringe is hash-partitioned into its first blocks, and its
    core into the remaining ones.
    """
    in_core = col("in_core")
    fringe_blocks = col("fringe_blocks")
    core_blocks = col("core_blocks")
    group_sizes = sets.groupBy("group").agg(
        count("*").alias("size"),
        _count_blocks(~in_core, block_limit).alias("fringe_blocks"),
        _count_blocks(in_core, block_limit).alias("core_blocks"),
    )
    with_sizes = (
        SkewAwareLookup(group_sizes, ["group"], weight="size")
        .extend(sets, spread_by="doc_id")
        .filter(fringe_blocks > 0)
    )
    id_hash = xxhash64("doc_id")
    block = when(in_core, fringe_blocks + pmod(id_hash, core_blocks)).otherwise(
        pmod(id_hash, fringe_blocks)
    )
    n_partners = when(in_core, fringe_blocks).otherwise(fringe_blocks + core_blocks)
    with_blocks = with_sizes.withColumns(
        {"block": block, "shingles": shingle_set("text", shingle_width)}
    )
    paired = with_blocks.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )

    low = least("block", "partner")
    high = greatest("block", "partner")
    member = struct(
        "doc_id", "copies", "shingles", (col("block") == low).alias("on_left")
    )
    tiles = paired.groupBy("group", low.alias("low"), high.alias("high")).agg(
        collect_list(member).alias("members")
    )
    return tiles.select("members", (col("low") == col("high")).alias("alone"))


def _count_blocks(condition: Column, block_limit: int) -> Column:
    """Build an aggregate for the number of blocks needed to hold the sets matching ``condition``."""
    total_shingles = F.sum(when(condition, col("n_shingles")))
    return greatest(
        ceil(count_if(condition) / block_limit),
        ceil(total_shingles / _SHINGLES_PER_BLOCK),
    )


def _find_majority_shingles(votes: pa.Array) -> pa.Array:
    """For each list of sets, return the shingles that appear in more than half of them."""
    majority_shingles = []
    for sets in votes:
        shingles, counts = np.unique(
            to_utf8_bytes(sets.values)[0].view("<u8"), return_counts=True
        )
        majority_shingles.append(shingles[2 * counts > len(sets)].tobytes())
    return pa.array(majority_shingles, pa.binary())


def _count_shared_shingles(sets: pa.Array, others: pa.Array) -> pa.Array:
    """Return the row-wise intersection sizes of ``sets`` and ``others``."""
    left, right = (
        [np.frombuffer(value.as_buffer(), "<u8") for value in column]
        for column in (sets, others)
    )
    intersection_sizes = [
        len(np.intersect1d(*pair, assume_unique=True))
        for pair in zip(left, right, strict=True)
    ]
    return pa.array(intersection_sizes, pa.int64())


def _links_within_cores(core: DataFrame) -> DataFrame:
    totals = core.groupBy("group").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("other"),
        F.sum("copies").alias("documents"),
    )
    linked = (
        SkewAwareLookup(totals, ["group"], weight="size")
        .extend(core, spread_by="doc_id")
        .filter(col("size") > 1)
    )
    return linked.select("doc_id", "other", col("documents") - col("copies")).toDF(
        "node", "other", "n_links"
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_rows = zip(batch["members"], batch["alone"].to_pylist(), strict=True)
            links = np.concatenate(
                [
                    _compare_tile(members.values, is_self_join, threshold)
                    for members, is_self_join in tile_rows
                ]
            )
            yield pa.record_batch(list(links.T), ["node", "other", "n_links"])

    return tiles.mapInArrow(compare_partition, "node long, other long, n_links long")


def _compare_tile(
    members: pa.StructArray, is_self_join: bool, threshold: float
) -> np.ndarray:
    """Find the links within one block or between two blocks."""
    ids, copies, sets, on_left = members.sort(by="doc_id").flatten()
    ids, copies, on_left = (
        column.to_numpy(zero_copy_only=False) for column in (ids, copies, on_left)
    )
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_left if is_self_join else ~on_left)

    data, offsets = to_utf8_bytes(sets)
    offsets = offsets // _BYTES_PER_SHINGLE
    set_sizes = np.diff(offsets)
    intersection_sizes = _compute_intersection_sizes(
        data.view("<u8"), offsets_to_parent_indices(offsets), len(ids), left, right
    )
    is_linked = (
        intersection_sizes
        / (set_sizes[left, None] + set_sizes[right] - intersection_sizes)
        >= threshold
    ) & (left[:, None] != right)
    n_links = np.zeros(len(ids), np.int64)
    n_links[left], n_links[right] = is_linked @ copies[right], copies[left] @ is_linked
    left_idx, right_idx = is_linked.nonzero()
    roots = local_components(len(ids), left[left_idx], right[right_idx])
    return np.column_stack((ids, ids[roots], n_links))[n_links > 0]


def _compute_intersection_sizes(
    shingles: np.ndarray,
    set_idx: np.ndarray,
    n_sets: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the shingles each left set shares with every other right set by multiplying presence matrices."""
    order = np.argsort(shingles, kind="stable")
    equals_next = shingles[order[1:]] == shingles[order[:-1]]
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)
    set_idx = set_idx[order[is_shared]]
    column_idx = np.cumsum(np.append(True, ~equals_next)[is_shared]) - 1
    n_columns = column_idx[-1] + 1 if len(column_idx) else 0

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(column_idx, [start, start + _COLUMNS_PER_PRODUCT])
        )
        presence = np.zeros(
            (n_sets, min(_COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        presence[set_idx[chunk], column_idx[chunk] - start] = 1
        intersection_sizes += presence[left] @ presence[right].T
    return intersection_sizes

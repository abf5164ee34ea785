"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision, conditioned on the earlier bits in the byte, has a
context tree over the last 0, 1, ... ``depth`` bytes. Every node has a Krichevsky-Trofimov estimate Pe of its training
bits and combines it with its children as Pw = ½ Pe + ½ ∏ Pw(child). A bit is then predicted by a mixture of the
estimates at all depths, in which a node's own estimate has weight ½ Pe / Pw.

The code length of a byte depends only on its n-gram (the byte and its context). The corpus is therefore reduced to
its distinct n-grams, each n-gram's cost is computed once, and the costs are summed per document.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from weekbook.llm.batches import (
    sizes_to_offsets,
    is_word_byte,
    offsets_to_parent_indices,
    concat_ranges,
    find_runs,
    to_utf8_bytes,
)
from weekbook.llm.vocabulary import BROADCAST_BYTES, count_terms, sum_by_document
from weekbook.sources.workspace import materialize

# End-of-text marker, also used to pad the context at the start of a text. This byte never occurs in UTF-8.
END_BYTE = 0xFF
# Subtrees below this depth are weighted in separate tasks. There are at most 255 × 257 nodes above it.
_BRANCH_DEPTH = 2
_BRANCH_MASK = 256**_BRANCH_DEPTH - 1


def compute_code_lengths(
    docs: DataFrame,
    is_training: Column,
    depth: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_symbols``, ``bits`` and ``bits_per_byte`` for the full text of each document.

    The model is trained on all documents matching ``is_training``. Text is normalised by lowercasing A-Z, joining
    words with single spaces and appending an end symbol; null or blank text is just that symbol. Without training
    data, each symbol costs eight bits. Rows with the same ``doc_id``, including null, are aggregated as one document.
    """
    if not _BRANCH_DEPTH <= depth <= 6:
        raise ValueError(f"depth must be from {_BRANCH_DEPTH} to 6")
    tokenize = partial(_extract_ngrams, depth=depth)
    ngram_costs = materialize(
        compute_ngram_costs(
            materialize(count_terms(docs, tokenize, "long", is_training)), depth
        )
    )
    totals = sum_by_document(
        docs, tokenize, ngram_costs, broadcast_bytes
    ).withColumnRenamed("n_terms", "n_symbols")
    return totals.select(
        "doc_id",
        "n_symbols",
        "bits",
        (col("bits") / col("n_symbols")).alias("bits_per_byte"),
    )


def compute_ngram_costs(counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's ``term``, ``uses`` and the cost in ``bits`` of its last byte, based on ``training_uses``."""
    branch = shiftright("term", 8).bitwiseAND(_BRANCH_MASK)
    branches = counts.withColumn("branch", branch).groupBy("branch")

    def compute_branch_roots(ngrams: pa.Table) -> pa.Table:
        level = _compute_branch_weights(ngrams, depth)[-1]
        return pa.table(
            {
                "node": level.nodes,
                "zeros": level.zeros,
                "ones": level.ones,
                "weighted": level.log_weighted,
            }
        )

    parents = (
        branches.applyInArrow(
            compute_branch_roots,
            "node long, zeros double, ones double, weighted double",
        )
        .groupBy(col("node").bitwiseAND(_BRANCH_MASK).alias("parent"))
        .agg(F.sum("zeros"), F.sum("ones"), F.sum("weighted"))
    )
    totals = [
        column.to_numpy() for column in parents.toArrow().sort_by("parent").columns
    ]
    top_levels = _compute_level_weights(*totals, range(_BRANCH_DEPTH - 1, -1, -1))

    def compute_branch_costs(ngrams: pa.Table) -> pa.Table:
        levels = _compute_branch_weights(ngrams, depth)
        nodes, bit_values = _expand_bit_decisions(ngrams["term"].to_numpy())
        probs = _predict_bit_probabilities(
            levels, np.arange(len(nodes)), bit_values, 0.0
        )
        top_indices = np.searchsorted(top_levels[0].nodes, nodes & _BRANCH_MASK)
        code_lengths = (
            -np.log2(
                _predict_bit_probabilities(top_levels, top_indices, bit_values, probs)
            )
            .reshape(-1, 8)
            .sum(axis=1)
        )
        return pa.table(
            {"term": ngrams["term"], "uses": ngrams["uses"], "bits": code_lengths}
        )

    return branches.applyInArrow(
        compute_branch_costs, "term long, uses long, bits double"
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one tree depth. ``of_children`` maps each node of the next deeper level to its parent's index.

    A node ID encodes the decision in its lowest byte and the context in the higher bytes, most recent first.
    """

    nodes: np.ndarray
    of_children: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each symbol into the lowest byte of an integer, with the preceding symbols in the higher bytes."""
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    keep_mask = is_word_byte(data)
    starts, ends, word_offsets = find_runs(keep_mask, offsets)
    keep_mask[np.delete(ends, word_offsets[1:][np.diff(word_offsets) > 0] - 1)] = True
    sizes = np.maximum(np.diff(sizes_to_offsets(ends - starts + 1)[word_offsets]), 1)
    normalised = np.where(is_word_byte(data), data, np.uint8(0x20))[keep_mask]
    symbols = np.insert(
        normalised, np.repeat(sizes_to_offsets(sizes - 1), depth), END_BYTE
    )

    # Reading the eight bytes ending at a symbol as big-endian puts the symbol in the lowest byte and its context above.
    windows = np.ndarray(
        len(symbols),
        ">i8",
        np.concatenate((np.zeros(7, np.uint8), symbols)),
        strides=(1,),
    )
    text_starts = sizes_to_offsets(sizes - 1 + depth)[:-1] + depth
    ngrams = windows[concat_ranges(text_starts, sizes)].astype(np.int64) & (
        256 ** (depth + 1) - 1
    )
    return pa.array(ngrams), offsets_to_parent_indices(sizes_to_offsets(sizes))


def _expand_bit_decisions(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node ID and bit value for each of the eight binary decisions of every n-gram."""
    shifts = np.arange(7, -1, -1)
    decision = ((ngrams[:, None] & 0xFF) | 0x100) >> (shifts + 1)
    return ((ngrams[:, None] & ~0xFF) | decision).ravel(), (
        (ngrams[:, None] >> shifts) & 1
    ).ravel()


def _compute_branch_weights(ngrams: pa.Table, depth: int) -> list[_TreeLevel]:
    nodes, bit_values = _expand_bit_decisions(ngrams["term"].to_numpy())
    training_counts = np.repeat(ngrams["training_uses"].to_numpy(), 8)
    return _compute_level_weights(
        nodes,
        training_counts * (1 - bit_values),
        training_counts * bit_values,
        None,
        range(depth, _BRANCH_DEPTH - 1, -1),
    )


def _compute_level_weights(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_weighted: np.ndarray | None,
    depths: range,
) -> list[_TreeLevel]:
    """Compute the levels bottom-up. ``log_weighted`` is ln Pw of the deepest level's children, or None for leaves."""
    levels = []
    for depth in depths:
        nodes, parent_indices = np.unique(
            nodes & (256 ** (depth + 1) - 1), return_inverse=True
        )
        zeros = np.bincount(parent_indices, zeros)
        ones = np.bincount(parent_indices, ones)
        log_estimate = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_weighted is None:
            log_weighted = log_estimate
            own_weight = np.ones(len(nodes))
        else:
            log_children = np.bincount(parent_indices, log_weighted)
            log_weighted = np.logaddexp(log_estimate, log_children) - math.log(2)
            own_weight = (1 + np.tanh((log_estimate - log_children) / 2)) / 2
        levels.append(
            _TreeLevel(nodes, parent_indices, zeros, ones, log_weighted, own_weight)
        )
    return levels


def _predict_bit_probabilities(
    levels: list[_TreeLevel],
    indices: np.ndarray,
    bit_values: np.ndarray,
    probs: np.ndarray | float,
) -> np.ndarray:
    """Mix each level's estimate for the bits into ``probs``, the probabilities from the deeper levels."""
    for level in levels:
        indices = level.of_children[indices]
        zeros = level.zeros[indices]
        ones = level.ones[indices]
        own_weight = level.own_weight[indices]
        probs = (
            own_weight * (np.where(bit_values, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - own_weight) * probs
        )
    return probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[
        inverse_indices
    ]

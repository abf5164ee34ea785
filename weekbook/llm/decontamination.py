"""Detect benchmark contamination in training text using spaced seeds, which tolerate word substitutions.

Tokens are runs of letters and digits, lowercased and compared by 64-bit hash. A seed is the hash of the tokens at
a mask's 1 positions; tokens at its 0 positions are ignored. Seeds from the training texts are joined to seeds from
the benchmark, and each hit is then verified by comparing the surrounding tokens one by one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from weekbook.llm.batches import (
    HASH_MULTIPLIER,
    iter_chunks,
    hash_spans,
    offsets_to_parent_indices,
    concat_ranges,
    find_runs,
    rebatch_by_text_size,
    iter_text_chunks,
    to_utf8_bytes,
)
from weekbook.llm.corpus import select_text_columns, sanitize_text
from weekbook.llm.joins import exclude_documents
from weekbook.sources.workspace import materialize

BLOCK_BYTES = 4 << 20
_OVERLAPS_SCHEMA = "doc_id long, item_id long, start long, item_start long, length long, n_matched long"
_PREFILTER_BITS = 24
_IS_TOKEN_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed masks and the matching criteria for an overlap.

    An overlap is ``window`` aligned tokens, of which at most ``substitutions`` differ or are out of bounds. The
    masks must produce a hit in every such window, which is validated on construction. An item too short to fill a
    window must match in full. An item shorter than every mask is not evidence of contamination and is never reported.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("11111", "111101", "111011", "110111")

    def __post_init__(self):
        seeds = [
            {shift + pos for pos in positions}
            for positions in self.ones
            for shift in range(self.window - positions[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in seeds):
                raise ValueError(
                    f"no mask hits a window with substitutions at {mismatches}"
                )

    @property
    def ones(self) -> list[list[int]]:
        """The positions of the 1 bits in each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    def seeds(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """For each mask, yield the seed starting at each token and the offset of the mask's last 1 bit."""
        for mask_idx, positions in enumerate(self.ones):
            seeds = np.full(max(len(tokens) - positions[-1], 0), mask_idx, np.uint64)
            for pos in positions:
                seeds += tokens[pos : pos + len(seeds)]
                seeds *= HASH_MULTIPLIER
            yield seeds, positions[-1]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every text span that overlaps a ``benchmark`` item (``item_id``, ``text``), as zero-based token offsets.

    The columns are ``doc_id``, ``item_id``, ``start``, ``item_start``, ``length`` and ``n_matched``. Windows that
    share matched tokens are merged into one span, which starts and ends on a match. Null and empty texts never match.

    The benchmark is measured and broadcast in blocks of about ``block_bytes``, and the corpus is scanned once per
    block. The corpus is not shuffled, so a passage shared by many documents causes no task skew.
    """
    scheme = scheme or SeedScheme()
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = max(
        1,
        -(-(items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) // block_bytes),
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_overlaps = (
        _find_block_overlaps(docs, items.filter(block_id == block).toArrow(), scheme)
        for block in range(num_blocks)
    )
    return reduce(DataFrame.union, map(materialize, block_overlaps))


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` overlapped and ``longest_match`` in tokens for every row.

    Rows with the same id share their overlaps. Rows with a null id cannot be identified and are never flagged.
    """
    overlap_stats = overlaps.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("n_matched").alias("longest_match"),
    )
    joined = (
        select_text_columns(docs)
        .drop("text")
        .join(overlap_stats, "doc_id", "left")
        .fillna(0, ["n_items", "longest_match"])
    )
    return joined.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "longest_match"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme | None = None
) -> DataFrame:
    """Drop the documents that ``flag_contaminated`` would flag, keeping all columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, scheme))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the token hashes with each text's offsets into them."""
    data, byte_offsets = to_utf8_bytes(pc.utf8_lower(texts))
    in_token = _IS_TOKEN_BYTE[data]
    # Treat Latin-1 symbols and general punctuation, such as curly quotes, as delimiters just like ASCII punctuation.
    lead_idx = np.flatnonzero((data == 0xC2) | (data == 0xE2))
    lead_idx = lead_idx[(data[lead_idx] == 0xC2) | (data[lead_idx + 1] <= 0x81)]
    in_token[concat_ranges(lead_idx, np.where(data[lead_idx] == 0xC2, 2, 3))] = False
    starts, ends, token_offsets = find_runs(in_token, byte_offsets)
    return hash_spans(data, starts, ends), token_offsets


def _find_block_overlaps(
    docs: DataFrame, items: pa.Table, scheme: SeedScheme
) -> DataFrame:
    texts = items["text"].combine_chunks()
    chunks = [_hash_tokens(texts[rows]) for rows in iter_text_chunks(texts)]
    tokens = np.concatenate([np.empty(0, np.uint64), *(hashes for hashes, _ in chunks)])
    offsets = np.cumsum(
        np.concatenate([[0], *(np.diff(chunk_offsets) for _, chunk_offsets in chunks)])
    )
    item_indices = offsets_to_parent_indices(offsets)
    seeds, positions = [], []
    for hashes, last_offset in scheme.seeds(tokens):
        positions.append(
            np.flatnonzero(
                item_indices[: len(hashes)] == item_indices[last_offset:]
            ).astype(np.int32)
        )
        seeds.append(hashes[positions[-1]])
    seeds = np.concatenate(seeds)
    positions = np.concatenate(positions)
    order = np.argsort(seeds)
    index_arrays = (
        items["item_id"].combine_chunks(),
        tokens,
        offsets,
        seeds[order],
        positions[order],
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index_arrays)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _BenchmarkIndex(scheme, *broadcast_index.value)
        for batch in rebatch_by_text_size(batches):
            yield index.overlaps(batch)

    return select_text_columns(docs).mapInArrow(search_partition, _OVERLAPS_SCHEMA)


class _BenchmarkIndex:
    """A task-local index of one benchmark block, holding its concatenated item tokens and sorted seeds."""

    def __init__(
        self, scheme: SeedScheme, item_ids: pa.Array, tokens, offsets, seeds, positions
    ):
        self.scheme = scheme
        self.item_ids = item_ids
        self.tokens = tokens
        self.bounds = offsets
        self.seeds, self.places = seeds, positions
        # Prefilter on the seeds' leading bits to reject most non-matching seeds before the slower binary search.
        prefix_bits = min(_PREFILTER_BITS, (32 * len(seeds) + 1).bit_length())
        self.sieve = np.zeros(1 << prefix_bits, bool)
        self.sieve_shift = np.uint64(64 - prefix_bits)
        self.sieve[seeds >> self.sieve_shift] = True

    def overlaps(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, offsets = _hash_tokens(batch["text"])
        spans = [self._verify(tokens, offsets, *hits) for hits in self._hits(tokens)]
        row, item, shift, start, end = _merge_overlapping_spans(
            np.concatenate([np.empty((0, 5), np.int64), *spans])
        ).T
        span_positions = concat_ranges(start, end - start)
        is_match = (
            tokens[span_positions]
            == self.tokens[span_positions + np.repeat(shift, end - start)]
        )
        columns = {
            "doc_id": batch["doc_id"].take(row),
            "item_id": self.item_ids.take(item),
            "start": start - offsets[row],
            "item_start": start + shift - self.bounds[item],
            "length": end - start,
            "n_matched": np.bincount(
                np.repeat(np.arange(len(row)), end - start)[is_match],
                minlength=len(row),
            ),
        }
        return pa.record_batch(columns)

    def _hits(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join document seeds to benchmark seeds, yielding the matching positions in bounded chunks."""
        for seeds, _ in self.scheme.seeds(tokens):
            doc_pos = np.flatnonzero(
                self.sieve[(seeds >> self.sieve_shift).view(np.int64)]
            )
            first_match = np.searchsorted(self.seeds, seeds[doc_pos])
            counts = np.searchsorted(self.seeds, seeds[doc_pos], "right") - first_match
            for chunk in iter_chunks(counts, 1 << 15):
                yield np.repeat(doc_pos[chunk], counts[chunk]), self.places[
                    concat_ranges(first_match[chunk], counts[chunk])
                ]

    def _verify(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Return (row, item, shift, start, end) spans for the windows around each hit that have enough matches."""
        window = self.scheme.window
        row = np.searchsorted(offsets, doc_pos, "right") - 1
        item = np.searchsorted(self.bounds, item_pos, "right") - 1
        doc_context = doc_pos[:, None] + np.arange(1 - window, window)
        item_context = item_pos[:, None] + np.arange(1 - window, window)
        is_match = tokens.take(doc_context, mode="clip") == self.tokens.take(
            item_context, mode="clip"
        )
        is_match &= (offsets[row, None] <= doc_context) & (
            doc_context < offsets[row + 1, None]
        )
        is_match &= (self.bounds[item, None] <= item_context) & (
            item_context < self.bounds[item + 1, None]
        )

        min_matches = np.minimum(
            window - self.scheme.substitutions,
            self.bounds[item + 1] - self.bounds[item],
        )
        covered = np.zeros_like(is_match)
        for i in range(window):
            covered[
                is_match[:, i : i + window].sum(axis=1) >= min_matches, i : i + window
            ] = True
        covered &= is_match
        start = doc_context[:, 0] + covered.argmax(axis=1)
        end = doc_context[:, -1] + 1 - covered[:, ::-1].argmax(axis=1)
        return _merge_overlapping_spans(
            np.column_stack((row, item, item_pos - doc_pos, start, end))[
                covered.any(axis=1)
            ]
        )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans that have the same row, item and shift."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[::-1])]
    group_offset = np.cumsum(np.diff(spans[:, :3], axis=0, prepend=0).any(axis=1)) << 32
    running_max_end = np.maximum.accumulate(group_offset + spans[:, 4])
    first_idx = np.flatnonzero(
        np.append(True, (group_offset + spans[:, 3])[1:] >= running_max_end[:-1])
    )
    return np.column_stack(
        (spans[first_idx, :4], np.maximum.reduceat(spans[:, 4], first_idx))
    )

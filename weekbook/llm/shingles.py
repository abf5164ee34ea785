"""Word shingle sets and their MinHash sketches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from weekbook.llm.batches import (
    HASH_MULTIPLIER,
    SLICE_BYTES,
    sizes_to_offsets,
    hash_spans,
    is_word_byte,
    splitmix64,
    concat_ranges,
    find_runs,
    rebatch_by_text_size,
    apply_text_udf,
    to_utf8_bytes,
)
from weekbook.llm.corpus import text_hash, select_text_columns

SKETCH_TOKENS = 128
BYTES_PER_TOKEN = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words yields one
    shingle, and a text with no words yields none.
    """
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    starts, ends, word_offsets = find_runs(is_word_byte(data), offsets)
    n_words = np.diff(word_offsets)
    padded_starts = word_offsets[:-1] + width * np.arange(len(texts))
    word_hashes = np.zeros(len(starts) + width * len(texts), np.uint64)
    word_hashes[concat_ranges(padded_starts, n_words)] = hash_spans(data, starts, ends)

    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        shingles = (
            shingles * HASH_MULTIPLIER + word_hashes[shift : shift + len(shingles)]
        )
    shingles = splitmix64(shingles)
    shingle_sets = []
    for start, size in zip(
        padded_starts, np.maximum(n_words - width + 1, n_words > 0), strict=True
    ):
        hashes = np.sort(shingles[start : start + size])
        shingle_sets.append(
            np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
        )
    return shingle_sets


def shingle_set(text: Column | str, width: int) -> Column:
    """Return each text's shingle set (see ``compute_shingle_sets``) as a binary column."""

    def serialize_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in compute_shingle_sets(texts, width)],
            pa.binary(),
        )

    return apply_text_udf(serialize_shingles, text, "binary", SLICE_BYTES)


def compute_minhash_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, the shingle set's ``digest`` and its MinHashes per text.

    Texts with no words are dropped. Two sets agree on each MinHash with probability equal to their Jaccard
    similarity. ``tokens`` stores four bytes per MinHash, enough to distinguish sets across a whole corpus. ``sketch``
    stores one byte per MinHash, packed eight per long, for comparing a small number of sets.
    """
    multipliers = splitmix64(
        np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)
    ) | np.uint64(1)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES // 2):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            shingles, offsets = np.concatenate(shingle_sets), sizes_to_offsets(
                sizes[sizes > 0]
            )
            minhashes = np.column_stack(
                [
                    np.minimum.reduceat(shingles * factor, offsets[:-1])
                    for factor in multipliers
                ]
            )
            tokens = splitmix64(minhashes).astype("<u4")
            columns = {
                "doc_id": batch["doc_id"].filter(sizes > 0),
                "text_hash": batch["text_hash"].filter(sizes > 0),
                "n_shingles": sizes[sizes > 0],
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles[a:b])
                        for a, b in pairwise(offsets)
                    ],
                    pa.binary(),
                ),
                "tokens": pa.array([row.tobytes() for row in tokens], pa.binary()),
                "sketch": pa.array(
                    list(tokens.astype(np.uint8).view("<i8")), pa.list_(pa.int64())
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, tokens binary, sketch array<long>"
    return select_text_columns(docs, text_hash()).mapInArrow(sketch_partition, schema)

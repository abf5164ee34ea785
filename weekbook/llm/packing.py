"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with g tokens of free space. Each piece is placed to minimize the sum of
N(g)^2 over all g. This favors exact fits and keeps a range of gap sizes available for later pieces.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from weekbook.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_text_size,
    to_utf8_bytes,
)
from weekbook.llm.corpus import select_text_columns
from weekbook.llm.pretokens import BYTES_PER_ID, PreTokenizer
from weekbook.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
_CACHE_BYTES = 24 << 20
_SLICE_BYTES = 2 << 20


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token IDs as little-endian uint32). Only
    documents longer than ``capacity`` are split, and every piece after the first is full. Null or empty text
    yields only ``eos_token_id``. Duplicate rows are processed independently.
    """
    tokenizer = PreTokenizer(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_pre_tokens = pa.array([], pa.string())
        cached_ids = pa.array([], pa.large_binary())
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            if cached_pre_tokens.nbytes + cached_ids.nbytes > _CACHE_BYTES:
                cached_pre_tokens, cached_ids = (
                    cached_pre_tokens[: len(cached_pre_tokens) // 2],
                    cached_ids[: len(cached_pre_tokens) // 2],
                )
            pre_tokens, row_indices = tokenizer.split(batch["text"])
            dict_encoded = pa.concat_arrays(
                [cached_pre_tokens, pre_tokens]
            ).dictionary_encode()
            cached_ids = pa.concat_arrays(
                [
                    cached_ids,
                    tokenizer.encode(dict_encoded.dictionary[len(cached_pre_tokens) :]),
                ]
            )
            id_bytes, byte_offsets = to_utf8_bytes(
                cached_ids.take(dict_encoded.indices[len(cached_pre_tokens) :])
            )
            cached_pre_tokens = dict_encoded.dictionary
            doc_end_offsets = (
                byte_offsets[
                    np.searchsorted(row_indices, np.arange(len(batch)), "right")
                ]
                // BYTES_PER_ID
            )
            token_ids = np.insert(id_bytes.view("<u4"), doc_end_offsets, eos_token_id)
            yield _pieces(
                batch["doc_id"],
                token_ids,
                np.diff(doc_end_offsets, prepend=0) + 1,
                capacity,
            )

    return select_text_columns(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_shard: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, preserving its other columns.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard`` and each shard is packed independently,
    which costs about one extra sequence per shard. Placement does not depend on input partitioning. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. A ``length`` outside 1 to ``capacity`` raises an error.
    """
    payload = struct(*pieces.drop("sequence_id", "offset").columns).alias("payload")
    indexed_pieces = materialize(
        pieces.select(monotonically_increasing_id().alias("row"), payload)
    )
    n_shards = max(1, -(-indexed_pieces.count() // pieces_per_shard))

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                *[(name, "ascending") for name in ("doc_id", "piece", "row")],
            ]
        )
        sequence_ids, offsets = pack_sum_of_squares(
            pc.fill_null(shard["length"], 0).to_numpy(), capacity
        )
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_ids * n_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    piece_lengths = indexed_pieces.select(
        "row", "payload.doc_id", "payload.piece", "payload.length"
    )
    sharded_df = piece_lengths.withColumn(
        "shard", pmod(xxhash64("doc_id", "piece"), lit(n_shards))
    )
    placements = sharded_df.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    return indexed_pieces.join(placements.hint("shuffle_hash"), "row").select(
        "payload.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "ids", "doc_id", "length"))
    )
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return the sequence ID and offset of each.

    A new sequence is opened only if the piece fits in no open one. Ties are broken by the tightest fit.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap = [[] for _ in range(capacity)]
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        residual_gaps = gap_counts[length:].nonzero()[0]
        if len(residual_gaps):
            cost_deltas = (1 - 2 * gap_counts[residual_gaps + length]) + (
                2 * gap_counts[residual_gaps] + 1
            ) * (residual_gaps > 0)
            gap = length + int(residual_gaps[cost_deltas.argmin()])
            gap_counts[gap] -= 1
            sequence_id = sequences_by_gap[gap].pop()
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        if gap > length:
            gap_counts[gap - length] += 1
            sequences_by_gap[gap - length].append(sequence_id)
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    row_indices = offsets_to_parent_indices(sizes_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.where(
        piece_indices == 0, (doc_lengths[row_indices] - 1) % capacity + 1, capacity
    )
    piece_offsets = sizes_to_offsets(piece_lengths)
    buffers = [
        None,
        pa.py_buffer((piece_offsets * BYTES_PER_ID).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - sizes_to_offsets(doc_lengths)[row_indices],
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
        }
    )

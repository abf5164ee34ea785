"""Test token counting and sequence packing against the reference `tokenizers` library."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from weekbook.llm import queries
from weekbook.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from weekbook.llm.pretokens import DEFAULT_TOKENIZER, PreTokenizer
from weekbook.llm.token_counts import count_tokens

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "'",
    "'s",
    "'ll",
    "a",
    "Zé",
    "7",
    "½",
    "!",
    "<|endoftext|>",
    "<|",
    "😀",
]


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def by_pre_tokens():
    tokenizer = PreTokenizer()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        pre_tokens, row_indices = tokenizer.split(pa.array(texts, pa.string()))
        ids = [[] for _ in texts]
        for row_index, encoded in zip(
            row_indices, tokenizer.encode(pre_tokens).to_pylist(), strict=True
        ):
            ids[row_index] += np.frombuffer(encoded, "<u4").tolist()
        return ids

    return encode_batch


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pre_tokenizer_ids_match_reference(encode, by_pre_tokens, texts):
    assert by_pre_tokens(texts) == list(map(encode, texts))


def test_pre_tokenizer_matches_reference_on_low_code_points(encode, by_pre_tokens):
    texts = [
        "a{0}a 1{0}1 .{0}. \n\n{0}\n\n{0} ".format(chr(code_point))
        for code_point in range(0x3100)
    ]
    assert by_pre_tokens(texts) == list(map(encode, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PreTokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 10**7])
def test_token_counts_are_exact_for_any_broadcast_size(
    spark, encode, no_broadcast, broadcast_bytes
):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)),
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        counts_df,
        [
            (n, len((text or "").encode()), len(encode(text)))
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )


def test_token_counts_are_summed_for_duplicate_and_null_ids(spark):
    counts_df = count_tokens(
        documents(spark, ["one two", "one two", "three", None], [5, 5, None, None]),
        broadcast_bytes=0,
    )
    assert_same_rows(counts_df, [(5, 14, 4), (None, 5, 1)])


def test_token_counts_on_sample_data(spark, sample_dir, encode):
    sizes = read_sample_table(sample_dir).text.map(
        lambda text: (len(text.encode()), len(encode(text)))
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir),
        [(n, *size, size[1] > 512) for n, size in sizes.items()],
    )


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(1), 24
    lengths = np.array([rng.randint(1, capacity) for _ in range(600)])
    free_space = {}
    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(lengths, capacity), strict=True
    ):
        scores = {}
        for candidate in (
            seq_id for seq_id, gap in free_space.items() if gap >= length
        ):
            gap_counts = Counter(
                gap - length * (seq_id == candidate)
                for seq_id, gap in free_space.items()
            )
            scores[candidate] = sum(
                count**2 for gap, count in gap_counts.items() if gap
            )
        assert (
            scores[sequence] == min(scores.values())
            if scores
            else sequence not in free_space
        )
        assert offset == capacity - free_space.get(sequence, capacity)
        free_space[sequence] = capacity - offset - length


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_sum_of_squares(np.array([3, 9]), 8)


def test_packed_sequences_round_trip_every_document(spark, encode):
    texts = [*EDGE_CASE_TEXTS, "again", "again", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    packed_df = pack_pieces(
        split_into_pieces(with_conflicting_columns(documents(spark, texts, ids)), 512),
        512,
        pieces_per_shard=300,
    )
    sequences = {
        seq_id: np.frombuffer(data, "<u4").tolist()
        for seq_id, data in rows(assemble_sequences(packed_df), "sequence_id", "ids")
    }
    assert max(map(len, sequences.values())) <= 512

    expected = []
    for doc_id, text in zip(ids, texts, strict=True):
        token_ids = [*encode(text), 0]
        for piece, end in enumerate(
            range((len(token_ids) - 1) % 512 + 1, len(token_ids) + 1, 512)
        ):
            expected.append(
                (doc_id, piece, max(end - 512, 0), token_ids[max(end - 512, 0) : end])
            )
    placements = rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    assert_same_rows(
        [
            (*piece, sequences[seq_id][offset : offset + length])
            for *piece, seq_id, offset, length in placements
        ],
        expected,
    )


def test_sample_packing_is_dense_and_contiguous(spark, sample_dir, encode):
    pieces = (
        queries.packed_pieces(spark, sample_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - pieces.length == pieces.offset
    ).all() and end_offsets.max() <= 2048
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / 2048 * 1.01 + 1

    token_ids = read_sample_table(sample_dir).text.map(
        lambda text: np.array([*encode(text), 0], "<u4")
    )
    assert (
        pieces.groupby("doc_id").length.sum().to_dict() == token_ids.map(len).to_dict()
    )
    assert all(
        zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces.itertuples()
    )


def test_packing_tie_break_is_independent_of_partitioning(spark):
    docs_df = documents(spark, ["word " * (n % 3) for n in range(200)])
    first_df, second_df = (
        pack_pieces(split_into_pieces(docs_df.repartition(num_partitions), 16), 16, 50)
        for num_partitions in (1, 3)
    )
    assert_same_rows(first_df, second_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, [])).count()
        == pack_pieces(split_into_pieces(documents(spark, []))).count()
        == 0
    )

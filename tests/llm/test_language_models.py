"""Tests for context-tree weighting and the unigram baseline against reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    fold,
    lower,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows
from weekbook.llm import queries
from weekbook.llm.context_tree import compute_code_lengths
from weekbook.llm.unigram import compute_unigram_scores


def iter_bit_contexts(text: str | None, depth: int):
    """Yield ``(prefix, context, bit)`` per bit: its byte's earlier bits, and the preceding bytes in reverse order."""
    data = b"\xff" * depth + " ".join(words(lower(text))).encode() + b"\xff"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        for n, bit in enumerate(bits):
            yield bits[:n], data[position - depth : position][::-1], int(bit)


def log_weighted(seen: list[tuple[bytes, int]]) -> float:
    """Return a node's log weighted probability, ln Pw, given its ``(remaining context, bit)`` observations."""
    counts = [0, 0]
    log_estimate = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        log_estimate += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return log_estimate
    return math.log(
        (math.exp(log_estimate) + math.exp(sum(map(log_weighted, children.values()))))
        / 2
    )


def reference_unigram_scores(texts: dict[int, str | None], is_training) -> list[tuple]:
    tokens_by_doc = {
        doc_id: [*words(lower(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    log_probs = {
        token: math.log10((counts[token] + 1) / (total + len(counts) + 1))
        for tokens in tokens_by_doc.values()
        for token in tokens
    }
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(map(log_probs.get, tokens)),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(2, 10**6), (4, 500), (6, 0)])
def test_code_length_matches_decrease_in_root_log_probability(
    spark, depth, broadcast_bytes
):
    texts = [
        generate_text(1, 14),
        generate_text(2, 5),
        " Kalo  É\nkalo ",
        "unseen ✓",
        None,
        "",
        generate_text(1, 6),
        "\t",
    ]
    trees = defaultdict(list)
    for prefix, context, bit in (
        bit_context
        for text in texts[::2]
        for bit_context in iter_bit_contexts(text, depth)
    ):
        trees[prefix].append((context, bit))

    def reference_code_length(text: str | None) -> float:
        log_losses = [
            log_weighted(trees[prefix]) - log_weighted([*trees[prefix], observation])
            for prefix, *observation in iter_bit_contexts(text, depth)
        ]
        return sum(log_losses) / math.log(2)

    code_lengths = compute_code_lengths(
        documents(spark, texts), col("doc_id") % 2 == 0, depth, broadcast_bytes
    )
    assert_same_rows(
        code_lengths.select("doc_id", "bits"),
        enumerate(map(reference_code_length, texts)),
    )


def test_untrained_model_uses_eight_bits_per_symbol(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "ab", "ab", "c"],
            [*range(len(EDGE_CASE_TEXTS)), 99, 99, None],
        )
    )
    symbol_counts = {
        n: len(" ".join(words(text)).encode()) + 1
        for n, text in enumerate(EDGE_CASE_TEXTS)
    } | {99: 6, None: 2}
    assert_same_rows(
        compute_code_lengths(docs, lit(False)),
        [(n, size, 8.0 * size, 8.0) for n, size in symbol_counts.items()],
    )


def test_in_distribution_text_compresses_better_than_reversed_text(spark):
    docs = documents(
        spark,
        [generate_text(0, 3000), generate_text(1, 200), generate_text(1, 200)[::-1]],
    )
    bits_per_byte = dict(
        rows(compute_code_lengths(docs, col("doc_id") == 0), "doc_id", "bits_per_byte")
    )
    assert bits_per_byte[1] < 2 < 6 < bits_per_byte[2]


@pytest.mark.parametrize("modulus", [2, 1])
def test_unigram_scores_match_reference_on_edge_cases(spark, modulus):
    scores = compute_unigram_scores(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)),
        col("doc_id") % modulus == 1,
        2000,
    )
    assert_same_rows(
        scores,
        reference_unigram_scores(
            dict(enumerate(EDGE_CASE_TEXTS)), lambda doc_id: doc_id % modulus == 1
        ),
    )


def test_language_model_scores_on_sample_data(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    baseline_rows = scores[
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    ].itertuples(index=False)
    assert_same_rows(
        baseline_rows,
        reference_unigram_scores(
            read_sample_table(sample_dir).text.to_dict(),
            lambda doc_id: fold(doc_id, 7) != 2,
        ),
    )
    assert list(scores.held_out) == [fold(doc_id, 7) == 2 for doc_id in scores.doc_id]
    assert (scores.score < 0).all() and scores[
        scores.held_out
    ].bits_per_byte.median() < 2.5


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        compute_code_lengths(empty_df, lit(True)).count()
        == compute_unigram_scores(empty_df, lit(True)).count()
        == 0
    )

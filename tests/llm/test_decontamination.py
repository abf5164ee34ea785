"""Tests for spaced-seed decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column, rows
from weekbook.llm import queries
from weekbook.llm.corpus import read_corpus
from weekbook.llm.decontamination import (
    SeedScheme,
    decontaminate,
    find_overlaps,
    flag_contaminated,
)

QUESTION = "Which of the seven rivers that cross the old plain carries the most water in a dry spring?"


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def find_overlaps_brute_force(
    doc_words: list[str], item_words: list[str]
) -> list[tuple]:
    overlaps = []
    for shift in range(-len(doc_words), len(item_words)):
        matches = [
            n
            for n, word in enumerate(doc_words)
            if 0 <= n + shift < len(item_words) and word == item_words[n + shift]
        ]
        spans = []
        for start in matches:
            window = [n for n in matches if start <= n < start + 13]
            if len(window) >= min(10, len(item_words)):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = window[-1]
                else:
                    spans.append([start, window[-1]])
        overlaps += [
            (a, a + shift, b - a + 1, sum(a <= n <= b for n in matches))
            for a, b in spans
        ]
    return overlaps


@pytest.mark.parametrize("block_bytes", [700, 10**6])
def test_finds_all_overlaps_despite_word_substitutions(spark, block_bytes):
    rng = random.Random(4)
    items = [
        generate_text(seed, length).split()
        for seed, length in enumerate([6, 9, 10, 13, 20, 45, 45])
    ] + [["ha"] * 14]
    texts = []
    for seed in range(160):
        item = rng.choice(items)
        noisy_copy = [
            word if rng.random() > seed % 4 / 8 else "swapped"
            for word in item[rng.choice([0, 0, 3]) :]
        ]
        texts.append(
            generate_text(100 + seed, seed % 3 * 4).split()
            + noisy_copy
            + generate_text(500 + seed, seed % 2 * 5).split()
        )
    expected = [
        (d, i, *hit)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        for hit in find_overlaps_brute_force(text, item)
    ]
    docs = documents(spark, list(map(" ".join, texts)))
    benchmark_df = benchmark(spark, list(map(" ".join, items)))
    assert_same_rows(
        find_overlaps(docs, benchmark_df, block_bytes=block_bytes), expected
    )
    assert any(length > matched for *_, length, matched in expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask hits"):
        SeedScheme(masks=("11111",))


def test_handles_edge_cases_and_obfuscated_copies(spark):
    leaked_texts = [
        f"{LONG_TEXT} {QUESTION}",
        "“" + QUESTION.upper().replace(" ", ",\n") + "”",
        QUESTION.replace("the ", "a "),
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 51, 52, 52, None]
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, *leaked_texts, leaked_texts[2], "clean"], ids
        )
    )
    benchmark_df = benchmark(spark, [QUESTION, QUESTION, None, "", "same text"])
    flagged = flag_contaminated(docs, find_overlaps(docs, benchmark_df))
    expected_contaminated = [
        (50, True, 2, 18),
        (51, True, 2, 18),
        *[(52, True, 2, 15)] * 2,
    ]
    assert_same_rows(
        flagged,
        [(doc_id, False, 0, 0) for doc_id in [*range(len(EDGE_CASE_TEXTS)), None]]
        + expected_contaminated,
    )
    clean_docs = decontaminate(docs, benchmark_df)
    assert (
        clean_docs.count() == len(EDGE_CASE_TEXTS) + 1
        and clean_docs.dtypes == docs.dtypes
    )


def test_handles_empty_tables(spark):
    assert (
        find_overlaps(documents(spark, []), benchmark(spark, [QUESTION])).count() == 0
    )
    assert collect_column(
        decontaminate(documents(spark, [QUESTION]), benchmark(spark, [])), "doc_id"
    ) == [0]


def test_flags_only_contaminated_sample_documents(spark, sample_dir):
    def extract_ngrams(text: str, size: int) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {tuple(tokens[n : n + size]) for n in range(len(tokens) - size + 1)}

    def find_overlapping_ids(size: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(text, size)
                for text in collect_column(
                    read_corpus(spark, sample_dir, "benchmark"), "text"
                )
            )
        )
        return {
            doc_id
            for doc_id, text in read_sample_table(sample_dir).text.items()
            if benchmark_ngrams & extract_ngrams(text, size)
        }

    flagged_ids = {
        doc_id
        for doc_id, is_contaminated, *_ in rows(
            queries.benchmark_contamination(spark, sample_dir)
        )
        if is_contaminated
    }
    assert set() < find_overlapping_ids(10) <= flagged_ids <= find_overlapping_ids(5)

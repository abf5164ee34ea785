"""Tests for line deduplication against a reference implementation, including incremental index updates."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    lower,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, rows
from weekbook.llm import queries
from weekbook.llm.cuckoo import CuckooFilter
from weekbook.llm.line_dedup import LineIndex, dedup_lines

_rng = random.Random(5)
TEXTS = [
    "\n".join(
        ["The footer of every page"]
        + [f"line number {_rng.randrange(500)}" for _ in range(4)]
    )
    for _ in range(240)
]


def reference_dedup_lines(docs: list[tuple[int, str | None]]) -> list[tuple]:
    first_doc_by_line = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        for line in lower(text).split("\n"):
            if len(key := line.strip(" \t\r\x0b\x0c")) >= 10:
                first_doc_by_line.setdefault(key, doc_id)
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if first_doc_by_line.get(lower(line).strip(" \t\r\x0b\x0c"), doc_id)
            == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


def select_dedup_result(deduplicated):
    return deduplicated.select(
        "document.doc_id", "document.text", "n_lines", "n_dropped"
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 106_000)
    deleted = hashes[:3000]
    retained = hashes[3000:6000]
    absent = hashes[6000:]
    cuckoo = CuckooFilter(bytes(CuckooFilter.holding(hashes[:6000])))
    assert (
        cuckoo.contains(hashes[:6000]).all() and cuckoo.contains(absent).mean() < 5e-4
    )
    cuckoo.delete(deleted)
    assert cuckoo.contains(retained).all() and cuckoo.contains(deleted).sum() < 3
    assert not cuckoo.insert(absent[:8000])


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, sample_dir),
        queries.deduplicated_lines,
        sample_dir,
    )


def test_edge_cases_match_reference_and_preserve_schema(spark, no_broadcast):
    boundary_texts = [
        "ten chars!\nnine char\nÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀",
        "\tTEN chars! \r\nnine char\néééééééééé\n😀😀😀😀😀\n",
    ]
    records = [
        *enumerate(
            [*EDGE_CASE_TEXTS, LONG_TEXT + "\nand one more", *boundary_texts, *TEXTS]
        )
    ]
    records += [
        (900, "only under one id"),
        (900, "only under one id"),
        (900, "other text\nten chars!"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [text for _, text in records] + ["ten chars!"],
            [doc_id for doc_id, _ in records] + [None],
        )
    )
    deduplicated = dedup_lines(docs)
    assert_same_rows(
        select_dedup_result(deduplicated),
        [*reference_dedup_lines(records), (None, "ten chars!", 1, 0)],
    )
    assert deduplicated.select("document.*").dtypes == docs.dtypes


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    docs = documents(spark, TEXTS)
    doc_id = col("doc_id")
    index = (
        LineIndex.empty(spark, shards=2).insert(docs.filter(doc_id >= 220)).insert(docs)
    )
    assert_same_rows(
        select_dedup_result(index.dedup(docs)),
        reference_dedup_lines([*enumerate(TEXTS)]),
    )

    index.save(str(tmp_path / "index"))
    pruned_index = LineIndex.load(spark, str(tmp_path / "index")).delete(
        documents(spark, [None] * 101, [*range(100), 999])
    )
    assert_same_rows(
        select_dedup_result(pruned_index.dedup(docs.filter(doc_id >= 100))),
        reference_dedup_lines([*enumerate(TEXTS)][100:]),
    )
    assert_same_rows(pruned_index.insert(docs).counts, index.counts)

    empty_index = pruned_index.delete(docs)
    assert empty_index.counts.count() == 0 and not any(
        any(filter_bytes) for (filter_bytes,) in rows(empty_index.filters, "filter")
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert_same_rows(
        select_dedup_result(dedup_lines(documents(spark, texts))),
        [(0, None, 1, 0)] * len(texts),
    )

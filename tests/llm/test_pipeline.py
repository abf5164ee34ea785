"""End-to-end tests for the corpus pipeline, with input that exercises every stage."""

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpora import LONG_TEXT, generate_text, write_corpus
from tests.support import collect_column, rows

FOOTER = "\nKalo miren tusha vone"
QUESTION = generate_text(-1, 30, ("ka", "lo", "zu", "mi"))


def text(seed: int) -> str:
    return generate_text(10_000 + seed, 120)


def test_each_stage_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = [text(0) + FOOTER, text(1) + FOOTER, text(2), LONG_TEXT]
    bad_texts = [None, "", "12 34", text(2), text(2) + " kalo", f"{text(3)} {QUESTION}"]
    texts = clean_texts + bad_texts
    docs = {
        "doc_id": range(10),
        "text": texts,
        "lang": ["aa"] * 9 + [None],
        "n_chars": [None, *range(9)],
        "length": ["x"] * 10,
    }
    data_dir = write_corpus(
        tmp_path, documents=docs, benchmark={"item_id": [1], "text": [QUESTION]}
    )
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [sorted(collect_column(df, "doc_id"))[4:] for df in stage_outputs] == [
        [7, 8, 9],
        [8, 9],
        [9],
        [],
    ]
    assert all(df.columns == list(docs) for df in stage_outputs)
    clean_texts[1] = text(1)
    assert sorted(rows(stage_outputs[-1], "doc_id", "text", "n_chars")) == [
        (n, doc_text, len(doc_text)) for n, doc_text in enumerate(clean_texts)
    ]
    assert set(collect_column(pieces, "doc_id")) == {0, 1, 2, 3}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    ids = pa.array([], pa.int64())
    texts = pa.array([], pa.string())
    tables = {
        "documents": {"doc_id": ids, "text": texts, "lang": texts},
        "benchmark": {"item_id": ids, "text": texts},
    }
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, **tables)).count() == 0

"""Tests for the two string-kernel classifiers: kernel correctness and accuracy on held-out texts."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    fold,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column, rows
from weekbook.llm import queries
from weekbook.llm.corpus import sample_labelled_docs
from weekbook.llm.language_id import (
    identify_language,
    filter_identified_languages,
    train_language_model,
)
from weekbook.llm.letters import letter_table
from weekbook.llm.sentences import Sentences
from weekbook.llm.subsequence_kernel import SubsequenceKernel
from weekbook.llm.toxicity import score_toxicity, train_toxicity_model

# Synthetic languages and insults for the tests.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ne"),
    "bb": ("zü", "pf", "ei", "ka", "ch"),
    "cc": ("да", "по", "ли"),
}
INSULTS = ["grubwit", "dolthead", "pigbrained"]


@pytest.fixture(scope="module")
def language_model(spark):
    languages = [*SYLLABLES] * 20
    texts = [
        generate_text(seed, 80, SYLLABLES[lang]) for seed, lang in enumerate(languages)
    ]
    return train_language_model(
        with_conflicting_columns(
            documents(spark, [*texts, None, "x"], lang=[*languages, "aa", None])
        )
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        f"{generate_text(n, 4)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(-n, 3)}."
        for n in range(1, 601)
    ]
    labels = [int(n % 4 == 0) for n in range(1, 601)]
    labelled_docs = with_conflicting_columns(
        documents(spark, [*texts, None, "", "x"], toxic=[*labels, 1, 0, None])
    )
    return train_toxicity_model(labelled_docs, labelled_docs)


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark,
        ["x" * 10] * 1000 + ["y" * 9999],
        kind=["rare" if n % 50 == 0 else "usual" for n in range(1001)],
    )
    sample = sample_labelled_docs(docs, docs, "kind", max_rows=60, max_bytes=500)
    assert_same_rows(sample.groupBy("label").count(), [("rare", 20), ("usual", 25)])
    assert_same_rows(
        sample_labelled_docs(docs.repartition(5), docs.repartition(3), "kind", 60, 500),
        sample,
    )
    assert (
        sample_labelled_docs(docs, docs, "kind", max_rows=10, max_bytes=5000).count()
        <= 10
    )


def test_subsequence_kernel_matches_reference():
    def extract_features(string: str) -> Counter:
        features = Counter()
        for indices in (
            indices
            for size in (4, 5)
            for indices in combinations(range(len(string)), size)
        ):
            if all(b - a <= 2 for a, b in pairwise(indices)):
                features["".join(string[n] for n in indices)] += 0.6 ** (
                    indices[-1] - indices[0] + 1 - len(indices)
                )
        return features

    def reference_kernel(string: str, landmark: str) -> float:
        string_features = extract_features(string)
        landmark_features = extract_features(landmark)
        return sum(
            string_features[subsequence] * weight
            for subsequence, weight in landmark_features.items()
        ) / np.linalg.norm(list(landmark_features.values()))

    landmarks = [" grubwit ", " banana ", " éclair "]
    strings = [" a gruxbwit ", " bananana ", " é clair ", "", " other "]
    kernel = SubsequenceKernel(landmarks, 0.6)
    coefficients = np.array([1.0, -2.0, 0.5])
    expected = np.array(
        [
            [reference_kernel(string, landmark) for landmark in landmarks]
            for string in strings
        ]
    )
    assert kernel.matrix(strings) == pytest.approx(expected, abs=1e-5)
    folded_scores = [
        kernel.contributions(
            np.array([*map(ord, string)], int), kernel.fold(coefficients)
        ).sum()
        for string in strings
    ]
    assert folded_scores == pytest.approx(expected @ coefficients, abs=1e-4)


@pytest.mark.parametrize(
    "insult",
    [
        "GRUBWIT!",
        "g.r.u.b.w.i.t",
        "grubxwit",
        "dolt head",
        "doltheead",
        "pig-brained",
        "pigbr4ined",
        "g r u b w i t",
        "D. O. L. T. H. E. A. D.",
        "a p i g b r a i n e d",
    ],
)
def test_detects_obfuscated_insults(toxicity_model, insult):
    clean_score, toxic_score = toxicity_model.scores(
        pa.array(
            [f"{generate_text(1000, 5)} {word} kalo." for word in ("mimi", insult)]
        )
    ).to_pylist()
    assert clean_score < 0.5 <= toxic_score


def test_spelled_out_words_are_joined_only_within_a_text():
    texts = pa.array(["k a l o is a b c", "m i", "", "t u", "ne s h a v o. Ren"])
    sentences = Sentences.of(texts, letter_table())
    assert sentences.strings() == [
        " kalo is a b c ",
        " m i ",
        " t u ",
        " ne shavo ",
        " ren ",
    ]
    assert list(sentences.texts) == [0, 1, 3, 4, 4]


def test_toxicity_handles_edge_cases_and_insults_at_end_of_long_text(
    spark, toxicity_model
):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + " kalo grubwit. Mitu dolthead.",
        "grubwit",
        "grubwit",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, 50, 50])
    )
    scores = rows(score_toxicity(docs, toxicity_model), "score", "predicted")
    assert [predicted for _, predicted in scores] == [0] * len(EDGE_CASE_TEXTS) + [
        1,
        1,
        1,
    ]
    assert scores[:4] == [(0, 0)] * 4 and all(0 <= score <= 1 for score, _ in scores)


def test_scores_are_independent_of_other_texts_in_batch(toxicity_model, language_model):
    texts = pa.array(["grub", "wit zü", "", "дапо kalo", "dolthead", "7"])
    for predict in (toxicity_model.scores, language_model.classify):
        assert predict(texts).to_pylist() == [
            predict(texts[n : n + 1])[0].as_py() for n in range(len(texts))
        ]


def test_toxicity_accuracy_on_held_out_sample_documents(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir).toPandas().set_index("doc_id")
    assert list(scored.held_out) == [fold(doc_id, 5) == 0 for doc_id in scored.index]
    held_out = scored[scored.held_out].join(
        read_sample_table(sample_dir, "labels"), how="inner"
    )
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9 and (
        held_out.predicted == held_out.toxic
    ).mean() > 0.9


def test_language_id_handles_short_long_mixed_and_edge_case_texts(
    spark, language_model
):
    mostly_bb = f"{generate_text(1, 300)} {generate_text(2, 3000, SYLLABLES['bb'])}"
    texts = [
        *EDGE_CASE_TEXTS[:4],
        "12 34 !?",
        "😀 ́",
        "Renvo!",
        "ZÜPFEI",
        "Полида",
        LONG_TEXT,
        mostly_bb,
        mostly_bb,
    ]
    docs = with_conflicting_columns(documents(spark, texts, [*range(9), None, 50, 50]))
    predictions = rows(identify_language(docs, language_model), "lang_pred", "score")
    assert predictions[:6] == [("und", 0)] * 6
    assert [lang for lang, score in predictions[6:] if 0.5 < score <= 1] == [
        "aa",
        "bb",
        "cc",
        "aa",
        "bb",
        "bb",
    ]
    identified_docs = filter_identified_languages(docs, language_model)
    assert (
        collect_column(identified_docs, "doc_id") == [6, 7, 8, None, 50, 50]
        and identified_docs.dtypes == docs.dtypes
    )


def test_language_id_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = (
        queries.document_languages(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .join(read_sample_table(sample_dir))
    )
    assert list(predictions.held_out) == [
        fold(doc_id, 4) == 2 for doc_id in predictions.index
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


@pytest.mark.parametrize("texts", [[], ["only one kind"]])
def test_handles_empty_or_single_class_training_data(spark, texts):
    train_docs = documents(spark, texts).withColumns(
        {"lang": lit("aa"), "toxic": lit(1)}
    )
    docs = documents(spark, ["one"])
    assert collect_column(
        identify_language(docs, train_language_model(train_docs)), "lang_pred"
    ) == ["aa" if texts else "und"]
    model = train_toxicity_model(train_docs, train_docs)
    assert collect_column(score_toxicity(docs, model), "predicted") == [0]
    assert score_toxicity(train_docs, model).count() == len(texts)

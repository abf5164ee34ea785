"""Quality filtering using two fixed rules and a decision list learned from labeled documents."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from weekbook.llm.corpus import sample_labelled_docs
from weekbook.llm.decision_list import Rule, first_matching_rule, learn_rules
from weekbook.llm.text_statistics import RATIO_COLUMNS, text_statistics
from weekbook.session import shuffle_tasks

MIN_WORDS = 50
MAX_REPEAT_PCT = 50
_FEATURE_COLUMNS = ["n_words", *RATIO_COLUMNS]


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 48 << 20,
) -> list[Rule]:
    """Learn rejection rules from a sample of documents with a ``quality`` label of 1 or 0.

    The sample is capped by ``max_documents`` and ``max_bytes``. Statistics are computed in Spark, so no text is
    collected to the driver. Null labels and documents that already fail the fixed rules are skipped. Returns no
    rules unless both classes are present.
    """
    sample_df = sample_labelled_docs(docs, labels, "quality", max_documents, max_bytes)
    repartitioned_df = sample_df.repartition(shuffle_tasks(docs.sparkSession), "doc_id")
    stats_df = text_statistics(repartitioned_df, col("label")).filter(
        ~_fails_fixed_rules()
    )
    rows = sorted(
        stats_df.select("doc_id", col("label").cast("int"), *_FEATURE_COLUMNS).collect()
    )
    features = np.array(
        [row[2:] for row in rows], [(name, float) for name in _FEATURE_COLUMNS]
    )
    return learn_rules(features, np.array([row.label == 0 for row in rows], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``text_statistics``, ``base_failed``, ``kept`` and ``rejected_by`` for every row, including duplicates.

    A text fails the fixed rules if it has fewer than 50 words (including null or empty text) or if more than half
    of its words are in repeated spans. It is kept if it passes the fixed rules and matches none of the learned
    ``rules``. ``rejected_by`` is the first learned rule that matches.
    """
    stats_df = text_statistics(docs)
    base_failed = _fails_fixed_rules()
    matched_rule = first_matching_rule(rules, stats_df)
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & matched_rule.isNull(),
            "rejected_by": matched_rule,
        }
    )


def _fails_fixed_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PCT * col("n_words")
    )

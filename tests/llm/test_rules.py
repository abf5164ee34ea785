"""Tests for the license and quality rules, both of which use only built-in Spark functions."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_column, get_physical_plan, rows
from weekbook.llm import queries
from weekbook.llm.corpus import in_fold, read_corpus
from weekbook.llm.decision_list import Condition, Rule, learn_rules
from weekbook.llm.licenses import scan_licenses
from weekbook.llm.quality import evaluate_quality, learn_quality_rules

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# These license notices were assembled for the tests; the copyright holders are fictional.
BSD = """/* Copyright (c) 2001 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice in the documentation.
"""
NO_ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "
EXPECTED_LICENSES_BY_NOTICE = {
    BSD: ["BSD-2-Clause"],
    BSD + NO_ENDORSEMENT: ["BSD-3-Clause"],
    f"{MIT_PERMISSION}, subject to the following conditions: {MIT_CONDITION}": ["MIT"],
    f"{MIT_CONDITION}{MIT_PERMISSION}.": ["Unknown"],
    f"{MIT_PERMISSION}. It must not be used on Sundays. {MIT_CONDITION}": ["Unknown"],
    "# RELEASED UNDER THE\n# MIT LICENCE": ["MIT"],
    'Licensed under the Apache License, Version 2.0 (the "License"); do not use it otherwise.': [
        "Apache-2.0"
    ],
    "You can modify it under the terms of the GNU General Public License as published by the Free Software "
    "Foundation; either version 2 of the License, or (at your option) any later version.": [
        "GPL-2.0-or-later"
    ],
    "Distributed under the GNU Lesser General Public License v2.1.": ["LGPL-2.1"],
    "// SPDX-License-Identifier: GPL-3.0+\nint main() {}": ["GPL-3.0-or-later"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. Go on.": [
        "MPL-2.0"
    ],
    "Text is available under CC BY-NC-SA 3.0. Code is released under the MIT License.": [
        "MIT",
        "CC-BY-NC-SA-3.0",
    ],
    "A heading\nAll rights reserved.\nMore text": ["All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "She studied at MIT and holds a driving license. Rights were reserved for later.": [],
    f"{LONG_TEXT}\nLicensed under CC BY 4.0.": ["CC-BY-4.0"],
}


def counts_of(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_detects_licenses_in_notices_and_none_in_edge_cases(spark):
    texts = [*EXPECTED_LICENSES_BY_NOTICE, *EDGE_CASE_TEXTS]
    scanned = rows(
        scan_licenses(
            with_conflicting_columns(
                documents(spark, texts, [None, *[1] * (len(texts) - 1)])
            )
        )
    )
    expected = [*EXPECTED_LICENSES_BY_NOTICE.values(), *[[]] * len(EDGE_CASE_TEXTS)]
    assert [row[1:3] for row in scanned] == [
        (next(iter(licenses), None), licenses) for licenses in expected
    ]
    assert scanned[0][3] == [
        "Copyright",
        "AllRights",
        "BsdPermission",
        "BsdSource",
        "BsdBinary",
    ]


def test_license_scan_on_sample_data(spark, sample_dir):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache",
        "GPL-3.0": "GNU",
        "CC-BY-NC-4.0": "BY-NC",
        "All-Rights-Reserved": "All rights",
    }
    texts = read_sample_table(sample_dir).text
    expected = [
        (doc_id, [name for name, phrase in phrases.items() if phrase in text])
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.license_scan(spark, sample_dir).select("doc_id", "licenses"), expected
    )


def test_quality_statistics_on_edge_cases_and_threshold_boundaries(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        "<#*$%&|> +",
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated + " " + generate_text(2, 3),
    ]
    ids = [None, *range(len(texts) - 2), 0]
    evaluated = evaluate_quality(
        with_conflicting_columns(documents(spark, texts, ids)), []
    )
    assert_same_rows(evaluated.select(*COUNT_COLUMNS), map(counts_of, ids, texts))
    assert collect_column(evaluated, "kept")[-4:] == [False, True, True, False]


def test_quality_statistics_and_held_out_accuracy_on_sample_data(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        verdicts.select(*COUNT_COLUMNS),
        [counts_of(*doc) for doc in read_sample_table(sample_dir).text.items()],
    )

    docs = read_corpus(spark, sample_dir)
    labels = read_corpus(spark, sample_dir, "labels")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, labels.where(~in_fold(3, 0)))
    ).where("NOT base_failed")
    held_out = evaluated.join(labels.where(in_fold(3, 0)), "doc_id").toPandas()
    assert (held_out.kept == held_out.quality).mean() > 0.97 and not held_out.kept.all()


def test_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    statistics = np.rec.fromarrays(
        rng.random((4, 6000)).round(2), names="a,b,c,unrelated"
    )
    true_labels = ((statistics.a > 0.6) & (statistics.b <= 0.4)) | (statistics.c > 0.9)
    rules = learn_rules(
        statistics[:3000], (true_labels ^ (rng.random(6000) < 0.03))[:3000]
    )
    assert (
        np.any([rule.holds(statistics[3000:]) for rule in rules], axis=0)
        == true_labels[3000:]
    ).mean() > 0.98
    assert {
        frozenset(condition.statistic for condition in rule.conditions)
        for rule in rules[:2]
    } == {frozenset("ab"), frozenset("c")}


def test_rejection_reason_is_first_matching_rule(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    too_short = Condition("n_words", False, 60)
    docs = documents(
        spark,
        [
            generate_text(1, 60).upper(),
            generate_text(1, 60),
            generate_text(1, 61).upper(),
        ],
    )
    assert rows(
        evaluate_quality(
            docs, [Rule((mostly_uppercase, too_short)), Rule((too_short,))]
        ),
        "kept",
        "rejected_by",
    ) == [
        (False, "capital_share > 0.5 AND n_words <= 60"),
        (False, "n_words <= 60"),
        (True, None),
    ]


def test_handles_empty_tables(spark):
    empty_df = documents(spark, []).selectExpr("*", "1 AS quality")
    assert learn_quality_rules(empty_df, empty_df) == []
    assert (
        evaluate_quality(empty_df, []).count() == scan_licenses(empty_df).count() == 0
    )


@pytest.mark.parametrize("query", [queries.license_scan, queries.quality_verdicts])
def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(query(spark, sample_dir))
    )

"""Tests for the Jaccard join and its building blocks against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    simulate_shuffle_loss,
    get_physical_plan,
    rows,
    get_shuffle_ids,
)
from weekbook.llm import queries
from weekbook.llm.chosen_path import compute_required_runs
from weekbook.llm.components import connected_components
from weekbook.llm.exact_links import (
    find_exact_links,
    find_cores,
    build_comparison_tiles,
)
from weekbook.llm.joins import SkewAwareLookup
from weekbook.llm.near_duplicates import drop_near_duplicates, jaccard_join


def cluster_brute_force(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words(lower(text))
        shingle_sets[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    links = {}
    for doc_id, tokens in shingle_sets.items():
        overlap_counts = Counter(
            other
            for shingle in tokens
            for other in inverted_index[shingle]
            if other != doc_id
        )
        links[doc_id] = [
            other
            for other, count in overlap_counts.items()
            if 5 * count >= 4 * (len(tokens) + len(shingle_sets[other]) - count)
        ]
    cluster_ids = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += links[doc_id]
    return [(doc_id, cluster_ids[doc_id], len(links[doc_id])) for doc_id in texts]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def make_single_group_df(spark, texts: list[str]) -> DataFrame:
    docs = documents(spark, texts, n_shingles=[len(text.split()) - 4 for text in texts])
    return docs.withColumns({"group": lit(0), "copies": lit(1).cast("long")})


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir),
        cluster_brute_force(read_sample_table(sample_dir).text.to_dict()),
    )


def test_splitting_hot_groups_preserves_all_links(spark, no_broadcast):
    original = generate_text(1, 120)
    passage = generate_text(2, 60)
    chain = generate_text(3, 400).split()
    texts = [original] * 150 + [
        apply_random_edits(original, n, 1 + n % 3) for n in range(260)
    ]
    texts += [f"{passage} {generate_text(100 + n // 2, 40)} end{n}" for n in range(400)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    random.Random(0).shuffle(texts)
    joined = jaccard_join(
        documents(spark, texts), recall=0.99999, bucket_limit=24, block_limit=60
    )
    assert_same_rows(joined, cluster_brute_force(dict(enumerate(texts))))


@pytest.mark.parametrize(("n_words", "in_core"), [(94, 80), (93, 0)])
def test_core_membership_at_threshold_boundary(spark, n_words, in_core):
    # In the worst case two of these texts share 80 of 100 shingles, or 79 of 99 when one word shorter.
    tokens = generate_text(1, n_words).split()
    texts = [
        " ".join([*tokens[:position], f"edit{position}", *tokens[position + 1 :]])
        for position in range(5, 85)
    ]
    texts += [
        apply_random_edits(" ".join(tokens), seed, 2 + seed) for seed in range(1, 6)
    ]
    group_df = make_single_group_df(spark, texts)
    assert find_cores(group_df, 0.8, 5, block_limit=20).count() == in_core
    link_counts = (
        find_exact_links(group_df, 0.8, 5, block_limit=20)
        .groupBy("node")
        .sum("n_links")
    )
    assert_same_rows(
        link_counts,
        [
            (doc_id, n)
            for doc_id, _, n in cluster_brute_force(dict(enumerate(texts)))
            if n
        ],
    )


@pytest.mark.parametrize("fringe", [0, 3])
def test_comparisons_scale_linearly_for_large_near_duplicate_group(spark, fringe):
    group_df = make_single_group_df(
        spark, [f"{generate_text(1, 60)} visitor{n}" for n in range(1000 + fringe)]
    )
    tiles = build_comparison_tiles(
        group_df.withColumn("in_core", col("doc_id") < 1000), 5, block_limit=50
    )
    tile_members = tiles.select(explode("members.doc_id").alias("doc_id"))
    assert tile_members.filter("doc_id < 1000").count() == (1000 if fringe else 0)


def test_finds_pairs_at_threshold_and_none_below(spark):
    texts = []
    for seed in range(600):
        tokens = generate_text(seed, 104).split()
        texts += [" ".join(tokens), " ".join(tokens[: 84 - seed % 2])]
    link_counts = np.array(
        collect_column(
            jaccard_join(documents(spark, texts)).orderBy("doc_id"), "n_links"
        )
    )
    assert link_counts[0::4].mean() >= 0.99 and not link_counts[2::4].any()


def test_edge_cases_match_brute_force_before_and_after_shuffle_loss(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                None,
                "X",
                LONG_TEXT + " and a new end",
                LONG_TEXT[: len(LONG_TEXT) // 2],
            ]
        )
    )
    docs = documents(spark, [*texts.values(), texts[6], texts[6]], [*texts, 6, None])
    prior_shuffle_ids = get_shuffle_ids(spark)
    expected = [*cluster_brute_force(texts), (6, 6, 1), (None, None, 0)]
    joined = jaccard_join(with_conflicting_columns(docs))
    assert_same_rows(joined, expected)
    simulate_shuffle_loss(spark, get_shuffle_ids(spark) - prior_shuffle_ids)
    assert_same_rows(joined, expected)


def test_keeps_smallest_id_per_cluster_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [generate_text(1, 99), generate_text(2, 99), generate_text(1, 100), None],
            [7, 8, 3, 9],
        )
    )
    deduplicated = drop_near_duplicates(
        docs.select("text", *[f"`{name}`" for name in docs.drop("text").columns])
    )
    assert sorted(collect_column(deduplicated, "doc_id")) == [
        3,
        8,
        9,
    ] and deduplicated.columns == ["text", *docs.drop("text").columns]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_required_runs_increase_with_path_depth_and_recall():
    assert compute_required_runs(1.0, 0.99, 9) == 1
    assert (
        3
        == compute_required_runs(0.8, 0.99, 1)
        < compute_required_runs(0.8, 0.99, 6)
        < compute_required_runs(0.8, 0.999, 6)
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 800)),
        (5000, 5000),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 500) for node in [*range(500, 800), 999]),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "node long, other long")),
        expected,
    )


def test_skew_aware_lookup_spreads_hot_key(spark, no_broadcast):
    facts = spark.range(3000).select(
        "id", when(col("id") % 3 > 0, col("id")).otherwise(-1).alias("key")
    )
    lookup_df = facts.filter("key < 2000").groupBy("key").count()
    joined = SkewAwareLookup(lookup_df, ["key"], weight="count").extend(
        facts, spread_by="id"
    )
    assert "_route" in get_physical_plan(joined)
    assert_same_rows(
        joined, rows(facts.join(lookup_df, "key", "left"), "id", "key", "count")
    )

"""Near-duplicate detection using a Jaccard similarity join on word n-grams (shingles).

Documents with identical shingle sets are deduplicated first. The chosen-path join then groups the distinct sets
into connected components of candidates, and exact similarity is computed within each component. Links are
counted as they are found, so no stage produces one row per pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, zeroifnull

from weekbook.llm.chosen_path import find_candidate_edges
from weekbook.llm.components import connected_components
from weekbook.llm.corpus import text_hash, select_text_columns
from weekbook.llm.exact_links import find_exact_links
from weekbook.llm.joins import SkewAwareLookup, persist_without_stats, exclude_documents
from weekbook.llm.shingles import compute_minhash_sketches
from weekbook.sources.workspace import materialize


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.99,
    bucket_limit: int = 512,
    block_limit: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links`` for every input row.

    Documents are linked if their Jaccard similarity is at least ``threshold``, which includes exact duplicates.
    ``n_links`` counts the other documents linked to this one, and ``class_id`` is the smallest ID in its connected
    component. Every link is verified exactly, and each true link is found with probability at least ``recall``.

    Texts with no words and rows with a null ID form singleton clusters. Rows sharing an ID count as one document,
    represented by one of their texts. ``bucket_limit`` and ``block_limit`` control task size and never drop data.
    """
    linked_docs = _find_linked_documents(
        docs, threshold, shingle_size, recall, bucket_limit, block_limit
    )
    singleton_defaults = {
        "class_id": coalesce("class_id", "doc_id"),
        "n_links": zeroifnull("n_links"),
    }
    return (
        select_text_columns(docs)
        .drop("text")
        .join(linked_docs, "doc_id", "left")
        .withColumns(singleton_defaults)
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep the document with the smallest ID in each ``jaccard_join`` cluster, preserving all columns."""
    clusters = jaccard_join(docs, threshold, shingle_size)
    return exclude_documents(
        docs,
        materialize(clusters.filter(col("doc_id") != col("class_id")).select("doc_id")),
    )


def _find_linked_documents(
    docs: DataFrame,
    threshold: float,
    shingle_size: int,
    recall: float,
    bucket_limit: int,
    block_limit: int,
) -> DataFrame:
    sketches = _deduplicate_by_id(
        materialize(
            compute_minhash_sketches(docs.dropna(subset="doc_id"), shingle_size)
        )
    )
    representative = min_by(struct(*sketches.drop("digest").columns), "doc_id").alias(
        "first"
    )
    deduplicated_df = sketches.groupBy("digest").agg(
        representative, count("*").alias("copies")
    )
    distinct_sets = materialize(deduplicated_df.select("digest", "copies", "first.*"))

    candidate_groups = connected_components(
        find_candidate_edges(distinct_sets, threshold, recall, bucket_limit)
    ).toDF("doc_id", "group")
    candidates = persist_without_stats(
        distinct_sets.select("doc_id", "text_hash", "n_shingles", "copies").join(
            candidate_groups, "doc_id"
        )
    )
    candidate_texts = select_text_columns(docs, text_hash()).join(
        candidates.hint("shuffle_hash"), ["doc_id", "text_hash"]
    )
    distinct_texts = materialize(
        candidate_texts.dropDuplicates(["doc_id", "text_hash"]).drop("text_hash")
    )
    links = materialize(
        find_exact_links(distinct_texts, threshold, shingle_size, block_limit)
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = link_counts.join(
        connected_components(links.select("node", "other")), "node"
    )
    clusters_by_digest = distinct_sets.join(
        linked_nodes, col("doc_id") == col("node"), "left"
    ).select(
        "digest",
        "copies",
        coalesce("component", "doc_id").alias("class_id"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )

    cluster_lookup = SkewAwareLookup(
        clusters_by_digest.filter(col("n_links") > 0), ["digest"], weight="copies"
    )
    cluster_members = cluster_lookup.extend(
        sketches.select("doc_id", "digest"), spread_by="doc_id"
    )
    return cluster_members.dropna(subset="class_id").select(
        "doc_id", "class_id", "n_links"
    )


def _deduplicate_by_id(sketches: DataFrame) -> DataFrame:
    if sketches.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return sketches
    deduplicated_df = sketches.groupBy("doc_id").agg(
        min_by(struct("*"), "text_hash").alias("own")
    )
    return materialize(deduplicated_df.select("own.*"))

"""Compute values once per distinct term in a corpus, then aggregate them by document.

A term is any unit that a splitter produces, such as a word, a pre-token or a byte sequence. No step shuffles one row
per occurrence, and the vocabulary size is unbounded.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    struct,
    when,
)

from weekbook.llm.batches import hash_spans, rebatch_by_text_size, to_utf8_bytes
from weekbook.llm.corpus import select_text_columns

# Maps a batch of texts to their flattened terms (strings or longs) and the text index of each term.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

BROADCAST_BYTES = 32 << 20
# Below this frequency, shuffling a term's few rows is cheaper than broadcasting it to every executor.
_MIN_BROADCAST_USES = 4
_MAX_BUFFERED_TERMS = 1_000_000
_ROWS_PER_BATCH = 65_536


def count_terms(
    docs: DataFrame,
    splitter: Splitter,
    term_type: str,
    training_filter: Column | None = None,
) -> DataFrame:
    """Count each distinct ``term`` overall (``uses``) and in rows matching ``training_filter`` (``training_uses``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_text_size(batches):
            terms, rows = splitter(batch["text"])
            buffer.append(
                _sum_term_counts(
                    terms, None, batch["training"].to_numpy(zero_copy_only=False)[rows]
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_TERMS:
                buffer = [_merge_term_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_TERMS * 2 // 3:
                    yield from buffer.pop().to_batches(_ROWS_PER_BATCH)
        if buffer:
            yield from _merge_term_counts(buffer).to_batches(_ROWS_PER_BATCH)

    is_training = (
        lit(False) if training_filter is None else coalesce(training_filter, lit(False))
    )
    partial_counts = select_text_columns(
        docs, is_training.alias("training")
    ).mapInArrow(count_partition, f"term {term_type}, uses long, training_uses long")
    return partial_counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("training_uses").alias("training_uses")
    )


def sum_by_document(
    docs: DataFrame,
    splitter: Splitter,
    vocabulary: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``n_bytes``, ``n_terms`` and the sum of each vocabulary value over the document's terms, per ``doc_id``.

    ``vocabulary`` is a materialised table of ``term``, ``uses`` and long or double value columns. It is joined to
    each document's term frequencies in two parts. The most frequent terms, up to a measured ``broadcast_bytes``, are
    broadcast and joined map-side. The rest use a shuffle join, which therefore has no hot keys. Out-of-vocabulary
    terms add nothing to the value sums. Rows that share a ``doc_id``, including null, are aggregated as one document.
    """
    dtypes = dict(vocabulary.dtypes)
    value_columns = [
        name for name in vocabulary.columns if name not in ("term", "uses")
    ]
    is_frequent = _build_top_terms_filter(vocabulary, broadcast_bytes)
    frequent_terms = (
        vocabulary.filter(is_frequent).select("term", *value_columns).toArrow()
    )
    hashes = _hash_terms(frequent_terms["term"].combine_chunks())
    order = np.argsort(hashes)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (hashes[order], frequent_terms.take(order).combine_chunks())
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_hashes, lookup = broadcast_lookup.value
        for batch in rebatch_by_text_size(batches):
            terms, rows = splitter(batch["text"])
            encoded = terms.dictionary_encode()
            pairs, frequency = np.unique(
                rows << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            row_ids = pairs >> 32
            term_ids = pairs & 0xFFFFFFFF
            lookup_indices = _find_term_indices(
                encoded.dictionary, sorted_hashes, lookup["term"]
            )[term_ids]
            matched = np.flatnonzero(lookup_indices >= 0)
            unmatched = np.flatnonzero(lookup_indices < 0)
            doc_totals = {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_terms": np.bincount(rows, minlength=len(batch)),
            }
            for name in value_columns:
                values = lookup[name].to_numpy()
                total = np.bincount(
                    row_ids[matched],
                    values[lookup_indices[matched]] * frequency[matched],
                    len(batch),
                )
                doc_totals[name] = total.astype(values.dtype)
            unmatched_terms = {
                "doc_id": batch["doc_id"].take(row_ids[unmatched]),
                "term": encoded.dictionary.take(term_ids[unmatched]),
                "frequency": frequency[unmatched],
            }
            yield from pa.concat_tables(
                [pa.table(doc_totals), pa.table(unmatched_terms)],
                promote_options="default",
            ).to_batches()

    value_schema = ", ".join(f"{name} {dtypes[name]}" for name in value_columns)
    partials = select_text_columns(docs).mapInArrow(
        aggregate_partition,
        f"doc_id long, n_bytes long, n_terms long, {value_schema}, term {dtypes['term']}, frequency long",
    )
    # Document total rows have a null term. Salt the join key by doc_id so they do not all land in one partition.
    salt = when(col("term").isNull(), F.hash("doc_id")).otherwise(0)
    vocabulary_salt = col("term").isNull().cast("int")
    term_values = vocabulary.select(
        "term", vocabulary_salt.alias("route"), struct(*value_columns).alias("each")
    )
    joined = partials.withColumn("route", salt).join(
        term_values, ["term", "route"], "left"
    )
    totals = [
        F.sum(coalesce(name, col("frequency") * col("each")[name])).alias(name)
        for name in value_columns
    ]
    return joined.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("n_terms").alias("n_terms"), *totals
    )


def _sum_term_counts(
    terms: pa.Array, counts: np.ndarray | None, training_counts: np.ndarray
) -> pa.Table:
    encoded = terms.dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    totals = [
        np.bincount(term_ids, weights).astype(np.int64)
        for weights in (counts, training_counts)
    ]
    return pa.table([encoded.dictionary, *totals], ["term", "uses", "training_uses"])


def _merge_term_counts(partial_counts: list[pa.Table]) -> pa.Table:
    terms, *counts = pa.concat_tables(partial_counts).columns
    return _sum_term_counts(
        terms.combine_chunks(), *[column.to_numpy() for column in counts]
    )


def _build_top_terms_filter(vocabulary: DataFrame, max_bytes: int) -> Column:
    """Return a predicate that selects the most frequent terms whose measured total size fits in ``max_bytes``."""
    bucket = floor(4 * log2("uses"))
    row_bytes = octet_length(col("term").cast("string")) + 8 * (
        len(vocabulary.columns) - 1
    )
    candidates = vocabulary.filter(col("uses") >= _MIN_BROADCAST_USES)
    bucket_sizes = sorted(
        candidates.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    selected = [
        row[0]
        for row, total in zip(
            bucket_sizes, accumulate(row[1] for row in bucket_sizes), strict=True
        )
        if total <= max_bytes
    ]
    return bucket >= selected[-1] if selected else lit(False)


def _hash_terms(terms: pa.Array) -> np.ndarray:
    if pa.types.is_integer(terms.type):
        return terms.to_numpy()
    data, offsets = to_utf8_bytes(terms)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _find_term_indices(
    terms: pa.Array, sorted_hashes: np.ndarray, known_terms: pa.ChunkedArray
) -> np.ndarray:
    """Return each term's index in ``known_terms``, or -1. Matches are verified by value in case hashes collide."""
    if not len(known_terms):
        return np.full(len(terms), -1)
    indices = np.minimum(
        np.searchsorted(sorted_hashes, _hash_terms(terms)), len(known_terms) - 1
    )
    return np.where(pc.equal(known_terms.take(indices), terms).to_numpy(), indices, -1)

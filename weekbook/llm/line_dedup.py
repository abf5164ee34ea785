"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least ten code points
and appears in two or more documents, it is kept only in its owner, the document with the smallest ``doc_id``.
Keys are compared by 128-bit digest.

The index never modifies stored text; it is applied to the original documents. Deleting a document therefore
transfers each of its lines to the next owner and leaves the index as if the document had never been inserted.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from weekbook.llm.batches import rebatch_by_text_size
from weekbook.llm.corpus import text_hash, select_text_columns, sanitize_text
from weekbook.llm.cuckoo import CuckooFilter
from weekbook.llm.joins import SkewAwareLookup
from weekbook.session import shuffle_tasks
from weekbook.sources import files
from weekbook.sources.workspace import materialize

MIN_KEY_LENGTH = 10
_KEY_COLUMNS = ["key_high", "key_low"]
_TABLE_SCHEMAS = {
    "holders": "key_high long, key_low long, doc_id long",
    "counts": "key_high long, key_low long, refs long, owner long",
    "filters": "shard long, filter binary",
}


@dataclass(frozen=True)
class LineIndex:
    """Immutable inverted index from line keys to documents. Updates return a new index and leave this one valid.

    ``holders`` has one row per key and document. ``counts`` stores each key's exact reference count and owner
    (smallest ``doc_id``). ``filters`` has one cuckoo filter for each of the ``shards`` key partitions. The filters
    contain the keys with two or more references, so most lines skip the join with ``counts``.
    """

    shards: int
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, shards: int | None = None) -> "LineIndex":
        """Create an empty index, by default with eight shards per shuffle task. A shard's keys must fit in one task."""
        tables = {
            name: spark.createDataFrame([], schema).limit(0)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(shards or 8 * shuffle_tasks(spark), **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by ``save``."""
        tables = {
            name: spark.read.schema(schema).parquet(files.join(path, name))
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(int(files.read_text(spark, files.join(path, "_shards"))), **tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory so a later session can load it."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(files.join(path, name))
        files.write_text(
            self.counts.sparkSession, files.join(path, "_shards"), str(self.shards)
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. Rows sharing a ``doc_id`` count as one document, so inserts are idempotent."""
        return self._insert(extract_keyed_lines(docs))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``. Unknown IDs are ignored."""
        doc_ids = docs.select("doc_id")
        holders = materialize(self.holders.join(doc_ids, "doc_id", "left_anti"))
        removed_counts = (
            self.holders.join(doc_ids, "doc_id", "left_semi")
            .groupBy(*_KEY_COLUMNS)
            .agg(count("*").alias("lost"))
        )
        updated_counts = removed_counts.join(
            _count_references(holders), _KEY_COLUMNS, "left"
        ).fillna({"refs": 0})
        return self._apply(
            holders,
            updated_counts.select(
                *_KEY_COLUMNS, (col("refs") + col("lost")).alias("was"), "refs", "owner"
            ),
        )

    def dedup(self, docs: DataFrame) -> DataFrame:
        """Remove lines owned by another indexed document. See ``dedup_lines`` for the output schema."""
        return self._dedup(docs, materialize(extract_keyed_lines(docs)))

    def _insert(self, lines: DataFrame) -> "LineIndex":
        new_holders = materialize(
            lines.select(*_KEY_COLUMNS, "doc_id").subtract(
                self.holders.select(*_KEY_COLUMNS, "doc_id")
            )
        )
        previous_counts = self.counts.withColumnsRenamed(
            {"refs": "was", "owner": "owner_was"}
        )
        joined_counts = (
            _count_references(new_holders)
            .join(previous_counts, _KEY_COLUMNS, "left")
            .fillna({"was": 0})
        )
        updated_columns = {
            "refs": col("was") + col("refs"),
            "owner": least("owner", "owner_was"),
        }
        return self._apply(
            self.holders.unionByName(new_holders),
            joined_counts.withColumns(updated_columns).drop("owner_was"),
        )

    def _apply(self, holders: DataFrame, changes: DataFrame) -> "LineIndex":
        """Update counts and filters from each changed key's previous count (``was``) and new ``refs`` and ``owner``."""
        existing_counts = self.counts.withColumn("was", col("refs"))
        changes = materialize(changes)
        keys = existing_counts.join(changes, _KEY_COLUMNS, "left_anti").unionByName(
            changes
        )
        duplicate_keys_by_shard = self._sharded(
            keys.filter(greatest("was", "refs") > 1)
        )
        filters = duplicate_keys_by_shard.cogroup(
            self.filters.groupBy("shard")
        ).applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        counts = keys.filter(col("refs") > 0).drop("was")
        return replace(
            self,
            holders=holders,
            counts=materialize(counts),
            filters=materialize(filters),
        )

    def _dedup(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        probe_keys = lines.groupBy(*_KEY_COLUMNS).agg(count("*").alias("n_lines"))
        candidate_keys = (
            self._sharded(probe_keys)
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_probe_filter, probe_keys.schema)
        )
        owner_lookup = SkewAwareLookup(
            candidate_keys.join(
                self.counts.filter(col("refs") > 1).drop("refs"), _KEY_COLUMNS
            ),
            _KEY_COLUMNS,
            weight="n_lines",
        )
        duplicate_lines = owner_lookup.extend(lines, spread_by="doc_id").filter(
            col("owner") != col("doc_id")
        )
        lines_to_drop = duplicate_lines.groupBy("doc_id", "text_hash").agg(
            collect_set("line").alias("dropped")
        )

        keyed_docs = docs.select(
            struct("*").alias("document"), col("doc_id").cast("long"), text_hash()
        )
        joined_df = keyed_docs.join(
            lines_to_drop.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
        )
        text = sanitize_text("document.text")
        new_text = when(col("dropped").isNull(), col("document.text")).otherwise(
            _remove_dropped_lines(text)
        )
        n_lines = octet_length(text) - octet_length(F.replace(text, lit("\n"))) + 1
        return joined_df.select(
            col("document").withField("text", new_text).alias("document"),
            n_lines.cast("long").alias("n_lines"),
            zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
        )

    def _sharded(self, keys: DataFrame) -> GroupedData:
        return keys.withColumn("shard", pmod("key_high", lit(self.shards))).groupBy(
            "shard"
        )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Index the documents and remove cross-document duplicate lines, extracting lines once for both steps.

    Each output row has a ``document`` struct with all input columns and the deduplicated ``text``, plus ``n_lines``
    (the original line count) and ``n_dropped``. Null or empty text counts as one empty line and is left unchanged,
    as are rows with a null ID. Lines repeated only within a document, or across rows with the same ID, are kept.
    """
    lines = materialize(extract_keyed_lines(docs))
    return LineIndex.empty(docs.sparkSession)._insert(lines)._dedup(docs, lines)


def extract_keyed_lines(docs: DataFrame) -> DataFrame:
    """Return the document ID, text hash, line number and key digest of each line that meets ``MIN_KEY_LENGTH``."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 4 << 20):
            lines = pc.split_pattern(batch["text"], "\n")
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= MIN_KEY_LENGTH
            )
            row_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    keys.take(eligible_indices).cast(pa.binary()).to_pylist(),
                )
            )
            key_high, key_low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            line_numbers = (
                eligible_indices - lines.offsets.to_numpy()[row_indices]
            ).astype(np.int32)
            columns = [
                batch["doc_id"].take(row_indices),
                batch["text_hash"].take(row_indices),
                line_numbers,
                key_high,
                key_low,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text_hash", "line", *_KEY_COLUMNS]
            )

    texts = select_text_columns(docs, text_hash()).dropna(subset="doc_id")
    return texts.mapInArrow(
        hash_lines, "doc_id long, text_hash long, line int, key_high long, key_low long"
    )


def _remove_dropped_lines(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    # Wrap the split in a single-element array so it is evaluated once instead of once per retained line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _count_references(holders: DataFrame) -> DataFrame:
    return holders.groupBy(*_KEY_COLUMNS).agg(
        count("*").alias("refs"), F.min("doc_id").alias("owner")
    )


def _update_filter(shard: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
    hashes = keys["key_low"].to_numpy()
    was_duplicate = keys["was"].to_numpy() > 1
    is_duplicate = keys["refs"].to_numpy() > 1
    cuckoo_filter = CuckooFilter(stored["filter"][0].as_py()) if len(stored) else None
    if cuckoo_filter:
        cuckoo_filter.delete(hashes[was_duplicate & ~is_duplicate])
    if not (
        cuckoo_filter and cuckoo_filter.insert(hashes[is_duplicate & ~was_duplicate])
    ):
        cuckoo_filter = CuckooFilter.holding(hashes[is_duplicate])
    return pa.table({"shard": [shard[0].as_py()], "filter": [bytes(cuckoo_filter)]})


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    keys = keys.drop_columns("shard")
    if not len(stored):
        return keys[:0]
    return keys.filter(
        CuckooFilter(stored["filter"][0].as_py()).contains(keys["key_low"].to_numpy())
    )

"""Deduplication and idempotent sinks shared by the streaming jobs."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekbook.sources import files
from weekbook.sources.change_log import ChangeLog
from weekbook.sources.keyed_table import KeyedTable
from weekbook.sources.tables import write_parquet


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id``, however late a duplicate arrives. State keeps one entry per ID indefinitely.

    Streaming deduplication shuffles every row before dropping any. Each Arrow batch is therefore deduplicated
    first, without state, so that a heavily redelivered update does not skew the shuffle.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["update_id"], return_index=True)[1])

    return updates_df.mapInArrow(
        deduplicate_arrow_batches, updates_df.schema
    ).dropDuplicates(["update_id"])


def run_available_batches(
    stream_df: DataFrame, output_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all available input, passing new or updated rows to ``write_batch``, then stop.

    An interrupted micro-batch is replayed with the same batch ID on restart, so ``write_batch`` must be
    idempotent.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", files.join(output_dir, "checkpoint"))
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def materialise_to_table(
    stream_df: DataFrame, output_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a small streaming aggregate (e.g. one row per week) into the ``current`` Parquet table and return it."""
    table = KeyedTable(
        stream_df.sparkSession,
        files.join(output_dir, "current"),
        stream_df.schema,
        keys,
    )
    run_available_batches(
        stream_df, output_dir, lambda batch_df, _: table.upsert(batch_df)
    )
    return table.read()


def materialise_to_change_log(
    stream_df: DataFrame, output_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Write a streaming aggregate of any size to the ``current`` change log and return its latest snapshot."""
    change_log = ChangeLog(
        stream_df.sparkSession,
        files.join(output_dir, "current"),
        stream_df.schema,
        keys,
    )
    run_available_batches(stream_df, output_dir, change_log.write)
    return change_log.read()


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition. A replayed batch overwrites it, so the write is idempotent."""
    write_parquet(df, files.join(path, f"batch={batch_id}"))

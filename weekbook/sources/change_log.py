"""A merge-on-read Parquet table for frequent small upserts, where each upsert writes only the changed rows.

Each version is written as a delta, and reads return the latest row per key. Deltas are periodically compacted
into a snapshot. Deltas rotate through a ring buffer of directories and snapshots alternate between two, so storage
stays bounded and no write overwrites a file that the previous version needs. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.types import StructType

from weekbook.sources import files
from weekbook.sources.tables import read_parquet, write_parquet

# The on-disk layout depends on this value, so changing it requires a new table directory.
CHANGES_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class ChangeLog:
    """A versioned table keyed by ``keys``. Versions start at 0, and each delta must have at most one row per key."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been committed."""
        return int(files.read_text(self.spark, files.join(self.path, "_version")) or -1)

    def write(self, changes: DataFrame, version: int) -> None:
        """Commit ``changes`` on top of ``version - 1``. The write is idempotent, so it can be retried after a failure."""
        cycle, slot = divmod(version, CHANGES_PER_SNAPSHOT)
        write_parquet(changes.select(*self.schema.names), self._change(slot))
        if slot == CHANGES_PER_SNAPSHOT - 1:
            write_parquet(
                self._newest(cycle, CHANGES_PER_SNAPSHOT), self._snapshot(cycle + 1)
            )
        files.write_text(self.spark, files.join(self.path, "_version"), str(version))

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (latest or previous only), optionally filtered to the keys in ``among``."""
        version = self.version() if version is None else version
        return self._newest(*divmod(version + 1, CHANGES_PER_SNAPSHOT), among)

    def _newest(
        self, cycle: int, num_slots: int, among: DataFrame | None = None
    ) -> DataFrame:
        paths = [self._snapshot(cycle)] * (cycle > 0) + [
            self._change(slot) for slot in range(num_slots)
        ]
        dfs = [read_parquet(self.spark, path, self.schema) for path in paths]
        if not dfs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        combined = reduce(
            DataFrame.union,
            [df.withColumn("_age", lit(-i)) for i, df in enumerate(dfs)],
        )
        if among is not None:
            filter_keys = among.select(struct(*self.keys).alias("_key"))
            combined = combined.join(
                filter_keys, struct(*self.keys) == col("_key"), "left_semi"
            )
        if len(dfs) == 1:
            return combined.drop("_age")
        return (
            combined.groupBy(*self.keys)
            .agg(min_by(struct(*self.schema.names), "_age").alias("row"))
            .select("row.*")
        )

    def _change(self, slot: int) -> str:
        return files.join(self.path, f"change={slot}")

    def _snapshot(self, cycle: int) -> str:
        return files.join(self.path, f"snapshot={cycle % 2}")

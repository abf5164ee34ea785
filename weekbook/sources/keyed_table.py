"""A Parquet table with crash-safe upserts: an interrupted write neither loses nor duplicates rows.

Spark cannot overwrite files that it is still reading, and an overwrite is not atomic. Each merge is
therefore written in full to a staging directory next to the table, marked as pending, copied over the
affected partitions, and marked as settled. The next merge first completes any pending copy.

The table remains a plain Parquet directory that any tool can read. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from weekbook.operators.joins import without_keys
from weekbook.sources import files
from weekbook.sources.tables import read_parquet, stage, write_parquet

_PENDING, _SETTLED = "pending", "settled"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table whose rows are identified by the ``keys`` columns.

    ``partition_by`` must be a non-null, low-cardinality column that is determined by the keys, such as
    the week. A merge rewrites only the affected partitions. Omit it for a small table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: str | None = None

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_parquet(self.spark, self.path, self.schema)

    def replace(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the table with ``df``. See ``write_parquet`` for ``gathered``."""
        self._set_state(_SETTLED)
        write_parquet(
            df.select(*self.schema.names), self.path, self._partitioning, gathered
        )

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert the rows of ``changes_df``, replacing all existing rows with a matching key."""
        self.merge(
            changes_df,
            lambda existing_df, new_df: without_keys(
                existing_df, new_df, self.keys
            ).unionByName(new_df),
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        ``changes_df`` is evaluated exactly once, as a stateful streaming micro-batch should be.
        """
        if files.read_text(self.spark, self._staging("state")) == _PENDING:
            self._publish()
        changes_df = stage(self.spark, changes_df, self._staging("changes"))
        existing_df = self.read()
        if not files.exists(self.spark, self.path):
            # The initial load has no existing rows to lose, so skip the extra staging write.
            self.replace(merge_fn(existing_df, changes_df))
            return
        if self.partition_by:
            affected_partitions = [
                row[0]
                for row in changes_df.select(self.partition_by).distinct().collect()
            ]
            existing_df = existing_df.filter(
                col(self.partition_by).isin(affected_partitions)
            )
        write_parquet(
            merge_fn(existing_df, changes_df).select(*self.schema.names),
            self._staging("rows"),
        )
        self._set_state(_PENDING)
        self._publish()

    def _publish(self) -> None:
        staged_df = read_parquet(self.spark, self._staging("rows"), self.schema)
        (
            staged_df.hint("rebalance", *self._partitioning)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, partitionBy=self._partitioning or None)
        )
        self._set_state(_SETTLED)

    def _set_state(self, state: str) -> None:
        files.write_text(self.spark, self._staging("state"), state)

    def _staging(self, name: str) -> str:
        return files.join(f"{self.path.rstrip('/')}.staging", name)

    @property
    def _partitioning(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

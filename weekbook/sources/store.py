"""The reporting store: a self-contained directory that can be reopened without a persistent catalog.

``tables/`` and ``csv/`` contain the same three datasets, partitioned by week so that a load rewrites only the
affected weeks. Two JSON metadata files record the build settings and whether the last write completed.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from weekbook.config import PlanAssumptions
from weekbook.session import clone_session
from weekbook.sources import files
from weekbook.sources.csv_files import csv_sink, csv_source
from weekbook.sources.keyed_table import KeyedTable
from weekbook.sources.schemas import LONG, REPORT_KEY, STORE_SCHEMAS

# Partition by a copy of week_num so that week_num itself stays in the data files.
_WEEK_PARTITION_COLUMN = "week"
# Let each task keep one file open per week. By default Spark sorts the task's rows by week, which spills to disk.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class IncompleteStoreError(FileNotFoundError):
    """Raised when the store is missing or its last write did not complete."""


@dataclass(frozen=True)
class Store:
    """A reporting store rooted at ``folder``. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def path(self, name: str, subdir: str = "tables") -> str:
        """Return the path of a dataset under ``tables`` or ``csv``."""
        return files.join(self.folder, subdir, name)

    def table(self, name: str) -> DataFrame:
        """Read a stored table."""
        return self._keyed(name).read().drop(_WEEK_PARTITION_COLUMN)

    def csv(self, name: str) -> DataFrame:
        """Read a table's CSV export."""
        return csv_source(self.spark, self.path(name, "csv"), STORE_SCHEMAS[name])

    def open(self) -> dict[str, DataFrame]:
        """Return all tables by name. Raises ``IncompleteStoreError`` if any is missing or a write is unfinished."""
        if not self._read("state").get("complete"):
            raise IncompleteStoreError(f"{self.folder} holds no complete store")
        self.settings()
        return {name: self.table(name) for name in STORE_SCHEMAS}

    def settings(self) -> tuple[PlanAssumptions, date | None]:
        """Return the store's plan assumptions and start date. Raises ``IncompleteStoreError`` if it is not built."""
        settings = self._read("settings")
        if not settings or not all(
            files.exists(self.spark, self.path(name)) for name in STORE_SCHEMAS
        ):
            raise IncompleteStoreError(f"{self.folder} holds no complete store")
        return PlanAssumptions(**settings["plan"]), settings[
            "first_day"
        ] and date.fromisoformat(settings["first_day"])

    def csv_compression(self) -> str | None:
        """Return the CSV compression codec the store was built with, or None if uncompressed."""
        return self._read("settings").get("csv_compression")

    def last_week(self) -> int:
        """Return the maximum week number as of the last completed write."""
        return self._read("state").get("last_week") or 0

    def replace(self, name: str, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite a table. Set ``gathered`` to skip the shuffle if ``df`` is already partitioned by week."""
        self._keyed(name).replace(
            df.withColumn(_WEEK_PARTITION_COLUMN, col("week_num")), gathered
        )

    def derive(
        self, name: str, source_table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite a table by transforming another. Rows keep their week, so no shuffle or sort is needed."""
        self.replace(
            name, transform(self._unsorted().table(source_table)), gathered=True
        )

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert rows into a table, keyed by week and region."""
        self._keyed(name).upsert(df.withColumn(_WEEK_PARTITION_COLUMN, col("week_num")))

    def export(
        self, name: str, weeks: list[int] | None = None, compression: str | None = None
    ) -> None:
        """Refresh a table's CSV export, either in full or only for the given weeks."""
        table_df = self._unsorted()._keyed(name).read()
        export_df = (
            table_df
            if weeks is None
            else table_df.filter(col(_WEEK_PARTITION_COLUMN).isin(weeks))
        )
        csv_sink(
            export_df,
            self.path(name, "csv"),
            [_WEEK_PARTITION_COLUMN],
            keep_other_partitions=weeks is not None,
            compression=compression,
        )

    def begin(self, rebuild: bool = False) -> None:
        """Mark the store incomplete so that ``open`` fails until ``finish``. A rebuild also blocks loads."""
        self._write("state", {"complete": False, "last_week": self.last_week()})
        if rebuild:
            self._write("settings", {})

    def finish(
        self,
        plan: PlanAssumptions,
        first_day: date | None,
        csv_compression: str | None = None,
    ) -> None:
        """Mark the store complete and consistent, saving the build settings if none are stored."""
        if not self._read("settings"):
            settings = {
                "plan": asdict(plan),
                "first_day": first_day and first_day.isoformat(),
            }
            self._write("settings", settings | {"csv_compression": csv_compression})
        self._write(
            "state",
            {
                "complete": True,
                "last_week": self.table("ops").agg(F.max("week_num")).first()[0],
            },
        )

    def _unsorted(self) -> "Store":
        """Return this store in a session that skips the pre-write sort, for rewriting data partitioned by week."""
        return Store(clone_session(self.spark, _CONCURRENT_WRITER_CONF), self.folder)

    def _keyed(self, name: str) -> KeyedTable:
        schema = StructType(
            [*STORE_SCHEMAS[name], StructField(_WEEK_PARTITION_COLUMN, LONG)]
        )
        return KeyedTable(
            self.spark, self.path(name), schema, REPORT_KEY, _WEEK_PARTITION_COLUMN
        )

    def _read(self, name: str) -> dict:
        return json.loads(
            files.read_text(self.spark, files.join(self.folder, f"_store_{name}.json"))
            or "{}"
        )

    def _write(self, name: str, metadata: dict) -> None:
        files.write_text(
            self.spark,
            files.join(self.folder, f"_store_{name}.json"),
            json.dumps(metadata),
        )

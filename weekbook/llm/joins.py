"""Join helpers for skewed keys and for wide rows that carry full document text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, struct, when, xxhash64

from weekbook.operators.joins import fits_broadcast, estimate_size_bytes
from weekbook.session import get_broadcast_threshold

MAX_HOT_KEYS = 50_000
_MIN_HOT_KEY_ROWS = 100


def persist_without_stats(df: DataFrame) -> DataFrame:
    """Persist narrow rows on the executors for as long as they are referenced. Lost partitions are recomputed.

    Downstream plans start from the persisted RDD, which discards Spark's size estimate. Every join multiplies that
    estimate, so when it is carried across loop iterations, even through a checkpoint, it soon has so many digits
    that query planning stalls.
    """
    spark, java_df = df.sparkSession, df._jdf
    persisted_rdd = java_df.rdd().persist(
        spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(persisted_rdd, java_df.schema()), spark
    )


class SkewAwareLookup:
    """A lookup ``table`` with one narrow row per join key, whose ``weight`` column counts the rows that will join to it.

    The whole table is broadcast if its measured size is within Spark's broadcast threshold. Otherwise only the hot
    keys are: those with more than ``1 / MAX_HOT_KEYS`` of the total weight, so there are always fewer than
    ``MAX_HOT_KEYS`` of them. The remaining keys use a shuffle join, in which hot-key rows are salted to avoid skew.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], weight: str):
        table = persist_without_stats(table)
        total_weight, max_weight, size_bytes = table.agg(
            F.sum(weight), F.max(weight), estimate_size_bytes(table)
        ).first()
        hot_key_threshold = max((total_weight or 0) / MAX_HOT_KEYS, _MIN_HOT_KEY_ROWS)
        self.is_empty = not total_weight
        self._is_small = self.is_empty or size_bytes <= get_broadcast_threshold(
            table.sparkSession
        )
        self._is_hot = (
            col(weight) > hot_key_threshold
            if (max_weight or 0) > hot_key_threshold
            else None
        )
        self.table = table.coalesce(1) if self._is_small else table
        self._keys = list(keys)

    def extend(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Left join ``df`` to the lookup table, salting hot keys with the ``spread_by`` column."""
        keys, table = self._keys, self.table
        if self._is_small:
            return df.join(broadcast(table), keys, "left")
        if self._is_hot is None:
            return df.join(table, keys, "left")
        value_cols = [name for name in table.columns if name not in keys]
        hot_lookup = table.filter(self._is_hot).select(
            *keys, struct(*value_cols).alias("_hot")
        )
        salt = when(col("_hot").isNotNull(), xxhash64(spread_by)).otherwise(0)
        salted = df.join(broadcast(hot_lookup), keys, "left").withColumn(
            "_route", xxhash64(*keys).bitwiseXOR(salt)
        )
        shuffle_lookup = table.select(
            *keys, xxhash64(*keys).alias("_route"), struct(*value_cols).alias("_found")
        )
        joined = salted.join(shuffle_lookup, [*keys, "_route"], "left")
        return joined.select(
            *df.columns,
            *[coalesce("_hot", "_found")[name].alias(name) for name in value_cols],
        )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``doc_id`` against the materialized table ``exclusions``.

    The texts are shuffled only if the measured size of the ids is too large to broadcast, and they are never sorted.
    """
    excluded_ids = exclusions.select("doc_id").distinct()
    join_strategy = "broadcast" if fits_broadcast(excluded_ids) else "shuffle_hash"
    return docs.join(excluded_ids.hint(join_strategy), "doc_id", "left_anti").to(
        docs.schema
    )

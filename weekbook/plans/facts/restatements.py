"""Upsert late-arriving and restated reports. Each update is a full region-week record; the latest wins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from weekbook.operators.joins import without_keys
from weekbook.operators.ranking import number_within
from weekbook.operators.trends import with_neighbours
from weekbook.sources.schemas import OPS_MEASURES, REPORT_KEY, WEEKLY_OPS
from weekbook.sources.workspace import materialize

# Versions of one report are ordered by these columns.
VERSION_COLUMNS = ["received_at", "update_id"]


def latest_version_struct(*columns: str) -> Column:
    """Aggregate to a struct of the version columns and ``columns`` from the group's latest update."""
    return F.max(struct(*VERSION_COLUMNS, *columns))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per week and region, tolerating out-of-order and duplicate deliveries."""
    latest = updates.groupBy(*REPORT_KEY).agg(
        latest_version_struct("week_start", *OPS_MEASURES).alias("latest")
    )
    return latest.select(*REPORT_KEY, "latest.*").select(
        *WEEKLY_OPS.names, "update_id", "received_at"
    )


def add_null_version_columns(ops: DataFrame) -> DataFrame:
    """Add null version columns so that the reports can be passed to ``restate``."""
    return ops.select(
        *WEEKLY_OPS.names,
        lit(None).cast("long").alias("update_id"),
        lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def restate(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates, replacing all rows for each updated week and region with its latest version, nulls included.

    ``facts`` includes the version columns, so a stale update never overwrites a newer one already applied.
    """
    is_update = col("update_id").isNotNull()
    latest_updates = materialize(
        get_latest_updates(
            facts.filter(is_update).unionByName(updates.select(*facts.columns))
        )
    )
    return without_keys(
        facts.filter(~is_update), latest_updates, REPORT_KEY
    ).unionByName(latest_updates)


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per report version, with its validity interval and changes."""
    deduplicated_updates = materialize(updates.dropDuplicates(["update_id"]))
    versions = number_within(
        deduplicated_updates, REPORT_KEY, VERSION_COLUMNS, "version"
    ).withColumn("measures", struct(*OPS_MEASURES))
    versions_with_lag_lead = with_neighbours(
        versions, REPORT_KEY, "version", ["measures", "received_at"]
    )
    return versions_with_lag_lead.select(
        "update_id",
        *REPORT_KEY,
        col("version").cast("int").alias("version"),
        col("received_at").alias("valid_from"),
        col("next_received_at").alias("valid_to"),
        col("next_received_at").isNull().alias("is_current"),
        "revenue",
        (col("revenue") - col("previous_measures.revenue")).alias("revenue_change"),
        (~col("measures").eqNullSafe(col("previous_measures"))).alias("changed"),
        "note",
    )

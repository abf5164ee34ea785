"""Apply late and restated reports to the stored facts and summaries, and record their version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, trunc, when

from weekbook.operators.aggregates import grouped_sum, sum_columns
from weekbook.plans.facts.restatements import (
    VERSION_COLUMNS,
    add_null_version_columns,
    get_latest_updates,
    restate,
    build_version_history,
)
from weekbook.sources import files
from weekbook.sources.change_log import ChangeLog
from weekbook.sources.keyed_table import KeyedTable
from weekbook.sources.schemas import REPORT_KEY, VERSIONED_OPS
from weekbook.sources.tables import read_validated_tables, read_table, write_parquet
from weekbook.sources.workspace import materialize, resolve_output_dir

_AMOUNT_COLUMNS = ["revenue", "budget_revenue", "orders"]
_WEEK_COLUMNS = ["week_num", "week_start"]


def get_facts_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the weekly facts table, partitioned by week, in which each row records its source version."""
    return KeyedTable(
        spark,
        files.join(base_dir, "facts"),
        VERSIONED_OPS,
        REPORT_KEY,
        partition_by="week_num",
    )


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Merge updates into the facts table. Feeds can arrive in any order and be replayed after a failure."""
    table.merge(get_latest_updates(updates), restate)


def upsert_ops_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weekly facts, upsert the restatement feed into them, and return the resulting table."""
    ops, updates = read_validated_tables(spark, data_dir, "weekly_ops", "ops_updates")
    table = get_facts_table(spark, resolve_output_dir(spark, output_dir, "upsert"))
    table.replace(add_null_version_columns(ops))
    merge_updates(table, updates)
    return table.read().drop("received_at")


class IncrementalSummary:
    """Incrementally maintained weekly totals of ``ops``, with update cost proportional to the changed reports.

    Totals per week and region are also stored. Each load looks up the stored totals for its reports and applies the
    delta (new minus old) to their weeks. Updates that are not newer than the stored version are ignored, so loads
    are idempotent and order-independent. The summary is written last; a load that fails before then can be rerun.
    """

    def __init__(self, ops: DataFrame, base_dir: str):
        def create_change_log(name: str, df: DataFrame, keys: list[str]) -> ChangeLog:
            return ChangeLog(
                ops.sparkSession, files.join(base_dir, name), df.schema, keys
            )

        self._first = _cells(add_null_version_columns(ops))
        weekly_totals = _tallies(self._first.withColumn("sign", lit(1)), original=True)
        self._cells = create_change_log("region_weeks", self._first, REPORT_KEY)
        self._tallies = create_change_log("tallies", weekly_totals, _WEEK_COLUMNS)
        self.table = create_change_log(
            "weekly_summary", _aggregate_weekly_summary(weekly_totals), ["week_num"]
        )

    def start(self) -> None:
        """Write the initial summary from the original reports, before any updates."""
        self._cells.write(self._first, 0)
        self._tallies.write(
            _tallies(self._cells.read(0).withColumn("sign", lit(1)), original=True), 0
        )
        self.table.write(_aggregate_weekly_summary(self._tallies.read(0)), 0)

    def apply(self, updates: DataFrame) -> None:
        """Apply one batch of updates, writing only the affected reports and weeks."""
        version = self.table.version()
        if version < 0:
            raise RuntimeError("the summary has to be started before it takes a load")
        incoming = materialize(_cells(get_latest_updates(updates)))
        existing = self._cells.read(version, among=incoming).select(
            *REPORT_KEY, struct("*").alias("old")
        )
        stored_version = struct(*[f"old.{name}" for name in VERSION_COLUMNS])
        is_newer = col("old.update_id").isNull() | (
            struct(*VERSION_COLUMNS) > stored_version
        )
        changed = materialize(
            incoming.join(existing, REPORT_KEY, "left").filter(is_newer)
        )

        retractions = changed.dropna(subset="old").select(
            "old.*", lit(-1).alias("sign")
        )
        deltas = _tallies(
            changed.drop("old").withColumn("sign", lit(1)).unionByName(retractions)
        )
        totals_and_deltas = self._tallies.read(version, among=deltas).unionByName(
            deltas
        )
        self._cells.write(changed, version + 1)
        self._tallies.write(
            grouped_sum(
                totals_and_deltas, _WEEK_COLUMNS, deltas.drop(*_WEEK_COLUMNS).columns
            ),
            version + 1,
        )
        self.table.write(
            _aggregate_weekly_summary(
                self._tallies.read(version + 1).join(deltas, "week_num", "left_semi")
            ),
            version + 1,
        )


def _cells(facts: DataFrame) -> DataFrame:
    max_versions = [F.max(name).alias(name) for name in VERSION_COLUMNS]
    return facts.groupBy(*REPORT_KEY).agg(
        F.min("week_start").alias("week_start"),
        *sum_columns(*_AMOUNT_COLUMNS),
        *max_versions,
    )


def _tallies(region_weeks: DataFrame, original: bool = False) -> DataFrame:
    """Compute signed weekly totals, with non-null counts to detect when a total or date is fully retracted."""
    sign = col("sign")
    count_columns = [*_AMOUNT_COLUMNS, "region", "update_id"]
    return region_weeks.groupBy(*_WEEK_COLUMNS).agg(
        *[F.sum(sign * col(name)).alias(name) for name in _AMOUNT_COLUMNS],
        *[
            F.sum(sign * col(name).isNotNull().cast("int")).alias(f"n_{name}")
            for name in count_columns
        ],
        F.sum(when(lit(original), col("revenue"))).alias("original_revenue"),
    )


def _aggregate_weekly_summary(weekly_totals: DataFrame) -> DataFrame:
    revenue, budget, orders = (
        when(F.sum(f"n_{name}") > 0, F.sum(name)) for name in _AMOUNT_COLUMNS
    )
    return weekly_totals.groupBy("week_num").agg(
        F.min(when(col("n_region") > 0, col("week_start"))).alias("week_start"),
        revenue.alias("revenue"),
        budget.alias("budget"),
        orders.alias("orders"),
        *sum_columns("original_revenue"),
        (revenue - F.sum("original_revenue")).alias("revenue_change"),
        F.sum("n_update_id").alias("restated_regions"),
    )


def refresh_weekly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weekly summary, apply updates one calendar quarter at a time, and return it with the changes."""
    ops, updates = read_validated_tables(spark, data_dir, "weekly_ops", "ops_updates")
    summary = IncrementalSummary(ops, resolve_output_dir(spark, output_dir, "summary"))
    summary.start()
    quarter = trunc(to_date("received_at"), "quarter")
    for (quarter_start,) in sorted(updates.select(quarter).distinct().collect()):
        summary.apply(updates.filter(quarter == quarter_start))
    return summary.table.read()


def restatement_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the audit history of every restated report."""
    history = build_version_history(read_table(spark, data_dir, "ops_updates"))
    return write_parquet(
        history,
        files.join(
            resolve_output_dir(spark, output_dir, "history"), "restatement_history"
        ),
    )

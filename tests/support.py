"""Test helpers for comparing results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from weekbook.registry import Query, get_duckdb_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Stopped(Exception):
    """Raised to simulate a crash."""


def list_data_files(directory: Path) -> set[Path]:
    """Return all part files. Each write uses new file names, so an unchanged set means nothing was written."""
    return set(directory.rglob("part-*"))


def stop(*_):
    raise Stopped


def get_shuffle_ids(spark) -> set[int]:
    registered_ids = (
        spark._jsc.sc().env().mapOutputTracker().shuffleStatuses().keys().mkString(" ")
    )
    return set(map(int, registered_ids.split()))


def simulate_shuffle_loss(spark, shuffle_ids: set[int]) -> None:
    """Drop every second map output and all cached blocks, so recomputed and surviving output must be consistent."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager = spark_env.blockManager()
    for shuffle_id in shuffle_ids:
        status = tracker.shuffleStatuses().get(shuffle_id)
        if status.isDefined():
            for map_index in range(0, len(status.get().mapStatuses()), 2):
                status.get().removeMapOutput(map_index, block_manager.shuffleServerId())
    tracker.incrementEpoch()
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_write_plans(spark, output_dir: Path) -> list[str]:
    """Return the physical operator trees of recent writes to a directory, across all sessions."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList().takeRight(200)
    plans = [
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    ]
    return [
        plan.split("\n\n")[0]
        for plan in plans
        if f"Arguments: file:{output_dir}, " in plan
    ]


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the input directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def collect_column(df: DataFrame, name: str) -> list:
    return [value for (value,) in rows(df, name)]


def _sort_key(row: Sequence) -> tuple:
    rounded = [
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    ]
    return tuple((value is not None, value) for value in rounded)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(rows(data) if isinstance(data, DataFrame) else data, key=_sort_key)
        for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, query: Query, data_dir: Path | str
) -> None:
    """Assert that the result's schema and rows match the query's reference SQL run in DuckDB over `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_duckdb_sql(query))
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result_df, expected.fetchall())

"""Discovery of queries and jobs that can be run by name: public functions that take ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def get_queries() -> dict[str, Query]:
    """Return all queries and jobs that take an input directory, keyed by name."""
    return _discover_queries("weekbook.plans", "weekbook.jobs", "weekbook.streaming")


def get_commands() -> dict[str, Query]:
    """Return ``get_queries`` plus the jobs that read from a store or CSV directory instead of an input directory."""
    return (
        get_queries()
        | _discover_queries("weekbook.jobs", source="store_dir")
        | _discover_queries("weekbook.jobs", source="csv_dir")
    )


def get_examples() -> dict[str, Query]:
    """Return the example queries, keyed by the name of the component each one demonstrates."""
    return _discover_queries("weekbook.examples")


def _discover_queries(*packages: str, source: str = "data_dir") -> dict[str, Query]:
    queries = {}
    for package in map(import_module, packages):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public_in_module = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_in_module and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", source]:
                    queries[name] = function
    return queries


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def get_duckdb_sql(query: Query) -> str | None:
    """Read the query's equivalent DuckDB SQL from the ``.sql`` file next to its module, or None if there is none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None

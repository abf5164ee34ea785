"""Helpers for working with columns and column names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def uses_all(*columns: str) -> Column:
    """Return an always-true predicate that Spark cannot optimize away, so these columns are not pruned."""
    return F.hash(*columns) <= 2**31 - 1

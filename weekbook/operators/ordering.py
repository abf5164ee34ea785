"""Sorting by string keys: ``"region"`` is ascending, ``"-revenue"`` is descending with nulls last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort all rows by ``keys``."""
    return df.orderBy(
        *[desc_nulls_last(key[1:]) if key.startswith("-") else asc(key) for key in keys]
    )


def first_n(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``keys``. Each task keeps only its local top ``n``."""
    return sort_rows(df, keys).limit(n)


def top_one(df: DataFrame, value: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Return the row with the largest non-null ``value``, if any, breaking ties by ascending ``tiebreak``."""
    return first_n(df.filter(col(value).isNotNull()), [f"-{value}", *tiebreak], 1)

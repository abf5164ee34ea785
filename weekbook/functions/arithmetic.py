"""Ratios and percentages that return null instead of raising on a null operand or division by zero.

``safe_ratio(a, b, 100)`` scales before it divides and ``percent_of(a, b)`` divides before it scales.
The results can differ in the last bit, which affects rounding ties, so each KPI uses one of them consistently.
"""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from weekbook.functions.columns import ColumnOrName, as_column


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 1
) -> Column:
    """Compute ``numerator * scale / denominator`` in double precision."""
    scaled = as_column(numerator).cast("double")
    if scale != 1:
        scaled = scaled * float(scale)
    return try_divide(scaled, as_column(denominator))


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Compute ``part / whole * 100`` in double precision."""
    return safe_ratio(part, whole) * 100.0


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute ``(value - base) * 100 / base``, for growth over a prior value or variance from plan."""
    return safe_ratio(as_column(value) - as_column(base), base, 100)


def floored_ratio(numerator: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute ``numerator / count`` with ``count`` clamped to a minimum of 1. A null count returns null."""
    count = as_column(count)
    return safe_ratio(numerator, when(count < 1, 1).otherwise(count))


def truncate_count(value: ColumnOrName) -> Column:
    """Truncate a fractional count toward zero."""
    return as_column(value).cast("long")

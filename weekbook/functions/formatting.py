"""Format numeric columns as display strings. The result is null if a required input is null.

Formatting rounds a double's exact binary value, with ties to even.
"""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, replace, when

from weekbook.config import CURRENCY
from weekbook.functions.arithmetic import percent_of
from weekbook.functions.columns import ColumnOrName, as_column

# Trend and status markers displayed next to a value, grouped by tone (good or bad).
UP, DOWN = "▲", "▼"
GOOD_MARKERS = "✓▲"
BAD_MARKERS = "✗⚠▼"


def text_template(template: str, **fields: ColumnOrName) -> Column:
    """Fill a template's ``{name}`` placeholders from ``fields``, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is not None:
            parts.append(as_column(fields.get(name, name)).cast("string"))
    return concat(*parts)


def _format_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    return replace(format_number(value, decimals), lit(","))


def format_money(
    amount: ColumnOrName,
    decimals: int = 1,
    millions: bool = False,
    grouped: bool = False,
    currency: str = CURRENCY,
) -> Column:
    """Format an amount, e.g. ``₹47.8``, ``₹26.1M`` with ``millions`` or ``₹26,113,604`` with ``grouped``."""
    amount = as_column(amount) / 1e6 if millions else as_column(amount)
    digits = (
        format_number(amount, decimals)
        if grouped
        else _format_fixed_point(amount, decimals)
    )
    return concat(lit(currency), digits, lit("M" if millions else ""))


def format_percent(
    percent: ColumnOrName, decimals: int = 1, signed: bool = False
) -> Column:
    """Format a percentage, e.g. ``37.3%``. With ``signed``, non-negative values get a plus sign: ``+37.3%``."""
    percent = as_column(percent) + 0.0
    text = concat(_format_fixed_point(percent, decimals), lit("%"))
    return concat(when(percent >= 0, "+").otherwise(""), text) if signed else text


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``114,926``."""
    return format_number(count, 0)


def trend_marker(
    current: ColumnOrName, previous: ColumnOrName, unit: str | None = None
) -> Column:
    """Return a trend arrow with the magnitude of the change. The arrow points up only for a strict increase.

    ``unit`` is ``'%'`` for relative change, ``'pp'`` for percentage points or None for the arrow alone.
    """
    current = as_column(current)
    previous = as_column(previous)
    arrow = when(current > previous, UP).when(current <= previous, DOWN)
    if unit is None:
        return arrow
    if unit not in ("%", "pp"):
        raise ValueError(f"unknown unit {unit!r}; use '%', 'pp' or None")
    change = (
        percent_of(current - previous, previous) if unit == "%" else current - previous
    )
    return concat(arrow, lit(" "), _format_fixed_point(F.abs(change), 1), lit(unit))


def marker_tone(text: ColumnOrName) -> Column:
    """Classify text as ``'good'``, ``'bad'`` or ``'neutral'`` by its markers. Good markers take precedence."""
    text = as_column(text)
    return (
        when(text.rlike(f"[{GOOD_MARKERS}]"), "good")
        .when(text.rlike(f"[{BAD_MARKERS}]"), "bad")
        .otherwise("neutral")
    )

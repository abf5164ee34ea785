"""Map numeric values to labels using thresholds."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from weekbook.functions.columns import ColumnOrName, as_column

_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


def threshold_band(
    value: ColumnOrName, rules: Sequence[tuple[str, float, str]], default: str | None
) -> Column:
    """Return the label of the first matching ``(comparison, threshold, label)`` rule.

    Nulls and values that match no rule return ``default``.
    """
    value = as_column(value)
    matches = []
    for comparison, threshold, label in rules:
        if comparison not in _COMPARISONS:
            raise ValueError(
                f"unknown comparison {comparison!r}; use one of {', '.join(_COMPARISONS)}"
            )
        matches.append(when(_COMPARISONS[comparison](value, threshold), label))
    return coalesce(*matches, lit(default))


def range_check(value: ColumnOrName, low: float, high: float) -> Column:
    """Classify a value as ``'below'``, ``'within'`` or ``'above'`` an inclusive range. Null input returns null."""
    return threshold_band(
        value, [("<", low, "below"), ("<=", high, "within"), (">", high, "above")], None
    )

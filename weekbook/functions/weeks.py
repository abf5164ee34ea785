"""Reporting calendar functions, using 1-based week numbers and 13-week quarters."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_add, floor, lit, sequence, when

from weekbook.config import DEFAULT_PLAN, FIRST_MONDAY, WEEKS_PER_QUARTER
from weekbook.functions.columns import ColumnOrName, as_column
from weekbook.functions.formatting import text_template


def week_start_date(
    week: ColumnOrName = "week_num", origin: date = FIRST_MONDAY
) -> Column:
    """Return the start date of a week, where week 1 starts on ``origin``."""
    return date_add(lit(origin), ((as_column(week) - 1) * 7).cast("int"))


def quarter_of(week: ColumnOrName = "week_num") -> Column:
    """Return the quarter number: 1 for weeks 1-13, 2 for weeks 14-26, and so on, with no reset at year end."""
    return floor((as_column(week) - 1) / WEEKS_PER_QUARTER) + 1


def linear_growth(
    week: ColumnOrName = "week_num", rate: float | Column = DEFAULT_PLAN.weekly_growth
) -> Column:
    """Return the linear (non-compounding) growth factor relative to week 1."""
    return 1.0 + (as_column(week) - 1) * rate


def week_range(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return an array of week numbers from ``first`` to ``last`` inclusive, or null if the range is empty."""
    first = as_column(first).cast("long")
    last = as_column(last).cast("long")
    return when(first <= last, sequence(first, last))


def week_label(week: ColumnOrName = "week_num") -> Column:
    """Format a week number as a short label, e.g. ``W7``."""
    return text_template("W{week}", week=week)

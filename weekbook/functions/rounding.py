"""The project's three rounding conventions, and aggregates that are independent of row order.

=====================  =====  =====  =====  ==============================
Two decimals of        0.125  2.665  2.675  Used for
=====================  =====  =====  =====  ==============================
``round_half_up``      0.13   2.67   2.68   values in reports
``round_scaled_even``  0.12   2.66   2.68   weekly values on the dashboard
``round_exact_even``   0.12   2.67   2.67   ratios stored with a fact row
=====================  =====  =====  =====  ==============================

None of them returns negative zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, rint, signum, when, zeroifnull

from weekbook.functions.columns import ColumnOrName, as_column

# From this magnitude on, consecutive doubles are more than 1 apart, so a scaled value needs no rounding.
_MAX_SAFE_INTEGER = float(2**53)


def round_half_up(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round the value's decimal representation, with ties away from zero."""
    return F.round(value, decimals)


def round_scaled_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Scale by a power of ten, round to the nearest integer (ties to even) and scale back."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale + 0.0


def round_exact_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round the double's exact binary value, with exact ties to even. Supports up to ten decimals.

    Scaling gives the correct result unless the product ends in exactly .5, where floating-point rounding
    may have created a false tie. Scaling the value's high and low bits separately is exact (Dekker, 1971)
    and recovers the rounding error, whose sign breaks the tie.
    """
    value = as_column(value)
    if decimals == 0:
        return rint(value) + 0.0
    # A non-nullable input keeps the generated code small enough to compile.
    non_null = zeroifnull(value)
    scale = 10.0**decimals
    scaled = non_null * scale
    high = non_null.cast("float").cast("double")
    rounding_error = (high * scale - scaled) + (non_null - high) * scale
    is_tie = (F.abs(scaled - rint(scaled)) == 0.5).cast("double")
    nearest = rint(scaled + is_tie * signum(rounding_error) * 0.5)
    return when(
        value.isNotNull() & (F.abs(nearest) < _MAX_SAFE_INTEGER), nearest / scale + 0.0
    ).otherwise(value)


def mean_of_hundredths(value: ColumnOrName, rounded: bool = False) -> Column:
    """Aggregate function: average two-decimal values as whole hundredths, so that the sum is exact.

    With ``rounded``, the exact mean is rounded to two decimals, with ties away from zero.
    """
    mean = avg(rint(as_column(value) * 100.0))
    return (F.round(mean, 0) if rounded else mean) / 100.0


def decimal_total(value: ColumnOrName) -> Column:
    """Aggregate function: sum fractional parameters such as weights as decimals, so row order has no effect."""
    return F.sum(as_column(value).cast("decimal(38,20)")).cast("double")

"""Ratios, rounding and quantile arithmetic. An undefined result is null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, get, rint, size, try_divide


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale the double, round half to even and scale back, as NumPy does.

    ``round`` and ``bround`` use the decimal representation instead, and would round 23/40 to 0.58
    where all historical reports show 0.57.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def ratio(
    numerator: Column | str, denominator: Column | str, decimals: int | None = None
) -> Column:
    """Divide two columns, rounding if ``decimals`` is given. Division by zero returns null."""
    quotient = try_divide(numerator, denominator)
    return quotient if decimals is None else round_half_even(quotient, decimals)


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the signed relative change from ``previous`` to ``current``."""
    return ratio(current, previous) - 1


def abs_relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the absolute value of the relative change from ``previous`` to ``current``."""
    return F.abs(relative_change(current, previous))


def sorted_quantile(values: Column | str, q: float) -> Column:
    """Return the linearly interpolated quantile of an array already sorted in ascending order."""
    position = (size(values) - 1) * q
    lower = get(values, floor(position).cast("int"))
    upper = get(values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position - floor(position))

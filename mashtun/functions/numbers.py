"""Exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, when


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to floating point."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    return floor_div(dividend + divisor - 1, divisor)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `100 * numerator / denominator` rounded half-even to two decimals, or null if `denominator` is 0.

    Uses integer arithmetic because ties such as 0.575 are not exactly representable as doubles.
    """
    scaled = numerator.cast("long") * 10_000
    hundredths = floor_div(scaled, denominator)
    twice_remainder = 2 * pmod(scaled, denominator)
    should_round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (hundredths % 2 == 1)
    )
    return when(denominator > 0, (hundredths + should_round_up.cast("long")) / 100)


def total(column: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values to aggregate."""
    return coalesce(F.sum(column), lit(0)).cast("long")

"""Ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, greatest, lit, try_divide


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Return the ratio of two counts rounded half to even, or 0 if undefined.

    Rounding uses integer arithmetic because doubles cannot distinguish exact ties from near ties.
    """
    scale = 10**decimals
    divisor = greatest(denominator, lit(1))
    quotient = call_function("div", numerator * scale, divisor)
    twice_remainder = 2 * (numerator * scale % divisor)
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return (quotient + round_up.cast("int")) / scale

"""Survival functions (upper-tail probabilities) used by the drift tests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, log, sequence, sqrt, when


def kolmogorov_sf(x: Column) -> Column:
    """Return P(K > x) for the limiting Kolmogorov distribution.

    Uses one series for x < 1 and another for x >= 1; each reaches double precision in five terms.
    """
    x_squared = x * x
    small_x_series = sum(
        exp(-((k * math.pi) ** 2) / 8 / x_squared) for k in (1, 3, 5, 7, 9)
    )
    large_x_series = sum(
        (-1) ** (k - 1) * exp(-2 * k * k * x_squared) for k in (1, 2, 3, 4, 5)
    )
    return (
        when(x < 0.1, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) / x * small_x_series)
        .otherwise(2 * large_x_series)
    )


def chi_square_sf(statistic: Column, dof: Column) -> Column:
    """Return P(X > statistic) for a chi-square variable, or 1 if the statistic is 0.

    This is the regularized incomplete gamma function Q(a, x), computed from its power series below
    the mode and from its continued fraction above (Abramowitz and Stegun, 6.5.29 and 6.5.31).
    Both are evaluated backwards from the last term and need O(sqrt(a)) terms.
    """
    a, x = dof / 2, statistic / 2
    term_indices = sequence((100 + 10 * sqrt(a)).cast("int"), lit(1))
    prefactor = exp(a * log(x) - x - _log_gamma(a))
    series = aggregate(term_indices, lit(1.0), lambda acc, k: 1 + acc * x / (a + k))
    continued_fraction = aggregate(
        term_indices, lit(0.0), lambda acc, k: k * (a - k) / (x - a + 2 * k + 1 + acc)
    )
    return (
        when(x <= 0, 1.0)
        .when(x < a + 1, 1 - prefactor * series / a)
        .when(x >= a + 1, prefactor / (x - a + 1 + continued_fraction))
    )


def _log_gamma(a: Column) -> Column:
    """Compute log-gamma from Stirling's series at ``a + 10``, where it is accurate to 1e-12."""
    z = a + 10
    correction = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    stirling = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2 + correction
    rising_factorial = aggregate(
        sequence(lit(0), lit(9)), lit(1.0), lambda acc, k: acc * (a + k)
    )
    return stirling - log(rising_factorial)

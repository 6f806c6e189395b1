"""Scaling of numeric columns. Every method computes ``(x - centre) / spread``.

Scalers have one row per group, with ``<column>_centre`` and ``<column>_spread`` for each column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, stddev_pop, when

from holdfast.functions.aggregates import bounded_mean
from holdfast.operators.joins import join_statistics
from holdfast.operators.ordered import QUARTILES, exact_quantiles
from holdfast.operators.reshape import as_doubles, pivot_statistics

# Relative tolerance for floating-point error in computed inputs, such as means.
ROUNDING_TOLERANCE = 1e-13


def fit_scalers(
    df: DataFrame,
    columns: Sequence[str],
    method: str,
    group: Sequence[str] = (),
    rel_tol: float = 0.0,
) -> DataFrame:
    """Compute the centre and spread of each column's non-null values per group.

    ``standard`` uses the mean and the population standard deviation, ``minmax`` the minimum and
    the range, ``robust`` the median and the interquartile range, and ``none`` 0 and 1. Values equal
    within the relative tolerance ``rel_tol`` get a spread of 1, so a constant column scales to 0.
    """
    if method == "robust":
        low, high = col("q25"), col("q75")
        scalers = exact_quantiles(df, group, columns, QUARTILES).withColumns(
            {
                "centre": col("q50"),
                "spread": safe_spread(low, high, high - low, rel_tol),
            }
        )
        return pivot_statistics(scalers, group, columns, ["centre", "spread"])

    statistics = []
    for name in columns:
        low, high = F.min(name), F.max(name)
        if method == "standard":
            centre = bounded_mean(name)
            spread = stddev_pop(name)
        elif method == "minmax":
            centre, spread = low, high - low
        elif method == "none":
            centre, spread = lit(0.0), lit(1.0)
        else:
            raise ValueError(f"Unknown scaling method: {method!r}")
        statistics.append(centre.alias(f"{name}_centre"))
        statistics.append(
            safe_spread(low, high, spread, rel_tol).alias(f"{name}_spread")
        )
    return as_doubles(df, columns).groupBy(*group).agg(*statistics)


def safe_spread(low: Column, high: Column, spread: Column, rel_tol: float) -> Column:
    """Return ``spread``, or 1 if it is not positive or the bounds are equal within ``rel_tol``."""
    varies = high - low > rel_tol * greatest(F.abs(low), F.abs(high))
    return when(varies & (spread > 0), spread).otherwise(1.0)


def apply_scalers(
    df: DataFrame, scalers: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Scale the columns that ``scalers`` covers. Values without fitted statistics become null."""
    names = [
        c.removesuffix("_centre") for c in scalers.columns if c.endswith("_centre")
    ]
    scaled = {c: (col(c) - col(f"{c}_centre")) / col(f"{c}_spread") for c in names}
    return join_statistics(df, scalers, group).withColumns(scaled).select(*df.columns)


def scale(
    df: DataFrame, columns: Sequence[str], method: str, group: Sequence[str] = ()
) -> DataFrame:
    """Fit and apply scalers for ``columns`` within each group."""
    return apply_scalers(df, fit_scalers(df, columns, method, group), group)

"""Aggregates with fixed-size state, shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    split,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def bounded_mean(column: Column | str) -> Column:
    """Return the mean clamped to [min, max], so the mean of a constant column is exact."""
    return least(greatest(avg(column), F.min(column)), F.max(column))


def approximate_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Return the column's approximate quantiles as an array of doubles."""
    probability_array = split(lit(",".join(map(str, probabilities))), ",").cast(
        "array<double>"
    )
    return percentile_approx(
        col(column).cast("double"), probability_array, QUANTILE_ACCURACY
    )

"""A fast approximation of the Kolmogorov-Smirnov statistic for large numbers of samples.

The reference is summarized by evenly spaced quantiles (knots). Each sample value is bucketed either
on a knot or between two knots, so ties are handled correctly. The number of buckets per sample is
bounded regardless of its row count, and neither input is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from holdfast.functions.aggregates import approximate_quantiles
from holdfast.operators.reshape import value_counts
from holdfast.session import create_small_df

# Keeps the total error (half the knot spacing plus the quantile sketch error) below 0.002.
_KNOTS = 500
_POSITION_SCHEMA = (
    "column_name string, place double, n_reference bigint, below double, through double"
)
_MISSING_SENTINEL = -1.0


def estimate_ks(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    group: Sequence[str],
) -> DataFrame:
    """Estimate the KS ``statistic`` to within 0.002 for each group and column.

    The result also includes the non-null counts ``n_reference`` and ``n_current``.
    """
    probabilities = (np.arange(_KNOTS) + 0.5) / _KNOTS
    sketches = reference.agg(
        *[
            struct(count(name), approximate_quantiles(name, probabilities))
            for name in columns
        ]
    ).first()
    edges = {
        name: _bucket_edges(knots or []) for name, (_, knots) in zip(columns, sketches)
    }
    cdf_records = [
        {"column_name": name, "n_reference": n_reference, **bucket}
        for name, (n_reference, knots) in zip(columns, sketches)
        for bucket in _places(edges[name], knots or [])
    ]

    values = current.select(
        *group, *[col(c).cast("double").alias(f"_{c}") for c in columns]
    )
    bucketizer = Bucketizer(
        splitsArray=list(edges.values()),
        inputCols=[f"_{name}" for name in columns],
        outputCols=list(columns),
    )
    bucket_counts = value_counts(bucketizer.transform(values), group, columns).select(
        *group,
        "column_name",
        coalesce("num_value", lit(_MISSING_SENTINEL)).alias("place"),
        when(col("num_value").isNotNull(), col("n")).otherwise(0).alias("n"),
    )

    # The broadcast table and the window partitions are both bounded by two buckets per knot.
    reference_cdf = broadcast(
        create_small_df(current.sparkSession, cdf_records, _POSITION_SCHEMA)
    )
    window = Window.partitionBy(*group, "column_name")
    running_count = F.sum("n").over(window.orderBy("place"))
    total = F.sum("n").over(window)
    gap = greatest(
        F.abs(try_divide(running_count - col("n"), total) - col("below")),
        F.abs(try_divide(running_count, total) - col("through")),
    )
    return (
        bucket_counts.join(reference_cdf, ["column_name", "place"])
        .withColumn("gap", when(col("n_reference") > 0, gap))
        .groupBy(*group, "column_name", "n_reference")
        .agg(F.sum("n").alias("n_current"), F.max("gap").alias("statistic"))
    )


def _bucket_edges(knots: Sequence[float]) -> list[float]:
    """Return edges that give each knot its own bucket.

    An extra edge at 1.0 guarantees at least two buckets.
    """
    edges = np.concatenate([knots, np.nextafter(knots, np.inf), [-np.inf, 1.0, np.inf]])
    # Bucketizer orders -0.0 before 0.0, so an edge at zero must be -0.0.
    return [edge or -0.0 for edge in np.unique(edges).tolist()]


def _places(edges: Sequence[float], knots: Sequence[float]) -> list[dict]:
    """Return the exclusive (``below``) and inclusive (``through``) reference CDF per bucket."""
    cdf_exclusive = np.searchsorted(knots, edges[:-1], "left") / _KNOTS
    cdf_inclusive = np.searchsorted(knots, edges[:-1], "right") / _KNOTS
    buckets = [
        (_MISSING_SENTINEL, 0.0, 0.0),
        *zip(range(len(cdf_exclusive)), cdf_exclusive, cdf_inclusive),
    ]
    return [dict(zip(("place", "below", "through"), bucket)) for bucket in buckets]

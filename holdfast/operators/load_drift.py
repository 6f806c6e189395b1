"""Drift detection for customer loads, using the first load as the reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from holdfast.columns import FeatureSet
from holdfast.operators import drift
from holdfast.operators.reshape import as_doubles, value_counts
from holdfast.session import materialize

BY_LOAD = ("load_date",)

# Above this reference size, significance tests flag negligible shifts, so use distance metrics.
MAX_ROWS_FOR_TESTS = 1000


def in_first_load(df: DataFrame) -> Column:
    """Build a predicate for the earliest load, using a date literal to allow predicate pushdown."""
    first_load_date = df.agg(F.min("load_date")).first()[0]
    return col("load_date") == lit(first_load_date).cast("date")


def load_histograms(customers: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Compute the value counts of each column per load."""
    return value_counts(as_doubles(customers, columns), BY_LOAD, columns)


def first_and_later_loads(
    customers: DataFrame, columns: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Return the histograms of the first load and of the later loads, computed in a single scan."""
    histograms = materialize(load_histograms(customers, columns))
    is_first_load = in_first_load(histograms)
    return histograms.filter(is_first_load).drop(*BY_LOAD), histograms.filter(
        ~is_first_load
    )


def dataset_drift(customers: DataFrame, features: FeatureSet) -> DataFrame:
    """Return the drifted features and dataset-level drift flag for each load after the first."""
    reference, current = first_and_later_loads(customers, features.names)
    # The value counts of any single column, including nulls, sum to the row count.
    reference_counts, current_counts = drift.filter_histograms(
        features.names[:1], reference, current
    )
    use_distances = (
        reference_counts.agg(F.sum("n")).first()[0] or 0
    ) > MAX_ROWS_FOR_TESTS
    compute_drift = drift.distances if use_distances else drift.significance_tests

    drifted_share = size("drifted_columns") / len(features.names)
    return (
        compute_drift(reference, current, features, BY_LOAD)
        .groupBy(*BY_LOAD)
        .agg(drift.drifted_columns().alias("drifted_columns"))
        .join(
            current_counts.groupBy(*BY_LOAD).agg(F.sum("n").alias("n_rows")),
            list(BY_LOAD),
        )
        .select(
            *BY_LOAD,
            "n_rows",
            lit("distance" if use_distances else "test").alias("method"),
            "drifted_columns",
            drifted_share.alias("drift_share"),
            (drifted_share >= drift.DATASET_DRIFT_SHARE).alias("drift_detected"),
        )
    )

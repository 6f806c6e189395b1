"""Missing value imputation.

Fitting and filling are separate steps, so fitted values can be stored and applied to new data.
Fill values have one row per group, with a ``<column>_fill`` column for each imputed column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from holdfast.columns import numeric_columns, text_columns
from holdfast.functions.aggregates import approximate_quantiles, bounded_mean
from holdfast.operators.joins import join_statistics
from holdfast.operators.ordered import exact_quantiles
from holdfast.operators.reshape import (
    has_value,
    field_for_column,
    value_counts,
    value_slot,
    pivot_statistics,
)

MISSING_TEXT = "missing"


def fit_fills(
    df: DataFrame, columns: Sequence[str], strategy: str, group: Sequence[str] = ()
) -> DataFrame:
    """Compute the fill values for each group.

    ``mean``, ``median`` and ``approximate_median`` apply only to the numeric ``columns``.
    ``mode`` and ``constant`` apply to all of them. ``mode`` breaks ties by the smallest value.
    """
    numeric_cols = numeric_columns(df, columns)
    if strategy == "mean":
        return df.groupBy(*group).agg(
            *[bounded_mean(c).alias(f"{c}_fill") for c in numeric_cols]
        )
    if strategy == "median":
        return pivot_statistics(
            exact_quantiles(df, group, numeric_cols, {"fill": 0.5}),
            group,
            numeric_cols,
            ["fill"],
        )
    if strategy == "approximate_median":
        medians = [
            approximate_quantiles(c, [0.5])[0].alias(f"{c}_fill") for c in numeric_cols
        ]
        return df.groupBy(*group).agg(*medians)
    if strategy == "mode":
        return _compute_modes(df, columns, group)
    if strategy == "constant":
        groups = df.select(*group).distinct()
        return groups.withColumns({f"{c}_fill": constant_fill(df, c) for c in columns})
    raise ValueError(f"Unknown strategy for missing values: {strategy!r}")


def apply_fills(
    df: DataFrame, fill_values: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls with their group's fill value, leaving them null if there is none."""
    fill_cols = {
        fill_col.removesuffix("_fill"): fill_col
        for fill_col in fill_values.columns
        if fill_col not in group
    }
    fill_exprs = {
        name: coalesce(name, fill_col) for name, fill_col in fill_cols.items()
    }
    return (
        join_statistics(df, fill_values, group)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def fill_missing(
    df: DataFrame, columns: Sequence[str], strategy: str, group: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls in ``columns`` with a :func:`fit_fills` strategy, or ``drop`` their rows."""
    if strategy == "drop":
        return df.dropna(subset=list(columns))
    if strategy == "constant":
        return df.withColumns({c: coalesce(c, constant_fill(df, c)) for c in columns})
    return apply_fills(df, fit_fills(df, columns, strategy, group), group)


def constant_fill(df: DataFrame, column_name: str) -> Column:
    """Return the constant fill value: ``missing`` for a text column and 0 for a numeric one."""
    value = MISSING_TEXT if text_columns(df, [column_name]) else 0
    return lit(value).cast(df.schema[column_name].dataType)


def _compute_modes(
    df: DataFrame, columns: Sequence[str], group: Sequence[str]
) -> DataFrame:
    value_cols = {name: value_slot(df.schema[name].dataType) for name in columns}
    counts = value_counts(df, group, columns)
    sort_key = struct((-col("n")).alias("rarity"), *sorted(set(value_cols.values())))
    modes = (
        counts.filter(has_value(counts))
        .groupBy(*group, "column_name")
        .agg(F.min(sort_key).alias("mode"))
    )
    return modes.groupBy(*group).agg(
        *[
            field_for_column(name, f"mode.{value_col}").alias(f"{name}_fill")
            for name, value_col in value_cols.items()
        ]
    )

"""Label, target and one-hot encoding of categorical columns.

A fitted encoding is a dictionary DataFrame with one ``code`` per group, ``column_name`` and
``text_value``. It stays distributed, so there is no limit on cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    count,
    lit,
)

from holdfast.functions.aggregates import bounded_mean
from holdfast.operators.joins import lookup_join, lookup_values
from holdfast.operators.ordered import with_position
from holdfast.operators.reshape import melt


def distinct_categories(
    df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null values of each text column per group."""
    melted = melt(df, group, columns).filter(col("text_value").isNotNull())
    return melted.select(*group, "column_name", "text_value").distinct()


def fit_label_codes(
    df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Assign zero-based codes to each column's categories in Unicode code point order."""
    series = [*group, "column_name"]
    ranked = with_position(
        distinct_categories(df, columns, group), series, ["text_value"]
    )
    return ranked.select(*series, "text_value", col("position").alias("code"))


def fit_target_means(
    df: DataFrame, columns: Sequence[str], target: str, group: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean of the numeric ``target`` for each category, without smoothing."""
    melted = melt(df, [*group, target], columns).filter(col("text_value").isNotNull())
    by_category = melted.groupBy(*group, "column_name", "text_value")
    return by_category.agg(bounded_mean(target).alias("code"))


def apply_codes(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Replace each category with its code. Nulls and unseen categories become null."""
    encoded = lookup_values(df, dictionary, columns, "code", group)
    return encoded.withColumns({c: col(f"{c}_code") for c in columns}).select(
        *df.columns
    )


def indicator_name(column_name: Column, category: Column) -> Column:
    """Build an indicator name such as ``contract_fixed_12``, or null if the category is null."""
    return concat(column_name, lit("_"), category)


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with a sparse one-hot encoding that supports any cardinality.

    Each group has ``n_indicators`` indicators, indexed from 0 by column and then by category.
    ``hot_names`` and ``hot_indexes`` list the active indicators for each row.
    """
    categories = distinct_categories(df, columns, group)
    column_index = array_position(lit(list(columns)), col("column_name"))
    indexed = with_position(
        categories.withColumn("_no", column_index), group, ["_no", "text_value"]
    )
    sizes = indexed.groupBy(*group).agg(count("*").cast("int").alias("n_indicators"))
    encoded = lookup_join(
        lookup_values(df, indexed, columns, "position", group), sizes, group
    )
    names = array(*[indicator_name(lit(name), col(name)) for name in columns])
    indexes = array(*[col(f"{name}_position").cast("int") for name in columns])
    return encoded.select(
        *[name for name in df.columns if name not in columns],
        coalesce("n_indicators", lit(0)).alias("n_indicators"),
        array_compact(names).alias("hot_names"),
        array_compact(indexes).alias("hot_indexes"),
    )

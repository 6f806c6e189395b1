"""Reshaping between wide format (one column per feature) and long format (one row per value).

In long format a single aggregation covers any number of columns.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    inline,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, StringType

from holdfast.columns import numeric_columns

_ROWS_PER_CHUNK = 50_000


def value_slot(data_type: DataType) -> str:
    """Return the name of the long-format column that holds values of this type."""
    if isinstance(data_type, StringType):
        return "text_value"
    if isinstance(data_type, DoubleType):
        return "num_value"
    return f"{data_type.typeName()}_value"


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the numeric columns in ``columns`` to double."""
    return df.withColumns(
        {c: col(c).cast("double") for c in numeric_columns(df, columns)}
    )


def melt(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and column: ``id_cols``, ``column_name`` and the value.

    Strings go into ``text_value`` and doubles into ``num_value``. Other types get their own value
    column (see :func:`value_slot`) to avoid lossy casts. Unused value columns are null.
    """
    types = {name: df.schema[name].dataType for name in columns}
    value_cols = {
        value_slot(t): t for t in (DoubleType(), StringType(), *types.values())
    }
    nulls = {name: lit(None).cast(data_type) for name, data_type in value_cols.items()}
    if not columns:
        return (
            df.select(*id_cols).withColumns({"column_name": lit(""), **nulls}).limit(0)
        )
    stack_args = []
    for name, data_type in types.items():
        stack_args += [lit(name), *{**nulls, value_slot(data_type): col(name)}.values()]
    return df.select(
        *id_cols, stack(lit(len(types)), *stack_args).alias("column_name", *value_cols)
    )


def value_counts(
    df: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` of each value, including null, per group and column in long format.

    Partial aggregation happens before the shuffle, so a hot group or value cannot overload a task.
    """
    long_df = melt(df, group, columns)
    return long_df.groupBy(*long_df.columns).agg(count("*").alias("n"))


def has_value(long_df: DataFrame) -> Column:
    """Return whether a long-format row holds a non-null value."""
    columns = long_df.columns[long_df.columns.index("column_name") :]
    return reduce(
        operator.or_, [col(c).isNotNull() for c in columns if c.endswith("_value")]
    )


def aggregate_per_column(
    df: DataFrame,
    group: Sequence[str],
    columns: Sequence[str],
    aggregates: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Return one row per group and ``column_name``, with the named ``aggregates`` of that column.

    Only the aggregated rows are reshaped, which is cheaper than melting the input.
    """
    results = [
        struct(lit(name).alias("column_name"), *aggregates(name)) for name in columns
    ]
    aggregated = df.groupBy(*group).agg(array(*results).alias("_results"))
    return aggregated.select(*group, inline("_results"))


def pivot_statistics(
    statistics: DataFrame,
    group: Sequence[str],
    columns: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Pivot one row per group and ``column_name`` to one per group with ``<column>_<field>``."""
    return statistics.groupBy(*group).agg(
        *[
            field_for_column(name, field).alias(f"{name}_{field}")
            for name in columns
            for field in fields
        ]
    )


def field_for_column(name: str, field: str) -> Column:
    """Build an aggregate that takes ``field`` from the one row with ``column_name == name``."""
    return F.max(when(col("column_name") == name, col(field)))


def repartition_for_write(
    df: DataFrame, partition_col: str, group_size_col: str
) -> DataFrame:
    """Colocate the rows of each output partition to reduce the number of files written.

    ``group_size_col`` holds the size of each row's group. Large groups are salted by ``row_id``
    so that multiple tasks can write them.
    """
    salt = pmod(xxhash64("row_id"), ceil(col(group_size_col) / _ROWS_PER_CHUNK))
    return (
        df.withColumn("_piece", salt)
        .hint("rebalance", partition_col, "_piece")
        .drop("_piece")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def rename_to_feature(report: DataFrame) -> DataFrame:
    """Rename ``column_name`` to ``feature``, for reports that cover only features."""
    return report.withColumnRenamed("column_name", "feature")

"""Exact running totals, ranks and quantiles within groups of any size.

A window partitioned by the group would sort a whole group in one task. Instead, rows are
range-partitioned by the group and order columns into evenly sized blocks, and the window runs
within each block. The carryover from a group's other blocks comes from one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from holdfast.operators.reshape import as_doubles, value_counts
from holdfast.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_BLOCK = "_block"


def running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add three per-group sums for each column in ``weights``, which must be non-null.

    ``<weight>_before`` covers the rows that sort strictly earlier, ``<weight>_through`` also
    includes the current row and its ties, and ``<weight>_total`` covers the whole group.
    """
    blocks = _assign_range_blocks(df, group, order)
    window = Window.partitionBy(_BLOCK, *group).orderBy(*order)
    running_window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    carryover, sums = {}, {}
    for weight in weights:
        preceding_col = f"_{weight}_earlier"
        other_blocks_col = f"_{weight}_elsewhere"
        carryover[preceding_col] = F.sum(weight).over(_preceding_blocks_window(group))
        carryover[other_blocks_col] = F.sum(weight).over(
            Window.partitionBy(*group)
        ) - col(weight)
        running_sum = F.sum(weight).over(running_window) + coalesce(
            preceding_col, lit(0)
        )
        sums[f"{weight}_before"] = running_sum - F.sum(weight).over(ties_window)
        sums[f"{weight}_through"] = running_sum
        sums[f"{weight}_total"] = F.sum(weight).over(full_window) + coalesce(
            other_blocks_col, lit(0)
        )

    block_aggs = [F.sum(weight).alias(weight) for weight in weights]
    return (
        _with_block_carryover(blocks, group, block_aggs, carryover)
        .withColumns(sums)
        .drop(_BLOCK, *carryover)
    )


def local_running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute :func:`running_totals` for groups that fit in one task; can reuse partitioning."""
    window = Window.partitionBy(*group).orderBy(*order)
    running_window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for weight in weights:
        running_sum = F.sum(weight).over(running_window)
        sums[f"{weight}_before"] = running_sum - F.sum(weight).over(ties_window)
        sums[f"{weight}_through"] = running_sum
        sums[f"{weight}_total"] = F.sum(weight).over(full_window)
    return df.withColumns(sums)


def running_maximum(
    df: DataFrame, group: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Replace ``column`` with its running maximum per group, including ties and ignoring nulls.

    On a union of two tables, with a value that increases with ``order``, this is an as-of join.
    """
    carryover = {"_earlier": F.max(column).over(_preceding_blocks_window(group))}
    blocks = _assign_range_blocks(df, group, order)
    blocks = _with_block_carryover(
        blocks, group, [F.max(column).alias(column)], carryover
    )
    block_max = F.max(column).over(Window.partitionBy(_BLOCK, *group).orderBy(*order))
    return blocks.withColumn(column, greatest(block_max, "_earlier")).drop(
        _BLOCK, *carryover
    )


def with_position(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the row's zero-based rank within its group, and ``group_size``."""
    totals = running_totals(df.withColumn("_one", lit(1)), group, order, ["_one"])
    return totals.select(
        *df.columns,
        col("_one_before").alias("position"),
        col("_one_total").alias("group_size"),
    )


def first_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per group, or overall, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so no task has to gather a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group and ``column_name`` that has values, with a column per quantile.

    Quantile q lies at position q * (n - 1) of the sorted non-null values, and is interpolated
    linearly.
    """
    counts = value_counts(as_doubles(df, columns), group, columns).drop("text_value")
    keys = [*group, "column_name"]
    cumulative = running_totals(
        counts.dropna(subset="num_value"), keys, ["num_value"], ["n"]
    )

    def quantile(q: float) -> Column:
        return interpolate_quantile(
            lambda index: value_at("num_value", index), col("n_total"), q
        )

    return cumulative.groupBy(*keys).agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )


def value_at(column: str, index: Column) -> Column:
    """Build an aggregate for the value at a sorted ``index``, or null if it is out of range.

    Requires the running totals of ``n``.
    """
    contains_index = (col("n_before") <= index) & (index < col("n_through"))
    return F.max(when(contains_index, col(column)))


def interpolate_quantile(
    value_at_index: Callable[[Column], Column], size: Column, q: float
) -> Column:
    """Build an aggregate for quantile ``q`` of ``size`` values from an index lookup aggregate."""
    position = (size - 1) * q
    low = value_at_index(floor(position))
    high = value_at_index(ceil(position))
    return low + (high - low) * F.max(position - floor(position))


def _assign_range_blocks(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add range partition IDs. The bounds are sampled, so materialize to keep the IDs stable."""
    partitioned = df.repartitionByRange(*group, *order)
    return materialize(partitioned.withColumn(_BLOCK, spark_partition_id()))


def _preceding_blocks_window(group: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_block_carryover(
    blocks: DataFrame,
    group: Sequence[str],
    block_aggs: Sequence[Column],
    carryover: Mapping[str, Column],
) -> DataFrame:
    """Add the ``carryover`` window columns over block aggregates; null for single-block groups."""
    join_key = struct(_BLOCK, *group).alias("_piece")
    carryover_df = (
        blocks.groupBy(_BLOCK, *group)
        .agg(*block_aggs)
        .withColumns(
            {**carryover, "_n_blocks": F.count("*").over(Window.partitionBy(*group))}
        )
        .filter(col("_n_blocks") > 1)
        .select(join_key, *carryover)
    )
    n_blocks = blocks.rdd.getNumPartitions()
    if n_blocks > 1:
        # Use one task per block for downstream windows. Hash partitioning would cause collisions.
        blocks = blocks.repartitionById(n_blocks, _BLOCK)
    else:
        carryover_df = carryover_df.limit(0)
    # Only a block's first and last group can span blocks, so at most two rows each are broadcast.
    return (
        blocks.select("*", join_key)
        .join(broadcast(carryover_df), "_piece", "left")
        .drop("_piece")
    )

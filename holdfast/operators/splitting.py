"""Deterministic train/holdout splits.

Splits are assigned from a seeded hash of the customer or row ID. Unlike ``randomSplit``, this does
not depend on row order or partitioning, and is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from holdfast.operators.joins import lookup_join
from holdfast.operators.ordered import with_position

TRAIN = "train"
HOLDOUT = "holdout"
HOLDOUT_PERCENT = 30
SEED = 11


def customer_bucket(seed: int, salt: str) -> Column:
    """Hash ``customerid`` into a bucket from 0 to 99, falling back to ``row_id`` if it is null."""
    is_anonymous = col("customerid").isNull()
    hash_keys = (col("customerid"), when(is_anonymous, col("row_id")))
    return pmod(xxhash64(lit(seed), lit(salt), is_anonymous, *hash_keys), lit(100))


def split_by_customer(
    df: DataFrame, holdout_percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add the split label ``side`` per customer, so that reloads cannot leak across splits."""
    return df.withColumn(
        "side", _split_label(customer_bucket(seed, HOLDOUT) < holdout_percent)
    )


def split_each_group(
    df: DataFrame,
    group: Sequence[str],
    holdout_percent: int | Column = HOLDOUT_PERCENT,
    seed: int = SEED,
    reserve_by: str | None = None,
) -> DataFrame:
    """Add the split label ``side``, holding out ``holdout_percent`` of each group, rounded up.

    One row for each value of the column ``reserve_by`` is sorted last to reserve it for training.
    """
    hashed = df.withColumn("_draw", xxhash64(lit(seed), "row_id"))
    order = ["_draw", "row_id"]
    if reserve_by:
        max_hashes = hashed.groupBy(*group, reserve_by).agg(
            F.max("_draw").alias("_last")
        )
        hashed = lookup_join(hashed, max_hashes, [*group, reserve_by])
        hashed = hashed.withColumn("_spared", expr("_draw = _last"))
        order = ["_spared", *order]
    is_holdout = col("position") * 100 < col("group_size") * holdout_percent
    return with_position(hashed, group, order).select(
        *df.columns, _split_label(is_holdout).alias("side")
    )


def _split_label(is_holdout: Column) -> Column:
    return when(is_holdout, HOLDOUT).otherwise(TRAIN)

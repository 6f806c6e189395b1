"""Materialize intermediate tables in the shared directory and join documents against them.

Results that are read twice or follow a large shuffle are written as Parquet under
``spark.checkpoint.dir``. If an executor is lost, at most the current step is recomputed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from holdfast.operators.joins import fits_broadcast, lookup_join_stored, salted_join
from holdfast.session import get_shared_dir, materialize_parquet
from holdfast.sources.folders import Folder

Stage = Callable[[DataFrame], DataFrame]

# Use a higher broadcast threshold than usual, since the alternative is shuffling document text.
BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_HASH_RANGE = 1 << 62
_BITS_PER_KEY = 64
# Size of the bitmaps built by ``bitmap_construct_agg``.
_PAGE_BITS = 1 << 15


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new persistent table in the shared directory and read it back."""
    return _materialize(rows)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`store` whose tables are deleted when the context exits."""
    with Folder(spark, get_shared_dir(spark)).temporary_child("staging") as folder:
        yield lambda rows: _materialize(rows, (folder / uuid.uuid4().hex).path)


def join_staged(
    rows: DataFrame, staged_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a staged table, broadcasting it if small and otherwise salting hot keys."""
    return lookup_join_stored(rows, staged_df, [key], how, BROADCAST_BYTES)


def join_documents(
    rows: DataFrame, staged_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a staged table on ``doc_key``, minimizing the amount of text shuffled.

    If the table is too large to broadcast, a bitmap of its keys (at most ``BROADCAST_BYTES``) is
    broadcast as a prefilter, and only rows that may match are shuffled. If the keys would saturate
    the bitmap, all rows are shuffled. Every strategy returns the same result.
    """
    if fits_broadcast(staged_df, BROADCAST_BYTES):
        return rows.join(broadcast(staged_df), "doc_key", how)
    n_keys = staged_df.count()
    max_bits = 8 * BROADCAST_BYTES
    if n_keys > max_bits // 2:
        return salted_join(rows, staged_df, ["doc_key"], how, census=rows)
    candidates, unmatched = _split_by_key_bitmap(
        rows, staged_df, min(_BITS_PER_KEY * max(n_keys, 1), max_bits)
    )
    joined = salted_join(candidates, staged_df, ["doc_key"], how, census=candidates)
    return joined.unionByName(unmatched, True) if how in ("left", "anti") else joined


def doc_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Sorts by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("hash"),
    ).alias("doc_key")


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and nest the input columns in ``row`` to avoid name collisions in joins."""
    return docs.select(doc_key(), struct("*").alias("row"))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` rows by the hash of ``key``."""
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    # Prefilter so that tasks do not each send ``size`` rows to the final sort.
    fraction = min(1.0, (2 * size + 100) / max(rows.count(), 1))
    return (
        rows.filter(key_hash <= int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash, *rows.columns)
        .limit(size)
    )


def _split_by_key_bitmap(
    rows: DataFrame, staged_df: DataFrame, n_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible ``doc_key`` matches in ``staged_df`` and definite non-matches."""
    bit_index = pmod(xxhash64("doc_key"), lit(n_bits)).cast("int")
    page = floor(bit_index / _PAGE_BITS).alias("page")
    bit_offset = bit_index % _PAGE_BITS
    bitmaps = staged_df.groupBy(page).agg(
        bitmap_construct_agg(bit_offset).alias("bitmap")
    )
    byte = conv(F.hex(substring("bitmap", shiftright(bit_offset, 3) + 1, 1)), 16, 10)
    may_match = getbit(byte.cast("int"), bit_offset % 8).eqNullSafe(1)
    joined = rows.select("*", page).join(broadcast(bitmaps), "page", "left")
    return joined.filter(may_match).select(rows.columns), joined.filter(
        ~may_match
    ).select(rows.columns)


def _materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet and have Spark delete the shuffle files no longer needed."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_parquet(rows, path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)

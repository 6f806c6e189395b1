"""Joins between a large table and a smaller lookup table of unknown size.

Per-upload statistics and category dictionaries are usually small enough to broadcast, but they grow
with the data. Each lookup table is therefore materialized and measured. It is broadcast if it fits
within ``spark.sql.autoBroadcastJoinThreshold``; otherwise a shuffle join salts the skewed keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    first,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from holdfast.session import (
    materialize,
    get_shuffle_partitions,
    get_size_setting,
    create_small_df,
    materialize_parquet,
)

# Maximum number of dictionary entries per group and column that can be packed into a map.
PACKED_ENTRIES = 128

_SLOTS_PER_PARTITION = 16


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, inner, semi or anti join that handles skewed keys and any ``lookup`` size."""
    return lookup_join_stored(rows, materialize(lookup), keys, how)


def lookup_join_stored(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    allowance: int = 0,
) -> DataFrame:
    """Like :func:`lookup_join`, for a ``lookup`` that is already on disk and cheap to measure.

    ``allowance`` raises the broadcast threshold to that many bytes, which helps when ``rows`` is
    expensive to shuffle. It has no effect if broadcast joins are disabled in the session.
    """
    return _join_by_size(rows, lookup, keys, how, _table_bytes(lookup), rows, allowance)


def fits_broadcast(lookup: DataFrame, allowance: int = 0) -> bool:
    """Measure a stored table and return whether :func:`lookup_join_stored` would broadcast it."""
    return _can_broadcast(lookup.sparkSession, _table_bytes(lookup), allowance)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, census: DataFrame
) -> DataFrame:
    """Run a shuffle join that salts the skewed keys of ``rows``, detected from ``census``."""
    return _salted_join(rows, lookup, keys, how, _find_skewed_slots(census, keys)).drop(
        "_salt"
    )


def join_statistics(
    rows: DataFrame, statistics: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Join one row of ``statistics`` per group onto ``rows``; an empty ``group`` means global."""
    if group:
        return lookup_join(rows, statistics, group)
    values = statistics.first() or [None] * len(statistics.columns)
    return rows.withColumns(
        {
            f.name: lit(value).cast(f.dataType)
            for f, value in zip(statistics.schema, values)
        }
    )


def lookup_values(
    rows: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    field: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_<field>`` for each text column by looking up its value in ``dictionary``.

    ``dictionary`` is keyed by ``group``, ``column_name`` and ``text_value``. Sizes are measured per
    column, so one high-cardinality column does not force a shuffle join for the others.
    """
    dictionary = dictionary.select(*group, "column_name", "text_value", field)
    dictionary = materialize(dictionary.filter(col("column_name").isin(list(columns))))
    sizes = dict(
        dictionary.groupBy("column_name").agg(F.sum(_row_bytes(dictionary))).collect()
    )
    joined = rows
    for name in columns:
        entries = dictionary.filter(col("column_name") == name).select(
            *group, col("text_value").alias(name), col(field).alias(f"{name}_{field}")
        )
        joined = _join_by_size(
            joined, entries, [*group, name], "left", sizes.get(name, 0), rows
        )
    return joined


def split_dictionary(
    dictionary: DataFrame, keys: Sequence[str], text: str, field: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``dictionary`` by ``keys`` into an ``entries`` map per small group and overflow rows.

    Most groups are small. Packing them into maps lets a single join by group cover them all, and
    the overflow is far more likely to fit in a broadcast. ``dictionary`` must be on disk.
    """
    # Maps cannot hold duplicate keys, so groups with duplicates also go to the overflow.
    is_unpackable = F.count(text) > least(count_distinct(text), lit(PACKED_ENTRIES))
    group_flags = dictionary.groupBy(*keys).agg(is_unpackable.alias("_is_long"))
    flagged = lookup_join(dictionary, group_flags.filter("_is_long"), keys)
    is_overflow = col("_is_long")
    entries = map_from_entries(collect_list(struct(text, field))).alias("entries")
    packed = (
        flagged.filter(is_overflow.isNull() & col(text).isNotNull())
        .groupBy(*keys)
        .agg(entries)
    )
    return packed, materialize_parquet(flagged.filter(is_overflow).drop("_is_long"))


def join_statistics_and_values(
    rows: DataFrame,
    statistics: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    field: str,
    group: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply :func:`join_statistics`, ``prepare`` and :func:`lookup_values`, in that order.

    ``rows`` is shuffled at most once, plus once for each column whose overflow entries alone are
    too large to broadcast (see :func:`split_dictionary`).
    """
    if not group or not columns:
        prepared = prepare(join_statistics(rows, statistics, group))
        return lookup_values(prepared, dictionary, columns, field, group)
    dictionary = dictionary.select(*group, "column_name", "text_value", field)
    dictionary = materialize_parquet(
        dictionary.filter(col("column_name").isin(list(columns)))
    )
    packed, overflow = split_dictionary(
        dictionary, [*group, "column_name"], "text_value", field
    )

    def pivot_entries(name: str) -> Column:
        column_entries = when(col("column_name") == name, col("entries"))
        return first(column_entries, ignorenulls=True).alias(f"{name}_entries")

    maps = packed.groupBy(*group).agg(*map(pivot_entries, columns))
    group_lookup = statistics.join(maps, list(group), "full")
    joined = prepare(lookup_join_stored(rows, materialize_parquet(group_lookup), group))
    map_lookups = {
        f"{name}_entries": col(f"{name}_entries")[col(name)] for name in columns
    }
    joined = joined.withColumns(map_lookups)
    if overflow_cols := sorted(
        name for (name,) in overflow.select("column_name").distinct().collect()
    ):
        joined = lookup_values(joined, overflow, overflow_cols, field, group)
        coalesced = {
            f"{c}_entries": coalesce(f"{c}_entries", f"{c}_{field}")
            for c in overflow_cols
        }
        joined = joined.withColumns(coalesced)
    return joined.withColumns(
        {f"{c}_{field}": col(f"{c}_entries") for c in columns}
    ).drop(*map_lookups)


def _join_by_size(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    n_bytes: int,
    census: DataFrame,
    allowance: int = 0,
) -> DataFrame:
    """Run a broadcast or salted join, depending on the lookup table's size.

    ``census`` is used to detect skew. It has the join keys of ``rows`` and may be cheaper to scan.
    """
    if _can_broadcast(rows.sparkSession, n_bytes, allowance):
        joined = rows.join(broadcast(lookup), list(keys), how)
    else:
        joined = salted_join(rows, lookup, keys, how, census)
    lookup_cols = (
        [] if how in ("semi", "anti") else [c for c in lookup.columns if c not in keys]
    )
    return joined.select(*rows.columns, *lookup_cols)


def _can_broadcast(spark: SparkSession, n_bytes: int, allowance: int) -> bool:
    threshold = get_size_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m")
    return threshold >= 0 and n_bytes <= max(threshold, allowance)


def _table_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def _find_skewed_slots(rows: DataFrame, keys: Sequence[str]) -> list[dict]:
    """Return the hash slots larger than half an average partition, with a salt count for each."""
    counts = rows.groupBy(_slot(rows, keys)).count().collect()
    target_rows = sum(count for _, count in counts) / (
        2 * get_shuffle_partitions(rows.sparkSession)
    )
    return [
        {"_slot": slot, "_ways": math.ceil(n / target_rows)}
        for slot, n in counts
        if n > target_rows
    ]


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    skewed_slots: list[dict],
) -> DataFrame:
    """Run a sort-merge join, salting the keys that hash to ``skewed_slots``.

    The merge hint is needed because Spark may severely underestimate the lookup table's size.
    """
    if not skewed_slots:
        return rows.join(lookup.hint("merge"), list(keys), how)
    # At most two slots per shuffle partition can be skewed, which bounds the broadcast size.
    salt_counts = broadcast(
        create_small_df(rows.sparkSession, skewed_slots, "_slot bigint, _ways bigint")
    )
    n_salts = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_slot", _slot(rows, keys)).join(
            salt_counts, "_slot", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    # The salt must be deterministic so that a retried task sends each row to the same partition.
    # Hashing the partition ID spreads exact duplicate rows across salts.
    hash_cols = [f.name for f in rows.schema if isinstance(f.dataType, AtomicType)]
    row_salt = pmod(xxhash64(spark_partition_id(), *hash_cols), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated_lookup = add_salt(lookup, all_salts).hint("merge")
    return add_salt(rows, row_salt).join(replicated_lookup, [*keys, "_salt"], how)


def _slot(rows: DataFrame, keys: Sequence[str]) -> Column:
    typed_keys = [col(key).cast(rows.schema[key].dataType) for key in keys]
    n_slots = _SLOTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return pmod(xxhash64(*typed_keys), lit(n_slots))


def _row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per field, plus its variable-length data."""
    return _content_bytes(struct("*"), df.schema)


def _content_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        field_sizes = (
            _content_bytes(value[field.name], field.dataType) for field in kind
        )
        return sum(field_sizes, lit(8 * (len(kind) + 1)).cast("bigint"))
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0))
    if isinstance(kind, AtomicType):
        return lit(0)
    return coalesce(octet_length(to_json(value)), lit(0))

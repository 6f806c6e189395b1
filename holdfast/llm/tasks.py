"""Helpers for running NumPy code on bounded-size chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.session import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

CHUNK_BYTES = 1 << 20

_VECTOR_BLOCK_SIZE = 1 << 16
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured.

    By default, Spark allows a batch of texts to reach 64 MB, and both the JVM and the Python worker
    hold several off-heap buffers for it.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def encode_utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b"")).alias(column)


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return ``(start, stop)`` bounds of chunks no larger than ``limit`` plus their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    chunk_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def split_batches(batches: Batches, limit: int = CHUNK_BYTES) -> Batches:
    """Split batches at row boundaries into chunks of about ``limit`` bytes of ``text``."""
    for batch in batches:
        for start, stop in chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[start:stop]


def apply_text_udf(
    spark: SparkSession,
    make_transform: Callable[[], Callable[[list[bytes]], Columns]],
    schema: str,
    column: str = "text",
) -> Column:
    """Compute a struct column from each text with an Arrow UDF, leaving other columns in the JVM.

    Each task calls ``make_transform`` once. The returned function takes one chunk of texts at a
    time and returns one array per field of ``schema``.
    """
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute_fields(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for chunk in split_batches(
            pa.record_batch({"text": array}) for array in arrays
        ):
            yield _to_record_batch(
                transform(chunk["text"].to_pylist()), arrow_schema
            ).to_struct_array()

    return arrow_udf(compute_fields, return_type)(encode_utf8(column))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # Python workers are reused and would otherwise retain freed buffers across tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_buckets(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Shuffle :func:`pack_buckets` rows and pass each bucket's arrays to ``func`` by keyword."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    value_columns = df.drop("bucket").columns

    def process_bucket(table: pa.Table) -> pa.Table:
        arrays = {
            name: pc.list_flatten(table[name]).to_numpy() for name in value_columns
        }
        return pa.Table.from_batches([_to_record_batch(func(**arrays), arrow_schema)])

    return df.groupBy("bucket").applyInArrow(process_bucket, schema)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to equal-width range buckets, using the smallest dtype for faster sorting."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def pack_buckets(buckets: np.ndarray, **arrays: np.ndarray) -> Columns:
    """Pack items into one row of lists per ``bucket``, which is much cheaper to shuffle."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    return {"bucket": bucket_ids} | {
        name: to_list_array(a[order], sizes) for name, a in arrays.items()
    }


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_vectors(
    df: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    length: int,
    dtype: type,
) -> np.ndarray:
    """Sum one float64 vector per partition and return the result as ``dtype``.

    ``func`` yields its vector in consecutive chunks, so it need not hold the full vector in memory.
    Executors sum the vectors block by block, and only the result is collected to the driver.
    """

    def split_into_blocks(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for chunk in func(batches):
            for start in range(0, len(chunk), _VECTOR_BLOCK_SIZE):
                if (block := chunk[start : start + _VECTOR_BLOCK_SIZE]).any():
                    yield {"start": [offset + start], "block": [block.tobytes()]}
            offset += len(chunk)

    def sum_blocks(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                sums[start] = sums.get(start, 0.0) + np.frombuffer(block.as_buffer())
        for start, block in sums.items():
            yield {"start": [start], "block": [block.astype(dtype).tobytes()]}

    schema = "start bigint, block binary"
    blocks = map_batches(
        map_batches(df, split_into_blocks, schema).repartition("start"),
        sum_blocks,
        schema,
    )
    total = np.zeros(length, dtype)
    for start, block in blocks.collect():
        values = np.frombuffer(block, dtype)
        total[start : start + len(values)] = values
    return total


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )

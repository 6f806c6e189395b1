"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LIBRARY_ARCHIVE = "holdfast-library.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_COMPILED_METHOD_BYTES = 8000

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A long-running stream would otherwise fill the shared directory with stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# In local mode, jobs are short and fixed overhead dominates their runtime.
_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName("holdfast")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for column pruning and predicate pushdown."""
    path = path or new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily skip whole-stage codegen for stages with methods too large to JIT-compile."""
    previous_limit = int(spark.conf.get(_METHOD_LIMIT_SETTING))
    if previous_limit <= _COMPILED_METHOD_BYTES:
        yield
        return
    spark.conf.set(_METHOD_LIMIT_SETTING, _COMPILED_METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_METHOD_LIMIT_SETTING, previous_limit)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles):
            return
        package = resources.files(__package__)
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(package, package.name):
                archive.writestr(name, source)
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.write_bytes(_LIBRARY_ARCHIVE, buffer.getvalue())
        sc.addPyFile((folder / _LIBRARY_ARCHIVE).path)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory records, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_size_setting(spark: SparkSession, key: str, default: str) -> int:
    """Read a size such as ``64m`` from the session config and convert it to bytes."""
    value = spark.conf.get(key, default)
    match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value.strip().lower())
    if not match:
        raise ValueError(f"{key} is not a size: {value!r}")
    return int(match[1]) * 1024 ** ("", "k", "m", "g", "t", "p").index(match[2])

"""Ingest uploaded CSV files and export their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from holdfast.columns import CUSTOMER_COLUMNS
from holdfast.functions.dates import utc_date
from holdfast.operators import documents
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordered import first_per_group
from holdfast.operators.reshape import repartition_for_write
from holdfast.sources.folders import Folder
from holdfast.sources.warehouse import Warehouse

PREVIEW_ROWS = 10

# Exports are bucketed by job id hash. One partition per job would create millions of small files.
_ROWS_PER_BUCKET = 250_000
_BUCKET_COUNT_FILE = "_buckets"
_EXPLICIT_NULLS = {"ignoreNullFields": "false"}


def check_uploads(files: DataFrame) -> DataFrame:
    """Add each upload's parsed header, ``load_date`` and ``status`` (success or rejection reason)."""
    file_name = col("file_name")
    status = (
        when(file_name.isNull() | (file_name == ""), "no_file")
        .when(~file_name.endswith(".csv"), "invalid_format")
        .when(~col("readable"), documents.UNREADABLE)
        .otherwise(documents.SUCCESS)
    )
    parsed_df = documents.parse_headers(files)
    return parsed_df.withColumns(
        {"status": status, "load_date": utc_date("uploaded_at")}
    )


def upload_records(files: DataFrame) -> DataFrame:
    """Return the records of all valid uploads, with their ``job_id`` and ``load_date``."""
    return documents.read_records(files, check_uploads, ["job_id", "load_date"])


def upload_receipts(files: DataFrame) -> DataFrame:
    """Return each upload's status and, if it is valid, its dimensions and column names."""
    is_valid = col("status") == documents.SUCCESS
    return check_uploads(files).select(
        "job_id",
        "file_name",
        "load_date",
        "status",
        when(is_valid, documents.record_count()).alias("n_rows"),
        when(is_valid, size("header")).alias("n_columns"),
        when(is_valid, col("header")).alias("column_names"),
    )


def store_uploads(files: DataFrame, warehouse: Warehouse) -> None:
    """Append upload records and receipts, skipping jobs that are already stored."""
    pending_uploads = warehouse.upload_receipts.missing(files, "job_id")
    warehouse.upload_records.append_new(upload_records(pending_uploads), "job_id")
    warehouse.upload_receipts.append(upload_receipts(pending_uploads))


def combine_uploads(
    files: DataFrame, warehouse: Warehouse, columns: Sequence[str] = CUSTOMER_COLUMNS
) -> None:
    """Append uploads to one table of text ``columns``, with all other fields kept in ``extras``."""
    records = upload_records(warehouse.combined_uploads.missing(files, "job_id"))
    warehouse.combined_uploads.append(documents.expand_cells(records, columns))


def export_jobs(df: DataFrame, path: str) -> None:
    """Write each stored upload row as a JSON ``record``, with its job id and the job's row count."""
    record_columns = [name for name in df.columns if name not in ("row_id", "job_id")]
    row_counts = df.groupBy("job_id").agg(F.count("*").alias("job_rows"))
    export_df = lookup_join(df, row_counts, ["job_id"]).select(
        "row_id", "job_id", "job_rows", struct(*record_columns).alias("record")
    )
    write_by_job(export_df, "job_rows", path)


def read_export(spark: SparkSession, path: str, job_id: str | None = None) -> DataFrame:
    """Read exported records as JSON text, for one or all jobs. Unknown jobs raise LookupError."""
    schema = "row_id bigint, job_id string, job_rows bigint, record string"
    return read_by_job(spark, path, schema, job_id)


def write_by_job(df: DataFrame, row_count_column: str, path: str) -> None:
    """Write JSON Lines bucketed by job, scaling the bucket count to keep lookup cost constant."""
    n_buckets = df.count() // _ROWS_PER_BUCKET + 1
    bucketed_df = df.withColumn("bucket", _bucket_id(col("job_id"), n_buckets))
    writer = repartition_for_write(
        bucketed_df, "bucket", row_count_column
    ).write.partitionBy("bucket")
    writer.options(**_EXPLICIT_NULLS).json(path)
    Folder(df.sparkSession, path).write_text(_BUCKET_COUNT_FILE, str(n_buckets))


def read_by_job(
    spark: SparkSession, path: str, schema: str, job_id: str | None
) -> DataFrame:
    """Read the output of :func:`write_by_job`. For a single job, only its bucket is scanned."""
    reader = spark.read.schema(schema)
    folder = Folder(spark, path)
    if job_id is None:
        return reader.json(path, recursiveFileLookup=True)
    bucket = _bucket_id(lit(job_id), int(folder.read_text(_BUCKET_COUNT_FILE)))
    folder /= f"bucket={spark.range(1).select(bucket).first()[0]}"
    job_df = (
        reader.json(folder.path).filter(col("job_id") == job_id)
        if folder.exists()
        else None
    )
    if job_df is None or job_df.isEmpty():
        raise LookupError(f"Job {job_id} not found")
    return job_df


def preview_jobs(df: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` rows of each job, numbered from 1 in ``row_no``."""
    return first_per_group(df, ["job_id"], ["row_id"], count, "row_no")


def write_previews(previews: DataFrame, path: str) -> None:
    """Write one JSON line per job, containing its preview rows in order."""
    record_columns = [
        name for name in previews.columns if name not in ("job_id", "row_no")
    ]
    records = sort_array(collect_list(struct("row_no", *record_columns))).alias(
        "records"
    )
    previews.groupBy("job_id").agg(records).write.options(**_EXPLICIT_NULLS).json(path)


def _bucket_id(job_id: Column, n_buckets: int) -> Column:
    return pmod(F.hash(job_id), lit(n_buckets))

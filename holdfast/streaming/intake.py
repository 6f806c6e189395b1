"""Streaming ingestion of uploads and customer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.cleaning import find_unseen_rows
from holdfast.operators.joins import lookup_join
from holdfast.plans.uploads import upload_receipts, upload_records
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import start_stream


def ingest_uploads(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the records of incoming uploads, and a receipt for each upload, even if rejected."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        warehouse.upload_records.append(upload_records(batch_df), label)
        warehouse.upload_receipts.append(upload_receipts(batch_df), label)

    return start_stream("ingest-uploads", files, process_batch, warehouse, every)


def deduplicate_customers(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each customer row, however late its duplicates arrive.

    Without a watermark, a state store would grow without bound and would process all duplicates of
    a row in one task. Instead, each micro-batch is pre-aggregated before the shuffle, then compared
    only with existing rows that have a matching load date and row hash.
    """
    table = warehouse.distinct_customers

    def process_batch(batch_df: DataFrame, label: str) -> None:
        existing_df = (
            table.read_partitions_of(batch_df) if table.exists() else batch_df.limit(0)
        )
        row_hash = xxhash64(*batch_df.columns).alias("_digest")
        hashes_df = batch_df.select(row_hash).distinct()
        candidates_df = lookup_join(
            existing_df.select("*", row_hash), hashes_df, ["_digest"], "semi"
        )
        new_df = find_unseen_rows(batch_df, candidates_df.drop("_digest"))
        table.append(new_df.hint("rebalance", "load_date"), label)

    return start_stream(
        "deduplicate-customers", raw.drop("row_id"), process_batch, warehouse, every
    )

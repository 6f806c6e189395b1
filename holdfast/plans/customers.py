"""Load customer extracts into the raw, processed and current-customer tables."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    input_file_name,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    substring_index,
    to_json,
    xxhash64,
)

from holdfast.columns import LABEL
from holdfast.operators.cleaning import (
    BAD_CHARGES,
    BLANK_CHARGES,
    clean_customers,
    current_customers,
    drop_known_columns,
    normalize_column_names,
    rejected_customers,
)
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import union_by_name
from holdfast.session import create_small_df, materialize_parquet
from holdfast.sources.csv_files import read_csv
from holdfast.sources.inputs import SCHEMAS, with_id_type
from holdfast.sources.warehouse import Warehouse

_DELIVERY = "_delivery"


def ingest_extracts(
    paths: str | Sequence[str],
    warehouse: Warehouse,
    target: str = LABEL,
    drop_columns: Sequence[str] = (),
    load_date: datetime.date | None = None,
    schema: str | None = SCHEMAS["raw_customers"],
    multi_line: bool = True,
) -> None:
    """Append CSV extracts to the raw table and their cleaned rows to the processed table.

    Extracts without a ``load_date`` column use the ``load_date`` argument, by default today (UTC).
    Reruns are idempotent. Previously ingested data is identified by ``row_id`` or, if that column
    is absent, by file name and content, so a load may be split across any number of files.
    """
    schema = schema and with_id_type(schema, warehouse.id_type)
    df = normalize_column_names(read_csv(warehouse.spark, paths, schema, multi_line))
    if "load_date" not in df.columns:
        today = datetime.datetime.now(datetime.UTC).date()
        df = df.withColumn("load_date", lit(load_date or today))
    if "row_id" not in df.columns:
        df = _with_delivery_digests(df, _next_row_id(warehouse))
    elif warehouse.raw_customers.exists():
        # Detecting new rows takes several passes; materialize to avoid reparsing the CSV.
        df = materialize_parquet(df)
    _append_missing_rows(df, warehouse, "row_id", target, drop_columns)


def append_loads(
    raw_df: DataFrame,
    warehouse: Warehouse,
    target: str = LABEL,
    drop_columns: Sequence[str] = (),
) -> list[datetime.date]:
    """Store and clean the pending loads in ``raw_df``, and return their dates.

    Completion markers are written last, so an interrupted load resumes on the next call.
    """
    pending_dates = sorted(
        set(load_dates(raw_df)) - set(load_dates(warehouse.completed_loads.read()))
    )
    if pending_dates or not warehouse.completed_loads.exists():
        pending_df = raw_df.filter(col("load_date").isin(pending_dates))
        _append_missing_rows(pending_df, warehouse, "load_date", target, drop_columns)
        markers = [{"load_date": day} for day in pending_dates]
        warehouse.completed_loads.append(
            create_small_df(warehouse.spark, markers, "load_date date")
        )
    return pending_dates


def load_dates(df: DataFrame) -> list[datetime.date]:
    """Return the distinct load dates, oldest first. Safe to collect: at most one row per day."""
    return sorted(row.load_date for row in df.select("load_date").distinct().collect())


def reconcile_loads(warehouse: Warehouse) -> DataFrame:
    """Return row counts per load date across the raw, rejected and processed tables."""
    combined_df = union_by_name(
        [
            warehouse.raw_customers.read().select(
                "load_date", lit("raw").alias("kind")
            ),
            warehouse.rejected_customers.read().select(
                "load_date", col("reason").alias("kind")
            ),
            warehouse.processed_customers.read().select(
                "load_date", lit("processed").alias("kind"), LABEL
            ),
        ]
    )
    kind = col("kind")
    return combined_df.groupBy("load_date").agg(
        count_if(kind == "raw").alias("raw_rows"),
        count_if(kind == BLANK_CHARGES).alias("blank_rows"),
        count_if(kind == BAD_CHARGES).alias("bad_rows"),
        count_if(kind == "processed").alias("processed_rows"),
        count_if(col(LABEL) == 1).alias("churned_rows"),
    )


def merge_current_customers(customers: DataFrame, warehouse: Warehouse) -> None:
    """Upsert cleaned loads into the current-customer table. Idempotent and order-independent."""
    warehouse.current_customers.upsert(current_customers(customers))


def _append_missing_rows(
    df: DataFrame,
    warehouse: Warehouse,
    key_column: str,
    target: str,
    drop_columns: Sequence[str],
) -> None:
    """Append only new rows to each table, so retrying a partial run loses or duplicates nothing."""
    drop_known_columns(df, drop_columns)
    is_initial_load = not warehouse.raw_customers.exists()
    raw_table = warehouse.raw_customers
    raw_table.append_new(df, _DELIVERY if _DELIVERY in df.columns else key_column)
    raw_df = (
        raw_table.read() if is_initial_load else raw_table.read_partitions_of(df)
    ).drop(_DELIVERY)
    cleaned_df = clean_customers(raw_df, target, drop_columns)
    warehouse.rejected_customers.append_new(
        rejected_customers(raw_df, drop_columns), key_column
    )
    warehouse.processed_customers.append_new(cleaned_df, key_column)


def _with_delivery_digests(df: DataFrame, first_row_id: int) -> DataFrame:
    """Add a ``row_id`` and a digest of the source file's name and content to each CSV row."""
    row_id = (first_row_id + monotonically_increasing_id()).alias("row_id")
    indexed_df = materialize_parquet(
        df.select(row_id, "*", input_file_name().alias("_file"))
    )
    checksum = F.sum(xxhash64(to_json(struct(*df.columns))).cast("decimal(38, 0)"))
    digest = md5(
        concat_ws("/", substring_index("_file", "/", -1), count("*"), checksum)
    )
    file_digests = indexed_df.groupBy("_file").agg(digest.alias(_DELIVERY))
    return lookup_join(indexed_df, file_digests, ["_file"]).drop("_file")


def _next_row_id(warehouse: Warehouse) -> int:
    if not warehouse.raw_customers.exists():
        return 1
    return (warehouse.raw_customers.read().agg(F.max("row_id")).first()[0] or 0) + 1

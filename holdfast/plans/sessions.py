"""Process uploaded files using a schema inferred per file.

A *session* is one file with its user's target column and options. Column types are inferred from
the whole file, then processed the same way as a request. The ``customerid`` key is left unchanged.
"""

from __future__ import annotations

import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    explode,
    lit,
    lower,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from holdfast.columns import LABEL
from holdfast.functions.text import normalized, to_number
from holdfast.operators import cells, documents
from holdfast.operators.choices import OPTIONS
from holdfast.operators.joins import lookup_join
from holdfast.plans.requests import previews
from holdfast.plans.uploads import PREVIEW_ROWS, check_uploads
from holdfast.session import materialize_parquet
from holdfast.sources import csv_records
from holdfast.sources.inputs import SCHEMAS
from holdfast.sources.warehouse import Warehouse

PROCESSED = "processed"

_SESSION_ID_COLUMN = "session_id"
_CUSTOMER_ID_COLUMN = "customerid"


def create_session_from_file(
    spark: SparkSession, path: str, session_id: int, **settings
) -> DataFrame:
    """Create a session from a CSV file. ``settings`` populates the other session table columns."""
    file_df = spark.read.text(path, wholetext=True)
    file_fields = {
        "file_name": file_df.metadataColumn("_metadata").file_name,
        "csv_data": file_df.value,
    }
    return _build_session_row(file_df, session_id, settings | file_fields)


def upload_file(
    warehouse: Warehouse, path: str, session_id: int, **settings
) -> DataFrame:
    """Like :func:`create_session_from_file`, but ingest a file of any size into ``warehouse``.

    ``csv_data`` holds only the header. If the session is valid, this call also stores its records.
    """
    spark = warehouse.spark
    table = warehouse.session_records
    files = spark.read.text(path).inputFiles()
    if len(files) != 1:
        raise ValueError(f"A session is one file, but {path} holds {len(files)}")
    header, records = csv_records.read_file(spark, path)
    file_fields = {
        "file_name": unquote(files[0].rpartition("/")[2]),
        "csv_data": header,
    }
    session = materialize_parquet(
        _build_session_row(spark.range(1), session_id, settings | file_fields)
    )
    new_session = check_sessions(table.missing(session, _SESSION_ID_COLUMN))
    if (
        valid_row := new_session.filter(col("status") == documents.SUCCESS)
        .select("load_date")
        .first()
    ):
        key = lit(session_id).cast("bigint")
        load_date = lit(valid_row.load_date).cast("date")
        records = csv_records.with_cells(records, header)
        table.append(
            records.select(
                key.alias(_SESSION_ID_COLUMN),
                load_date.alias("load_date"),
                "record_no",
                "cells",
            )
        )
    return session


def create_sessions_from_uploads(
    files: DataFrame, target: str = LABEL, **options: str
) -> DataFrame:
    """Convert uploads to sessions keyed by job id. Each option defaults to its first choice."""
    option_columns = {
        name: lit(options.get(name, choices[0])) for name, choices in OPTIONS.items()
    }
    sessions = files.withColumnRenamed("job_id", _SESSION_ID_COLUMN)
    return sessions.withColumns({"target_column": lit(target), **option_columns})


def check_sessions(sessions: DataFrame) -> DataFrame:
    """Add each session's parsed header, ``load_date`` and ``status`` (success or first error)."""
    target = lower("target_column")
    has_valid_options = reduce(
        Column.__and__, [col(name).isin(*choices) for name, choices in OPTIONS.items()]
    )
    validation_rules = {
        "bad_file": col("status") == documents.SUCCESS,
        "bad_option": has_valid_options,
        "bad_target": array_contains("header", target)
        & (target != _CUSTOMER_ID_COLUMN),
    }
    errors = [
        when(~is_valid.eqNullSafe(True), error)
        for error, is_valid in validation_rules.items()
    ]
    status = coalesce(*errors, lit(documents.SUCCESS))
    return check_uploads(sessions).withColumns(
        {"status": status, "target_column": target}
    )


def ingest_sessions(
    sessions: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Store the raw records of valid sessions, skipping sessions that are already ingested.

    Returns the sessions with their ``status``, and the retained records with their targets.
    """
    checked_sessions = materialize_parquet(check_sessions(sessions).drop("csv_data"))
    valid_sessions = checked_sessions.filter(col("status") == documents.SUCCESS)
    table = warehouse.session_records
    new_sessions = table.missing(sessions, _SESSION_ID_COLUMN)
    table.append(
        documents.read_records(
            new_sessions, check_sessions, [_SESSION_ID_COLUMN, "load_date"]
        )
    )
    records = materialize_parquet(
        cells.with_targets(
            _infer_cell_types(
                table.read_near(valid_sessions, _SESSION_ID_COLUMN), valid_sessions
            )
        )
    )

    record_counts = records.groupBy(_SESSION_ID_COLUMN).agg(
        count("*").alias("n_records")
    )
    status = (
        when(col("status") != documents.SUCCESS, col("status"))
        .when(col("n_records").isNull(), "no_data")
        .otherwise(PROCESSED)
    )
    return (
        checked_sessions.join(record_counts, _SESSION_ID_COLUMN, "left").withColumn(
            "status", status
        ),
        records,
    )


def process_sessions(sessions: DataFrame, warehouse: Warehouse) -> None:
    """Process the sessions that have no receipt yet; store their cells, previews and receipts."""
    checked_sessions, records = ingest_sessions(
        warehouse.session_receipts.missing(sessions, _SESSION_ID_COLUMN), warehouse
    )
    key_columns = (
        _SESSION_ID_COLUMN,
        col("row_id").alias("record_no"),
        _CUSTOMER_ID_COLUMN,
        "load_date",
    )
    features = cells.CellPreparation.fit(records).apply_to_records(records)
    processed_cells = (
        features.select(*key_columns, "field", "number", "text")
        .union(records.select(*key_columns, "target_column", "target", "target_text"))
        .withColumnsRenamed(
            {"field": "column_name", "number": "num_value", "text": "text_value"}
        )
        .dropna("all", subset=["num_value", "text_value"])
    )
    warehouse.processed_sessions.append_new(processed_cells, _SESSION_ID_COLUMN)
    stored_cells = warehouse.processed_sessions.read_near(
        checked_sessions, _SESSION_ID_COLUMN
    )
    warehouse.session_previews.append_new(
        previews(_build_previews(stored_cells), _SESSION_ID_COLUMN, "record_no"),
        _SESSION_ID_COLUMN,
    )
    warehouse.session_receipts.append(
        checked_sessions.select(_SESSION_ID_COLUMN, "file_name", "status", "n_records")
    )


def read_processed_cells(
    warehouse: Warehouse, session_id: int | None = None
) -> DataFrame:
    """Read the processed cells of one or all sessions. A rejected session yields one status row."""
    rejected_sessions = warehouse.session_receipts.read().filter(
        col("status") != PROCESSED
    )
    status_rows = rejected_sessions.withColumns(
        {"record_no": lit(0), "column_name": lit("")}
    )
    processed_cells = warehouse.processed_sessions.read().withColumn(
        "status", lit(PROCESSED)
    )
    df = processed_cells.unionByName(status_rows, allowMissingColumns=True).select(
        _SESSION_ID_COLUMN,
        "record_no",
        "column_name",
        "status",
        _CUSTOMER_ID_COLUMN,
        "num_value",
        "text_value",
    )
    return (
        df if session_id is None else df.filter(col(_SESSION_ID_COLUMN) == session_id)
    )


def _build_session_row(df: DataFrame, session_id: int, values: dict) -> DataFrame:
    row_values = {
        _SESSION_ID_COLUMN: session_id,
        "uploaded_at": datetime.datetime.now(datetime.UTC),
        **values,
    }
    schema = StructType.fromDDL(SCHEMAS["guided_sessions"])
    return df.select(
        *[lit(row_values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema]
    )


def _infer_cell_types(raw_df: DataFrame, valid_sessions: DataFrame) -> DataFrame:
    """Return records with typed ``cells``. A column is text if any non-null value is non-numeric."""
    values = raw_df.select(_SESSION_ID_COLUMN, explode("cells").alias("field", "value"))
    non_numeric_df = values.filter(
        col("value").isNotNull() & to_number(col("value")).isNull()
    )
    text_fields = non_numeric_df.groupBy(_SESSION_ID_COLUMN).agg(
        collect_set("field").alias("text_fields")
    )
    settings = valid_sessions.select(
        _SESSION_ID_COLUMN, "target_column", *OPTIONS
    ).join(text_fields, _SESSION_ID_COLUMN, "left")

    def to_typed_cell(entry: Column) -> Column:
        is_numeric = ~array_contains("text_fields", entry.key).eqNullSafe(True)
        return cells.cell(
            entry.key, is_numeric, to_number(entry.value), normalized(entry.value)
        )

    return lookup_join(raw_df, settings, [_SESSION_ID_COLUMN], "inner").select(
        _SESSION_ID_COLUMN,
        col(_SESSION_ID_COLUMN).cast("string").alias("job_id"),
        col("record_no").alias("row_id"),
        col("cells")[_CUSTOMER_ID_COLUMN].alias(_CUSTOMER_ID_COLUMN),
        "load_date",
        "target_column",
        *OPTIONS,
        transform(
            map_entries(documents.extra_cells([_CUSTOMER_ID_COLUMN])), to_typed_cell
        ).alias("cells"),
    )


def _build_previews(processed_cells: DataFrame) -> DataFrame:
    """Collect the cells of each session's first records, showing one-hot indicators by category."""
    record_rank = dense_rank().over(
        Window.partitionBy(_SESSION_ID_COLUMN).orderBy("record_no")
    )
    preview_df = processed_cells.withColumn("_place", record_rank).filter(
        col("_place") <= PREVIEW_ROWS
    )
    num_value = when(col("text_value").isNull(), col("num_value")).alias("num_value")
    sorted_cells = sort_array(
        collect_list(struct("column_name", num_value, "text_value"))
    )
    return preview_df.groupBy(_SESSION_ID_COLUMN, "record_no").agg(
        sorted_cells.alias("cells")
    )

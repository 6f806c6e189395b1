"""Parse tables of CSV documents, such as uploads and scoring requests, into records.

Schemas vary between documents, so each record stores its fields in ``cells``: a map from normalized
column name to string value, in header order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_if,
    lit,
    map_filter,
    map_from_arrays,
    octet_length,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from holdfast.columns import LABEL, FeatureSet
from holdfast.functions import csv_text
from holdfast.functions.text import (
    format_map_entries,
    to_integer,
    to_number,
    underscored,
)

SUCCESS = "success"
UNREADABLE = "unreadable"

# A validator that adds the header columns and a ``status``. Documents with SUCCESS are accepted.
Check = Callable[[DataFrame], DataFrame]

_LARGE_DOCUMENT_BYTES = 512 * 1024


def parse_headers(documents_df: DataFrame) -> DataFrame:
    """Add the ``raw_header`` and normalized ``header`` of ``csv_data``, and a ``readable`` flag.

    A document is unreadable if it is null, has no header, has an empty or duplicate normalized
    column name, has an unclosed quote or has a record with more fields than the header.
    """
    csv_data = col("csv_data")
    header = col("header")
    has_valid_names = size(array_distinct(array_compact(header))) == size(header)
    is_readable = (
        csv_data.isNotNull()
        & has_valid_names
        & csv_text.is_well_formed(csv_data, size(header))
    )
    return (
        documents_df.withColumn(
            "raw_header", csv_text.parse_fields(csv_text.extract_header(csv_data))
        )
        .withColumn("header", transform("raw_header", underscored))
        .withColumn("readable", is_readable)
    )


def record_count() -> Column:
    """Count the records in a readable document, excluding the header."""
    return size(csv_text.split_records(col("csv_data"))).cast("bigint") - 1


def read_records(
    documents_df: DataFrame, validate: Check, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode valid documents into rows of ``keep_columns``, 1-based ``record_no`` and ``cells``."""
    records_df = _parse_fields(documents_df, validate, keep_columns).filter(
        col("record_no") > 0
    )
    return records_df.select(
        *keep_columns, "record_no", map_from_arrays("header", "fields").alias("cells")
    )


def expand_cells(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten ``cells`` into the given string ``columns``, collecting the rest in ``extras``."""
    return records_df.select(
        *[name for name in records_df.columns if name != "cells"],
        *[col("cells")[name].alias(name) for name in columns],
        sort_array(format_map_entries(extra_cells(columns))).alias("extras"),
    )


def extra_cells(columns: Sequence[str]) -> Column:
    """Return the entries of ``cells`` whose keys are not in ``columns``."""
    return map_filter("cells", lambda name, _: ~name.isin(list(columns)))


def cast_customer_columns(
    df: DataFrame, features: FeatureSet, id_type: str = "bigint"
) -> DataFrame:
    """Cast numeric features and numeric customer IDs from strings. Invalid values become null."""
    numeric_columns = {name: to_number(col(name)) for name in features.numeric}
    if id_type != "string":
        numeric_columns["customerid"] = to_integer(col("customerid"))
    return df.withColumns(numeric_columns)


def customer_columns(features: FeatureSet) -> tuple[str, ...]:
    """Return the names of the document columns that models use."""
    return ("customerid", *features.names, LABEL)


def infer_column_types(
    documents_df: DataFrame, validate: Check, keys: Sequence[str]
) -> DataFrame:
    """Return the names, value and null counts, and narrowest type of each valid document's columns.

    The type is bigint, double or string, inferred from all values. Empty columns default to double.
    """
    cells_df = _parse_fields(documents_df, validate, keys).select(
        *keys, "record_no", posexplode("fields").alias("place", "text")
    )
    text = col("text")
    is_data_row = col("record_no") > 0
    has_value = is_data_row & text.isNotNull()
    is_integer = to_integer(text).isNotNull()
    is_number = to_number(text).isNotNull()
    type_rank = when(is_integer, 0).when(is_number, 1).otherwise(2)
    column_stats_df = cells_df.groupBy(*keys, "place").agg(
        F.max(when(~is_data_row, text)).alias("raw_name"),
        coalesce(F.max(when(has_value, type_rank)), lit(1)).alias("width"),
        count_if(has_value).alias("n_values"),
        count_if(text.isNull()).alias("n_nulls"),
    )
    return column_stats_df.select(
        *keys,
        (col("place") + 1).alias("column_no"),
        "raw_name",
        underscored("raw_name").alias("column_name"),
        lit(["bigint", "double", "string"])[col("width")].alias("inferred_type"),
        "n_values",
        "n_nulls",
    )


def _parse_fields(
    documents_df: DataFrame, validate: Check, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode valid documents into one row per record with its ``fields``. The header is record 0.

    Each document must be split into records within a single task. Records from large documents are
    then repartitioned to parallelize the remaining work; small documents avoid the shuffle.
    """

    def explode_records(df: DataFrame) -> DataFrame:
        records = posexplode(csv_text.split_records(col("csv_data"))).alias(
            "record_no", "record"
        )
        return (
            validate(df)
            .filter(col("status") == SUCCESS)
            .select(*keep_columns, "header", records)
        )

    is_large = octet_length("csv_data") > _LARGE_DOCUMENT_BYTES
    repartitioned_df = explode_records(documents_df.filter(is_large)).repartition(
        *keep_columns, "record_no"
    )
    return (
        explode_records(documents_df.filter(~is_large))
        .union(repartitioned_df)
        .select(
            *keep_columns,
            "header",
            col("record_no").cast("bigint"),
            csv_text.pad_fields(
                csv_text.parse_fields(col("record")), size("header")
            ).alias("fields"),
        )
    )

"""Infer schemas for stored uploads, either per upload or pooled into one table.

Uploads come from different sources, so their columns and label values vary.
:func:`with_typed_cells` infers types for each upload independently. The pooled table, used to train
a single model, has every column populated in any upload; :func:`summarize_exclusions` reports the
columns and rows it excludes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_set,
    count,
    count_if,
    every,
    explode,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    transform,
    xxhash64,
)

from holdfast.columns import (
    CUSTOMER_COLUMNS,
    CUSTOMER_FEATURES,
    LABEL,
    FeatureSet,
    to_feature_name,
    to_uploaded_name,
)
from holdfast.functions.text import normalized, to_integer, to_number
from holdfast.operators import documents
from holdfast.operators.cells import cell
from holdfast.operators.cleaning import normalize_text
from holdfast.operators.joins import lookup_join

# Recognized label values and their binary encoding.
_LABELS = {"yes": 1, "y": 1, "true": 1, "1": 1, "no": 0, "n": 0, "false": 0, "0": 0}


def with_typed_cells(records: DataFrame) -> DataFrame:
    """Return the records with a typed cell (see ``operators.cells``) for each header column.

    Customer columns keep their standard types. Any other column is numeric if all its non-null
    values in that upload are numbers. ``row_id`` is the record number within each job.
    """
    known_features = CUSTOMER_FEATURES
    value = col("value")
    extra_cells = explode(documents.extra_cells(CUSTOMER_COLUMNS)).alias(
        "field", "value"
    )
    non_numeric_df = records.select("job_id", extra_cells).filter(
        value.isNotNull() & to_number(value).isNull()
    )
    text_fields = non_numeric_df.groupBy("job_id").agg(
        collect_set("field").alias("text_fields")
    )

    def to_typed_cell(entry: Column) -> Column:
        has_text_values = array_contains("text_fields", entry.key).eqNullSafe(True)
        is_text = entry.key.isin(*known_features.text, LABEL) | has_text_values
        return cell(
            entry.key, ~is_text, to_number(entry.value), normalized(entry.value)
        )

    return lookup_join(records, text_fields, ["job_id"]).select(
        "job_id",
        col("record_no").alias("row_id"),
        to_integer(col("cells")["customerid"]).alias("customerid"),
        "load_date",
        transform(
            map_entries(documents.extra_cells(["customerid"])), to_typed_cell
        ).alias("cells"),
    )


def infer_pooled_features(records: DataFrame) -> FeatureSet:
    """Infer features from the columns populated in any upload, named by ``to_feature_name``.

    A column that is not a customer feature is numeric if all its non-null values are numbers.
    """
    value = col("value")
    known_features = CUSTOMER_FEATURES
    column_types = (
        records.select(explode("cells").alias("name", "value"))
        .filter(value.isNotNull() & ~col("name").isin("customerid", LABEL))
        .groupBy("name")
        .agg(every(to_number(value).isNotNull()))
    )
    is_numeric = {
        to_feature_name(name): numeric for name, numeric in column_types.collect()
    }
    extra_names = sorted(is_numeric.keys() - set(known_features.names))
    return FeatureSet(
        (
            *(n for n in known_features.text if n in is_numeric),
            *(n for n in extra_names if not is_numeric[n]),
        ),
        (
            *(n for n in known_features.numeric if n in is_numeric),
            *(n for n in extra_names if is_numeric[n]),
        ),
    )


def upload_rows(records: DataFrame, features: FeatureSet) -> DataFrame:
    """Expand the records into one typed column per feature; ``row_id`` is numbered per job."""
    indexed_df = records.withColumnRenamed("record_no", "row_id")
    cells = col("cells")
    raw_columns = {
        name: cells[to_uploaded_name(name)]
        for name in documents.customer_columns(features)
    }
    return documents.cast_customer_columns(
        indexed_df.withColumns(raw_columns).drop("cells"), features
    )


def labelled_customers(df: DataFrame) -> DataFrame:
    """Pool labelled rows from :func:`upload_rows`, with normalized text and 0/1 ``churn``."""
    pooled_columns = {
        "row_id": xxhash64("job_id", "row_id"),
        LABEL: _parse_label(col(LABEL)),
    }
    return normalize_text(df).withColumns(pooled_columns).dropna(subset=LABEL)


def summarize_exclusions(records: DataFrame, features: FeatureSet) -> DataFrame:
    """Report each upload's ``unused_columns`` and its row counts, ``n_rows`` and ``n_unlabelled``."""
    used_columns = lit(
        [to_uploaded_name(name) for name in documents.customer_columns(features)]
    )
    unused_columns = array_except(map_keys("cells"), used_columns).alias(
        "unused_columns"
    )
    is_unlabelled = _parse_label(normalized(col("cells")[LABEL])).isNull()
    return records.groupBy("job_id", unused_columns).agg(
        count("*").alias("n_rows"), count_if(is_unlabelled).alias("n_unlabelled")
    )


def _parse_label(label_text: Column) -> Column:
    return map_from_arrays(lit(list(_LABELS)), lit(list(_LABELS.values())))[label_text]

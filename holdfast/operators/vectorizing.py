"""Sparse feature vectors with a fixed layout.

A term is a numeric feature's name, or ``feature=value`` for a category. A vocabulary is a DataFrame
that maps each ``term`` to an ``index``, along with its source ``column_name`` and ``text_value``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from holdfast.columns import FeatureSet
from holdfast.operators.encoding import distinct_categories
from holdfast.operators.joins import lookup_values
from holdfast.operators.ordered import with_position
from holdfast.operators.reshape import field_for_column
from holdfast.session import create_small_df


def term_name() -> Column:
    """Build the term from a row's ``column_name`` and ``text_value``."""
    return concat_ws("=", "column_name", "text_value")


def fit_vocabulary(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Build the vocabulary of ``df``, with terms indexed from 0 in code point order."""
    numeric_terms = [{"column_name": name} for name in features.numeric]
    terms = distinct_categories(df, features.text).unionByName(
        create_small_df(
            df.sparkSession, numeric_terms, "column_name string, text_value string"
        )
    )
    indexed = with_position(terms.withColumn("term", term_name()), [], ["term"])
    index = col("position").cast("int").alias("index")
    return indexed.select(index, "term", "column_name", "text_value")


def with_term_values(
    vocabulary: DataFrame, values: np.ndarray, output_col: str
) -> DataFrame:
    """Add a fitted model's value for each term to the vocabulary as ``output_col``."""
    indexed_values = pa.table(
        {"index": np.arange(len(values), dtype=np.int32), output_col: values}
    )
    return vocabulary.join(
        vocabulary.sparkSession.createDataFrame(indexed_values), "index"
    )


def vectorize(df: DataFrame, vocabulary: DataFrame, features: FeatureSet) -> DataFrame:
    """Replace the feature columns with ``n_terms``, ``term_indexes`` and ``term_values``.

    Only non-zero entries are stored, sorted by index. Nulls and unseen categories are skipped.
    """
    n_terms, *numeric_indexes = vocabulary.agg(
        count("*"), *[field_for_column(name, "index") for name in features.numeric]
    ).first()

    def build_entry(index: Column, value: Column) -> Column:
        pair = struct(index.alias("index"), value.cast("double").alias("value"))
        return when(index.isNotNull() & (value != 0), pair)

    entries = [build_entry(col(f"{name}_index"), lit(1)) for name in features.text]
    entries += [
        build_entry(lit(i), col(name))
        for name, i in zip(features.numeric, numeric_indexes)
    ]
    return (
        lookup_values(df, vocabulary, features.text, "index")
        .withColumn("_entries", sort_array(array_compact(array(*entries))))
        .select(
            *[name for name in df.columns if name not in features.names],
            lit(n_terms).alias("n_terms"),
            col("_entries.index").alias("term_indexes"),
            col("_entries.value").alias("term_values"),
        )
    )


def sparse_vector() -> Column:
    """Build an MLlib sparse vector from the columns that :func:`vectorize` adds.

    Spark has no function that builds a sparse vector from arrays, but it can parse one from JSON,
    which keeps the rows inside the JVM. MLlib rejects vectors of size 0, so the minimum size is 1.
    """
    vector = struct(
        lit(0).alias("type"),
        greatest("n_terms", lit(1)).alias("size"),
        col("term_indexes").alias("indices"),
        col("term_values").alias("values"),
    )
    as_json = to_json(struct(vector.alias("vector")))
    return from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]

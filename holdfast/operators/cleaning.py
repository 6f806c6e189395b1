"""Row-level cleaning and deduplication of customer records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, lower, max_by, struct, when

from holdfast.columns import METADATA_COLUMNS, LABEL, text_columns
from holdfast.functions.text import (
    empty_as_null,
    to_flag,
    normalized,
    normalized_names,
    encode_outcome,
    to_number,
    underscored,
)

CHARGES = "totalcharges"
BLANK_CHARGES = "blank_totalcharges"
BAD_CHARGES = "bad_totalcharges"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores. Raise on name collisions."""
    return df.toDF(*normalized_names(df.columns))


def drop_known_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by normalized name. Raise on unknown names, which are most likely typos."""
    names = normalized_names(set(names))
    unknown = sorted(set(names) - set(df.columns))
    if unknown:
        raise ValueError(f"Cannot drop unknown columns: {unknown}")
    return df.drop(*names)


def normalize_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim, lowercase and underscore ``columns`` (default: all non-metadata text columns)."""
    return df.withColumns(
        {name: normalized(name) for name in _text_data_columns(df, columns)}
    )


def underscore_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Normalize text like :func:`normalize_text`, but without trimming."""
    return df.withColumns(
        {name: underscored(name) for name in _text_data_columns(df, columns)}
    )


def clean_customers(
    raw_df: DataFrame, target: str = LABEL, drop_columns: Sequence[str] = ()
) -> DataFrame:
    """Clean raw customer rows for training, scoring and monitoring.

    Text is lowercased, spaces become underscores and empty strings become null. ``totalcharges``
    is cast to double; rows where it is neither null nor numeric are dropped, and
    :func:`rejected_customers` returns them. The ``target`` column, if present, is replaced by
    ``churn``: 1 for yes and 0 for anything else.
    """
    df = drop_known_columns(normalize_column_names(raw_df), drop_columns)
    cleaned_columns = {
        name: underscored(empty_as_null(col(name))) for name in _text_data_columns(df)
    }
    if CHARGES in cleaned_columns:
        df = df.filter(_charges_rejection_reason().isNull())
        cleaned_columns[CHARGES] = to_number(col(CHARGES))
    (target,) = normalized_names([target])
    if target not in df.columns:
        return df.withColumns(cleaned_columns)
    cleaned_columns[LABEL] = to_flag(lower(col(target).cast("string")) == "yes")
    return df.withColumns(cleaned_columns).drop(*{target} - {LABEL})


def rejected_customers(
    raw_df: DataFrame, drop_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the raw rows that :func:`clean_customers` drops, with a rejection ``reason``."""
    df = normalize_column_names(raw_df)
    has_text_charges = CHARGES in text_columns(drop_known_columns(df, drop_columns))
    reason = (
        _charges_rejection_reason() if has_text_charges else lit(None).cast("string")
    )
    return df.withColumn("reason", reason).filter(col("reason").isNotNull())


def deduplicate_rows(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Deduplicate on all columns but ``id_column``, keeping the lowest ID and counting ``copies``."""
    key_columns = [name for name in df.columns if name != id_column]
    deduplicated_df = df.groupBy(*key_columns).agg(
        F.min(id_column).alias(id_column), count("*").alias("copies")
    )
    return deduplicated_df.select(*df.columns, "copies")


def find_unseen_rows(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``seen_df``, using null-safe equality.

    ``subtract`` would join before deduplicating, causing skew as all copies of a row go to one task.
    """
    combined_df = df.withColumn("_seen", lit(False)).unionByName(
        seen_df.withColumn("_seen", lit(True))
    )
    distinct_df = combined_df.groupBy(*df.columns).agg(bool_or("_seen").alias("_seen"))
    return distinct_df.filter(~col("_seen")).drop("_seen")


def scoring_input(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows, underscore their text and encode the label as ``actual``."""
    df = deduplicate_rows(normalize_column_names(raw_df))
    df = df.withColumn(LABEL, encode_outcome(col(LABEL))).withColumnRenamed(
        LABEL, "actual"
    )
    return underscore_text(df.drop("load_date"))


def current_customers(customers: DataFrame) -> DataFrame:
    """Return the latest record and the ``first_load_date`` for each non-null customer ID.

    Results can be unioned and passed back in, in any order, for incremental updates.
    """
    value_columns = [
        name
        for name in customers.columns
        if name not in ("customerid", "first_load_date")
    ]
    first_load_column = (
        "first_load_date" if "first_load_date" in customers.columns else "load_date"
    )
    return (
        customers.filter(col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(
            max_by(struct(*value_columns), struct("load_date", "row_id")).alias(
                "latest"
            ),
            F.min(first_load_column).alias("first_load_date"),
        )
        .select("customerid", "latest.*", "first_load_date")
    )


def _charges_rejection_reason() -> Column:
    """Return the rejection reason for ``totalcharges``, or null. A blank means "not billed yet"."""
    charges = col(CHARGES)
    return when(charges.isin(" ", "_"), BLANK_CHARGES).when(
        (charges != "") & to_number(charges).isNull(), BAD_CHARGES
    )


def _text_data_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[str]:
    return [name for name in text_columns(df, columns) if name not in METADATA_COLUMNS]

"""Customer record columns and their roles: features, label and metadata."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

TEXT_FEATURES = ("segment", "contract", "payment", "town")
NUMERIC_FEATURES = ("tenure", "support_calls", "monthlycharges", "totalcharges")
FEATURES = TEXT_FEATURES + NUMERIC_FEATURES
LABEL = "churn"
DATA_COLUMNS = (*FEATURES, LABEL)
CUSTOMER_COLUMNS = ("customerid", *DATA_COLUMNS)

# Row identifiers and dates. These are never imputed, encoded, scaled or used as features.
METADATA_COLUMNS = (
    "row_id",
    "customerid",
    "job_id",
    "batch_id",
    "record_no",
    "load_date",
    "side",
)

_UPLOAD_FEATURE_PREFIX = "own__"


def to_feature_name(column: str) -> str:
    """Convert an uploaded column name to a safe feature name that avoids column name collisions."""
    if column in FEATURES:
        return column
    return _UPLOAD_FEATURE_PREFIX + re.sub(
        "[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", column
    )


def to_uploaded_name(feature: str) -> str:
    """Return the uploaded column name for ``feature``; the inverse of :func:`to_feature_name`."""
    if not feature.startswith(_UPLOAD_FEATURE_PREFIX):
        return feature
    return re.sub(
        "_([0-9a-f]+)_",
        lambda match: chr(int(match[1], 16)),
        feature[len(_UPLOAD_FEATURE_PREFIX) :],
    )


def text_columns(df: DataFrame, subset: Iterable[str] | None = None) -> tuple[str, ...]:
    """Return the string column names of ``df``, optionally restricted to ``subset``."""
    return _columns_of_type(df, StringType, subset)


def numeric_columns(
    df: DataFrame, subset: Iterable[str] | None = None
) -> tuple[str, ...]:
    """Return the numeric column names of ``df``, optionally restricted to ``subset``."""
    return _columns_of_type(df, NumericType, subset)


def _columns_of_type(
    df: DataFrame, data_type: type, subset: Iterable[str] | None
) -> tuple[str, ...]:
    names = df.columns if subset is None else subset
    return tuple(
        name for name in names if isinstance(df.schema[name].dataType, data_type)
    )


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns. Defaults to the customer record features."""

    text: tuple[str, ...] = TEXT_FEATURES
    numeric: tuple[str, ...] = NUMERIC_FEATURES

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, text features first."""
        return self.text + self.numeric

    @classmethod
    def of(cls, df: DataFrame) -> FeatureSet:
        """Infer text and numeric features from ``df``, excluding the label and metadata columns."""
        names = [name for name in df.columns if name not in (*METADATA_COLUMNS, LABEL)]
        return cls(text_columns(df, names), numeric_columns(df, names))


CUSTOMER_FEATURES = FeatureSet()

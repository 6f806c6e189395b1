"""Read and write CSV files with headers so that string values round-trip unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.functions.text import normalized_names

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# This sentinel never occurs in the data, so missing fields read as null and "" as an empty string.
_NULL_MARKER = "\uffff\ufffe"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share a header.

    ``schema`` declares types by normalized column name, in any order; other columns are strings.
    If it is ``None``, types are inferred at the cost of an extra pass. The read fails on a
    mismatched header or a value that cannot be parsed as its type.

    Disabling ``multi_line`` makes files splittable, but is only safe if no field has a line break.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    options = {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "nullValue": _NULL_MARKER,
        "mode": "FAILFAST",
    }
    reader = spark.read.options(**options, enforceSchema=False)
    if schema is None:
        return reader.csv(paths, inferSchema=True)
    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    header = spark.read.options(**{**options, "header": False}).csv(paths).first()
    if header is None or not all(header):
        raise ValueError(f"Every column of {paths} needs a name")
    fields = [
        StructField(raw_name, column_types.get(name, StringType()))
        for raw_name, name in zip(header, normalized_names(header))
    ]
    return reader.schema(StructType(fields)).csv(paths)

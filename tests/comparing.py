"""Order-insensitive result comparison, with a tolerance for floating-point values only."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from holdfast.sources.inputs import SCHEMAS


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def fetch_sql_records(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist(maps_as_pydicts="strict")


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query."""
    assert_same_rows(collect_records(df), fetch_sql_records(sql, data_dir))


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys(), f"{list(row)} != {list(expected_row)}"
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    doubles = [round(value, 7) for value in values if isinstance(value, float)]
    return [
        repr(0.0 if isinstance(value, float) else value) for value in values
    ], doubles


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right

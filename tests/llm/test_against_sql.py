"""Compare queries that have a SQL equivalent against DuckDB on the sample corpus."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from holdfast.llm import queries, queries_sql
from tests.llm.corpus import collect_multiset


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["lines", "contamination"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(sql)

    assert collect_multiset(query(spark, medium_dir), *expected.columns) == Counter(
        expected.fetchall()
    )

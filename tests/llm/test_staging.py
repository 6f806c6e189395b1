"""Test joins between documents and tables that are too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from holdfast.llm import staging
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, generate_text

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    return staging.wrap_with_doc_key(
        documents(
            spark, EDGE_CASE_ROWS + [(n, generate_text(n, 5)) for n in range(6000)]
        )
    )


@pytest.fixture
def chosen(rows):
    """Return join keys for about 10% of the documents, including a duplicate row and null ids."""
    keys = (
        rows.filter("doc_key.doc_id % 10 = 7 OR doc_key.no_id")
        .select("doc_key")
        .distinct()
    )
    return staging.store(keys.withColumn("mark", lit(1)))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_prefiltered_join_matches_plain_join(rows, chosen, how):
    assert collect_multiset(
        staging.join_documents(rows, chosen, how)
    ) == collect_multiset(rows.join(chosen, "doc_key", how))


@pytest.mark.parametrize("n_bytes", [8, 200])
def test_dense_or_saturated_bitmap_has_no_false_negatives(
    rows, chosen, monkeypatch, n_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", n_bytes)
    joined_df = staging.join_documents(rows, chosen, "left")
    assert collect_multiset(joined_df) == collect_multiset(
        rows.join(chosen, "doc_key", "left")
    )


def test_anti_join_with_empty_table_returns_all_documents(rows, chosen):
    assert collect_multiset(
        staging.join_documents(rows, chosen.limit(0), "anti")
    ) == collect_multiset(rows)


def test_shuffles_few_unmatched_documents(rows, chosen, monkeypatch):
    shuffled_counts = []

    def salted_join_spy(candidates_df, table, keys, how, census):
        shuffled_counts.append(candidates_df.count())
        return candidates_df.join(table, keys, how)

    monkeypatch.setattr(staging, "salted_join", salted_join_spy)
    staging.join_documents(rows, chosen, "anti")
    assert 0.1 < shuffled_counts[0] / rows.count() < 0.13

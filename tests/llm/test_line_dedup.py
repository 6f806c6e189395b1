"""Test line deduplication against a pure-Python reference, and sorted runs across batches."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from holdfast.llm import line_dedup
from holdfast.llm.line_runs import LineRunStore
from holdfast.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower,
    generate_text,
)

BANNER = "Subscribe to our made-up newsletter for more of this"


def expected_report(rows):
    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 40
            or len(ids := doc_ids_by_line[normalize(line)]) < 5
            or doc_id == max(ids)
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


def make_rows_with_duplicate_lines():
    rng = random.Random(1)
    lines = [
        BANNER,
        f"\t{BANNER.upper()} \r",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "É" * 39 + "A",
        "",
    ]
    lines += ["É" * 39 + "a", f" {BANNER}", *(generate_text(n, 12) for n in range(50))]
    rows = [
        (n - 9, "\n".join(rng.choices(lines, range(59, 0, -1), k=n % 9)))
        for n in range(70)
    ]
    return [
        *rows,
        *rows[-3:],
        (None, BANNER),
        (3, f"{BANNER}\n" * 20_000),
        *EDGE_CASE_ROWS,
    ]


def test_keeps_duplicate_line_in_document_with_max_id(spark, as_on_a_cluster):
    report = line_dedup.dedup_lines(
        documents(spark, make_rows_with_duplicate_lines())
    ).report()

    assert collect_multiset(report) == Counter(
        expected_report(make_rows_with_duplicate_lines())
    )


def test_preserves_schema_and_updates_n_chars(spark):
    docs = documents(spark, make_rows_with_duplicate_lines()).withColumn(
        "n_chars", length("text")
    )

    deduplicated_df = line_dedup.dedup_lines(docs, batches=1).documents()

    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(
        deduplicated_df, "doc_id", "text", "n_chars", "lines"
    ) == Counter(
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, _, _, text in expected_report(make_rows_with_duplicate_lines())
    )


def test_deduplicates_against_earlier_batches(spark, tmp_path):
    def get_modified_ids(batch, ids):
        docs = documents(spark, [(i, BANNER) for i in ids])
        store = LineRunStore(spark, str(tmp_path))
        report = line_dedup.dedup_next_batch(docs, store, batch).report()
        return [row.doc_id for row in report.filter("n_dropped = 1").collect()]

    assert get_modified_ids(0, [1, 2, 3]) == []
    assert get_modified_ids(1, [4]) == get_modified_ids(1, [4]) == []
    assert get_modified_ids(2, [5, 6]) == [5, 6]


def test_runs_are_compacted_by_level_and_joined_without_shuffle(
    spark, tmp_path, capsys
):
    store = LineRunStore(spark, str(tmp_path / "it's new"), fanout=2, buckets=2)
    for batch in range(1, 8):
        rows = [
            {"line_hash": line, "doc_id": batch}
            for line in (b"all", b"%d" % (batch // 2))
        ]
        lines = create_small_df(spark, rows, "line_hash binary, doc_id bigint")
        store.add(batch, lines)

    assert [run[:3] for run in store.runs()] == [(1, 4, 2), (5, 6, 1), (7, 7, 0)]
    assert set(collect_multiset(store.entries())) == {
        (b"all", 7, 1),
        (b"0", 1, 1),
        (b"1", 2, 2),
        (b"2", 2, 4),
        (b"3", 2, 6),
    }
    store.unseen(lines).explain()
    plan = capsys.readouterr().out
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (3, 1)
    assert not spark.catalog.listTables(pattern="line_run_*")
    with pytest.raises(ValueError, match="comes after"):
        store.add(0, lines)


def test_empty_corpus(spark):
    assert line_dedup.dedup_lines(documents(spark, [])).report().collect() == []

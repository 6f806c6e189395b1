"""Test text statistics against a pure-Python reference, and learned rules on held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from holdfast.llm import quality, queries
from holdfast.llm.decision_list import Condition, Rule, learn_rules
from holdfast.llm.inputs import read_table
from holdfast.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    runs,
    split_on_whitespace,
    read_table_rows,
)


def expected_counts(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(runs(words, 3))
    repeated_positions = {
        i + k
        for i, ngram in enumerate(runs(words, 3))
        if ngram_counts[ngram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_and_base_rules(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "A ",
        "é\n",
        "\n",
        " \n",
        "#|",
        "<b> ",
        "w" * 16 + "a ",
        "w" * 16 + "b\r",
    ]
    rows = EDGE_CASE_ROWS + [(n, "".join(rng.choices(parts, k=n))) for n in range(150)]

    report = quality.evaluate_quality(documents(spark, rows), rules=[])

    assert collect_multiset(report.drop("kept", "reason")) == Counter(
        expected_counts(*row) for row in rows
    )
    assert set(collect_multiset(report, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_sample_corpus_counts_match_reference(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")

    report = queries.quality_verdicts(spark, small_dir)

    assert collect_multiset(report.drop("kept", "reason")) == Counter(
        expected_counts(*row) for row in rows
    )


def test_rules_generalize_to_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, table) for table in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0

    rules = quality.learn_quality_rules(docs, labels.filter(~is_held_out))

    report = quality.evaluate_quality(docs, rules).filter("NOT base_failed")
    confusion_matrix = collect_multiset(
        report.join(labels.filter(is_held_out), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)
    x_train, x_test = ({name: rng.random(6000) for name in "abcd"} for _ in range(2))

    def get_true_labels(x):
        return (x["a"] > 0.7) & (x["b"] < 0.4) | (x["c"] > 0.9)

    rules = learn_rules(x_train, get_true_labels(x_train) ^ (rng.random(6000) < 0.03))

    assert len(rules) <= 4
    assert (
        np.mean(
            np.any([rule.holds(x_test) for rule in rules], axis=0)
            == get_true_labels(x_test)
        )
        > 0.99
    )
    assert learn_rules(x_train, rng.random(6000) < 0.1) == []


def test_rejection_reason_is_first_matching_rule(spark):
    rules = [Rule((Condition("n_words", ">", n),)) for n in (80.5, 60.5)]
    docs = documents(
        spark,
        [
            (1, generate_text(1, 90)),
            (2, generate_text(2, 70)),
            (3, generate_text(3, 55)),
            (4, None),
        ],
    )

    reasons = [row.reason for row in quality.evaluate_quality(docs, rules).collect()]

    assert reasons == [
        "n_words > 80.5",
        "n_words > 60.5",
        None,
        "too short or repetitive",
    ]
    assert (
        quality.drop_low_quality(docs, rules).collect()
        == docs.filter("doc_id = 3").collect()
    )


def test_learns_no_rules_without_usable_labels(spark):
    records = [
        {"doc_id": 9007, "quality": None},
        {"quality": 0},
        {"doc_id": 1, "quality": 0},
    ]
    labels = create_small_df(spark, records, "doc_id bigint, quality int")

    assert quality.learn_quality_rules(documents(spark, EDGE_CASE_ROWS), labels) == []
    assert quality.learn_quality_rules(documents(spark, []), labels.limit(0)) == []
    assert quality.evaluate_quality(documents(spark, []), []).collect() == []

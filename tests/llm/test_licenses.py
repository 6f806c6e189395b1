"""Test the license scan against a brute-force phrase search and on edited notices."""

from __future__ import annotations

import random
from collections import Counter

from holdfast.llm import licenses, queries
from holdfast.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    split_normalized_words,
    generate_text,
    runs,
    read_table_rows,
)

NOTICES = {t.label: t.text for t in TEMPLATES if t.min_similarity < 1}


def expected_report(doc_id, text):
    words = split_normalized_words(text)
    matches = [
        (template, start)
        for template in TEMPLATES
        if set(phrase := tuple(split_normalized_words(template.text))) <= set(words)
        for start, ngram in enumerate(runs(words, len(phrase)))
        if ngram == phrase
    ]
    starts = [start for template, start in matches if template.base]
    base_labels = ",".join(
        sorted({template.label for template, _ in matches if template.base})
    )
    labels = ",".join(sorted({template.label for template, _ in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return (
        doc_id,
        len(words),
        len(starts),
        *start_bounds,
        base_labels,
        labels,
        float(bool(matches)),
    )


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(1)
    parts = [
        "CC",
        "by",
        "cc-BY",
        "NC",
        "all rights",
        "Reserved.",
        "GNU general\npublic",
        "License",
    ]
    parts += ["MIT", "version 3", "ALL RİGHTS", "ſa", "é"]
    rows = [(n, " ".join(rng.choices(parts, k=n % 40))) for n in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        (7, "cc by cc by"),
        (7, "cc by cc by"),
        (None, "_all_rights_reserved_"),
    ]

    report = licenses.scan_licenses(documents(spark, rows))

    assert collect_multiset(report) == Counter(expected_report(*row) for row in rows)


def test_finds_edited_notices_across_adjacent_diagonals(spark):
    def edit_notice(notice):
        words = split_normalized_words(notice)
        return " * ".join([*words[:5], "inserted", *words[5:12], *words[13:]])

    rows = enumerate(
        f"{generate_text(1, 30)} {edit_notice(text)} {generate_text(2, 9)}"
        for text in NOTICES.values()
    )

    spans = licenses.find_licenses(documents(spark, rows)).filter("similarity < 1")

    assert collect_multiset(spans) == Counter(
        (
            n,
            label,
            30,
            30 + (length := len(split_normalized_words(notice))),
            1 - 2 / length,
        )
        for n, (label, notice) in enumerate(NOTICES.items())
    )


def test_rejects_scattered_reordered_and_truncated_notices(spark):
    words = NOTICES["mit"].split()
    chunks = [" ".join(words[start : start + 4]) for start in range(0, len(words), 4)]
    swapped = " ".join(chunks[n ^ 1] for n in range(len(chunks) // 2 * 2))
    rows = [
        (1, f" {generate_text(1, 40)} ".join(chunks)),
        (2, swapped),
        (3, " ".join(words[:20])),
    ]

    assert licenses.find_licenses(documents(spark, rows)).collect() == []


def test_repeated_notice_yields_separate_spans(spark):
    notice = "one two three four five one two three six seven eight nine"
    templates = [
        Template("own", notice, 0.5),
        Template("word", "seven"),
        Template("none", "-"),
    ]

    spans = licenses.find_licenses(
        documents(spark, [(1, f"{notice} {notice}")]), templates
    )

    assert set(collect_multiset(spans, "label", "start", "end")) == {
        ("own", 0, 12),
        ("own", 12, 24),
        ("word", 9, 10),
        ("word", 21, 22),
    }


def test_sample_corpus_labels_match_reference_without_python_udfs(
    spark, medium_dir, capsys
):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")

    report = queries.license_labels(spark, medium_dir)

    assert collect_multiset(report) == Counter(expected_report(*row) for row in rows)
    report.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_corpus_or_templates(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
    assert (
        licenses.scan_licenses(documents(spark, [(1, "cc by")]), []).first().labels
        == ""
    )

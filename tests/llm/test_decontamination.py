"""Test benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

from collections import Counter, defaultdict

from holdfast.llm import decontamination
from holdfast.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    split_normalized_words,
    generate_text,
    runs,
)

QUESTION = generate_text("question", 25)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, f"{QUESTION} {generate_text('more', 5)}"),
    (2, generate_text("second row", 10)),
    (3, "Just one"),
    (4, "école"),
    (5, generate_text("seven", 7)),
    (6, generate_text("few words", 40, vocabulary=2)),
    (7, None),
    (8, "?!"),
    (None, generate_text("no id", 12)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (
        1,
        f"{generate_text(1, 20)} {QUESTION.upper().replace(' ', ', ')} {generate_text(2, 20)}",
    ),
    (2, generate_text("question", 10)),
    (2, generate_text("question", 10)),
    (3, generate_text("question", 9)),
    (4, " ".join(QUESTION.split()[-10:] * 2)),
    (5, f"{generate_text('seven', 7)}\n{generate_text('second row', 10)} école"),
    (6, " ".join(reversed(QUESTION.split()))),
    *[(n, generate_text(n, 60, vocabulary=2)) for n in range(10, 30)],
]


def make_benchmark_df(spark, items):
    records = [{"item_id": item_id, "text": text} for item_id, text in items]
    return create_small_df(spark, records, "item_id bigint, text string")


def expected_report(doc_id, text):
    ngram_index = defaultdict(set)
    words = split_normalized_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        for window in runs(
            item_words := split_normalized_words(item_text), min(10, len(item_words))
        ):
            ngram_index[window].add(item_id)
    for width in set(map(len, ngram_index)) - {0}:
        for start, ngram in enumerate(runs(words, width)):
            if ngram in ngram_index:
                matched_positions.update(range(start, start + width))
                item_ids.update(ngram_index[ngram] - {None})
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(item_ids)),
        bool(matched_positions),
    )


def collect_report(spark):
    report = decontamination.measure_contamination(
        documents(spark, ROWS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    return Counter(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in report.collect()
    )


def test_finds_all_benchmark_occurrences(spark):
    assert collect_report(spark) == Counter(expected_report(*row) for row in ROWS)


def test_saturated_bitmap_does_not_change_results(spark, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(decontamination, "_MOST_BITS", 64)

    assert collect_report(spark) == Counter(expected_report(*row) for row in ROWS)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(spark, ROWS)

    clean_df = decontamination.drop_contaminated(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS)
    )

    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        r for r in ROWS if not expected_report(*r)[-1]
    )


def test_lower_containment_threshold_tolerates_one_substitution_at_any_position(spark):
    words = QUESTION.split()[:11]
    rows = [
        (n, " ".join(["start", *words[:n], "other", *words[n + 1 :]]))
        for n in range(11)
    ]
    rows.append((99, " ".join([*words[:3], "two", *words[4:7], "changes", *words[8:]])))
    config = decontamination.OverlapConfig(window_words=11, shingle_words=2, percent=80)

    passages = decontamination.find_contaminated_passages(
        documents(spark, rows), make_benchmark_df(spark, [(1, " ".join(words))]), config
    )

    assert collect_multiset(passages) == Counter(
        (n, 1, 1, 12, 0.9 if n in (0, 10) else 0.8) for n in range(11)
    )


def test_empty_tables(spark):
    measure = decontamination.measure_contamination

    assert (
        measure(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert measure(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect() == [(1, 2, 0, [], False)]

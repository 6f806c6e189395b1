"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from holdfast.llm import jaccard, queries, shingle_sets
from holdfast.llm.components import connected_components
from holdfast.llm.staging import staging
from holdfast.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower,
    generate_text,
    runs,
    split_on_whitespace,
    read_table_rows,
)


def shingles(text, width):
    words = split_on_whitespace(lower(text))
    return frozenset(runs(words, min(width, len(words))) if words else ())


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def expected_groups(rows, width=5, percent=80):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    sets = [shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= percent * (len(a) + len(b) - n_shared)
    ]
    labels = label_connected_components(len(rows), edges)
    return Counter(
        (i, len(shingle_set), rows[label][0])
        for (i, _), shingle_set, label in zip(rows, sets, labels)
    )


def make_near_duplicates(seed):
    """Generate clusters of texts by repeated edits, so that many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster, length in enumerate([3, 6, 12, 30, 45, 60, 120, 400]):
        versions = [generate_text(cluster, length).split()]
        for _ in range(22):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 1 + length // 35)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 2)] = [
                    f"E{rng.randrange(9)}"
                ] * rng.randint(0, 2)
            versions.append(words)
        texts += [
            " ".join(words) + f" {generate_text('footer', 14)}" * (cluster % 2)
            for words in versions
        ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_groups_are_exact_with_small_blocks_and_no_broadcast(spark, as_on_a_cluster):
    rows = (
        make_near_duplicates(1) + EDGE_CASE_ROWS + [(None, generate_text("twice", 61))]
    )

    groups = jaccard.near_duplicate_groups(
        documents(spark, rows), jaccard.SimilarityConfig(block_size=4)
    )

    assert collect_multiset(groups) == expected_groups(rows)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 45)])
def test_join_returns_all_similar_pairs_of_distinct_sets(spark, width, percent):
    rows = make_near_duplicates(2)
    representative_ids = {
        shingles(text, width): i for i, text in sorted(rows, reverse=True)
    }

    result = jaccard.jaccard_join(
        documents(spark, rows), jaccard.SimilarityConfig(width, percent, 3, 7)
    )

    assert collect_multiset(
        result.links, "left_id", "right_id", "n_shared", "n_union"
    ) == Counter(
        (*sorted((i, j)), len(a & b), len(a | b))
        for (a, i), (b, j) in combinations(representative_ids.items(), 2)
        if 100 * len(a & b) >= percent * len(a | b)
    )
    assert collect_multiset(result.members) == Counter(
        (
            i,
            len(shingle_set := shingles(text, width)),
            representative_ids[shingle_set] if shingle_set else i,
        )
        for i, text in rows
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    nine_words = generate_text(1, 9)
    twelve_words = generate_text(2, 12)
    at_threshold = [(1, nine_words), (2, generate_text(1, 8).upper())]
    below_threshold = [(3, twelve_words), (4, generate_text(2, 10))]
    docs = documents(
        spark, [*at_threshold, *below_threshold, (1, nine_words), (5, None), (6, " ")]
    )

    deduplicated_df = jaccard.drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5, 6]


def test_large_near_duplicate_group_needs_few_candidate_pairs(spark, monkeypatch):
    words = generate_text(1, 200).split()
    pair_counts = []
    rows = [
        (n, " ".join([*words[: n % 200], f"e{n}", *words[n % 200 :]]))
        for n in range(1500)
    ]
    original_overlaps = shingle_sets.overlaps

    def overlaps_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_overlaps(pairs, *args)

    monkeypatch.setattr(shingle_sets, "overlaps", overlaps_spy)
    groups = jaccard.near_duplicate_groups(documents(spark, rows))

    assert collect_multiset(groups, "component_id") == {(0,): len(rows)}
    assert sum(pair_counts) < 5 * len(rows)


def test_sample_corpus_groups_match_reference(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")

    assert collect_multiset(
        queries.near_duplicate_groups(spark, small_dir)
    ) == expected_groups(rows)


def test_empty_corpus(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_spanning_many_tasks(spark):
    rng = random.Random(3)
    path = rng.sample(range(120), 30)
    edges = [*zip(path, path[1:]), *(rng.sample(range(120), 2) for _ in range(45))]
    rng.shuffle(edges)
    edges_df = create_small_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )

    with staging(spark) as stage:
        actual = dict(connected_components(edges_df, stage, links_per_task=5).collect())

    assert actual == {
        n: root
        for n, root in enumerate(label_connected_components(120, edges))
        if n != root
    }

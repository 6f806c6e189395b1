"""Test the unigram baseline against reference counts, and context mixing on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from holdfast.llm import lm_scoring, queries
from holdfast.llm.context_mixing import (
    OnlineMixer,
    Predictors,
    ShortContextCounts,
    extract_events,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    split_on_whitespace,
    read_table_rows,
)

HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS STRING)) % 7 = 2"
EXACT_MATCH_COLUMNS = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens")


def assert_unigram_scores(scored_rows, rows):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    tokenized_docs = [[*split_on_whitespace(lower(text)), None] for _, text in rows]
    counts = Counter(
        t
        for (i, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(i)
        for t in tokens
    )
    total = counts.total()
    expected = {
        (i, is_held_out(i), len(tokens), sum(t in counts for t in tokens), total): sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        for (i, _), tokens in zip(rows, tokenized_docs)
    }
    assert len(scored_rows) == len(rows)
    assert {
        tuple(r[c] for c in EXACT_MATCH_COLUMNS): r.base_score for r in scored_rows
    } == pytest.approx(expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


@pytest.fixture(scope="module")
def texts(medium_dir):
    return [text for (text,) in read_table_rows(medium_dir, "documents", "text")]


@pytest.fixture(scope="module")
def model(spark, texts):
    return lm_scoring.fit_language_model(
        documents(spark, enumerate(texts[100:])), table_bits=20
    )


@pytest.fixture(scope="module")
def predictors(texts):
    return build_unpartitioned_predictors([text.encode() for text in texts[100:]])


def build_unpartitioned_predictors(texts):
    event_counts = np.unique(extract_events(texts)[0], return_counts=True)
    return Predictors(ShortContextCounts(*event_counts), *event_counts)


def test_unigram_score_combines_common_and_rare_words(spark):
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(n, 40, vocabulary=30 * n + 1).upper()) for n in range(40)
    ]

    scores = lm_scoring.score_corpus(
        documents(spark, rows), expr(HOLDOUT_PREDICATE), 16, common_words=50
    )

    assert_unigram_scores(scores.collect(), rows)


def test_sample_corpus_scores(spark, small_dir):
    scores = queries.language_model_scores(spark, small_dir).collect()

    assert_unigram_scores(
        scores, read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert np.median([row.bits_per_byte for row in scores if row.held_out]) < 2.8


def test_held_out_rows_are_excluded_from_training(spark):
    scores = lm_scoring.score_corpus(
        documents(spark, EDGE_CASE_ROWS), lit(True), 16
    ).collect()

    assert {(row.n_known, row.train_tokens, row.base_score) for row in scores} == {
        (0, 0, 0)
    }
    assert [row.bits_per_byte for row in scores] == pytest.approx(
        [8] * len(EDGE_CASE_ROWS)
    )


def test_empty_corpus(spark):
    assert lm_scoring.score_corpus(documents(spark, []), lit(False), 16).collect() == []


@pytest.mark.parametrize("context", [b"", b"the th", b"never seen \xff"])
def test_next_byte_probabilities_sum_to_one(model, predictors, context):
    events = extract_events([context])[0][-1] >> 8 << 8 | np.arange(
        256, dtype=np.uint64
    )

    bits = model.mixer.cost(predictors.predict(events, leave_out=False))

    assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_outperforms_uniform_weights_on_held_out_text(
    model, predictors, texts
):
    events, _ = extract_events([text.encode() for text in texts[:100]])
    predictions = predictors.predict(events, leave_out=False)
    untrained = OnlineMixer.merged(OnlineMixer().summary())

    assert (
        model.mixer.cost(predictions).mean() < 0.95 * untrained.cost(predictions).mean()
    )


def test_score_is_independent_of_row_position(spark, model, predictors, texts):
    long_text = " ".join(texts[:100])
    scrambled_text = "".join(random.Random(1).sample(long_text, len(long_text)))
    rows = [(0, long_text), (1, scrambled_text), (2, None), (3, long_text)]

    scores = lm_scoring.apply_language_model(documents(spark, rows, 1), model).collect()

    local_predictions = predictors.predict(
        extract_events([long_text.encode()])[0], leave_out=False
    )
    assert scores[0].bits_per_byte == pytest.approx(
        model.mixer.cost(local_predictions).mean(), rel=1e-5
    )
    assert scores[3].score == pytest.approx(scores[0].score, rel=1e-9)
    assert scores[1].bits_per_byte > 2 * scores[0].bits_per_byte


def test_scores_are_independent_of_broadcast_table_size(spark, texts):
    docs = documents(spark, enumerate(texts[:150]))

    def collect_scores(table_bits):
        scored_df = lm_scoring.score_corpus(docs, expr(HOLDOUT_PREDICATE), table_bits)
        return dict(scored_df.select("doc_id", "score").collect())

    assert collect_scores(8) == pytest.approx(collect_scores(22), rel=1e-6)


def test_context_counts_have_no_collisions(texts):
    def iter_bit_contexts(text):
        line = b"\n" * 4 + b" ".join(text.lower().split()) + b"\n"
        for i in range(4, len(line)):
            word = line[max(i - 32, 4) : i].rpartition(b" ")[2]
            contexts = [*(line[i - order : i] for order in range(5)), word]
            for shift in range(7, -1, -1):
                node, bit = divmod((256 + line[i]) >> shift, 2)
                yield [(*context, node) for context in enumerate(contexts)], bit

    *train_texts, held_out_text = [text.encode() for text in texts[:11]]
    counts = Counter(
        (key, bit)
        for text in train_texts
        for keys, bit in iter_bit_contexts(text)
        for key in keys
    )
    odds = [
        [(counts[k, 1] + 0.2) / (counts[k, 0] + 0.2) for k in keys]
        for keys, _ in iter_bit_contexts(held_out_text)
    ]

    predictions = build_unpartitioned_predictors(train_texts).predict(
        extract_events([held_out_text])[0], leave_out=False
    )

    np.testing.assert_allclose(predictions.logits.T, np.log(odds), atol=1e-5)

"""Filter documents using quality rules learned from labeled examples.

Text statistics are computed in a single pass. Their ratios are the features of a decision list,
which runs as a Spark ``CASE`` expression and reports the rule behind each rejection. Two fixed base
rules apply first: a text fails if it has fewer than 50 words, or if more than half of its words are
in repeated trigrams. Evaluation requires no shuffle.

Words are whitespace-delimited and case-sensitive. Null text has no words and is rejected.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, try_divide, when

from holdfast.llm.decision_list import Rule, first_matching_rule, learn_rules
from holdfast.llm.staging import bounded_sample, staging
from holdfast.llm.tasks import Columns, apply_text_udf
from holdfast.llm.words import WHITESPACE, TokenizedTexts, run_lengths

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

_REPEAT_NGRAM_SIZE = 3
_SHORT_WORD_BYTES = 3
# Byte classes to count. In UTF-8, every character has exactly one byte outside 0x80 to 0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if chr(b) not in WHITESPACE and b >> 6 != 2
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_marks": b".!?",
}
_COUNT_COLUMNS = [
    *_BYTE_CLASSES,
    "n_words",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
]
# Features available to rules in addition to ``n_words``, as (numerator, denominator) counts.
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn ordered rules that reject documents whose ``quality`` in ``labels`` is 0.

    Training uses at most ``max_examples`` labeled documents, sampled by ID hash; only their
    features are collected to the driver. Labels with nulls, labels with no matching document, and
    texts that fail the base rules are ignored. Returns no rules unless both classes are present.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    sampled_labels = broadcast(bounded_sample(valid_labels, "doc_id", max_examples))
    labeled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    stats_df = labeled_docs.select("doc_id", "quality", _counts(docs.sparkSession))
    features = _features()
    examples = (
        stats_df.filter(~_fails_base_rules()).withColumns(features).drop("counts")
    )
    with staging(docs.sparkSession) as stage:
        # Sample again, since any number of documents may share a labeled ID.
        table = bounded_sample(
            stage(examples.distinct()), "doc_id", max_examples
        ).toArrow()
    is_low_quality = table["quality"].to_numpy() == 0
    return learn_rules(
        {name: table[name].to_numpy() for name in features}, is_low_quality
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's main counts, ``base_failed``, ``kept`` and rejection ``reason``, if any.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a trigram that occurs at least twice in the text.
    """
    reason = _rejection_reason(rules)
    report_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return docs.select("doc_id", _counts(docs.sparkSession)).select(
        "doc_id",
        *[f"counts.{name}" for name in report_columns],
        _fails_base_rules().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass both the base rules and ``rules``, unchanged."""
    stats_df = docs.select(struct("*").alias("row"), _counts(docs.sparkSession))
    return stats_df.filter(_rejection_reason(rules).isNull()).select("row.*")


def _rejection_reason(rules: Sequence[Rule]) -> Column:
    matched_rule = first_matching_rule(rules, _features())
    return when(_fails_base_rules(), "too short or repetitive").otherwise(matched_rule)


def _fails_base_rules() -> Column:
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _features() -> dict[str, Column]:
    counts = col("counts")
    ratios = {
        name: try_divide(counts[a], counts[b])
        for name, (a, b) in RATIO_FEATURES.items()
    }
    return ratios | {"n_words": counts["n_words"].cast("double")}


def _counts(spark: SparkSession) -> Column:
    schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return apply_text_udf(spark, lambda: _compute_text_stats, schema).alias("counts")


def _compute_text_stats(texts: list[bytes]) -> Columns:
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        **{
            name: histograms[:, list(byte_class)].sum(axis=1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        **_compute_word_stats(TokenizedTexts(texts, lower=False)),
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
    }


def _compute_word_stats(words: TokenizedTexts) -> Columns:
    def count_per_document(selection: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of[selection], minlength=len(words.counts))

    # Salt hashes with the text index so a single sort groups equal words separately for each text.
    salt = words.text_of.view(np.uint64)
    order, starts, lengths = run_lengths(words.hashes + salt)
    distinct_indices = order[starts]
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, words.text_of[distinct_indices], lengths)

    ngram_starts = words.gram_starts(_REPEAT_NGRAM_SIZE)
    order, _, lengths = run_lengths(
        words.gram_hashes(ngram_starts, _REPEAT_NGRAM_SIZE) + salt[ngram_starts]
    )
    repeated_starts = ngram_starts[order[np.repeat(lengths > 1, lengths)]]
    is_repeated = np.zeros(len(salt), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return {
        "n_words": words.counts,
        "n_short_words": count_per_document(
            words.ends - words.starts <= _SHORT_WORD_BYTES
        ),
        "n_distinct_words": count_per_document(distinct_indices),
        "n_top_word": top_word_counts,
        "n_repeat_words": count_per_document(is_repeated),
    }

"""Queries that run each operator on its full input table, as functions of ``(spark, data_dir)``.

Long outputs are returned as SHA-256 digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, sha2, size, sort_array

from holdfast.llm import (
    bpe,
    decontamination,
    html_extraction,
    jaccard,
    licenses,
    line_dedup,
    lm_scoring,
    quality,
    token_counts,
)
from holdfast.llm.inputs import read_table


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the tokens retained when truncating at each length."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.length_histogram(docs, bpe.Tokenizer.load())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    return lm_scoring.score_corpus(docs, held_out=lm_scoring.in_fold(2, folds=7))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses referenced in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate documents against quality rules learned from ``labels``, with rejection reasons."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(docs, rules)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, bpe.Tokenizer.load(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(
        pages, html_extraction.fit_block_labeller(pages)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join(sorted_item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document, with a digest of the remaining text."""
    report = line_dedup.dedup_lines(read_table(spark, data_dir, "documents")).report()
    text_digest = _sha256(coalesce("text", lit(""))).alias("kept_sha256")
    return report.select("doc_id", "n_lines", "n_dropped", text_digest)


def _sha256(value: Column) -> Column:
    return sha2(value, 256)

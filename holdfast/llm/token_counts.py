"""Exact corpus token statistics, computed from a histogram of token lengths.

Texts are tokenized once, and each task shuffles only one count per length. Suffix sums over the
histogram give totals, quantiles and the effect of any context limit without rereading the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from holdfast.llm.bpe import Tokenizer, count_tokens
from holdfast.llm.staging import staging
from holdfast.operators.ordered import running_totals


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Build a histogram with one row per ``by`` group and observed ``n_tokens`` value.

    ``n_documents`` counts documents of exactly that length. ``documents_from`` and ``tokens_from``
    are inclusive suffix sums. With that length as the context limit, ``truncated_tokens`` is the
    number of tokens retained and ``quantile`` is the fraction of documents that are not truncated.

    Duplicate rows are counted. Null text has length 0, and null group keys form their own group.
    """
    length = col("n_tokens")
    lengths = docs.select(
        *by, count_tokens(docs.sparkSession, tokenizer).alias("n_tokens")
    )
    counts = lengths.groupBy(*by, length).agg(
        count("*").alias("documents"), F.sum(length).alias("tokens")
    )
    with staging(docs.sparkSession) as stage:
        cumulative = running_totals(
            stage(counts), by, ["n_tokens"], ["documents", "tokens"]
        )
    documents_from = col("documents_total") - col("documents_before")
    return cumulative.select(
        *by,
        length,
        col("documents").alias("n_documents"),
        documents_from.alias("documents_from"),
        (col("tokens_total") - col("tokens_before")).alias("tokens_from"),
        (col("tokens_before") + length * documents_from).alias("truncated_tokens"),
        (col("documents_through") / col("documents_total")).alias("quantile"),
        col("documents_total").alias("total_documents"),
        col("tokens_total").alias("total_tokens"),
    )


def length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""
    # Use decimals because 0.07 * 100 exceeds 7 in floating point.
    decimal_probabilities = array(*[lit(Decimal(str(p))) for p in probabilities])
    cumulative_count = (
        col("total_documents") - col("documents_from") + col("n_documents")
    )
    return (
        histogram.withColumn("share", explode(decimal_probabilities))
        .filter(cumulative_count >= col("share") * col("total_documents"))
        .groupBy(*by, col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_totals(
    histogram: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``."""
    limit = col("context_limit")
    exceeds_limit = col("n_tokens") > limit
    n_truncated = F.max(when(exceeds_limit, col("documents_from")).otherwise(0))
    tokens_lost = (
        F.max(when(exceeds_limit, col("tokens_from")).otherwise(0))
        - limit * n_truncated
    )
    return (
        histogram.withColumn("context_limit", explode(lit(list(limits))))
        .groupBy(*by, limit)
        .agg(
            n_truncated.alias("documents_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )

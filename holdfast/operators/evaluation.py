"""Confusion matrices, classification metrics and model comparison."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from holdfast.functions.ratios import ratio, rounded_ratio
from holdfast.functions.text import to_flag

# Inclusive probability thresholds. Flagging a customer in serving is stricter than evaluation.
EVALUATION_THRESHOLD = 0.5
SERVING_THRESHOLD = 0.6

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
SCORES = ("accuracy_score", "precision_score", "recall_score", "f1_score")


def predict_label(probability_col: str, threshold: float) -> Column:
    """Return 1 if the probability is at least ``threshold``, or 0 if it is lower or null."""
    return to_flag(col(probability_col) >= threshold)


def confusion_counts(predicted: Column, actual: Column) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring unknown outcomes."""
    cells = zip(CONFUSION_COLUMNS, ((1, 1), (1, 0), (0, 1), (0, 0)))
    return [
        count_if((predicted == p) & (actual == a)).alias(name) for name, (p, a) in cells
    ]


def with_scores(
    counts: DataFrame, divide: Callable[[Column, Column], Column] = ratio
) -> DataFrame:
    """Add accuracy and positive-class precision, recall and F1 to confusion matrix counts."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return counts.withColumns(
        {
            "accuracy_score": divide(tp + tn, tp + fp + fn + tn),
            "precision_score": divide(tp, tp + fp),
            "recall_score": divide(tp, tp + fn),
            "f1_score": divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_by_model(
    df: DataFrame,
    group: Sequence[str],
    actual: Column,
    probability_cols: Mapping[str, str],
    thresholds: Sequence[float] = (EVALUATION_THRESHOLD,),
) -> DataFrame:
    """Compute a confusion matrix per group, ``model`` and ``cut_percent`` in a single pass.

    ``probability_cols`` maps each model name to its probability column.
    """
    matrices = [
        struct(
            lit(model).alias("model"),
            lit(round(threshold * 100)).alias("cut_percent"),
            *confusion_counts(predict_label(probability_col, threshold), actual),
        )
        for model, probability_col in probability_cols.items()
        for threshold in thresholds
    ]
    aggregated = df.groupBy(*group).agg(array(*matrices).alias("_tables"))
    return aggregated.select(*group, inline("_tables"))


def rounded_scores(counts: DataFrame) -> DataFrame:
    """Apply :func:`with_scores`, rounding to the four decimal places used to compare models."""
    return with_scores(counts, rounded_ratio)


def deployment_gate(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compare the ``current`` and ``new`` models; set ``deploy`` if F1 and accuracy improve."""
    comparison = scores.groupBy(*group).agg(
        F.max(sum(map(col, CONFUSION_COLUMNS))).alias("n_rows"),
        *[
            F.max(when(col("model") == model, col(f"{metric}_score"))).alias(
                f"{model}_{metric}"
            )
            for model in ("current", "new")
            for metric in ("f1", "accuracy")
        ],
    )
    return comparison.withColumn(
        "deploy",
        (col("new_f1") > col("current_f1"))
        & (col("new_accuracy") > col("current_accuracy")),
    )

"""Queries on the prediction log: accuracy, latest predictions, and outcome drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    lit,
    struct,
    try_divide,
    when,
)

from holdfast.functions.dates import utc_week_start
from holdfast.functions.ratios import ratio
from holdfast.operators.drift import with_chi_square_verdict
from holdfast.operators.evaluation import confusion_counts, with_scores
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import aggregate_per_column


def accuracy_by(log: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``sample_count``, ``n_correct`` and ``accuracy`` for batch or streaming predictions.

    A prediction whose outcome is unknown counts as incorrect.
    """
    counts = log.groupBy(*keys).agg(
        count("*").alias("sample_count"), _n_correct().alias("n_correct")
    )
    return counts.withColumn("accuracy", col("n_correct") / col("sample_count"))


def summed_accuracy(parts: DataFrame) -> DataFrame:
    """Combine partial :func:`accuracy_by` results into each model's overall accuracy."""
    sums = [F.sum(name).alias(name) for name in ("sample_count", "n_correct")]
    counts = parts.groupBy("model_name").agg(*sums)
    return counts.withColumn("accuracy", col("n_correct") / col("sample_count"))


def performance(log: DataFrame) -> DataFrame:
    """Compute each model's accuracy, confusion counts, precision and recall."""
    counts = log.groupBy("model_name").agg(
        count("*").alias("sample_count"),
        count_if(col("actual").isNull()).alias("n_unknown"),
        (_n_correct() / count("*")).alias("accuracy"),
        *confusion_counts(col("predicted"), col("actual")),
    )
    return with_scores(counts).drop("accuracy_score", "f1_score")


def daily_totals(log: DataFrame) -> DataFrame:
    """Count rows, customers, positives and unknown outcomes per model and load date."""
    return log.groupBy("model_name", "load_date").agg(
        count("*").alias("n_rows"),
        count_distinct("customerid").alias("n_customers"),
        count_if(col("predicted") == 1).alias("n_predicted"),
        count_if(col("actual") == 1).alias("n_actual"),
        count_if(col("actual").isNull()).alias("n_unknown"),
    )


def latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest prediction per customer and model, skipping null customer IDs.

    Timestamp ties are broken by the higher prediction, then the higher outcome, so the result is
    independent of arrival order. It can be passed back in with new rows for incremental updates.
    """
    return (
        log.filter(col("customerid").isNotNull())
        .groupBy("customerid", "model_name")
        .agg(F.max(struct("logged_at", "predicted", "actual")).alias("latest"))
        .select(
            "customerid",
            "model_name",
            "latest.predicted",
            "latest.actual",
            "latest.logged_at",
        )
    )


def with_latest_predictions(
    customers: DataFrame, log: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Return one row per customer row and ``model_name``, with its latest prediction if any."""
    names = lit(list(model_names)).cast("array<string>")
    latest = latest_predictions(log.filter(col("model_name").isin(list(model_names))))
    per_model = customers.withColumn("model_name", explode(names))
    return lookup_join(per_model, latest, ["customerid", "model_name"])


def weekly_outcome_drift(log: DataFrame) -> DataFrame:
    """Test each model's weekly actual and predicted positive rates against its first week."""

    def count_aggs(name: str) -> list[Column]:
        return [count(name).alias("n_current"), count_if(col(name) == 1).alias("ones")]

    with_week = log.withColumn("week_start", utc_week_start("logged_at"))
    weekly = aggregate_per_column(
        with_week, ["model_name", "week_start"], ["actual", "predicted"], count_aggs
    )
    # The window is small: a model has one row per week and column, whatever its prediction volume.
    window = Window.partitionBy("model_name", "column_name").orderBy("week_start")
    reference_cols = {
        "first_week": "week_start",
        "n_reference": "n_current",
        "reference_ones": "ones",
    }
    with_reference = weekly.withColumns(
        {name: first(source).over(window) for name, source in reference_cols.items()}
    )

    n = col("n_reference").cast("double")
    m = col("n_current").cast("double")
    a, b = col("reference_ones"), col("ones")
    chi_square = ratio(
        (n + m) * (a * m - b * n) ** 2, n * m * (a + b) * (n + m - a - b)
    )
    tests = with_reference.filter(col("week_start") > col("first_week")).select(
        "model_name",
        "week_start",
        "column_name",
        "n_reference",
        "n_current",
        try_divide(a, n).alias("reference_rate"),
        try_divide(b, m).alias("current_rate"),
        when((n > 0) & (m > 0), chi_square).alias("statistic"),
    )
    return with_chi_square_verdict(tests, lit(1))


def _n_correct() -> Column:
    return count_if(col("actual") == col("predicted"))

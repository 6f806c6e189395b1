"""Health checks for monitored models: recent data drift and accuracy against a threshold."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    format_string,
    isnull,
    lit,
    when,
)

from holdfast.columns import FeatureSet
from holdfast.operators import drift
from holdfast.operators.joins import lookup_join
from holdfast.operators.predictions import accuracy_by, with_latest_predictions
from holdfast.operators.reshape import as_doubles, union_by_name, value_counts
from holdfast.session import materialize

DEFAULT_THRESHOLD = 0.75
SAMPLE_ROWS = 1000

_OUTCOME_COLUMNS = ("actual", "predicted")


def accuracy_thresholds(monitored_models: DataFrame) -> DataFrame:
    """Return the accuracy ``threshold`` for each monitored ``model_name``."""
    threshold = coalesce("accuracy_threshold", lit(DEFAULT_THRESHOLD))
    return monitored_models.select("model_name", threshold.alias("threshold"))


def monitored_names(monitored_models: DataFrame) -> list[str]:
    """Return the sorted names of the monitored models.

    Collecting is safe because the monitoring configuration does not grow with the data.
    """
    return sorted(name for (name,) in monitored_models.select("model_name").collect())


def sample_windows(customers: DataFrame, sample_size: int = SAMPLE_ROWS) -> DataFrame:
    """Select the oldest rows as the ``reference`` sample and the newest as ``current``."""
    sort_cols = ["load_date", "row_id"]
    load_counts = customers.groupBy("load_date").count().collect()
    load_counts.sort(key=lambda load: (load.load_date is not None, load.load_date))
    first_loads, last_loads = (
        customers.filter(_in_leading_loads(counts, sample_size))
        for counts in (load_counts, load_counts[::-1])
    )
    reference = (
        first_loads.orderBy(sort_cols)
        .limit(sample_size)
        .withColumn("sample_name", lit("reference"))
    )
    current = last_loads.orderBy(sort_cols, ascending=False).limit(sample_size)
    samples = reference.union(current.withColumn("sample_name", lit("current")))
    row_number = F.row_number().over(
        Window.partitionBy("sample_name").orderBy(*sort_cols)
    )
    return samples.select("sample_name", row_number.alias("row_no"), *customers.columns)


def sample_drift(
    monitored_models: DataFrame,
    prediction_log: DataFrame,
    customers: DataFrame,
    sample_size: int = SAMPLE_ROWS,
) -> DataFrame:
    """Compute ``p_value`` and ``drifted`` for each monitored model and tested ``column_name``.

    The tests compare the two samples from :func:`sample_windows` on every feature, and on the
    model's latest logged outcome and prediction for each customer.
    """
    features = FeatureSet.of(customers)
    tested_features = FeatureSet(features.text + _OUTCOME_COLUMNS, features.numeric)
    samples = materialize(
        as_doubles(sample_windows(customers, sample_size), features.numeric)
    )
    sampled_log = lookup_join(
        prediction_log, samples.select("customerid"), ["customerid"], "semi"
    )
    df = with_latest_predictions(
        samples, sampled_log, monitored_names(monitored_models)
    )
    df = df.withColumns({name: col(name).cast("string") for name in _OUTCOME_COLUMNS})

    series = ["model_name", "column_name"]
    histograms = materialize(
        value_counts(df, ["sample_name", "model_name"], tested_features.names)
    )
    reference, current = (
        histograms.filter(col("sample_name") == name).drop("sample_name")
        for name in ("reference", "current")
    )
    test_results = drift.significance_tests(
        reference, current, tested_features, series=series
    )
    expected_keys = monitored_models.withColumn(
        "column_name", explode(lit(list(tested_features.names)))
    )
    all_results = expected_keys.join(test_results, series, "left").fillna(
        False, ["drifted"]
    )
    return all_results.select(*series, "p_value", "drifted")


def model_checks(
    monitored_models: DataFrame, accuracies: DataFrame, column_drift: DataFrame
) -> DataFrame:
    """Return one row per monitored model with its accuracy, drift results and ``alert`` flag."""
    drifted_share = count_if("drifted") / F.count("*")
    dataset_drift = column_drift.groupBy("model_name").agg(
        drift.drifted_columns().alias("drifted_columns"),
        (drifted_share >= drift.DATASET_DRIFT_SHARE).alias("drift_detected"),
    )
    return (
        accuracy_thresholds(monitored_models)
        .join(accuracies, "model_name", "left")
        .join(dataset_drift, "model_name")
        .select(
            "model_name",
            _sample_count(),
            "accuracy",
            "threshold",
            "drifted_columns",
            "drift_detected",
            _is_below_threshold().alias("low_accuracy"),
            (col("drift_detected") | _is_below_threshold()).alias("alert"),
        )
    )


def alerts(checks: DataFrame) -> DataFrame:
    """Return the alerting models, each with a ``reason`` and an on-call ``message``."""
    low_accuracy = col("low_accuracy")
    drift_detected = col("drift_detected")
    message = concat_ws(
        "; ",
        when(
            low_accuracy,
            format_string("accuracy %.4f is below %.4f", "accuracy", "threshold"),
        ),
        when(
            drift_detected,
            concat(lit("drift in "), array_join("drifted_columns", ", ")),
        ),
    )
    return checks.filter("alert").select(
        "model_name", _reason(), message.alias("message")
    )


def retrain_decisions(checks: DataFrame) -> DataFrame:
    """Return each checked model's retraining decision (``retrained``) and its ``reason``."""
    return checks.select("model_name", col("alert").alias("retrained"), _reason())


def gauges(checks: DataFrame, column_drift: DataFrame) -> DataFrame:
    """Unpivot the checks into ``gauge``, ``model_name``, ``label`` and ``gauge_value``."""
    gauge_specs = (
        (checks, "data_drift", lit("dataset"), "drift_detected"),
        (checks, "model_performance", lit("accuracy"), "accuracy"),
        (column_drift, "feature_drift", col("column_name"), "drifted"),
        (column_drift, "feature_drift_value", col("column_name"), "p_value"),
    )
    return union_by_name(
        source.select(
            lit(gauge).alias("gauge"),
            "model_name",
            label.alias("label"),
            col(value_col).cast("double").alias("gauge_value"),
        )
        for source, gauge, label, value_col in gauge_specs
    )


def accuracy_history(
    monitored_models: DataFrame, prediction_log: DataFrame
) -> DataFrame:
    """Compute each monitored model's cumulative accuracy for every load date with predictions."""
    daily = accuracy_by(prediction_log, "model_name", "load_date").join(
        accuracy_thresholds(monitored_models), "model_name"
    )
    # Window partitions stay small: one row per model per day, regardless of prediction volume.
    window = Window.partitionBy("model_name").orderBy("load_date")
    sample_count = F.sum("sample_count").over(window)
    cumulative = daily.select(
        "model_name",
        "load_date",
        sample_count.alias("sample_count"),
        (F.sum("n_correct").over(window) / sample_count).alias("accuracy"),
        "threshold",
    )
    return cumulative.withColumn("alert", _is_below_threshold())


def accuracy_status(monitored_models: DataFrame, accuracies: DataFrame) -> DataFrame:
    """Return the ``status`` of every model that is monitored or appears in ``accuracies``."""
    status = (
        when(col("threshold").isNull(), "not_monitored")
        .when(col("accuracy").isNull(), "no_data")
        .when(_is_below_threshold(), "retrain")
        .otherwise("healthy")
    )
    joined = accuracies.join(
        accuracy_thresholds(monitored_models), "model_name", "full"
    )
    return joined.select(
        "model_name", _sample_count(), "accuracy", "threshold", status.alias("status")
    )


def _sample_count() -> Column:
    return coalesce("sample_count", lit(0)).alias("sample_count")


def _is_below_threshold() -> Column:
    return coalesce(col("accuracy") < col("threshold"), lit(False))


def _reason() -> Column:
    reason = when(col("low_accuracy"), "low_accuracy").when(
        col("drift_detected"), "drift"
    )
    return reason.otherwise("within_thresholds").alias("reason")


def _in_leading_loads(load_counts: list[Row], sample_size: int) -> Column:
    """Build a predicate for the fewest leading loads that total at least ``sample_size`` rows.

    Rows with a null ``load_date`` always match.
    """
    offsets = accumulate((count for _, count in load_counts), initial=0)
    dates = [
        date for (date, _), offset in zip(load_counts, offsets) if offset < sample_size
    ]
    return col("load_date").isin([d for d in dates if d is not None]) | isnull(
        "load_date"
    )

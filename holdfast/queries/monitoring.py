"""Queries for drift detection, accuracy monitoring, alerting and retraining."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import CUSTOMER_FEATURES, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from holdfast.operators import drift, health, load_drift, predictions
from holdfast.operators.drift_estimate import estimate_ks
from holdfast.operators.reshape import rename_to_feature
from holdfast.plans.monitoring import MonitoringInputs, monitor, retrain_if_needed
from holdfast.queries.ingestion import cleaned_customers
from holdfast.queries.registry import warehouse_with_history
from holdfast.sources.inputs import read_input
from holdfast.sources.warehouse import Warehouse


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall per model over the full prediction log."""
    return predictions.performance(_read_prediction_logs(spark, data_dir))


def accuracy_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the accuracy check for each day to show when a model fell below its threshold."""
    return health.accuracy_history(
        _read_monitored_models(spark, data_dir), _read_prediction_logs(spark, data_dir)
    )


def join_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned customer row to its latest prediction from each monitored model."""
    customers = cleaned_customers(spark, data_dir).select("row_id", "customerid", LABEL)
    model_names = health.monitored_names(_read_monitored_models(spark, data_dir))
    return predictions.with_latest_predictions(
        customers, _read_prediction_logs(spark, data_dir), model_names
    ).select(
        "row_id", "model_name", "customerid", LABEL, "predicted", "actual", "logged_at"
    )


def drift_sample_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last 1000 cleaned rows as the reference and current drift samples."""
    return health.sample_windows(cleaned_customers(spark, data_dir))


def drift_numeric_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kolmogorov-Smirnov tests on each later load's numeric features against the first load."""
    return _measure_drift_from_first_load(
        spark, data_dir, drift.ks_test, NUMERIC_FEATURES
    )


def drift_numeric_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each later load's Wasserstein distance from the first, per numeric feature."""
    return _measure_drift_from_first_load(
        spark, data_dir, drift.wasserstein_distance, NUMERIC_FEATURES
    )


def drift_categorical_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests on each later load's categorical features against the first load."""
    return _measure_drift_from_first_load(
        spark, data_dir, drift.chi_square_test, TEXT_FEATURES
    )


def drift_categorical_js(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each later load's Jensen-Shannon distance from the first, per categorical feature."""
    return _measure_drift_from_first_load(
        spark, data_dir, drift.jensen_shannon_distance, TEXT_FEATURES
    )


def drift_dataset_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dataset-level drift in each later load and list the drifted features."""
    return load_drift.dataset_drift(
        cleaned_customers(spark, data_dir), CUSTOMER_FEATURES
    )


def drift_target_and_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect target and prediction drift for each model relative to its first week."""
    return predictions.weekly_outcome_drift(_read_prediction_logs(spark, data_dir))


def drift_uploads_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KS statistic of each upload's numeric features against all customers."""
    customers = cleaned_customers(spark, data_dir)
    uploads = read_input(spark, data_dir, "upload_rows")
    return rename_to_feature(
        estimate_ks(customers, uploads, NUMERIC_FEATURES, ["job_id"])
    )


def monitor_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every monitored model for drift and low accuracy, and raise alerts."""
    return monitor(
        MonitoringInputs.from_inputs(spark, data_dir), Warehouse.scratch(spark), "check"
    )


def model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring checks and return each alert with its reason and message."""
    warehouse = Warehouse.scratch(spark)
    monitor(MonitoringInputs.from_inputs(spark, data_dir), warehouse, "check")
    return warehouse.alerts.read().drop("check_id")


def monitoring_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring checks and return the published drift and accuracy gauges."""
    warehouse = Warehouse.scratch(spark)
    monitor(MonitoringInputs.from_inputs(spark, data_dir), warehouse, "check")
    return warehouse.gauges.read()


def retrain_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check accuracy and drift, then retrain and deploy if needed."""
    warehouse = warehouse_with_history(spark, data_dir)
    return retrain_if_needed(
        MonitoringInputs.from_inputs(spark, data_dir), warehouse, "cycle"
    )


def _measure_drift_from_first_load(
    spark: SparkSession,
    data_dir: str,
    metric_fn: Callable[..., DataFrame],
    columns: tuple[str, ...],
) -> DataFrame:
    reference, current = load_drift.first_and_later_loads(
        cleaned_customers(spark, data_dir), columns
    )
    return rename_to_feature(metric_fn(reference, current, load_drift.BY_LOAD))


def _read_prediction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_logs")


def _read_monitored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "monitored_models")

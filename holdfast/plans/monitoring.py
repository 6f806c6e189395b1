"""Scheduled jobs for model monitoring and retraining.

Pass the scheduler's run id as ``label``: a retry with the same label resumes the unfinished steps.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from holdfast.operators import health
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.predictions import accuracy_by
from holdfast.operators.registry import REGISTERED_NAME
from holdfast.plans.deployment import deploy_best
from holdfast.plans.training import Study, train_sweep
from holdfast.session import materialize, create_small_df
from holdfast.sources.inputs import input_exists, read_input
from holdfast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_RUN_SCHEMA = """
    check_id string, started_at timestamp, ended_at timestamp, seconds double, status string,
    error string"""


@dataclass(frozen=True)
class MonitoringInputs:
    """Inputs to a monitoring run. ``log`` is ``None`` until a prediction log exists.

    If both the ``latest`` predictions and ``accuracies`` are provided, the log is not scanned.
    """

    monitored: DataFrame
    log: DataFrame | None
    customers: DataFrame
    latest: DataFrame | None = None
    accuracies: DataFrame | None = None

    @classmethod
    def from_inputs(cls, spark: SparkSession, data_dir: str) -> MonitoringInputs:
        """Load the configuration, prediction log and cleaned customers from an input folder."""
        log_exists = input_exists(spark, data_dir, "prediction_logs")
        return cls(
            read_input(spark, data_dir, "monitored_models"),
            read_input(spark, data_dir, "prediction_logs") if log_exists else None,
            clean_customers(read_input(spark, data_dir, "raw_customers")),
        )

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, monitored: DataFrame
    ) -> MonitoringInputs:
        """Load the predictions and processed customers written by upstream jobs."""
        log = warehouse.predictions.read() if warehouse.predictions.exists() else None
        return cls(monitored, log, warehouse.processed_customers.read())


def monitor(watched: MonitoringInputs, warehouse: Warehouse, label: str) -> DataFrame:
    """Check every monitored model; store the checks, alerts and gauges, and return the checks.

    This is a no-op until the prediction log exists. Each run is recorded with its timings. Failures
    are recorded as errors and re-raised, so they are never mistaken for a healthy result.
    """
    if watched.log is None:
        logger.info("There is no prediction log yet; nothing to monitor")
    elif label not in warehouse.monitoring_runs.labels():
        started_at = datetime.datetime.now(datetime.UTC)
        try:
            _check_and_publish(watched, warehouse, label)
        except Exception as error:
            warehouse.monitoring_runs.append(
                _build_run_record(warehouse, label, started_at, error)
            )
            raise
        warehouse.monitoring_runs.append(
            _build_run_record(warehouse, label, started_at), label
        )
    return warehouse.model_checks.read_commit(label).drop("check_id")


def retrain_if_needed(
    watched: MonitoringInputs,
    warehouse: Warehouse,
    label: str,
    name: str = REGISTERED_NAME,
) -> DataFrame:
    """Record whether each model needs retraining; if any does, train once and deploy.

    Returns the decisions. Those that triggered retraining include the best F1 of the new runs, the
    best F1 across all runs, and the deployment outcome.
    """
    if watched.log is not None and label not in warehouse.retrain_decisions.labels():
        new_decisions = health.retrain_decisions(_run_checks(watched)[0])
        warehouse.retrain_decisions.append(
            new_decisions.withColumn("check_id", lit(label)), label
        )
    decisions = warehouse.retrain_decisions.read_commit(label).drop("check_id")

    new_f1 = best_f1 = outcome = None
    if not decisions.filter("retrained").isEmpty():
        runs = train_sweep(watched.customers, warehouse, Study(label, name))
        new_f1 = runs.agg(F.max(col("metrics")["f1_score"])).first()[0]
        best_f1, outcome = (
            deploy_best(warehouse, label, name).select("f1_score", "outcome").first()
        )
    retrained = col("retrained")
    return decisions.withColumns(
        {
            "new_f1": when(retrained, lit(new_f1).cast("double")),
            "best_f1": when(retrained, lit(best_f1).cast("double")),
            "outcome": when(retrained, lit(outcome).cast("string")),
        }
    )


def _run_checks(watched: MonitoringInputs) -> tuple[DataFrame, DataFrame]:
    """Return the model health checks and the underlying per-column drift tests."""
    log = watched.log
    latest = watched.latest
    accuracies = watched.accuracies
    if latest is None or accuracies is None:
        latest = log
        accuracies = accuracy_by(log, "model_name")
    drift_tests = materialize(
        health.sample_drift(watched.monitored, latest, watched.customers)
    )
    return health.model_checks(watched.monitored, accuracies, drift_tests), drift_tests


def _check_and_publish(
    watched: MonitoringInputs, warehouse: Warehouse, label: str
) -> None:
    checks, drift_tests = _run_checks(watched)
    warehouse.model_checks.append(checks.withColumn("check_id", lit(label)), label)
    checks = warehouse.model_checks.read_commit(label)
    warehouse.alerts.append(
        health.alerts(checks).withColumn("check_id", lit(label)), label
    )
    warehouse.gauges.upsert(health.gauges(checks, drift_tests), label)


def _build_run_record(
    warehouse: Warehouse,
    label: str,
    started_at: datetime.datetime,
    error: Exception | None = None,
) -> DataFrame:
    ended_at = datetime.datetime.now(datetime.UTC)
    record = {
        "check_id": label,
        "started_at": started_at,
        "ended_at": ended_at,
        "seconds": (ended_at - started_at).total_seconds(),
        "status": "completed" if error is None else "error",
        "error": None if error is None else f"{type(error).__name__}: {error}",
    }
    return create_small_df(warehouse.spark, [record], _RUN_SCHEMA)

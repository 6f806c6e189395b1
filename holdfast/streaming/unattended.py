"""Monitoring and retraining without an external scheduler.

Both run as streaming queries on the prediction log. They are scheduled by Spark triggers and stay
idle when there is no new data. An interrupted run resumes from its checkpoint with the same label.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from time import sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.predictions import (
    accuracy_by,
    latest_predictions,
    summed_accuracy,
)
from holdfast.plans.monitoring import MonitoringInputs, monitor, retrain_if_needed
from holdfast.sources.tables import KeyedTable
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import start_stream

logger = logging.getLogger(__name__)

MONITOR_INTERVAL = "3 minutes"
RETRAIN_INTERVAL = "1 minute"
LOG_POLL_SECONDS = 600
RESTART_SECONDS = 10


def start_checks(
    log: DataFrame,
    get_inputs: Callable[[], MonitoringInputs],
    warehouse: Warehouse,
    monitor_every: str | None = MONITOR_INTERVAL,
    retrain_every: str | None = RETRAIN_INTERVAL,
) -> list[StreamingQuery]:
    """Start the monitoring and retraining queries on ``log``; ``get_inputs`` supplies other tables.

    The queries have different trigger intervals, so each incrementally updates its own summaries.
    """

    def start_job(name: str, job: Callable, every: str | None) -> StreamingQuery:
        summary_dir = warehouse.log_summaries / name
        latest_table = KeyedTable(
            summary_dir / "latest", ["customerid", "model_name"], latest_predictions
        )
        accuracy_table = KeyedTable(
            summary_dir / "accuracies", ["model_name"], summed_accuracy
        )

        def process_batch(batch_df: DataFrame, label: str) -> None:
            latest_table.upsert(latest_predictions(batch_df), label)
            accuracy_table.upsert(accuracy_by(batch_df, "model_name"), label)
            inputs = replace(
                get_inputs(),
                latest=latest_table.read(),
                accuracies=accuracy_table.read(),
            )
            job(inputs, warehouse, label)

        return start_stream(name, log, process_batch, warehouse, every)

    return [
        start_job("monitor", monitor, monitor_every),
        start_job("retrain", retrain_if_needed, retrain_every),
    ]


def run_monitoring_streams(warehouse: Warehouse, monitored: DataFrame) -> None:
    """Wait for the prediction log, then run both queries until one stops, restarting on failure."""
    while not warehouse.predictions.exists():
        logger.info("Waiting for the prediction log")
        sleep(LOG_POLL_SECONDS)

    streams = warehouse.spark.streams
    while True:
        streams.resetTerminated()
        log = warehouse.predictions.read_stream()
        queries = start_checks(
            log,
            lambda: MonitoringInputs.from_warehouse(warehouse, monitored),
            warehouse,
        )
        try:
            streams.awaitAnyTermination()
            return
        except StreamingQueryException:
            logger.exception(
                "A check failed; restarting in %s seconds", RESTART_SECONDS
            )
        finally:
            for query in queries:
                query.stop()
        sleep(RESTART_SECONDS)

"""End-to-end pipelines for upload-to-prediction and scheduled monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from holdfast.plans import guided
from holdfast.plans.monitoring import MonitoringInputs
from holdfast.plans.training import Study
from holdfast.queries.registry import warehouse_with_history
from holdfast.queries.scoring import PREDICTION_OUTPUT_COLUMNS
from holdfast.sources.inputs import input_exists, read_input, stream_input
from holdfast.streaming.unattended import start_checks


def upload_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the uploaded files, deploy the best model, then score and export the batches."""
    predictions = guided.upload_to_predictions(
        read_input(spark, data_dir, "upload_files"),
        read_input(spark, data_dir, "score_batches"),
        warehouse_with_history(spark, data_dir),
        Study("guided", guided.EXPERIMENT),
    )
    id_columns = ("batch_id", "record_no", "customerid", "model_name", "model_version")
    return predictions.select(*id_columns, *PREDICTION_OUTPUT_COLUMNS)


def scheduled_monitor_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the prediction log backlog; return each model's check result and retrain decision."""
    warehouse = warehouse_with_history(spark, data_dir)
    if input_exists(spark, data_dir, "prediction_logs"):
        log_stream = stream_input(
            spark, data_dir, "prediction_logs", files_per_batch=None
        )
        monitoring_inputs = MonitoringInputs.from_inputs(spark, data_dir)
        for query in start_checks(
            log_stream, lambda: monitoring_inputs, warehouse, None, None
        ):
            query.awaitTermination()

    last_deployment = warehouse.deployments.read_last().first()
    outcome = lit(last_deployment.outcome if last_deployment else None).cast("string")
    return (
        warehouse.model_checks.read_last()
        .join(warehouse.retrain_decisions.read_last(), "model_name")
        .drop("check_id")
        .withColumn("outcome", when(col("retrained"), outcome))
    )

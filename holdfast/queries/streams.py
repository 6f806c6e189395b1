"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.text import format_map_entries
from holdfast.queries.ingestion import cleaned_customers
from holdfast.queries.scoring import PREDICTION_OUTPUT_COLUMNS, load_model_store
from holdfast.sources.inputs import read_input, stream_input
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import intake, serving, tracking


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from valid uploads as they arrive, tagged with job ID and load date."""
    files_df = stream_input(spark, data_dir, "upload_files")
    warehouse = Warehouse.scratch(spark)
    intake.ingest_uploads(files_df, warehouse).awaitTermination()
    cells = format_map_entries(col("cells")).alias("cells")
    return warehouse.upload_records.read().select(
        "job_id", "record_no", "load_date", cells
    )


def stream_dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming customer rows."""
    raw_df = stream_input(spark, data_dir, "raw_customers")
    warehouse = Warehouse.scratch(spark)
    intake.deduplicate_customers(raw_df, warehouse).awaitTermination()
    return warehouse.distinct_customers.read()


def stream_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming customer rows with the Production model and log the predictions."""
    raw_df = stream_input(spark, data_dir, "raw_customers")
    warehouse = Warehouse.scratch(spark)
    load_champion = load_model_store(spark, data_dir).champion
    serving.score_customers(raw_df, load_champion, warehouse).awaitTermination()
    log_df = warehouse.predictions.read()
    return log_df.select(
        "row_id", "customerid", "model_name", *PREDICTION_OUTPUT_COLUMNS, "load_date"
    )


def stream_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score CSV requests and return one receipt each. Retried requests are logged only once."""
    batches_df = stream_input(spark, data_dir, "score_batches")
    warehouse = Warehouse.scratch(spark)
    load_champion = load_model_store(spark, data_dir).champion
    serving.score_batches(batches_df, load_champion, warehouse).awaitTermination()
    return warehouse.batch_receipts.read()


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy per model, including late-arriving predictions."""
    log_df = stream_input(spark, data_dir, "prediction_logs")
    warehouse = Warehouse.scratch(spark)
    tracking.daily_accuracy(log_df, warehouse).awaitTermination()
    return warehouse.daily_accuracy.read()


def stream_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each customer and model."""
    log_df = stream_input(spark, data_dir, "prediction_logs")
    warehouse = Warehouse.scratch(spark)
    tracking.latest_prediction(log_df, warehouse).awaitTermination()
    return warehouse.latest_predictions.read()


def stream_retrain_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running accuracy per model and flag models that need retraining."""
    log_df = stream_input(spark, data_dir, "prediction_logs")
    warehouse = Warehouse.scratch(spark)
    monitored_df = read_input(spark, data_dir, "monitored_models")
    tracking.retrain_signal(log_df, monitored_df, warehouse).awaitTermination()
    return warehouse.model_status.read()


def stream_drift_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each subsequent load for drift against the stored first load, over all rows received."""
    raw_df = stream_input(spark, data_dir, "raw_customers")
    warehouse = Warehouse.scratch(spark)
    tracking.store_drift_reference(cleaned_customers(spark, data_dir), warehouse)
    tracking.drift_by_load(raw_df, warehouse).awaitTermination()
    return warehouse.load_drift.read().drop("n_reference")

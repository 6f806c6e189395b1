"""Queries that score customers with deployed models and evaluate predictions against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.linear import weights_from_maps
from holdfast.models.store import ModelStore
from holdfast.operators import predictions
from holdfast.operators.evaluation import (
    EVALUATION_THRESHOLD,
    SERVING_THRESHOLD,
    with_scores,
)
from holdfast.plans import comparison, scoring
from holdfast.plans.deployment import import_history
from holdfast.queries.ingestion import cleaned_customers
from holdfast.session import new_scratch_path
from holdfast.sources.inputs import read_input
from holdfast.sources.warehouse import Warehouse

PREDICTION_OUTPUT_COLUMNS = ("probability", "predicted", "actual")


def score_processed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the Production model's prediction for every distinct cleaned customer row."""
    champion = load_model_store(spark, data_dir).champion()
    warehouse = Warehouse.scratch(spark)
    models = [champion] if champion else []
    scoring.score_customers(
        cleaned_customers(spark, data_dir), models, warehouse, "customers"
    )
    return warehouse.predictions.read().select(
        "row_id", "customerid", "model_name", *PREDICTION_OUTPUT_COLUMNS
    )


def score_stage_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log predictions from the latest Production, Staging and Archived model versions."""
    models = load_model_store(spark, data_dir).stage_leaders()
    warehouse = Warehouse.scratch(spark)
    scoring.score_customers(
        cleaned_customers(spark, data_dir), models, warehouse, "stages"
    )
    log_df = warehouse.predictions.read()
    return log_df.select(
        "row_id",
        "model_name",
        "model_version",
        "customerid",
        *PREDICTION_OUTPUT_COLUMNS,
    )


def score_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and score CSV batches of customers, and log the predictions."""
    champion = load_model_store(spark, data_dir).champion()
    warehouse = Warehouse.scratch(spark)
    batches_df = read_input(spark, data_dir, "score_batches")
    scoring.score_batches(batches_df, champion, warehouse)
    log_df = warehouse.predictions.read()
    return log_df.select(
        "batch_id", "record_no", "customerid", "model_name", *PREDICTION_OUTPUT_COLUMNS
    )


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prediction log to CSV and return exported row counts per model and day."""
    export_dir = new_scratch_path(spark, "predictions")
    scoring.export_predictions(
        read_input(spark, data_dir, "prediction_logs"), export_dir
    )
    return predictions.daily_totals(
        scoring.read_exported_predictions(spark, export_dir)
    )


def eval_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and metrics at evaluation and serving thresholds."""
    scored_df = read_input(spark, data_dir, "eval_scores")
    return with_scores(
        comparison.confusion(
            scored_df, ["eval_id"], [EVALUATION_THRESHOLD, SERVING_THRESHOLD]
        )
    )


def compare_current_and_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both models' metrics as JSON; approve the new model only if F1 and accuracy improve."""
    scored_df = read_input(spark, data_dir, "eval_scores")
    return comparison.compare_models(
        scored_df, ["eval_id"], new_scratch_path(spark, "model-scores")
    )


def compare_staging_with_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models on the latest load and promote Staging if it outperforms Production.

    Standard promotion compares logged run metrics, which may come from different datasets.
    """
    warehouse = Warehouse.scratch(spark)
    customers_df = cleaned_customers(spark, data_dir)
    import_history(warehouse, events=read_input(spark, data_dir, "registry_events"))
    model_store = load_model_store(spark, data_dir)
    return comparison.challenge_production(
        customers_df, model_store, warehouse, "challenge"
    )


def load_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Build a model store from the registry events and linear models in ``data_dir``."""
    weights_df = weights_from_maps(read_input(spark, data_dir, "linear_models"))
    return ModelStore(read_input(spark, data_dir, "registry_events"), weights_df)

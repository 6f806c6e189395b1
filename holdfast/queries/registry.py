"""Queries for the run log, model registry and deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import registry, runs
from holdfast.sources.inputs import read_input
from holdfast.sources.warehouse import Warehouse


def flatten_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the run log to one typed row per active, finished run."""
    return runs.ranked_runs(_read_model_runs(spark, data_dir))


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the F1 and accuracy history for each run."""
    history_columns = {"f1_score": "f1_history", "accuracy_score": "accuracy_history"}
    return runs.metric_histories(
        read_input(spark, data_dir, "metric_points"), history_columns
    )


def latest_version_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest version per registered model and stage, with its run metrics."""
    latest_versions = registry.latest_by_stage(
        registry.current_versions(_events(spark, data_dir))
    )
    return registry.with_run_metrics(latest_versions, _read_model_runs(spark, data_dir))


def resolve_model_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its version, run and stored model."""
    stored_models = read_input(spark, data_dir, "linear_models")
    return registry.resolve_aliases(
        _events(spark, data_dir), _read_model_runs(spark, data_dir), stored_models
    )


def _read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_runs")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "registry_events")

"""Processing, training and scoring queries for uploads with custom schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import deployment, session_models, sessions
from holdfast.sources.inputs import read_input
from holdfast.sources.warehouse import Warehouse


def process_own_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each file using its own schema and user options, and return the stored cells."""
    warehouse = Warehouse.scratch(spark)
    sessions.process_sessions(read_input(spark, data_dir, "guided_sessions"), warehouse)
    return sessions.read_processed_cells(warehouse)


def process_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each plain upload using inferred types and mode imputation."""
    warehouse = Warehouse.scratch(spark)
    files = read_input(spark, data_dir, "upload_files")
    upload_sessions = sessions.create_sessions_from_uploads(
        files, handling_missing="mode"
    )
    sessions.process_sessions(upload_sessions, warehouse)
    return sessions.read_processed_cells(warehouse).withColumnRenamed(
        "session_id", "job_id"
    )


def train_own_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with each file's model families, holdout ratio and search ranges; return all runs."""
    guided_sessions = read_input(spark, data_dir, "guided_sessions")
    return session_models.train_sessions(
        guided_sessions, Warehouse.scratch(spark), "sessions"
    )


def score_own_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each file, deploy its best model, and score the batches submitted for it."""
    warehouse = Warehouse.scratch(spark)
    run_label = "sessions"
    session_models.train_sessions(
        read_input(spark, data_dir, "guided_sessions"), warehouse, run_label
    )
    deployment.deploy_experiments(warehouse, run_label)
    batches = read_input(spark, data_dir, "guided_batches")
    return session_models.score_session_batches(batches, warehouse)

"""Warehouse layout: all tables and folders that the jobs maintain, under one root path."""

from __future__ import annotations

from pyspark.sql import SparkSession

from holdfast.operators import registry
from holdfast.operators.cleaning import current_customers
from holdfast.operators.predictions import latest_predictions
from holdfast.session import new_scratch_path
from holdfast.sources.folders import Folder
from holdfast.sources.inputs import SCHEMAS, with_id_type
from holdfast.sources.tables import KeyedTable, Table

# A prediction's source is either a customer row (row_id) or a batch record (batch_id, record_no).
PREDICTION_SCHEMA = """
    row_id bigint, batch_id bigint, record_no bigint, customerid bigint, model_name string,
    model_version bigint, probability double, predicted int, actual int, logged_at timestamp,
    load_date date"""
_WEIGHT_SCHEMA = "run_id string, term string, weight double"
_FOREST_SCHEMA = """
    run_id string, text array<string>, numeric array<string>, terms array<string>, trees binary"""
_DEPLOYMENT_SCHEMA = """
    deployment string, registered_name string, outcome string, run_id string, model_version bigint,
    f1_score double, production_version bigint"""
_CHECK_SCHEMA = """
    check_id string, model_name string, sample_count bigint, accuracy double, threshold double,
    drifted_columns array<string>, drift_detected boolean, low_accuracy boolean, alert boolean"""
_ALERT_SCHEMA = "check_id string, model_name string, reason string, message string"
_GAUGE_SCHEMA = "gauge string, model_name string, label string, gauge_value double"
_DECISION_SCHEMA = (
    "check_id string, model_name string, retrained boolean, reason string"
)


class Warehouse:
    """A catalog of the tables under ``root``. Each table is created on its first write.

    ``id_type`` is the data type of the customer id column, ``bigint`` or ``string``.
    """

    def __init__(self, spark: SparkSession, root: str, id_type: str = "bigint"):
        self.spark, self.id_type = spark, id_type
        self.root = base = Folder(spark, root)

        # Customer loads
        self.raw_customers = Table(base / "raw_customers", partition_by="load_date")
        self.processed_customers = Table(
            base / "processed_customers", partition_by="load_date"
        )
        self.rejected_customers = Table(base / "rejected_customers")
        self.distinct_customers = Table(
            base / "distinct_customers", partition_by="load_date"
        )
        self.completed_loads = Table(base / "completed_loads", schema="load_date date")
        self.current_customers = KeyedTable(
            base / "current_customers", ["customerid"], merge=current_customers
        )

        # Uploads
        self.upload_records = Table(base / "upload_records")
        self.upload_receipts = Table(base / "upload_receipts")
        self.combined_uploads = Table(base / "combined_uploads")
        self.pooling_reports = Table(base / "pooling_reports")
        self.processed_uploads = Table(base / "processed_uploads")
        self.request_previews = Table(base / "request_previews")
        self.request_receipts = Table(base / "request_receipts")

        # Uploads with custom schemas
        self.session_records = Table(base / "session_records")
        self.processed_sessions = Table(base / "processed_sessions")
        self.session_previews = Table(base / "session_previews")
        self.session_receipts = Table(base / "session_receipts")
        self.fitted_columns = Table(base / "fitted_columns")
        self.fitted_codes = Table(base / "fitted_codes")
        self.session_predictions = Table(base / "session_predictions")

        # Training
        self.runs = KeyedTable(base / "runs", ["run_id"], schema=SCHEMAS["model_runs"])
        self.linear_weights = Table(base / "linear_weights", schema=_WEIGHT_SCHEMA)
        self.job_forests = Table(base / "job_forests", schema=_FOREST_SCHEMA)
        self.tree_models = base / "tree_models"
        self.tree_vocabularies = base / "tree_vocabularies"
        self.preparations = base / "preparations"
        self.vocabularies = Table(base / "vocabularies")
        self.training_gaps = Table(base / "training_gaps")
        self.untrainable_jobs = Table(base / "untrainable_jobs")
        self.artifacts_to_remove = Table(base / "artifacts_to_remove")

        # Registry
        self.registry_events = Table(
            base / "registry_events", schema=SCHEMAS["registry_events"]
        )
        self.model_versions = KeyedTable(
            base / "model_versions",
            registry.VERSION_KEY,
            merge=registry.current_versions,
        )
        self.model_aliases = KeyedTable(
            base / "model_aliases", registry.ALIAS_KEY, merge=registry.current_aliases
        )
        self.deployments = Table(base / "deployments", schema=_DEPLOYMENT_SCHEMA)

        # Scoring
        self.predictions = Table(
            base / "predictions", schema=with_id_type(PREDICTION_SCHEMA, id_type)
        )
        self.batch_receipts = Table(base / "batch_receipts")
        self.unscored_customers = Table(base / "unscored_customers")
        self.latest_predictions = KeyedTable(
            base / "latest_predictions",
            ["customerid", "model_name"],
            merge=latest_predictions,
        )

        # Monitoring
        self.model_checks = Table(base / "model_checks", schema=_CHECK_SCHEMA)
        self.alerts = Table(base / "alerts", schema=_ALERT_SCHEMA)
        self.gauges = KeyedTable(
            base / "gauges", ["gauge", "model_name", "label"], schema=_GAUGE_SCHEMA
        )
        self.monitoring_runs = Table(base / "monitoring_runs")
        self.retrain_decisions = Table(
            base / "retrain_decisions", schema=_DECISION_SCHEMA
        )
        self.daily_accuracy = KeyedTable(
            base / "daily_accuracy", ["model_name", "log_date"]
        )
        self.model_status = KeyedTable(base / "model_status", ["model_name"])
        self.drift_reference = Table(base / "drift_reference")
        self.load_histograms = Table(base / "load_histograms", partition_by="load_date")
        self.load_drift = KeyedTable(base / "load_drift", ["load_date", "feature"])
        self.log_summaries = base / "log_summaries"

        self.exports = base / "exports"
        self.stream_checkpoints = base / "stream_checkpoints"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for temporary data in the session's shared folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

"""Schemas and readers for input tables, each stored as a ``<table>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.folders import Folder

SCHEMAS = {
    "raw_customers": """
        row_id bigint, customerid bigint, segment string, contract string, payment string,
        town string, tenure bigint, support_calls bigint, monthlycharges double,
        totalcharges string, churn string, load_date date""",
    "upload_files": "job_id string, file_name string, uploaded_at timestamp, csv_data string",
    "upload_rows": """
        row_id bigint, job_id string, customerid bigint, segment string, contract string,
        payment string, town string, tenure bigint, support_calls bigint, monthlycharges double,
        totalcharges double, churn string, load_date date""",
    "process_requests": """
        request_id bigint, job_id string, target_column string, handling_missing string,
        encoding_method string, scaling_method string, drop_cols array<string>,
        requested_at timestamp""",
    "score_batches": "batch_id bigint, sent_at timestamp, csv_data string",
    "prediction_logs": """
        customerid bigint, model_name string, predicted int, actual int, logged_at timestamp,
        load_date date""",
    "eval_scores": """
        eval_id bigint, customerid bigint, churn string, current_score double, new_score double""",
    "model_runs": """
        run_id string, experiment string, lifecycle string, start_ms bigint, end_ms bigint,
        metrics map<string,double>, params map<string,string>, tags map<string,string>,
        artifact_uri string""",
    "metric_points": """
        run_id string, metric string, step bigint, metric_value double, logged_ms bigint""",
    "registry_events": """
        event_id bigint, registered_name string, model_version bigint, run_id string,
        stage string, model_alias string, changed_at timestamp""",
    "linear_models": "run_id string, intercept double, weights map<string,double>",
    "monitored_models": "model_name string, accuracy_threshold double",
    "guided_sessions": """
        session_id bigint, uploaded_at timestamp, file_name string, target_column string,
        handling_missing string, encoding_method string, scaling_method string,
        families array<string>, holdout_percent int, c_values array<double>, forest_trials int,
        forest_ranges struct<
            min_depth int, max_depth int, min_split int, max_split int, min_leaf int, max_leaf int>,
        csv_data string""",
    "guided_batches": "batch_id bigint, session_id bigint, sent_at timestamp, csv_data string",
}


def with_id_type(schema: str, id_type: str) -> str:
    """Return the DDL schema with the type of ``customerid`` changed to ``id_type``."""
    return schema.replace("customerid bigint", f"customerid {id_type}")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams only accept a plain path for a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def input_exists(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return Folder(spark, f"{data_dir}/{table}.parquet").exists()

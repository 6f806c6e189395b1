"""Queries for ingesting customer loads and uploads and exporting stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.columns import CUSTOMER_COLUMNS
from holdfast.operators import cleaning, documents
from holdfast.operators.load_drift import in_first_load
from holdfast.plans import customers, uploads
from holdfast.session import materialize, new_scratch_path
from holdfast.sources.inputs import read_input
from holdfast.sources.warehouse import Warehouse


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned customer rows used for training, scoring and monitoring."""
    return cleaning.clean_customers(read_input(spark, data_dir, "raw_customers"))


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer rows rejected during cleaning, with their rejection reasons."""
    return cleaning.rejected_customers(read_input(spark, data_dir, "raw_customers"))


def append_dated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earlier loads, simulate a restart with all loads, and reconcile row counts."""
    raw_df = read_input(spark, data_dir, "raw_customers")
    warehouse = Warehouse.scratch(spark)
    dates = customers.load_dates(raw_df)
    customers.append_loads(
        raw_df.filter(col("load_date").isin(dates[: len(dates) // 2])), warehouse
    )
    restarted_warehouse = Warehouse(spark, warehouse.root.path)
    customers.append_loads(raw_df, restarted_warehouse)
    return customers.reconcile_loads(restarted_warehouse)


def upsert_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first load, upsert the later loads, and return the latest row per customer."""
    df = cleaned_customers(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_first_load = in_first_load(df)
    customers.merge_current_customers(df.filter(is_first_load), warehouse)
    customers.merge_current_customers(df.filter(~is_first_load), warehouse)
    return warehouse.current_customers.read()


def upload_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the uploaded files, and report the status and size of each."""
    warehouse = Warehouse.scratch(spark)
    uploads.store_uploads(read_input(spark, data_dir, "upload_files"), warehouse)
    return warehouse.upload_receipts.read().select(
        "job_id", "status", "n_rows", "n_columns"
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each valid upload from all of its rows."""
    files = read_input(spark, data_dir, "upload_files")
    return documents.infer_column_types(files, uploads.check_uploads, ["job_id"])


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all valid uploads by column name into one table, preserving all values."""
    warehouse = Warehouse.scratch(spark)
    uploads.combine_uploads(read_input(spark, data_dir, "upload_files"), warehouse)
    return warehouse.combined_uploads.read().drop("load_date")


def export_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each upload's rows as JSON records and read them back."""
    export_dir = new_scratch_path(spark, "job-records")
    uploads.export_jobs(read_input(spark, data_dir, "upload_rows"), export_dir)
    return uploads.read_export(spark, export_dir)


def preview_job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first ten rows of each upload as JSON and return them."""
    previews = materialize(
        uploads.preview_jobs(read_input(spark, data_dir, "upload_rows"))
    )
    uploads.write_previews(previews, new_scratch_path(spark, "job-previews"))
    return previews.select("job_id", "row_no", "row_id", *CUSTOMER_COLUMNS)

"""Data profiling queries for uploads and customer loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import CUSTOMER_COLUMNS, FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from holdfast.operators import profiling
from holdfast.operators.reshape import rename_to_feature
from holdfast.queries.ingestion import cleaned_customers
from holdfast.sources.inputs import read_input


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and mean charges for each segment, contract, payment method and town."""
    return profiling.churn_by_category(
        cleaned_customers(spark, data_dir), TEXT_FEATURES
    )


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles for each upload's numeric features."""
    df = read_input(spark, data_dir, "upload_rows")
    return rename_to_feature(profiling.describe(df, NUMERIC_FEATURES, ["job_id"]))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per column in each raw load."""
    raw_df = read_input(spark, data_dir, "raw_customers")
    return profiling.count_gaps(raw_df, CUSTOMER_COLUMNS, ["load_date"])


def profile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null count, distinct count, mode and numeric range per load and feature."""
    customers = cleaned_customers(spark, data_dir)
    return rename_to_feature(
        profiling.quality_report(customers, FEATURES, ["load_date"])
    )


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the numeric features, per load and overall."""
    customers = cleaned_customers(spark, data_dir)
    return rename_to_feature(
        profiling.estimate_quartiles(customers, NUMERIC_FEATURES, "load_date")
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, per load and overall, to identify ID-like columns."""
    raw_df = read_input(spark, data_dir, "raw_customers")
    return profiling.estimate_distinct(raw_df, CUSTOMER_COLUMNS, "load_date")

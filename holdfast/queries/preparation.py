"""Preprocessing queries: normalization, imputation, target conversion, encoding and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from holdfast.columns import (
    CUSTOMER_COLUMNS,
    CUSTOMER_FEATURES,
    DATA_COLUMNS,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from holdfast.functions.text import to_flag, normalized, encode_target
from holdfast.models.preparation import Recipe, load_or_fit_preparation
from holdfast.operators import (
    cleaning,
    encoding,
    imputing,
    scaling,
    targets,
    vectorizing,
)
from holdfast.operators.load_drift import in_first_load
from holdfast.operators.splitting import split_by_customer
from holdfast.plans import requests
from holdfast.queries.ingestion import cleaned_customers
from holdfast.sources.inputs import read_input
from holdfast.sources.warehouse import Warehouse

_BY_JOB = ["job_id"]


def normalize_upload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize upload text by trimming, lowercasing and replacing spaces with underscores."""
    return _read_normalized_uploads(spark, data_dir, *TEXT_FEATURES, LABEL)


def prepare_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare raw customers for scoring: drop exact duplicates and the date; separate the label."""
    return cleaning.scoring_input(read_input(spark, data_dir, "raw_customers"))


def infer_target_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the task type (binary, multiclass or regression) for each column of each upload."""
    df = _read_normalized_uploads(spark, data_dir, *DATA_COLUMNS)
    return targets.infer_tasks(df, DATA_COLUMNS, _BY_JOB)


def convert_target_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each upload's churn column to 0/1, class codes or text, based on its task type."""
    return targets.convert_target(
        _read_normalized_uploads(spark, data_dir, LABEL), LABEL, _BY_JOB
    )


def missing_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop upload rows with a null feature or label."""
    df = _read_uploads(spark, data_dir, *CUSTOMER_COLUMNS)
    return imputing.fill_missing(df, DATA_COLUMNS, "drop")


def missing_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in uploads with ``missing`` for text columns and 0 for numeric columns."""
    df = _read_uploads(spark, data_dir, *CUSTOMER_COLUMNS)
    return imputing.fill_missing(df, DATA_COLUMNS, "constant")


def missing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the per-upload mean."""
    df = _read_uploads(spark, data_dir, *NUMERIC_FEATURES)
    return imputing.fill_missing(df, NUMERIC_FEATURES, "mean", _BY_JOB)


def missing_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the exact per-upload median."""
    df = _read_uploads(spark, data_dir, *NUMERIC_FEATURES)
    return imputing.fill_missing(df, NUMERIC_FEATURES, "median", _BY_JOB)


def missing_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features and labels with the per-upload mode."""
    df = _read_normalized_uploads(spark, data_dir, *DATA_COLUMNS)
    return imputing.fill_missing(df, DATA_COLUMNS, "mode", _BY_JOB)


def missing_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric customer features with stored approximate medians and count fills per row."""
    null_count = sum(to_flag(col(name).isNull()) for name in NUMERIC_FEATURES)
    df = cleaned_customers(spark, data_dir).withColumn("n_gaps", null_count)
    imputer_dir = Warehouse.scratch(spark).preparations / "medians"
    imputer = load_or_fit_preparation(
        df, CUSTOMER_FEATURES, Recipe("approximate_median"), imputer_dir
    )
    n_filled = (col("n_gaps") - null_count).alias("n_filled")
    return imputer.apply(df).select("row_id", *NUMERIC_FEATURES, n_filled)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each upload's numeric features to mean 0 and standard deviation 1."""
    df = _read_uploads(spark, data_dir, *NUMERIC_FEATURES)
    return scaling.scale(df, NUMERIC_FEATURES, "standard", _BY_JOB)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each upload's numeric features to the range [0, 1]."""
    df = _read_uploads(spark, data_dir, *NUMERIC_FEATURES)
    return scaling.scale(df, NUMERIC_FEATURES, "minmax", _BY_JOB)


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each upload's numeric features using the median and interquartile range."""
    df = _read_uploads(spark, data_dir, *NUMERIC_FEATURES)
    return scaling.scale(df, NUMERIC_FEATURES, "robust", _BY_JOB)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each upload's categorical features, assigning codes in sorted order."""
    df = _read_normalized_uploads(spark, data_dir, *TEXT_FEATURES)
    codes = encoding.fit_label_codes(df, TEXT_FEATURES, _BY_JOB)
    int_codes = codes.withColumn("code", col("code").cast("int"))
    return encoding.apply_codes(df, int_codes, TEXT_FEATURES, _BY_JOB)


def encode_label_large_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode raw total charges, a high-cardinality text column that is nearly unique."""
    raw_df = read_input(spark, data_dir, "raw_customers")
    df = raw_df.select("row_id", normalized("totalcharges").alias("category"))
    df = df.withColumn("code", col("category"))
    return encoding.apply_codes(df, encoding.fit_label_codes(df, ["code"]), ["code"])


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each upload's categorical features and list the active indicators per row."""
    df = _read_normalized_uploads(spark, data_dir, *TEXT_FEATURES)
    return encoding.one_hot_encode(df, TEXT_FEATURES, _BY_JOB)


def encode_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each upload's categorical features with the mean churn per category."""
    df = _read_normalized_uploads(spark, data_dir, *TEXT_FEATURES, LABEL)
    labelled_df = df.withColumn(LABEL, encode_target(col(LABEL)))
    target_means = encoding.fit_target_means(labelled_df, TEXT_FEATURES, LABEL, _BY_JOB)
    return encoding.apply_codes(df.drop(LABEL), target_means, TEXT_FEATURES, _BY_JOB)


def vectorize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all customers as sparse vectors using a stored vocabulary fitted on the first load."""
    df = cleaned_customers(spark, data_dir)
    vocab_table = Warehouse.scratch(spark).vocabularies
    vocab_table.append(
        vectorizing.fit_vocabulary(df.filter(in_first_load(df)), CUSTOMER_FEATURES)
    )
    return vectorizing.vectorize(
        df.select("row_id", *FEATURES), vocab_table.read(), CUSTOMER_FEATURES
    )


def prepare_fit_once_apply_later(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, target-encode and scale all loads using stored statistics from the first load."""
    df = cleaned_customers(spark, data_dir)
    preprocessor = load_or_fit_preparation(
        df.filter(in_first_load(df)),
        CUSTOMER_FEATURES,
        Recipe(missing="median", encoding="target", scaling="standard"),
        Warehouse.scratch(spark).preparations / "first-load",
    )
    return preprocessor.apply(df.select("row_id", *DATA_COLUMNS))


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleaned rows deterministically, assigning 30% of customers to the holdout set."""
    df = split_by_customer(cleaned_customers(spark, data_dir))
    return df.select("row_id", "customerid", LABEL, "side")


def validate_process_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each processing request for required fields, a known job and valid options."""
    validation_results = requests.validate_requests(
        read_input(spark, data_dir, "process_requests"),
        read_input(spark, data_dir, "upload_rows"),
    )
    return validation_results.select("request_id", "status", "job_rows")


def process_upload_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each valid request with its selected options and return the stored cells."""
    warehouse = Warehouse.scratch(spark)
    df = read_input(spark, data_dir, "upload_rows")
    requests.store_requests(
        read_input(spark, data_dir, "process_requests"), df, warehouse
    )
    return warehouse.processed_uploads.read().select(
        "request_id", "row_id", inline("cells")
    )


def export_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each request's processed rows as JSON records and read them back."""
    warehouse = Warehouse.scratch(spark)
    df = read_input(spark, data_dir, "upload_rows")
    requests.store_requests(
        read_input(spark, data_dir, "process_requests"), df, warehouse
    )
    export_dir = (warehouse.exports / "processed").path
    requests.export_processed(warehouse.processed_uploads.read(), export_dir)
    return requests.read_processed_export(spark, export_dir)


def _read_uploads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_input(spark, data_dir, "upload_rows").select(
        "row_id", "job_id", *columns
    )


def _read_normalized_uploads(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cleaning.normalize_text(_read_uploads(spark, data_dir, *columns))

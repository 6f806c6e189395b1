"""Score customers and CSV batches, and write and export the prediction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    map_values,
    struct,
    when,
)
from pyspark.sql.types import StructType

from holdfast.columns import (
    CUSTOMER_FEATURES,
    LABEL,
    FeatureSet,
    text_columns,
    to_uploaded_name,
)
from holdfast.functions.dates import utc_date
from holdfast.functions.text import encode_outcome
from holdfast.models.store import ServedModel
from holdfast.operators import documents
from holdfast.operators.cleaning import deduplicate_rows, underscore_text
from holdfast.operators.evaluation import SERVING_THRESHOLD, predict_label
from holdfast.sources.csv_files import read_csv, write_csv
from holdfast.sources.inputs import with_id_type
from holdfast.sources.warehouse import PREDICTION_SCHEMA, Warehouse

NO_MODEL = "no_model"

_EXPORT_COLUMNS = ("customerid", "model_name", "predicted", "actual", "load_date")


def predict(
    df: DataFrame,
    models: Sequence[ServedModel],
    load_date: Column | None = None,
    threshold: float = SERVING_THRESHOLD,
) -> DataFrame:
    """Score ``df`` in a single pass, returning one prediction log row per input row and model.

    ``load_date`` defaults to the scoring date (UTC).
    """
    model_outputs = []
    for i, served_model in enumerate(models):
        df = served_model.model.score(df).withColumnRenamed(
            "probability", f"_probability_{i}"
        )
        model_outputs.append(
            struct(
                lit(served_model.role).alias("model_name"),
                lit(served_model.version).cast("bigint").alias("model_version"),
                col(f"_probability_{i}").alias("probability"),
            )
        )
    now = current_timestamp()
    predictions = df.select("*", inline(array(*model_outputs))).withColumns(
        {
            "predicted": predict_label("probability", threshold),
            "actual": encode_outcome(col(LABEL)),
            "logged_at": now,
            "load_date": utc_date(now) if load_date is None else load_date,
        }
    )
    id_type = "string" if text_columns(df, ["customerid"]) else "bigint"
    return predictions.to(StructType.fromDDL(with_id_type(PREDICTION_SCHEMA, id_type)))


def score_customers(
    customers: DataFrame,
    models: Sequence[ServedModel],
    warehouse: Warehouse,
    label: str,
) -> None:
    """Deduplicate processed customers and log each model's predictions for them.

    Nothing is written if there are no models or customers, or if ``label`` is already logged.
    """
    if models and not customers.isEmpty():
        warehouse.predictions.append(
            predict(deduplicate_rows(customers).drop("copies"), models), label
        )


def check_batches(batches: DataFrame) -> DataFrame:
    """Validate batches, adding the parsed header and ``status`` (success or a rejection reason)."""
    has_required_columns = array_contains("header", "customerid") & array_contains(
        "header", LABEL
    )
    status = (
        when(~col("readable"), documents.UNREADABLE)
        .when(~has_required_columns, "missing_column")
        .otherwise(documents.SUCCESS)
    )
    return documents.parse_headers(batches).withColumn("status", status)


def parse_batch_records(
    batches: DataFrame,
    features: FeatureSet = CUSTOMER_FEATURES,
    id_type: str = "bigint",
) -> DataFrame:
    """Parse valid batches into typed records, keeping the first of any exact duplicates per batch.

    A retried batch repeats its records with the same record numbers, so it adds no rows.
    """
    column_mapping = {
        to_uploaded_name(name): name for name in documents.customer_columns(features)
    }
    deduplicated_df = (
        documents.read_records(batches, check_batches, ["batch_id"])
        .groupBy(
            "batch_id",
            *[
                col("cells")[source].alias(name)
                for source, name in column_mapping.items()
            ],
            map_values(documents.extra_cells(list(column_mapping))).alias("_others"),
        )
        .agg(F.min("record_no").alias("record_no"))
    )
    return documents.cast_customer_columns(
        deduplicated_df.drop("_others"), features, id_type
    )


def score_batches(
    batches: DataFrame,
    served_model: ServedModel | None,
    warehouse: Warehouse,
    features: FeatureSet | None = None,
) -> None:
    """Write predictions and a receipt for each batch that has no receipt yet.

    Receipts are written last; if a batch already has predictions, a retry only adds its receipt.
    """
    log_table = warehouse.predictions
    receipts_table = warehouse.batch_receipts
    pending_batches = receipts_table.missing(batches, "batch_id")
    checked_batches = check_batches(pending_batches)
    if served_model is None:
        checked_batches = checked_batches.withColumn("status", lit(NO_MODEL))
    else:
        unscored_batches = log_table.missing(pending_batches, "batch_id")
        customers = parse_batch_records(
            unscored_batches, features or served_model.features, warehouse.id_type
        )
        log_table.append(predict(underscore_text(customers), [served_model]))

    n_records = when(col("status") == documents.SUCCESS, documents.record_count())
    batch_statuses = checked_batches.select(
        "batch_id", "status", n_records.alias("n_records")
    ).distinct()
    prediction_counts = (
        log_table.read_near(batches, "batch_id")
        .groupBy("batch_id")
        .agg(count("*").alias("n_logged"), F.sum("predicted").alias("n_positive"))
    )
    receipts_table.append(
        batch_statuses.join(prediction_counts, "batch_id", "left").fillna(0)
    )


def export_predictions(predictions: DataFrame, path: str) -> None:
    """Write the prediction log into a new folder of CSV files for download."""
    write_csv(predictions.select(*_EXPORT_COLUMNS), path)


def read_exported_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`export_predictions` using the prediction log schema."""
    return read_csv(spark, path, PREDICTION_SCHEMA)

"""Streaming jobs that keep the accuracy, latest prediction and drift tables up to date.

The running aggregates have one entry per model, or per model and day. State stays small without a
watermark, so late-arriving rows are always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from holdfast.columns import FeatureSet
from holdfast.functions.dates import utc_date
from holdfast.operators import drift, health
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.load_drift import BY_LOAD, in_first_load, load_histograms
from holdfast.operators.predictions import accuracy_by, latest_predictions
from holdfast.session import materialize, create_small_df
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import start_stream


def daily_accuracy(
    log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain accuracy per model and UTC prediction date."""
    accuracy_df = accuracy_by(
        log, "model_name", utc_date("logged_at").alias("log_date")
    )
    upsert = warehouse.daily_accuracy.upsert
    return start_stream(
        "daily-accuracy", accuracy_df, upsert, warehouse, every, "update"
    )


def latest_prediction(
    log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest prediction per customer and model."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        warehouse.latest_predictions.upsert(latest_predictions(batch_df), label)

    return start_stream("latest-prediction", log, process_batch, warehouse, every)


def retrain_signal(
    log: DataFrame, monitored: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each model's running accuracy and a status indicating whether to retrain it."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        warehouse.model_status.upsert(
            health.accuracy_status(monitored, batch_df), label
        )

    accuracy_df = accuracy_by(log, "model_name")
    # Initialize the status of monitored models before the first prediction arrives.
    process_batch(
        create_small_df(warehouse.spark, [], accuracy_df.schema.toDDL()),
        "retrain-signal-start",
    )
    return start_stream(
        "retrain-signal", accuracy_df, process_batch, warehouse, every, "complete"
    )


def store_drift_reference(customers_df: DataFrame, warehouse: Warehouse) -> None:
    """Store histograms of the first cleaned customer load as the drift reference, if none exists."""
    if not warehouse.drift_reference.exists():
        first_load_df = customers_df.filter(in_first_load(customers_df))
        histograms_df = load_histograms(
            first_load_df, FeatureSet.of(customers_df).names
        )
        warehouse.drift_reference.append(histograms_df)


def drift_by_load(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Test each subsequent load for drift against the stored reference and upsert the results.

    Histograms are additive, so each batch appends partial counts and retests only affected loads.
    """
    reference_df = warehouse.drift_reference.read()
    reference_date = reference_df.agg(F.max("load_date")).first()[0]
    later_loads_df = clean_customers(raw).filter(
        col("load_date") > lit(reference_date).cast("date")
    )
    features = FeatureSet.of(later_loads_df)
    histogram_table = warehouse.load_histograms

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts_df = load_histograms(batch_df, features.names)
        histogram_table.append(counts_df.hint("rebalance", *BY_LOAD), label)
        partials_df = histogram_table.read_partitions_of(
            histogram_table.read_commit(label)
        )
        current_df = materialize(
            partials_df.groupBy(*partials_df.drop("n").columns).agg(
                F.sum("n").alias("n")
            )
        )
        results_df = drift.significance_tests(
            reference_df.drop(*BY_LOAD), current_df, features, BY_LOAD
        )
        warehouse.load_drift.upsert(
            results_df.withColumnRenamed("column_name", "feature"), label
        )

    return start_stream(
        "drift-by-load", later_loads_df, process_batch, warehouse, every
    )

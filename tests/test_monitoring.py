"""Tests for monitoring runs, the retraining cycle, and end-to-end flows."""

from __future__ import annotations

import time

from pyspark.sql.functions import col, lit, when

from holdfast.plans.monitoring import MonitoringInputs, monitor, retrain_if_needed
from holdfast.plans.scoring import score_customers
from holdfast.queries import flows
from holdfast.queries import monitoring as queries
from holdfast.queries.monitoring_sql import DRIFT_DATASET_BY_LOAD, MONITOR_MODELS
from holdfast.queries.registry_sql import DEPLOY_BEST_MODEL
from holdfast.session import create_small_df
from tests import by_hand
from tests.awkward import make_date, make_timestamp
from tests.comparing import assert_matches_sql, collect_records, fetch_sql_records


def make_monitoring_inputs(spark, shift):
    """Build perfect predictions and customers whose newer half has three features offset by ``shift``."""
    row_id = col("id")
    feature_value = row_id % 10 + when(row_id >= 1000, shift).otherwise(0)
    customers_df = spark.range(2000).select(
        row_id.alias("row_id"),
        row_id.alias("customerid"),
        feature_value.cast("string").alias("contract"),
        feature_value.alias("tenure"),
        (feature_value * 2.5).alias("monthlycharges"),
        (row_id % 10 < 3).cast("int").alias("churn"),
        lit(make_date(6)).alias("load_date"),
    )
    prediction_log_df = customers_df.withColumns(
        {
            "model_name": lit("Production"),
            "predicted": col("churn"),
            "actual": col("churn"),
            "logged_at": lit(make_timestamp(7)),
        }
    )
    model_configs = [{"model_name": "Production"}]
    monitored_df = create_small_df(
        spark, model_configs, "model_name string, accuracy_threshold double"
    )
    return MonitoringInputs(monitored_df, prediction_log_df, customers_df)


def test_monitoring_and_retraining_are_noops_without_prediction_log(spark, warehouse):
    inputs = make_monitoring_inputs(spark, shift=0)
    inputs_without_log = MonitoringInputs(inputs.monitored, None, inputs.customers)
    assert monitor(inputs_without_log, warehouse, "check").isEmpty()
    assert retrain_if_needed(inputs_without_log, warehouse, "check").isEmpty()
    assert not warehouse.root.exists()


def test_failed_check_records_error_and_retry_alerts_once(
    spark, warehouse, stop_before_writing
):
    inputs = make_monitoring_inputs(spark, shift=4)
    stop_before_writing(warehouse.gauges, lambda: monitor(inputs, warehouse, "check"))
    (check,) = monitor(inputs, warehouse, "check").collect()

    assert check.drifted_columns == ["contract", "monthlycharges", "tenure"]
    assert (check.drift_detected, check.low_accuracy, check.alert) == (
        True,
        False,
        True,
    )
    (alert,) = warehouse.alerts.read().collect()
    assert (alert.reason, alert.message) == (
        "drift",
        "drift in contract, monthlycharges, tenure",
    )
    runs = warehouse.monitoring_runs.read().orderBy("started_at").collect()
    assert [run.status for run in runs] == ["error", "completed"]
    assert all(run.seconds > 0 for run in runs)


def test_healthy_models_skip_retraining_and_registration(spark, warehouse):
    (decision,) = retrain_if_needed(
        make_monitoring_inputs(spark, shift=0), warehouse, "cycle"
    ).collect()
    assert tuple(decision) == (
        "Production",
        False,
        "within_thresholds",
        None,
        None,
        None,
    )
    assert not warehouse.runs.exists() and not warehouse.registry_events.exists()


def test_drift_retrains_once_and_deploys_only_after_training(
    spark, warehouse, stop_before_writing
):
    inputs = make_monitoring_inputs(spark, shift=4)
    stop_before_writing(
        warehouse.runs, lambda: retrain_if_needed(inputs, warehouse, "cycle")
    )
    assert not warehouse.registry_events.exists()

    first, rerun = (
        retrain_if_needed(inputs, warehouse, "cycle").first() for _ in range(2)
    )
    assert first == rerun
    assert (first.reason, first.outcome, first.best_f1) == (
        "drift",
        "deployed",
        first.new_f1,
    )
    assert warehouse.runs.read().count() == 7
    assert (
        warehouse.registry_events.read().select("model_version").distinct().count() == 3
    )


def test_retraining_selects_best_of_new_and_existing_runs(spark, small_dir):
    alerting_models = {
        c["model_name"]
        for c in fetch_sql_records(MONITOR_MODELS, small_dir)
        if c["alert"]
    }
    (previous_best,) = fetch_sql_records(DEPLOY_BEST_MODEL, small_dir)
    decisions = queries.retrain_cycle(spark, small_dir).collect()
    assert {row.model_name for row in decisions if row.retrained} == alerting_models
    ((new_f1, best_f1, _),) = {tuple(row[3:]) for row in decisions if row.retrained}
    assert best_f1 == max(new_f1, previous_best["f1_score"])


def test_guided_flow_scores_unseen_batches(spark, medium_dir):
    predictions = collect_records(flows.upload_to_predictions(spark, medium_dir))
    assert len({(row["batch_id"], row["record_no"]) for row in predictions}) == len(
        predictions
    )
    assert by_hand.roc_auc(predictions, "actual") >= 0.8


def test_drift_uses_distance_metrics_for_large_reference_load(spark, medium_dir):
    drift_df = queries.drift_dataset_by_load(spark, medium_dir)
    assert_matches_sql(
        drift_df.filter("method = 'distance'"), DRIFT_DATASET_BY_LOAD, medium_dir
    )

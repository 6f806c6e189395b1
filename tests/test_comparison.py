"""Tests for champion/challenger model comparison and promotion."""

from __future__ import annotations

from holdfast.models.store import ModelStore
from holdfast.plans import comparison
from holdfast.session import create_small_df
from holdfast.sources.inputs import SCHEMAS
from tests.awkward import make_date


def test_metrics_for_both_models_are_written_as_json(spark, tmp_path):
    scored_df = spark.range(4).selectExpr(
        "int(id < 2) AS churn",
        "0.9D AS current_score",
        "if(id < 2, 0.9D, 0.1D) AS new_score",
    )
    assert (
        comparison.compare_models(scored_df, [], str(tmp_path / "scores"))
        .first()
        .deploy
    )
    metrics_df = spark.read.json(str(tmp_path / "scores")).select("model", "f1_score")
    assert dict(metrics_df.collect()) == {"current": 0.6667, "new": 1.0}


def test_staging_is_promoted_only_if_it_outperforms_production_on_the_load(
    spark, warehouse
):
    events = [
        {"event_id": 1, "model_version": 1, "run_id": "old", "stage": "Production"},
        {"event_id": 2, "model_version": 2, "run_id": "new", "stage": "Staging"},
    ]
    events = [event | {"registered_name": "Churn_models"} for event in events]
    warehouse.registry_events.append(
        create_small_df(spark, events, SCHEMAS["registry_events"])
    )
    weights = [
        {"run_id": run_id, "term": "intercept", "weight": weight}
        for run_id, weight in (("old", -1.0), ("new", 1.0))
    ]
    schema = "run_id string, term string, weight double"
    warehouse.linear_weights.append(create_small_df(spark, weights, schema))
    rows = [{"load_date": make_date(6), "churn": 0}] * 3 + [
        {"load_date": make_date(13), "churn": 1}
    ]
    customers_df = create_small_df(
        spark, rows, "load_date date, churn int, tenure bigint"
    )

    def run_comparison(label, load_date):
        model_store = ModelStore.of(warehouse)
        result_df = comparison.challenge_production(
            customers_df, model_store, warehouse, label, load_date
        )
        return result_df.select("n_rows", "deploy", "production_version").first()

    assert run_comparison("earlier", make_date(6)) == (3, False, 1)
    assert run_comparison("latest", None) == (1, True, 2)
    stage_models = ModelStore.of(warehouse).stage_leaders()
    assert {model.role: model.version for model in stage_models} == {
        "Production": 2,
        "Archived": 1,
    }

"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest

from holdfast.operators import runs
from holdfast.plans import uploads
from holdfast.queries import monitoring, preparation, profiles, registry, scoring
from holdfast.sources.inputs import read_input


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (preparation.normalize_upload_text, 0),
        (preparation.split_holdout, 0),
        (preparation.scale_standard, 0),
        (profiles.churn_by_category, 1),
        (profiles.profile_nulls, 1),
        (scoring.eval_binary_metrics, 1),
        (monitoring.model_performance, 1),
    ],
)
def test_queries_avoid_unnecessary_shuffles(
    spark, small_dir, plan_of, query, n_shuffles
):
    plan = plan_of(query(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    performance_plan = plan_of(monitoring.model_performance(spark, small_dir))
    assert (
        "ReadSchema: struct<model_name:string,predicted:int,actual:int>"
        in performance_plan
    )
    assert "EqualTo(lifecycle,active)" in plan_of(
        registry.flatten_run_log(spark, small_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    uploads_df, runs_df = (
        read_input(spark, small_dir, table) for table in ("upload_rows", "model_runs")
    )
    assert "10, Partial" in plan_of(uploads.preview_jobs(uploads_df))
    assert "3, Partial" in plan_of(runs.best_runs(runs_df, group=["experiment"]))
    assert "TakeOrderedAndProject" in plan_of(runs.best_runs(runs_df))
    assert "TakeOrderedAndProject" in plan_of(
        monitoring.drift_sample_windows(spark, small_dir)
    )

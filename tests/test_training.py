"""Tests for model training: parity with a reference solver, holdout metrics and persistence."""

from __future__ import annotations

import math
from functools import partial

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr, lit, pmod, xxhash64
from holdfast.models import families, pruning
from holdfast.models.linear import LinearLearner
from holdfast.models.store import ModelStore
from holdfast.models.training_set import TrainingSet
from holdfast.models.trees import TreeLearner, best_round
from holdfast.operators.splitting import split_by_customer
from holdfast.plans import training
from holdfast.plans.training import Study
from holdfast.queries.ingestion import cleaned_customers
from tests import by_hand
from tests.comparing import collect_records


def filter_by_split(rows, split):
    return [row for row in rows if row["side"] == split]


def holdout_f1(rows, label="churn"):
    holdout = filter_by_split(rows, "holdout")
    return by_hand.f1_score(
        [r[label] for r in holdout], [r["probability"] for r in holdout]
    )


def assert_near_optimal_loss(rows, weights, c):
    optimal_weights = by_hand.fit_logistic_weights(rows, c)
    assert weights.keys() == optimal_weights.keys()
    min_loss = by_hand.logistic_objective(rows, optimal_weights, c)
    assert by_hand.logistic_objective(rows, weights, c) <= 1.001 * min_loss


@pytest.mark.parametrize(
    ("column", "value"),
    [
        pytest.param("monthlycharges", "0.1 + monthlycharges * 1e-9", id="flat"),
        pytest.param(
            "monthlycharges",
            "if(row_id = {churner}, 1e9, monthlycharges)",
            id="extreme",
        ),
        pytest.param("churn", "if(tenure > 20, 0, 1)", id="separable"),
    ],
)
def test_logistic_fit_converges_on_ill_conditioned_data(
    spark, medium_dir, column, value
):
    customers = cleaned_customers(spark, medium_dir).withColumn("side", lit("train"))
    churned_row_id = customers.filter("churn = 1").first().row_id
    df = customers.withColumn(column, expr(value.format(churner=churned_row_id)))
    model = LinearLearner(TrainingSet(df)).logistic({"c": 13}).model
    assert_near_optimal_loss(collect_records(df), dict(model.weights.collect()), c=13)


def test_all_sweep_fits_are_optimal_saved_and_logged(spark, small_dir, warehouse):
    customers = cleaned_customers(spark, small_dir)
    study = Study("sweep", tags={"developer": "someone"})
    runs = training.train_sweep(customers, warehouse, study).collect()
    rows = collect_records(split_by_customer(customers))
    holdout = filter_by_split(rows, "holdout")

    assert sorted(int(run.params["c"]) for run in runs) == [1, 3, 5, 7, 9, 11, 13]
    for run in runs:
        weights = dict(ModelStore.of(warehouse).load(run.run_id).weights.collect())
        assert_near_optimal_loss(
            filter_by_split(rows, "train"), weights, int(run.params["c"])
        )
        probabilities = by_hand.logistic_probabilities(holdout, weights)
        labels = [row["churn"] for row in holdout]
        assert run.metrics["f1_score"] == by_hand.f1_score(labels, probabilities)
        assert (run.tags["developer"], run.tags["model_name"]) == ("someone", "linear")
        assert run.end_ms > run.start_ms


def test_trees_are_robust_to_high_cardinality_noise_feature(spark, medium_dir):
    noise = pmod(xxhash64("row_id"), lit(5000)).cast("string")
    customers = cleaned_customers(spark, medium_dir).withColumn("town", noise)
    learner = TreeLearner(TrainingSet(split_by_customer(customers)))
    for name, min_auc in (("decisiontree", 0.75), ("randomforest", 0.78)):
        family = families.FAMILIES[name]
        fit = family.fit(learner, family.defaults)
        assert by_hand.roc_auc(collect_records(fit.holdout)) >= min_auc
        assert fit.model.importances().orderBy("feature_rank").first().feature != "town"


def test_tree_respects_min_samples_leaf_and_min_samples_split(spark):
    # Only the first of 40 customers churns, so the only useful split is maximally unbalanced.
    columns = (
        "id AS row_id",
        "id AS customerid",
        "'train' AS side",
        "int(id = 0) AS churn",
    )
    training_set = TrainingSet(
        spark.range(40).selectExpr(*columns, "sign(id) AS tenure")
    )
    learner = TreeLearner(training_set)
    for min_samples_split, expected in ((40, {0, 1}), (41, {1 / 40})):
        params = {"max_depth": 3, "min_samples_leaf": 1, "criterion": "gini"}
        model = learner.decision_tree(
            params | {"min_samples_split": min_samples_split}
        ).model
        assert {
            row.probability for row in model.score(training_set.rows).collect()
        } == expected


def test_early_stopping_respects_patience():
    losses = [0.9, 0.8, 0.81, 0.82, 0.7, 0.7, 0.71]
    assert [best_round(losses, patience) for patience in (1, 2, 3, 50)] == [2, 2, 5, 5]


def test_truncated_boosted_model_matches_fit_with_fewer_rounds(spark):
    features = array_to_vector(array(col("id") % 7, col("id") % 11)).alias("features")
    df = spark.range(300, numPartitions=1).select(
        features, expr("int(id % 77 < 30) AS label")
    )
    full, expected = (
        GBTClassifier(maxIter=n, maxDepth=2, seed=1).fit(df) for n in (5, 3)
    )
    truncated = pruning.truncate_boosted_model(spark, full, 3)
    assert truncated.transform(df).collect() == expected.transform(df).collect()


def test_rejects_unknown_model_families():
    with pytest.raises(ValueError, match="Choose families"):
        families.parse_families("linear,svm")


def test_search_trials_are_deterministic_diverse_and_within_bounds():
    forest, boosted = (
        families.search_trials(name) for name in ("randomforest", "boostedtrees")
    )
    assert forest == families.search_trials("randomforest")
    for trials in (forest, boosted):
        assert [trial.number for trial in trials] == list(range(1, 51))
        assert len({str(trial.params) for trial in trials}) >= 25
    assert {trial.params["max_depth"] for trial in boosted} == {3, 6, 9, 12, 15}
    assert all(math.exp(-3) <= trial.params["learning_rate"] <= 1 for trial in boosted)
    assert all(2 <= trial.params["min_samples_split"] <= 14 for trial in forest)


def test_resumed_search_reuses_completed_trials(spark, small_dir, warehouse):
    data = TrainingSet(split_by_customer(cleaned_customers(spark, small_dir)))
    trials = families.search_trials("decisiontree", count=5)
    initial_runs = training.train(
        data, trials[:2], warehouse, Study("search")
    ).collect()
    runs = training.train(data, trials, warehouse, Study("search"))
    assert all(run in runs.collect() for run in initial_runs)
    assert (
        len(warehouse.tree_models.names()),
        len(warehouse.tree_vocabularies.names()),
    ) == (5, 2)

    report = (
        training.build_trial_report(runs, "decisiontree").orderBy("trial").collect()
    )
    assert [
        {name: row[name] for name in t.params} for row, t in zip(report, trials)
    ] == [trial.params for trial in trials]
    assert [row for row in report if row.is_best] == [
        max(report, key=lambda row: row.f1_score)
    ]
    assert {row.tp + row.fp + row.fn + row.tn for row in report} == {
        data.n_rows - data.n_train
    }


@pytest.fixture
def four_trials(monkeypatch):
    """Limit each search to its first four trials without changing how they are sampled."""
    monkeypatch.setattr(
        families, "search_trials", partial(families.search_trials, count=4)
    )

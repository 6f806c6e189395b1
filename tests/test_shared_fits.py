"""Tests that logistic fits on large datasets share data passes and converge to MLlib's solution."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from holdfast.models import curvature, linear
from holdfast.models.linear import LinearLearner
from holdfast.models.training_set import TrainingSet
from holdfast.operators.splitting import split_by_customer


@pytest.fixture(scope="module")
def customers(spark):
    """Build synthetic customers with missing values and one outlier fee."""
    df = spark.range(900, numPartitions=2).selectExpr(
        "id AS row_id",
        "id AS customerid",
        "nullif(string(pmod(hash(id, 1), 4)), '3') AS contract",
        "nullif(string(pmod(hash(id, 5), 6)), '0') AS town",
        "pmod(hash(id, 2), 20) AS tenure",
        "if(id % 4 = 0, null, if(id = 1, 9000d, pmod(hash(id, 3), 400))) AS fee",
    )
    churn = "int(pmod(hash(row_id, 4), 100) < 45 - 2 * tenure + if(contract <=> '1', 30, 0))"
    return TrainingSet(split_by_customer(df.withColumn("churn", expr(churn))))


@pytest.fixture(scope="module")
def by_mllib(customers):
    return dict(LinearLearner(customers).logistic({"c": 7}).model.weights.collect())


def test_subsequent_shared_fit_converges_in_few_iterations(
    customers, by_mllib, monkeypatch
):
    monkeypatch.setattr(linear, "_LEAST_SHARED_ROWS", 500)
    learner = LinearLearner(customers)
    first_fit, second_fit = (learner.logistic({"c": c}) for c in (1, 7))
    assert second_fit.figures["iterations"] - 4 <= first_fit.figures["iterations"] <= 10
    assert dict(second_fit.model.weights.collect()) == pytest.approx(by_mllib, abs=1e-3)


def test_falls_back_to_mllib_when_shared_fit_does_not_converge(
    customers, by_mllib, monkeypatch
):
    monkeypatch.setattr(linear, "_LEAST_SHARED_ROWS", 500)
    monkeypatch.setattr(curvature, "_MAX_PASSES", 2)
    fit = LinearLearner(customers).logistic({"c": 7})
    assert dict(fit.model.weights.collect()) == pytest.approx(by_mllib, abs=1e-3)


def test_converges_with_high_cardinality_feature_excluded_from_hessian(
    customers, monkeypatch
):
    monkeypatch.setattr(linear, "_LEAST_SHARED_ROWS", 500)
    note = expr("if(row_id < 30, hex(row_id), null)")
    training_set = TrainingSet(customers.rows.withColumn("note", note))
    expected_weights = (
        LinearLearner(training_set).logistic({"c": 7}).model.weights.collect()
    )
    monkeypatch.setattr(curvature, "_MOST_NARROW_TERMS", 8)
    monkeypatch.delattr(LinearLearner, "_by_mllib")
    fit = LinearLearner(training_set).logistic({"c": 7})
    assert dict(fit.model.weights.collect()) == pytest.approx(
        dict(expected_weights), abs=1e-3
    )

"""Logistic regression models, stored as ``term``/``weight`` tables and scored with joins."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    get,
    inline,
    lit,
    map_entries,
    map_filter,
    split,
    struct,
    var_pop,
)

from holdfast.columns import FeatureSet
from holdfast.models.curvature import SharedLogisticSolver
from holdfast.models.newton import INTERCEPT, fit_logistic
from holdfast.models.training_set import (
    Fit,
    TrainingSet,
    as_examples,
    fit_classifier,
    is_training,
)
from holdfast.operators.joins import join_statistics_and_values
from holdfast.operators.reshape import (
    aggregate_per_column,
    value_counts,
    pivot_statistics,
)
from holdfast.operators.vectorizing import (
    fit_vocabulary,
    with_term_values,
    sparse_vector,
    term_name,
    vectorize,
)
from holdfast.session import materialize, create_small_df
from holdfast.sources.warehouse import Warehouse

_LEAST_TASK_ROWS = 200_000
# Below this row count, MLlib's extra iterations are cheaper than starting Python workers.
_LEAST_SHARED_ROWS = 100_000
_MAX_ITERATIONS = 500
# The default of 1e-6 stops too early if a feature has an extreme value or separates the classes.
_TOLERANCE = 1e-10
# MLlib stalls on a feature whose sum of squared deviations is nonzero but below this threshold.
_MIN_VARIATION = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model defined by ``weights``, whose terms name its input columns."""

    weights: DataFrame

    def score(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with a churn ``probability`` column added."""
        return linear_probability(rows, self.weights, FeatureSet.of(rows))

    def save(self, warehouse: Warehouse, run_id: str) -> str:
        """Save the weights under ``run_id`` and return their location."""
        warehouse.linear_weights.append(
            self.weights.withColumn("run_id", lit(run_id)), run_id
        )
        return f"{warehouse.linear_weights.folder.path}#{run_id}"


class LinearLearner:
    """Fits logistic models on one training set, reusing its vocabulary and feature vectors."""

    def __init__(self, training: TrainingSet):
        self._training = training
        self._would_stall = _has_near_constant_feature(training)
        rows = training.training_rows
        features = training.features
        self._vocabulary = materialize(fit_vocabulary(rows, features))
        self._shared = None
        self._vectors = None
        self._vectorizing = threading.Lock()
        if training.n_train > _LEAST_SHARED_ROWS and training.has_both_classes:
            self._shared = SharedLogisticSolver(rows, self._vocabulary, features)

    def logistic(self, params: Mapping) -> Fit:
        """Minimize ``c`` times the total log loss plus half the sum of squared weights.

        Large datasets first try the shared solver, which reuses most of its few passes across fits.
        MLlib is next: its iterations are cheap and converge on typical data. If it fails, e.g. due
        to label leakage, fall back to Newton's method, and raise if that does not converge either.
        """
        c = params["c"]
        weights, iterations = (
            self._by_sharing(c) or self._by_mllib(c) or self._by_newton(c)
        )
        weights = materialize(weights)
        holdout_df = self._training.rows.filter(~is_training())
        predictions = linear_probability(holdout_df, weights, self._training.features)
        return Fit(LinearModel(weights), predictions, {"iterations": iterations})

    def _by_sharing(self, c: float) -> tuple[DataFrame, int] | None:
        if not (result := self._shared and self._shared.fit(c)):
            return None
        weights, passes = result
        return self._named(weights[:-1], float(weights[-1])), passes

    def _by_mllib(self, c: float) -> tuple[DataFrame, int] | None:
        if self._would_stall:
            return None
        # MLlib minimizes the mean loss, so divide the penalty by c and by the row count.
        estimator = LogisticRegression(
            regParam=1 / (c * self._training.n_train),
            standardization=False,
            family="binomial",
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        classifier = fit_classifier(estimator, self._laid_out())
        if (iterations := classifier.summary.totalIterations) >= _MAX_ITERATIONS:
            return None
        return (
            self._named(classifier.coefficients.toArray(), classifier.intercept),
            iterations,
        )

    def _laid_out(self) -> DataFrame:
        with self._vectorizing:
            if self._vectors is None:
                encoded = vectorize(
                    self._training.rows, self._vocabulary, self._training.features
                )
                self._vectors = self._training.laid_out(
                    encoded,
                    sparse_vector().alias("features"),
                    least_task_rows=_LEAST_TASK_ROWS,
                )
            return self._vectors

    def _named(self, coefficients: np.ndarray, intercept: float) -> DataFrame:
        weights = with_term_values(self._vocabulary, coefficients, "weight").select(
            "term", "weight"
        )
        intercept_rows = [{"term": INTERCEPT, "weight": intercept}]
        return weights.union(
            create_small_df(
                weights.sparkSession, intercept_rows, "term string, weight double"
            )
        )

    def _by_newton(self, c: float) -> tuple[DataFrame, int]:
        rows = self._training.rows.withColumn("job_id", lit(""))
        param_grid = create_small_df(
            rows.sparkSession, [{"job_id": "", "c": c}], "job_id string, c double"
        )
        result = fit_logistic(as_examples(rows, self._training.features), param_grid)
        converged, passes = result.select("converged", "passes").first()
        if not converged:
            raise ArithmeticError(f"The logistic fit with c = {c} did not converge")
        return result.select(explode("weights").alias("term", "weight")), passes


def linear_probability(
    rows: DataFrame,
    weights: DataFrame,
    features: FeatureSet,
    group: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``probability`` column, using a single model or one model per group.

    Null values and terms without a weight contribute 0. ``extra_cols`` lists additional columns
    of ``weights`` to include, which must be constant within each group.
    """
    parts = split("term", "=", 2)
    terms = weights.withColumns({"column_name": parts[0], "text_value": get(parts, 1)})
    is_category = col("text_value").isNotNull()
    numeric_weights = pivot_statistics(
        terms.filter(~is_category), group, [INTERCEPT, *features.numeric], ["weight"]
    )
    if extra_cols:
        numeric_weights = numeric_weights.join(
            weights.select(*group, *extra_cols).distinct(), list(group)
        )
    category_weights = terms.filter(is_category)
    joined_df = join_statistics_and_values(
        rows, numeric_weights, category_weights, features.text, "weight", group
    )

    contributions = [col(f"{name}_weight") for name in features.text]
    contributions += [col(f"{name}_weight") * col(name) for name in features.numeric]
    logit = sum(
        (coalesce(x, lit(0.0)) for x in contributions), col(f"{INTERCEPT}_weight")
    )
    probability = (1 / (1 + exp(-logit))).alias("probability")
    return joined_df.select(*rows.columns, probability, *extra_cols)


def weights_from_maps(models: DataFrame) -> DataFrame:
    """Explode each ``intercept`` and ``weights`` map into ``(run_id, term, weight)`` rows."""
    intercept_entry = struct(
        lit(INTERCEPT).alias("key"), col("intercept").alias("value")
    )
    feature_entries = map_entries(
        map_filter("weights", lambda term, _: term != INTERCEPT)
    )
    entries = array_append(feature_entries, intercept_entry)
    return models.select("run_id", inline(entries).alias("term", "weight"))


def term_counts(rows: DataFrame, features: FeatureSet) -> DataFrame:
    """Count the rows in which each ``term`` is nonzero, as ``n_rows``."""
    category_counts = value_counts(rows, [], features.text).filter(
        col("text_value").isNotNull()
    )
    numeric_counts = aggregate_per_column(
        rows.withColumn(INTERCEPT, lit(1)),
        [],
        [INTERCEPT, *features.numeric],
        lambda name: [count_if(col(name) != 0).alias("n")],
    )
    return (
        category_counts.select(term_name(), "n")
        .union(numeric_counts)
        .toDF("term", "n_rows")
    )


def _has_near_constant_feature(training: TrainingSet) -> bool:
    """Return whether any numeric feature has a tiny but nonzero variance.

    MLlib divides each feature by its standard deviation and its penalty by the variance. For a
    near-constant feature, the penalty becomes so steep that the solver stalls far from the optimum.
    """
    variance_exprs = [
        var_pop(coalesce(name, lit(0))) for name in training.features.numeric
    ]
    variances = training.training_rows.agg(array(*variance_exprs)).first()[0]
    return any(
        0 < variance * training.n_train < _MIN_VARIATION for variance in variances
    )

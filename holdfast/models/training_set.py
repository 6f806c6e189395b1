"""A labelled dataset prepared once and reused across fits, plus helpers shared by all learners."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, create_map, lit

from holdfast.columns import LABEL, FeatureSet
from holdfast.operators.splitting import TRAIN
from holdfast.session import materialize
from holdfast.sources.warehouse import Warehouse

# Fitting makes many passes, and each task adds fixed overhead per pass. Up to _SMALL_TASKS tasks
# may use the learner's minimum partition size; beyond that, tasks are added only as they fill up.
_SMALL_TASKS = 8
_ROWS_PER_FULL_TASK = 500_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Model(Protocol):
    """A fitted classifier bundled with everything needed to score raw features."""

    def score(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with a churn ``probability`` column."""


class SavableModel(Model, Protocol):
    """A model that is saved individually rather than in bulk with those of other uploads."""

    def save(self, warehouse: Warehouse, run_id: str) -> str:
        """Save the model under ``run_id`` unless it already exists, and return its location."""


@dataclass(frozen=True)
class Fit:
    """A fitted model, its holdout probabilities and its training metrics."""

    model: SavableModel
    holdout: DataFrame
    figures: dict[str, float] = field(default_factory=dict)


class TrainingSet:
    """A dataset with ``row_id``, ``customerid``, ``side``, a 0/1 ``churn`` label and features."""

    def __init__(self, rows: DataFrame, features: FeatureSet | None = None):
        self.features = features or FeatureSet.of(rows)
        self.rows = materialize(rows)
        self.n_rows, self.n_train, self.n_churned = self.rows.agg(
            count("*"),
            count_if(is_training()),
            count_if(is_training() & (col(LABEL) == 1)),
        ).first()

    @property
    def training_rows(self) -> DataFrame:
        """The training split. Raises ``ValueError`` if it is empty."""
        if self.n_train == 0:
            raise ValueError("There are no rows to train on")
        return self.rows.filter(is_training())

    @property
    def has_both_classes(self) -> bool:
        """Whether the training split contains both churners and non-churners."""
        return 0 < self.n_churned < self.n_train

    def laid_out(
        self, encoded_df: DataFrame, *columns: Column, least_task_rows: int
    ) -> DataFrame:
        """Repartition the rows and materialize ``side``, the label and ``columns`` for MLlib.

        Partitioning and sort order depend only on the data. MLlib seeds its sampling per partition,
        so this makes fits reproducible regardless of how the input was partitioned.
        """
        n_partitions = max(
            min(math.ceil(self.n_rows / least_task_rows), _SMALL_TASKS),
            math.ceil(self.n_rows / _ROWS_PER_FULL_TASK),
            1,
        )
        label = col(LABEL).cast("double").alias(LABEL, metadata=_BINARY_LABEL_METADATA)
        partitioned_df = encoded_df.repartition(
            n_partitions, "row_id"
        ).sortWithinPartitions("row_id")
        return materialize(partitioned_df.select("side", label, *columns))


def is_training() -> Column:
    """Return a predicate that selects the training split."""
    return col("side") == TRAIN


def as_examples(rows: DataFrame, features: FeatureSet) -> DataFrame:
    """Pack the feature columns into ``numbers`` and ``texts`` maps so all jobs share a schema."""

    def build_map(names: tuple[str, ...], value_type: str) -> Column:
        entries = [
            expr for name in names for expr in (lit(name), col(name).cast(value_type))
        ]
        return create_map(*entries).cast(f"map<string, {value_type}>")

    return rows.select(
        *rows.drop(*features.names).columns,
        build_map(features.numeric, "double").alias("numbers"),
        build_map(features.text, "string").alias("texts"),
    )


def fit_classifier(estimator: Estimator, vectors_df: DataFrame) -> Transformer:
    """Fit ``estimator`` on the training split of ``vectors_df``."""
    return estimator.setLabelCol(LABEL).fit(vectors_df.filter(is_training()))


def with_probability(classifier: Transformer, vectors_df: DataFrame) -> DataFrame:
    """Replace ``features`` with the predicted ``probability`` of class 1."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return classifier.transform(vectors_df).select(
        *vectors_df.drop("features").columns, probability
    )

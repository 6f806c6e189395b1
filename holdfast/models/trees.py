"""Histogram-based decision trees, random forests and gradient-boosted trees.

Text features are one-hot encoded with an indicator per training value, regardless of cardinality.
Null and unseen text values set no indicator, and null numeric values are treated as 0.
"""

from __future__ import annotations

import json
import math
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Transformer, classification
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from holdfast.columns import LABEL, FeatureSet
from holdfast.models import binning, boosting, nodes
from holdfast.models.binning import Block, Layout
from holdfast.models.ensemble import Ensemble
from holdfast.models.growing import SUBTREE_CELLS, grow
from holdfast.models.nodes import Rows, Rule
from holdfast.models.training_set import Fit, TrainingSet, is_training, with_probability
from holdfast.operators.joins import lookup_values
from holdfast.operators.splitting import HOLDOUT, SEED, customer_bucket
from holdfast.operators.vectorizing import fit_vocabulary, sparse_vector, vectorize
from holdfast.session import (
    materialize,
    ship_library,
    create_small_df,
    materialize_parquet,
)
from holdfast.sources.folders import Folder
from holdfast.sources.warehouse import Warehouse

FOREST_SIZE = 100
MAX_BOOSTING_ROUNDS = 1000
EARLY_STOPPING_ROUNDS = 50
VALIDATION_PERCENT = 20
# Upper limit on the depth of any tree.
MAX_DEPTH = 30
CRITERIA = ("gini", "entropy")
VOCABULARY_SCHEMA = "index int, term string, column_name string, text_value string"

best_round = boosting.best_round

_LEAST_TASK_ROWS = 15_000
_ROWS_PER_FULL_TASK = 1_000_000
_MANIFEST = "model.json"
_TREES = "trees.npz"
_SHARING_LOCK = threading.Lock()
_MLLIB_CLASSIFIERS = {
    model_class.__name__: model_class
    for model_class in (
        classification.DecisionTreeClassificationModel,
        classification.RandomForestClassificationModel,
        classification.GBTClassificationModel,
    )
}


@dataclass(frozen=True)
class TreeModel:
    """A ``classifier`` with the ``vocabulary`` that it was fitted on.

    Models from one hyperparameter search share a vocabulary, saved once as ``vocabulary_name``.
    """

    classifier: Ensemble
    vocabulary: DataFrame
    features: FeatureSet
    vocabulary_name: str

    def score(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with a churn ``probability`` column."""
        ship_library(rows.sparkSession)
        packed_df = rows.select(struct("*").alias("_row"), *self.features.names)
        indexed_df = lookup_values(
            packed_df, self.vocabulary, self.features.text, "index"
        )
        inputs = _inputs(self.features, self.classifier.layout.n_terms)
        return indexed_df.select("_row.*", _probability(self.classifier, inputs))

    def importances(self) -> DataFrame:
        """Return each ``feature``'s share of the impurity decrease and 1-based ``feature_rank``."""
        names = (*self.features.text, *self.features.numeric)
        scores = zip(names, self.classifier.importances().tolist())
        ranked = enumerate(
            sorted(scores, key=lambda pair: (-pair[1], pair[0])), start=1
        )
        return create_small_df(
            self.vocabulary.sparkSession,
            [
                {"feature": f, "importance": score, "feature_rank": i}
                for i, (f, score) in ranked
            ],
            "feature string, importance double, feature_rank int",
        )

    def save(self, warehouse: Warehouse, run_id: str) -> str:
        """Save the model in a folder named after ``run_id`` and return the folder's path."""

        def write_model(path: str) -> None:
            manifest = {"vocabulary": self.vocabulary_name, **asdict(self.features)}
            Folder(warehouse.spark, path).write_bytes(
                _TREES, self.classifier.to_bytes()
            )
            Folder(warehouse.spark, path).write_text(_MANIFEST, json.dumps(manifest))

        with _SHARING_LOCK:
            vocabulary_folder = warehouse.tree_vocabularies / self.vocabulary_name
            vocabulary_folder.publish(self.vocabulary.write.parquet)
        folder = warehouse.tree_models / run_id
        folder.publish(write_model)
        return folder.path

    @classmethod
    def load(cls, warehouse: Warehouse, run_id: str) -> TreeModel | MLlibTreeModel:
        """Load a model written by :meth:`save` or stored in MLlib format."""
        folder = warehouse.tree_models / run_id
        manifest = json.loads(folder.read_text(_MANIFEST))
        vocabulary_folder = warehouse.tree_vocabularies / manifest["vocabulary"]
        vocabulary_df = folder.spark.read.schema(VOCABULARY_SCHEMA).parquet(
            vocabulary_folder.path
        )
        features = FeatureSet(tuple(manifest["text"]), tuple(manifest["numeric"]))
        if model_class := _MLLIB_CLASSIFIERS.get(manifest.get("classifier")):
            return MLlibTreeModel(
                model_class.load((folder / "classifier").path), vocabulary_df, features
            )
        classifier = Ensemble.from_bytes(folder.read_bytes(_TREES))
        return cls(classifier, vocabulary_df, features, manifest["vocabulary"])


@dataclass(frozen=True)
class MLlibTreeModel:
    """Wraps a stored MLlib ``classifier`` so that existing warehouses can still serve it."""

    classifier: Transformer
    vocabulary: DataFrame
    features: FeatureSet

    def score(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with a churn ``probability`` column."""
        packed_df = rows.select(struct("*").alias("_row"), *self.features.names)
        encoded_df = vectorize(packed_df, self.vocabulary, self.features)
        vectors_df = encoded_df.select("_row.*", sparse_vector().alias("features"))
        return with_probability(self.classifier, vectors_df)


class TreeLearner:
    """Fits tree models on one training set, reusing its vocabulary and binned blocks.

    Methods that take a ``param_grid`` yield results as they finish, keyed by index in the grid.
    """

    def __init__(self, training: TrainingSet, task_cells: int = SUBTREE_CELLS):
        spark = training.rows.sparkSession
        features = training.features
        ship_library(spark)
        self._features = features
        self._vocabulary_name = uuid.uuid4().hex
        self._vocabulary = materialize(fit_vocabulary(training.training_rows, features))
        self._term_features = binning.term_features(self._vocabulary, features)
        self._n_train = training.n_train
        self._task_cells = task_cells
        self._binned, self._binning = {}, threading.Lock()

        inputs = _inputs(features, len(self._term_features))
        self._inputs = [f"input_{i}" for i in range(len(inputs))]
        encoded_df = lookup_values(
            training.rows, self._vocabulary, features.text, "index"
        ).select(
            "side",
            col(LABEL).cast("double"),
            bootstrap_draw().alias("draw"),
            (customer_bucket(SEED, "validation") < VALIDATION_PERCENT).alias(
                "validates"
            ),
            *[column.alias(name) for column, name in zip(inputs, self._inputs)],
        )
        n_cores = spark.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(training.n_rows / (n_cores * _ROWS_PER_FULL_TASK))
        n_partitions = min(
            math.ceil(training.n_rows / _LEAST_TASK_ROWS), n_cores * tasks_per_core
        )
        self._rows = materialize_parquet(encoded_df.repartition(n_partitions, "draw"))

    def decision_tree(self, params: Mapping) -> Fit:
        """Fit a decision tree. A row's probability is the churn rate of its leaf."""
        return _single_fit(self.decision_trees([params]))

    def random_forest(self, params: Mapping) -> Fit:
        """Fit a random forest on bootstrap samples. Probabilities are averaged across trees."""
        return _single_fit(self.random_forests([params]))

    def boosted_trees(self, params: Mapping) -> Fit:
        """Fit gradient-boosted trees with log loss, validating on 20% of the training customers.

        Early stopping keeps the trees up to the first round followed by ``patience`` rounds without
        improvement. With too few customers for a validation set, no round after the first can show
        an improvement.
        """
        return _single_fit(self.boosted_models([params]))

    def decision_trees(self, param_grid: Sequence[Mapping]) -> Iterator[dict[int, Fit]]:
        """Fit a :meth:`decision_tree` for each parameter set, sharing passes over the data."""
        (layout, blocks), rules = self._blocks(validating=False), shared_rules(
            param_grid
        )
        tree_nodes = grow(
            blocks, self._n_train, layout, list(rules), _every_row, self._task_cells
        )
        yield {
            i: self._fit_of(
                prune_to_params(param_grid[i], layout, tree_nodes, [tree_id])
            )
            for tree_id, indices in enumerate(rules.values())
            for i in indices
        }

    def random_forests(self, param_grid: Sequence[Mapping]) -> Iterator[dict[int, Fit]]:
        """Fit a :meth:`random_forest` for each parameter set, reusing trees where possible.

        For each criterion, only the forest with the smallest minimum leaf size is grown from
        scratch. The others reuse the splits their rule allows and regrow the remaining subtrees.
        """
        (layout, blocks), tree_ids = self._blocks(validating=False), range(FOREST_SIZE)
        grow_trees = partial(grow, blocks, self._n_train, layout)
        indices_by_rule = shared_rules(param_grid)
        for criterion in CRITERIA:
            criterion_rules = [
                rule for rule in indices_by_rule if rule.criterion == criterion
            ]
            criterion_rules.sort(key=lambda rule: rule.least_leaf)
            base_nodes = None
            for rule_index, target_rule in enumerate(criterion_rules):
                max_depth = max(rule.max_depth for rule in criterion_rules[rule_index:])
                rule = (
                    replace(target_rule, max_depth=max_depth)
                    if base_nodes is None
                    else target_rule
                )
                initial_nodes = (
                    None
                    if base_nodes is None
                    else nodes.prune_for_regrowth(base_nodes, rule)
                )
                rules = [forest_rule(rule, layout)] * FOREST_SIZE
                tree_nodes = grow_trees(
                    rules, nodes.bootstrap, self._task_cells, initial_nodes
                )
                if rule.max_depth == max_depth:
                    base_nodes = tree_nodes
                indices = indices_by_rule[target_rule]
                yield {
                    i: self._fit_of(
                        prune_to_params(param_grid[i], layout, tree_nodes, tree_ids)
                    )
                    for i in indices
                }

    def boosted_models(self, param_grid: Sequence[Mapping]) -> Iterator[dict[int, Fit]]:
        """Fit :meth:`boosted_trees` for each parameter set, running their rounds in lockstep."""
        n_fit_rows = self._rows.filter(is_training() & ~col("validates")).count()
        validating = 0 < n_fit_rows < self._n_train
        n_rows, max_rounds = (
            (n_fit_rows, MAX_BOOSTING_ROUNDS) if validating else (self._n_train, 1)
        )
        layout, blocks = self._blocks(validating)
        for finished in boosting.boost(
            blocks, n_rows, layout, param_grid, max_rounds, self._task_cells
        ):
            yield {
                i: self._fit_of(model, rounds=n) for i, (model, n) in finished.items()
            }

    def _blocks(self, validating: bool) -> tuple[Layout, RDD]:
        """Return the layout and cached training blocks. Validation rows do not affect bin edges."""
        with self._binning:
            if validating not in self._binned:
                train_df, n_text = self._rows.filter(is_training()), len(
                    self._features.text
                )
                train_df = train_df.withColumn(
                    "validates", col("validates") & lit(validating)
                )
                edges = binning.fit_bin_edges(
                    train_df.filter("NOT validates"), self._inputs[n_text:]
                )
                layout = Layout(self._term_features, n_text, edges)
                self._binned[validating] = layout, binning.build_blocks(
                    train_df, self._inputs, layout
                )
            return self._binned[validating]

    def _fit_of(self, classifier: Ensemble, **figures: float) -> Fit:
        model = TreeModel(
            classifier, self._vocabulary, self._features, self._vocabulary_name
        )
        holdout_df = self._rows.filter(col("side") == HOLDOUT)
        scored_df = holdout_df.select(
            "side", LABEL, _probability(classifier, self._inputs)
        )
        return Fit(model, scored_df, figures)


def bootstrap_draw() -> Column:
    """Return the seeded hash that determines a row's count in each tree's bootstrap sample."""
    return xxhash64(lit(SEED), lit("bootstrap"), "row_id")


def split_choice(params: Mapping) -> tuple[int, str]:
    """Return the parameters that affect split selection. The others are only stopping criteria."""
    if (criterion := params["criterion"].lower()) not in CRITERIA:
        raise ValueError(
            f"Choose a criterion from {CRITERIA}, not {params['criterion']!r}"
        )
    return params["min_samples_leaf"], criterion


def shared_rules(param_grid: Sequence[Mapping]) -> dict[Rule, list[int]]:
    """Group grid indices under the fewest growth rules, so each group is pruned from one tree."""
    rules = {}
    for split_key in dict.fromkeys(map(split_choice, param_grid)):
        indices = [
            i
            for i, params in enumerate(param_grid)
            if split_choice(params) == split_key
        ]
        max_depth = max(param_grid[i]["max_depth"] for i in indices)
        rules[Rule(min(max_depth, MAX_DEPTH), *split_key)] = indices
    return rules


def forest_rule(rule: Rule, layout: Layout) -> Rule:
    """Return ``rule`` with each node subsampling the square root of the number of features.

    If based on the indicator count instead, a node would mostly see rare values of the
    highest-cardinality feature.
    """
    return replace(rule, share=layout.width**-0.5)


def prune_to_params(
    params: Mapping, layout: Layout, tree_nodes: np.ndarray, tree_ids: Sequence[int]
) -> Ensemble:
    """Build the ensemble for ``params`` by pruning trees grown with their shared rule."""
    pruned_nodes = nodes.prune_trees(
        tree_nodes, tree_ids, params["max_depth"], params["min_samples_split"]
    )
    return Ensemble(layout, pruned_nodes)


def _every_row(block: Block, _: int) -> Rows:
    return Rows(block.slots, np.ones_like(block.label), block.label)


def _single_fit(results: Iterator[dict[int, Fit]]) -> Fit:
    (fits,) = results
    return fits[0]


def _inputs(features: FeatureSet, n_terms: int) -> list[Column]:
    """Build the inputs to :meth:`Layout.slots`. Text features must already be indexed."""
    terms = [coalesce(col(f"{name}_index"), lit(n_terms)) for name in features.text]
    return terms + [
        coalesce(col(name).cast("double"), lit(0.0)) for name in features.numeric
    ]


def _probability(classifier: Ensemble, inputs: Sequence[Column | str]) -> Column:
    @arrow_udf("double")
    def predict_probability(*columns: pa.Array) -> pa.Array:
        slots = classifier.layout.slots(
            [column.to_numpy() for column in columns], len(columns[0])
        )
        return pa.array(classifier.probability(slots))

    return predict_probability(*(inputs or [lit(0)])).alias("probability")

"""Tests for histogram-based trees: MLlib parity, consistency across partitionings, pass counts."""

from __future__ import annotations

import tracemalloc
import uuid
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.sql.functions import expr

from holdfast.models import binning, boosting, families, growing, trees
from holdfast.models import nodes as tree_nodes
from holdfast.models.training_set import TrainingSet, fit_classifier, with_probability
from holdfast.models.trees import TreeLearner, TreeModel
from holdfast.operators.splitting import SEED, customer_bucket, split_by_customer
from holdfast.operators.vectorizing import fit_vocabulary, sparse_vector, vectorize
from holdfast.session import materialize


@pytest.fixture(scope="module")
def customers(spark):
    """Build synthetic customers who churn more with short tenure, high fees or contract "1"."""
    df = spark.range(900, numPartitions=2).selectExpr(
        "id AS row_id",
        "id AS customerid",
        "nullif(string(pmod(hash(id, 1), 5)), '4') AS contract",
        "pmod(hash(id, 2), 20) AS tenure",
        "if(id % 4 = 0, null, double(pmod(hash(id, 3), 400) - 100)) AS fee",
    )
    risk = "45 - 2 * tenure + nvl(fee, 0) / 8 + if(contract <=> '1', 30, 0)"
    churn = expr(f"int(pmod(hash(row_id, 4), 100) < {risk})")
    return TrainingSet(split_by_customer(df.withColumn("churn", churn)))


@pytest.fixture(scope="module")
def learner(customers):
    return TreeLearner(customers)


@pytest.fixture(scope="module")
def vectors(customers):
    vocabulary = materialize(
        fit_vocabulary(customers.training_rows, customers.features)
    )
    encoded_df = vectorize(customers.rows, vocabulary, customers.features)
    is_validation = (
        customer_bucket(SEED, "validation") < trees.VALIDATION_PERCENT
    ).alias("validates")
    vector = sparse_vector().alias("features")
    return customers.laid_out(encoded_df, vector, is_validation, least_task_rows=1000)


def tree_params(max_depth, min_samples_split, min_samples_leaf, criterion="gini"):
    names = ("max_depth", "min_samples_split", "min_samples_leaf", "criterion")
    return dict(zip(names, (max_depth, min_samples_split, min_samples_leaf, criterion)))


def held_out(scored_df):
    return sorted(
        row.probability for row in scored_df.filter("side = 'holdout'").collect()
    )


def shape(fit):
    """Return sorted node summaries for order-independent model comparison."""
    nodes = fit.model.classifier.nodes
    split = np.where(nodes["child"] > 0, nodes["low"], -1)
    return sorted(zip(nodes["tree"], nodes["depth"], nodes["n"], nodes["total"], split))


@contextmanager
def counted_jobs(spark):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield job_ids
    sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def test_decision_tree_search_shares_passes_and_matches_mllib(spark, learner, vectors):
    (batch,) = families.batch_trials(families.search_trials("decisiontree"))
    param_sets = [tree_params(4, 2, 10), tree_params(9, 2, 3, "entropy")]
    learner.decision_tree(param_sets[0])
    with counted_jobs(spark) as job_ids:
        (fits,) = learner.decision_trees(param_sets + [trial.params for trial in batch])
    assert len(fits) == 52 and len(job_ids) <= 1
    for i, params in enumerate(param_sets):
        estimator = DecisionTreeClassifier(
            maxDepth=params["max_depth"],
            minInstancesPerNode=params["min_samples_leaf"],
            impurity=params["criterion"],
        )
        expected = held_out(
            with_probability(fit_classifier(estimator, vectors), vectors)
        )
        assert held_out(fits[i].holdout) == pytest.approx(expected)


def test_pruned_forest_matches_standalone_fit(spark, learner):
    shallow_params = tree_params(3, 12, 2)
    deep_params = tree_params(7, 2, 2)
    standalone = learner.random_forest(shallow_params)
    with counted_jobs(spark) as job_ids:
        (fits,) = learner.random_forests([shallow_params, deep_params])
    assert len(job_ids) <= 1 and shape(fits[0]) == shape(standalone) != shape(fits[1])
    assert sum(depth == 0 for _, depth, *_ in shape(standalone)) == 100


def test_batching_covers_each_trial_once_in_few_batches():
    trials = families.search_trials("randomforest") + families.search_trials(
        "boostedtrees"
    )
    batches = families.batch_trials(trials)
    assert sorted(trials.index(trial) for batch in batches for trial in batch) == list(
        range(100)
    )
    assert len(batches) <= 29 and all(
        len({t.family for t in batch}) == 1 for batch in batches
    )


def test_boosting_matches_mllib_without_refitting(spark, learner, vectors):
    params = {
        "max_depth": 2,
        "learning_rate": 0.3,
        "min_child_weight": 9.5,
        "patience": 2,
    }
    fit = learner.boosted_trees(params)
    estimator = GBTClassifier(
        maxIter=fit.figures["rounds"], maxDepth=2, stepSize=0.3, minInstancesPerNode=10
    )
    expected = with_probability(
        fit_classifier(estimator, vectors.filter("NOT validates")), vectors
    )
    assert fit.figures["rounds"] == sum(depth == 0 for _, depth, *_ in shape(fit)) > 1
    assert held_out(fit.holdout) == pytest.approx(held_out(expected))


def test_boosted_trials_share_passes_and_stop_independently(
    spark, learner, monkeypatch
):
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    param_sets = [
        {
            "max_depth": depth,
            "learning_rate": rate,
            "min_child_weight": 5,
            "patience": 1,
        }
        for depth, rate in ((9, 1.0), (2, 0.4), (3, 0.6))
    ]
    standalone = learner.boosted_trees(param_sets[1])
    with counted_jobs(spark) as job_ids:
        fits = {
            i: fit
            for batch in learner.boosted_models(param_sets)
            for i, fit in batch.items()
        }
    rounds = [fits[i].figures["rounds"] for i in range(3)]
    assert shape(fits[1]) == shape(standalone) and rounds[0] < rounds[1]
    assert len(job_ids) <= 3 * (max(rounds) + 1)


def test_distributed_forest_matches_single_task_fit(
    customers, learner, warehouse, monkeypatch
):
    params = tree_params(9, 2, 5)
    single_task_fit = learner.random_forest(params)
    monkeypatch.setattr(trees, "_LEAST_TASK_ROWS", 450)
    monkeypatch.setattr(growing, "_MOST_COLLECTED_COUNTS", 20_000)
    monkeypatch.setattr(growing, "_TERMS_PER_PIECE", 4)
    distributed_fit = TreeLearner(customers, task_cells=1200).random_forest(params)
    assert shape(distributed_fit) == shape(single_task_fit)
    distributed_fit.model.save(warehouse, "run")
    loaded_model = TreeModel.load(warehouse, "run")
    assert held_out(loaded_model.score(customers.rows)) == held_out(
        single_task_fit.holdout
    )


def test_feature_importances_match_mllib(learner, vectors):
    model = learner.decision_tree(tree_params(5, 2, 10)).model
    estimator = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=10)
    *contracts, fee, tenure = fit_classifier(
        estimator, vectors
    ).featureImportances.toArray()
    assert model.classifier.importances() == pytest.approx(
        [sum(contracts), tenure, fee]
    )
    actual = {row.feature: row.importance for row in model.importances().collect()}
    assert actual == pytest.approx(
        {"contract": sum(contracts), "fee": fee, "tenure": tenure}
    )


def test_high_cardinality_column_uses_one_slot_per_row():
    n_ids = 100_000
    layout = binning.Layout(
        np.array([1] + [0] * n_ids), 1, binning.compute_bin_edges(np.arange(3))[None]
    )
    slots = layout.slots(
        [np.array([1, n_ids, n_ids + 1]), np.array([-1.0, 1.0, 7.0])], 3
    )
    assert slots.tolist() == [[32, n_ids + 31, n_ids + 32], [0, 1, 2]]


def test_build_histogram_avoids_per_cell_allocation():
    n_rows = 20_000
    width = 40
    rng = np.random.default_rng(1)
    layout = binning.Layout(np.arange(width), 0, np.tile(np.arange(31.0), (width, 1)))
    slots = layout.slots(rng.integers(0, 32, (width, n_rows)), n_rows)
    weight = rng.integers(1, 4, n_rows, np.uint8)
    label = rng.integers(0, 2, n_rows, np.uint8)
    rows = tree_nodes.Rows(slots, weight, label)
    node_idx = rng.integers(0, 2, n_rows)
    rule = tree_nodes.Rule(3, 1, "gini")
    seeds = tree_nodes.init_roots(2)["seed"]
    tracemalloc.start()
    histogram = tree_nodes.build_histogram(layout, rule, seeds, rows, node_idx)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * slots.size
    keys = (slots + node_idx * layout.n_slots).ravel()
    assert histogram.keys.tolist() == np.unique(keys).tolist()
    for sums, node_totals, values in zip(
        histogram.sums, histogram.whole, (weight, weight * label)
    ):
        assert (
            sums.tolist()
            == np.bincount(keys, np.tile(values, width))[histogram.keys].tolist()
        )
        assert node_totals.tolist() == np.bincount(node_idx, values).tolist()


@pytest.mark.parametrize("splits_per_lookup", [0, 1000])
def test_columnar_leaf_assignment_matches_row_wise_traversal(
    splits_per_lookup, monkeypatch
):
    monkeypatch.setattr(tree_nodes, "_SPLITS_PER_LOOKUP", splits_per_lookup)
    n_rows, rng = 500, np.random.default_rng(2)
    layout = binning.Layout(np.array([0, 0, 0, 1]), 1, np.arange(31.0)[None])
    slots = layout.slots(
        [rng.choice([0, 1, 2, 4], n_rows), rng.integers(0, 32, n_rows)], n_rows
    )
    rows = tree_nodes.Rows(slots, np.ones(n_rows), rng.integers(0, 2, n_rows))
    rule = tree_nodes.Rule(7, 1, "gini")
    node_idx = np.zeros(n_rows, np.intp)
    nodes = tree_nodes.grow_to_completion(
        layout, rule, tree_nodes.init_roots(1), rows, node_idx
    )
    leaves = np.flatnonzero(nodes["child"] == 0)[::2]
    matched, leaf_idx = tree_nodes.LeafPaths(nodes, leaves).follow(
        0, rows._replace(target=np.arange(n_rows))
    )
    expected = enumerate(tree_nodes.Router(nodes).descend(slots, 0, 7))
    assert sorted(zip(matched.target, leaves[leaf_idx])) == [
        (r, leaf) for r, leaf in expected if leaf in leaves
    ]


def test_deep_boosting_grows_small_subtrees_in_batches(customers, learner, monkeypatch):
    params = {
        "max_depth": 12,
        "learning_rate": 0.5,
        "min_child_weight": 3,
        "patience": 1,
    }
    single_task_fit = learner.boosted_trees(params)
    batch_sizes = []
    original_graft = growing._grafted

    def graft_spy(nodes, subtrees):
        batch_sizes.extend(len(leaves) for leaves, _ in subtrees)
        return original_graft(nodes, subtrees)

    monkeypatch.setattr(growing, "_grafted", graft_spy)
    distributed_fit = TreeLearner(customers, task_cells=600).boosted_trees(params)
    assert max(batch_sizes) > 1 and shape(distributed_fit) == shape(single_task_fit)


def test_forests_warm_start_from_fit_with_smaller_min_leaf_size(
    customers, learner, monkeypatch
):
    param_sets = [tree_params(5, 2, 1), tree_params(3, 2, 4), tree_params(9, 6, 7)]
    param_sets.append(tree_params(6, 2, 14))
    expected = [shape(learner.random_forest(params)) for params in param_sets]
    cold_starts = []

    def grow_spy(*args):
        cold_starts.append(not any(args[6:]))
        return growing.grow(*args)

    monkeypatch.setattr(trees, "grow", grow_spy)
    batches = TreeLearner(customers, task_cells=1200).random_forests(param_sets)
    fits = {i: fit for batch in batches for i, fit in batch.items()}
    assert [shape(fits[i]) for i in range(4)] == expected
    assert cold_starts == [True, False, False, False]


def test_boosting_checks_losses_only_when_early_stopping_is_possible(
    learner, monkeypatch
):
    params = {
        "max_depth": 2,
        "learning_rate": 0.6,
        "min_child_weight": 5,
        "patience": 8,
    }
    loss_histories = []
    best_round = boosting.best_round

    def best_round_spy(losses, patience):
        loss_histories.append(list(losses))
        return best_round(losses, patience)

    monkeypatch.setattr(boosting, "best_round", best_round_spy)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 3)
    rounds = learner.boosted_trees(params).figures["rounds"]
    losses = loss_histories[-1]
    assert rounds == best_round(losses, 8) == len(losses) - 8
    assert all(n - best_round(losses[:n], 8) < 8 for n in range(1, len(losses)))
    assert len(loss_histories[0]) == 9 and len(loss_histories) <= rounds


def test_unbalanced_tree_does_not_need_one_pass_per_level(spark, learner):
    # Each split isolates one town, so the remaining node stays large.
    n_rows, width = 40_000, 40
    layout = binning.Layout(
        np.r_[[0] * 100, 1:width], 1, np.full((width - 1, 31), np.inf)
    )
    town = np.arange(n_rows) % 100
    slots = layout.slots([town, *np.zeros((width - 1, n_rows))], n_rows)
    block = binning.Block(slots, (town < 12).astype(np.uint8), None, n_rows)
    blocks = spark.sparkContext.parallelize([block], 1)
    rules = [tree_nodes.Rule(15, 1, "gini")]
    with counted_jobs(spark) as job_ids:
        nodes = growing.grow(
            blocks, n_rows, layout, rules, trees._every_row, learner._task_cells
        )
    assert len(job_ids) <= 2 and nodes["depth"].max() == 12
    assert sorted(nodes["n"][nodes["child"] == 0]) == [400] * 12 + [35_200]


def test_shallow_boosting_uses_two_passes_per_round(
    spark, customers, learner, monkeypatch
):
    params = {
        "max_depth": 3,
        "learning_rate": 0.1,
        "min_child_weight": 1,
        "patience": 50,
    }
    monkeypatch.setattr(trees, "MAX_BOOSTING_ROUNDS", 12)
    monkeypatch.setattr(boosting, "best_round", lambda losses, _: len(losses))
    (batched_fits,) = learner.boosted_models([params, {**params, "max_depth": 5}])
    monkeypatch.setattr(trees, "_LEAST_TASK_ROWS", 450)
    distributed_learner = TreeLearner(customers, task_cells=600)
    distributed_learner._blocks(validating=True)
    with counted_jobs(spark) as job_ids:
        standalone = distributed_learner.boosted_trees(params)
    assert standalone.figures["rounds"] == 12 and shape(standalone) == shape(
        batched_fits[0]
    )
    assert len(job_ids) <= 2 * 12 + 4

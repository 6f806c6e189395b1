"""Tests that the optimized path for shallow boosted trees matches the general implementation."""

from __future__ import annotations

import numpy as np
import pytest

from holdfast.models import boosting, shallow
from holdfast.models.binning import Block, Layout, compute_bin_edges
from holdfast.models.nodes import Router
from holdfast.session import ship_library

ROUNDS = 4


def make_synthetic_blocks(n_towns):
    """Build a feature layout and customer blocks with missing values in both categorical features.

    One block has only validation rows, and another has only training rows.
    """
    rng = np.random.default_rng(3)
    n_terms = n_towns + 5
    n_rows = 3000
    plan = rng.choice([1, 2, 3, n_terms], n_rows)
    town = rng.choice([*range(5, n_terms, 7), n_terms - 1, n_terms], n_rows)
    fee = rng.normal(size=n_rows)
    tenure = rng.integers(0, 9, n_rows)
    edges = np.array([compute_bin_edges(fee), compute_bin_edges(tenure)])
    layout = Layout(np.r_[2, 0, 0, 0, 3, [1] * n_towns], 2, edges)
    risk = fee - tenure / 3 + 2 * (plan == 2) + 5 * (town == n_terms - 1)
    label = (risk > rng.logistic(size=n_rows)).astype(np.uint8)
    slots = layout.slots([plan, town, fee, tenure], n_rows)
    block_specs = (0, 2000, 1700), (2000, 2300, 0), (2300, 3000, 700)
    return layout, [
        Block(slots[:, a:b].copy(), label[a:b], None, n) for a, b, n in block_specs
    ]


def boosted(spark, layout, blocks, depth, leaf=1):
    ship_library(spark)
    params = {
        "max_depth": depth,
        "learning_rate": 0.2,
        "min_child_weight": leaf,
        "patience": 50,
    }
    blocks_rdd = spark.sparkContext.parallelize(blocks, len(blocks) + 1)
    n_fitted = sum(block.n_fitted for block in blocks)
    (results,) = boosting.boost(
        blocks_rdd, n_fitted, layout, [params], ROUNDS, task_cells=100
    )
    return results[0][0]


@pytest.mark.parametrize(
    ("depth", "leaf", "n_towns"), [(1, 1, 20), (3, 1, 300), (4, 250, 20), (3, 5000, 20)]
)
def test_pairwise_histograms_match_level_wise_growth(
    spark, monkeypatch, depth, leaf, n_towns
):
    layout, blocks = make_synthetic_blocks(n_towns)
    monkeypatch.setattr(boosting, "_MOST_PENDING", 2)
    monkeypatch.setattr(shallow, "_MOST_COLLECTED_SUMS", 50_000)
    pairwise = boosted(spark, layout, blocks, depth, leaf)
    monkeypatch.setattr(shallow, "MAX_DEPTH", 0)
    assert (
        pairwise.nodes.tolist()
        == boosted(spark, layout, blocks, depth, leaf).nodes.tolist()
    )


def test_pairwise_histograms_are_disabled_for_large_vocabulary():
    assert shallow.SlotEncoder.if_few(make_synthetic_blocks(300)[0])
    assert shallow.SlotEncoder.if_few(make_synthetic_blocks(50_000)[0]) is None


def test_shallow_boosted_tree_scores_match_row_wise_traversal(spark):
    layout, blocks = make_synthetic_blocks(300)
    model = boosted(spark, layout, blocks, depth=4)
    slots = blocks[0].slots
    nodes = model.nodes
    roots = np.flatnonzero(model.nodes["depth"] == 0)
    leaves = [nodes[Router(nodes).descend(slots, root, 4)] for root in roots]
    margin = sum(leaf["total"] / leaf["n"] for leaf in leaves)
    assert len(roots) == ROUNDS
    assert model.probability(slots).tolist() == ((1 + np.tanh(margin)) / 2).tolist()

"""Gradient boosting on log loss, training multiple hyperparameter sets in shared passes.

The first tree fits the labels encoded as -1 and 1; later trees fit the negative gradient of the
loss. Row margins for each active model are cached with their block, so the cost of a round does
not grow with the number of earlier rounds. Validation losses are cached too, and collected only
when a model could stop. Re-caching costs far more than evaluating a few shallow trees, so those
are buffered as pending and applied in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from holdfast.models import shallow
from holdfast.models.binning import Block, Layout
from holdfast.models.ensemble import Ensemble
from holdfast.models.growing import grow, prepare_worker
from holdfast.models.nodes import VARIANCE, Rows, Rule, joined, leaf_means, extract_tree

# Minimum relative decrease in validation loss for a round to count as an improvement.
_MIN_GAIN = 1e-4
# Gradients are quantized to this step so that their sums do not depend on row order.
_GRADIENT_STEP = 2.0**-30
# Counts only rounds that re-cache the margins, since only those extend the RDD lineage.
_ROUNDS_PER_CHECKPOINT = 25
_MOST_PENDING = 8

# Trees not yet applied to the cached margins, keyed by active model.
_PendingTrees = Mapping[int, Sequence[np.ndarray]]


class _BoostingState(NamedTuple):
    """A block with each model's row margins and per-round total validation loss."""

    block: Block
    margins: dict[int, np.ndarray]
    losses: dict[int, np.ndarray]


def boost(
    blocks: RDD,
    n_rows: int,
    layout: Layout,
    param_sets: Sequence[Mapping],
    max_rounds: int,
    task_cells: int,
) -> Iterator[dict[int, tuple[Ensemble, int]]]:
    """Train one boosted model per parameter set, yielding models as they finish.

    Each yielded dict maps an index in ``param_sets`` to the ensemble and its best round.
    """
    rules = [
        Rule(p["max_depth"], math.ceil(p["min_child_weight"]), VARIANCE)
        for p in param_sets
    ]
    active = list(range(len(param_sets)))
    trees = [[] for _ in param_sets]
    patience = [max(p["patience"], 1) for p in param_sets]
    # The earliest round in which each model could stop, given the losses collected so far.
    earliest_stop = [min(1 + n_rounds, max_rounds) for n_rounds in patience]
    is_shallow = all(rule.max_depth <= shallow.MAX_DEPTH for rule in rules)
    # Multiple models amortize the fixed overhead of a pass; a single model cannot.
    encoder = (
        shallow.SlotEncoder.if_few(layout) if is_shallow and len(rules) == 1 else None
    )
    grower = encoder and shallow.ShallowTreeGrower(layout, encoder, rules[0])
    state, prev_state, pending, n_cached = (
        blocks.map(partial(_init_state, encoder)),
        None,
        {},
        0,
    )
    try:
        for round_num in range(1, max_rounds + 1):
            pending = {model: pending.get(model, ()) for model in active}
            sample = partial(_gradients, dict(pending))
            if grower:
                nodes = grower.tree(state, sample)
            else:
                nodes = grow(
                    state,
                    n_rows,
                    layout,
                    [rules[m] for m in active],
                    sample,
                    task_cells,
                )
            if prev_state is not None:
                prev_state.unpersist()
                prev_state = None
            if round_num > 1:
                learning_rates = np.array(
                    [param_sets[model]["learning_rate"] for model in active]
                )
                nodes["total"] *= learning_rates[nodes["tree"]]
            for tree, model in enumerate(active):
                trees[model].append(
                    new_tree := extract_tree(nodes, tree, round_num - 1)
                )
                pending[model] += (encoder.of_nodes(new_tree) if encoder else new_tree,)
            could_stop = round_num >= min(earliest_stop[model] for model in active)
            if (
                is_shallow
                and not could_stop
                and len(pending[active[0]]) < _MOST_PENDING
            ):
                continue

            prev_state, state = state, state.map(partial(_advance_state, pending))
            state.persist(StorageLevel.MEMORY_AND_DISK)
            pending, n_cached = {}, n_cached + 1
            if n_cached % _ROUNDS_PER_CHECKPOINT == 0:
                state.checkpoint()
            if not could_stop:
                continue

            finished = {}
            for model, losses in zip(active, _mean_validation_losses(state)):
                best = best_round(losses, patience[model])
                earliest_stop[model] = min(best + patience[model], max_rounds)
                if round_num >= earliest_stop[model]:
                    finished[model] = (
                        Ensemble(layout, joined(trees[model][:best]), True),
                        best,
                    )
                    trees[model].clear()
            prev_state.unpersist()
            if finished:
                yield finished
            if not (active := [model for model in active if model not in finished]):
                return
    finally:
        state.unpersist()
        if prev_state is not None:
            prev_state.unpersist()


def best_round(losses: Sequence[float], patience: int) -> int:
    """Return the best round (1-based), stopping after ``patience`` rounds without improvement."""
    best = 0
    for index, loss in enumerate(losses):
        if index - best > max(patience, 1):
            break
        if losses[best] - loss >= _MIN_GAIN * max(loss, 0.01):
            best = index
    return best + 1


def _init_state(codes: shallow.SlotEncoder | None, block: Block) -> _BoostingState:
    slots = codes.of_slots(block.slots) if codes else block.slots
    return _BoostingState(block._replace(slots=slots, draws=None), {}, {})


def _gradients(
    pending: _PendingTrees,
    state: _BoostingState,
    tree: int = 0,
    places: np.ndarray | None = None,
) -> Rows:
    """Return rows with the targets for an active model's next tree.

    Uses the row indices in ``places`` if given, otherwise all training rows in the block.
    """
    (block, margins, _), model = state, list(pending)[tree]

    def select_rows(values: np.ndarray) -> np.ndarray:
        return (
            values[..., : block.n_fitted]
            if places is None
            else values.take(places, axis=-1)
        )

    slots = select_rows(block.slots)
    target = 2.0 * select_rows(block.label) - 1
    if margins or pending[model]:
        cached_margin = select_rows(margins[model]) if margins else 0
        margin = sum(
            (leaf_means(nodes, slots) for nodes in pending[model]), cached_margin
        )
        gradient = 2 * (target - np.tanh(margin))
        target = np.rint(gradient / _GRADIENT_STEP) * _GRADIENT_STEP
    return Rows(slots, np.ones(len(target), np.uint8), target)


def _advance_state(pending: _PendingTrees, state: _BoostingState) -> _BoostingState:
    block, margins, losses = state.block, {}, {}
    validation_rows = slice(block.n_fitted, None)
    sign = 2.0 * block.label[validation_rows] - 1

    prepare_worker()
    for model, trees in pending.items():
        margin = state.margins.get(model, 0)
        new_losses = []
        for nodes in trees:
            margin = margin + leaf_means(nodes, block.slots)
            new_losses.append(
                2 * np.logaddexp(0, -2 * sign * margin[validation_rows]).sum()
            )
        margins[model], losses[model] = margin, np.append(
            state.losses.get(model, []), new_losses
        )
    return _BoostingState(block, margins, losses)


def _mean_validation_losses(state: RDD) -> list[list[float]]:
    """Return each active model's mean validation loss for every round so far."""

    def get_block_totals(state: _BoostingState) -> tuple[int, np.ndarray]:
        block, _, losses = state
        return len(block.label) - block.n_fitted, np.array(list(losses.values()))

    n_validation, sums = state.map(get_block_totals).reduce(
        lambda a, b: (a[0] + b[0], a[1] + b[1])
    )
    return (sums / max(n_validation, 1)).tolist()

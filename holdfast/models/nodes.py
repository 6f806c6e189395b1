"""Decision trees stored as a flat node array, and the operations a task runs on its block of rows.

Each node stores the weighted count ``n`` of its training rows and the ``total`` of their targets.
A row is routed to ``child + 1`` if its slot in ``column`` is between ``low`` and ``high``
inclusive, and to ``child`` otherwise. Leaves have ``child == 0``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from holdfast.models.binning import BINS, Block, Layout
from holdfast.operators.splitting import SEED

NODE = np.dtype(
    [(name, "i4") for name in ("tree", "depth", "child", "column", "low", "high")]
    + [("seed", "u8"), ("n", "f8"), ("total", "f8"), ("gain", "f8")]
)
VARIANCE = "variance"
# Maximum node count for a tree to be treated as small.
SMALL_TREE_NODES = 31

_SPLIT = np.dtype(
    [(name, "i4") for name in ("low", "high")]
    + [(name, "f8") for name in ("gain", "n", "total", "right_n", "right_total")]
)
_POISSON = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_EXACT_SAMPLING_MAX_TERMS = 64
# Evaluating this many splits on whole columns costs as much as one per-row split lookup.
_SPLITS_PER_LOOKUP = 16


@dataclass(frozen=True)
class Rule:
    """Tree growth hyperparameters. ``share`` is the fraction of terms sampled at each node."""

    max_depth: int
    least_leaf: int
    criterion: str
    share: float = 1.0


class Rows(NamedTuple):
    """A tree's training rows: feature ``slots``, sample weights and targets."""

    slots: np.ndarray
    weight: np.ndarray
    target: np.ndarray

    def take(self, places: np.ndarray) -> Rows:
        """Return the rows at the indices in ``places``."""
        return Rows(*(array.take(places, axis=-1) for array in self))

    @classmethod
    def joined(cls, parts: Sequence[Rows]) -> Rows:
        """Concatenate the rows of all ``parts``."""
        return cls(*(np.concatenate(arrays, axis=-1) for arrays in zip(*parts)))


class Histogram(NamedTuple):
    """Weight and target totals, per (node, slot) key in ``sums`` and per node in ``whole``."""

    keys: np.ndarray
    sums: np.ndarray
    whole: np.ndarray

    def plus(self, other: Histogram) -> Histogram:
        """Merge two histograms, summing the entries with matching keys."""
        keys = np.concatenate([self.keys, other.keys])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        sums = np.hstack([self.sums, other.sums]).take(order, axis=1)
        starts = _run_starts(keys)
        return Histogram(
            keys[starts], np.add.reduceat(sums, starts, 1), self.whole + other.whole
        )


class Router:
    """Routes rows through the trees, one level at a time."""

    def __init__(self, nodes: np.ndarray):
        is_leaf = nodes["child"] == 0
        self._child = np.where(is_leaf, np.arange(len(nodes)), nodes["child"])
        self._column = nodes["column"].astype(np.intp)
        self._low = nodes["low"].copy()
        self._high = np.where(is_leaf, -1, nodes["high"])

    def descend(
        self, slots: np.ndarray, node_idx: np.ndarray | int, levels: int
    ) -> np.ndarray:
        """Return each row's node index after descending ``levels`` levels from ``node_idx``."""
        row_idx = np.arange(slots.shape[1])
        flat_slots = slots.ravel()
        for _ in range(levels):
            slot = flat_slots.take(self._column.take(node_idx) * len(row_idx) + row_idx)
            goes_right = (slot >= self._low.take(node_idx)) & (
                slot <= self._high.take(node_idx)
            )
            node_idx = self._child.take(node_idx) + goes_right
        return np.broadcast_to(node_idx, row_idx.shape)


class LeafPaths:
    """Finds the rows that reach the given ``leaves``. ``own`` lists them by tree, ascending."""

    def __init__(self, nodes: np.ndarray, leaves: np.ndarray):
        self.own = _group_by_tree(nodes, leaves)
        self._forks = {}
        self._depths = {}
        ancestors_by_tree = _group_by_tree(nodes, _ancestors(nodes, leaves))
        for tree, tree_leaves in self.own.items():
            ancestors = ancestors_by_tree.get(tree, tree_leaves[:0])
            depth = nodes["depth"][tree_leaves].max()
            if len(ancestors) <= _SPLITS_PER_LOOKUP * depth:
                splits = nodes[ancestors][["child", "column", "low", "high"]].tolist()
                self._forks[tree] = list(zip(ancestors.tolist(), splits))
            else:
                self._depths[tree] = depth
        if self._depths:
            self._router = Router(nodes)
            self._places = np.full(len(nodes), -1)
            for tree_leaves in self.own.values():
                self._places[tree_leaves] = np.arange(len(tree_leaves))

    def follow(self, tree: int, rows: Rows) -> tuple[Rows, np.ndarray]:
        """Return the ``rows`` that reach a leaf in ``own[tree]``, and each row's leaf position."""
        if tree in self._depths:
            leaf_pos = self._places.take(
                self._router.descend(rows.slots, tree, self._depths[tree])
            )
            row_idx = np.flatnonzero(leaf_pos >= 0)
            return rows.take(row_idx), leaf_pos.take(row_idx)
        if not self._forks[tree]:
            return rows, np.zeros(len(rows.weight), np.intp)
        node_masks = {tree: True}
        for node, (child, column, low, high) in self._forks[tree]:
            mask = node_masks.pop(node)
            slot = rows.slots[column]
            goes_right = (slot >= low) & (slot <= high) & mask
            node_masks[child], node_masks[child + 1] = mask ^ goes_right, goes_right
        rows_by_leaf = [
            np.flatnonzero(node_masks[leaf]) for leaf in self.own[tree].tolist()
        ]
        leaf_pos = np.repeat(
            np.arange(len(rows_by_leaf)), [len(indices) for indices in rows_by_leaf]
        )
        return rows.take(np.concatenate(rows_by_leaf)), leaf_pos


def init_roots(count: int) -> np.ndarray:
    """Create ``count`` trees, each with only a root node."""
    nodes = np.zeros(count, NODE)
    nodes["tree"] = np.arange(count)
    nodes["seed"] = _splitmix64(np.arange(count, dtype=np.uint64) + (SEED << 32))
    return nodes


def joined(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node arrays, offsetting their child indices."""
    nodes = np.concatenate(parts)
    sizes = np.array([len(part) for part in parts])
    nodes["child"] += (nodes["child"] > 0) * np.repeat(np.cumsum(sizes) - sizes, sizes)
    return nodes


def extract_tree(nodes: np.ndarray, tree: int, new_tree_id: int = 0) -> np.ndarray:
    """Extract one tree into a standalone node array."""
    node_idx = np.flatnonzero(nodes["tree"] == tree)
    tree_nodes = nodes[node_idx]
    tree_nodes["tree"], tree_nodes["child"] = new_tree_id, np.searchsorted(
        node_idx, tree_nodes["child"]
    )
    return tree_nodes


def find_leaves(nodes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return each row's leaf in a single tree. Small trees evaluate all splits on whole columns."""
    if len(nodes) > SMALL_TREE_NODES:
        return Router(nodes).descend(slots, 0, nodes["depth"].max())
    node_idx = np.zeros(slots.shape[1], np.uint8)
    splits = nodes[["child", "column", "low", "high"]]
    for node, (child, column, low, high) in enumerate(splits.tolist()):
        if child:
            goes_right = (slots[column] >= low) & (slots[column] <= high)
            node_idx += (node_idx == node).view(np.uint8) * (
                goes_right.view(np.uint8) + (child - node)
            )
    return node_idx


def leaf_means(nodes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the mean target of each row's leaf in a single tree."""
    return (nodes["total"] / nodes["n"]).take(find_leaves(nodes, slots))


def bootstrap(block: Block, tree: int) -> Rows:
    """Draw a tree's Poisson bootstrap sample, seeded per row to be independent of partitioning."""
    weight = _POISSON[
        (_splitmix64(block.draws.view(np.uint64) + tree) >> 48).view(np.int64)
    ]
    return Rows(block.slots, weight, block.label).take(np.flatnonzero(weight > 0))


def build_histogram(
    layout: Layout, rule: Rule, seeds: np.ndarray, rows: Rows, leaf_pos: np.ndarray
) -> Histogram:
    """Aggregate ``rows`` by node and slot. ``leaf_pos`` maps each row to its node in ``seeds``."""
    offsets = leaf_pos * layout.n_slots
    size = len(seeds) * layout.n_slots
    unique_keys = None
    if size > 4 * rows.slots.size:
        unique_keys, keys = np.unique(rows.slots + offsets, return_inverse=True)
        size = len(unique_keys)
        feature_keys = keys.reshape(rows.slots.shape)
    else:
        feature_keys = (offsets + slots for slots in rows.slots)
    # Complex values sum weight and target together; looping by feature keeps its keys in cache.
    pairs = np.empty(len(leaf_pos), complex)
    acc = np.zeros(size, complex)
    pairs.real, pairs.imag = rows.weight, rows.weight * rows.target
    for keys in feature_keys:
        np.add.at(acc, keys, pairs)
    nonempty = np.flatnonzero(acc.real > 0)
    keys = nonempty if unique_keys is None else unique_keys[nonempty]
    acc = acc.take(nonempty)
    sums = np.array([acc.real, acc.imag])
    node = keys // layout.n_slots
    terms = layout.terms.take(keys - node * layout.n_slots)
    sampled = np.flatnonzero(_is_term_sampled(layout, rule, seeds, node, terms))
    node_totals = (
        np.array([np.bincount(node, x, len(seeds)) for x in sums]) / layout.width
    )
    return Histogram(keys[sampled], sums.take(sampled, axis=1), node_totals)


def find_best_splits(layout: Layout, rule: Rule, counts: Histogram) -> np.ndarray:
    """Return each node's highest-gain split, the first on ties. A gain of 0 means no split."""
    splits = np.zeros(counts.whole.shape[1], _SPLIT)
    splits["n"], splits["total"] = counts.whole
    node, slot = np.divmod(counts.keys, layout.n_slots)
    term = layout.terms[slot]
    parent = counts.whole.take(node, axis=1)
    is_numeric = np.isin(term, layout.numeric_terms)
    starts = _run_starts(node * layout.n_terms + term)
    cumulative = np.cumsum(counts.sums, axis=1)
    cumulative -= np.repeat(
        (cumulative - counts.sums)[:, starts], np.diff(starts, append=len(node)), 1
    )
    right = np.where(is_numeric, parent - cumulative, counts.sums)
    smaller_child_n = np.minimum(right[0], parent[0] - right[0])
    valid = np.flatnonzero(smaller_child_n >= max(rule.least_leaf, 1))
    gain = _impurity_gain(
        rule.criterion, parent.take(valid, axis=1), right.take(valid, axis=1)
    )

    max_gain = np.zeros(len(splits))
    np.maximum.at(max_gain, node[valid], gain)
    best = valid[gain == max_gain[node[valid]]]
    best = best[_run_starts(node[best])]
    node_idx = node[best]
    last_bin = layout.first_slots(term[best]) + BINS - 1
    splits["gain"] = max_gain
    splits["low"][node_idx] = slot[best] + is_numeric[best]
    splits["high"][node_idx] = np.where(is_numeric[best], last_bin, slot[best])
    splits["right_n"][node_idx], splits["right_total"][node_idx] = right[:, best]
    return splits


def apply_splits(
    layout: Layout, nodes: np.ndarray, node_idx: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Split the nodes at ``node_idx`` that have positive gain, appending children in pairs."""
    has_gain = splits["gain"] > 0
    first_child = len(nodes)
    parents = node_idx[has_gain]
    accepted = splits[has_gain]
    nodes = np.concatenate([nodes, np.repeat(nodes[parents], 2)])
    children = nodes[first_child:]
    children["depth"] += 1
    children["seed"] = _splitmix64(
        children["seed"] + np.tile(np.uint64([1, 2]), len(accepted))
    )
    for name in ("n", "total"):
        nodes[name][node_idx] = splits[name]
        children[name][0::2] = accepted[name] - accepted[f"right_{name}"]
        children[name][1::2] = accepted[f"right_{name}"]
    for name in ("low", "high", "gain"):
        nodes[name][parents] = accepted[name]
    nodes["column"][parents] = layout.features[layout.terms[accepted["low"]]]
    nodes["child"][parents] = first_child + 2 * np.arange(len(accepted))
    return nodes


def grow_to_completion(
    layout: Layout, rule: Rule, nodes: np.ndarray, rows: Rows, node_idx: np.ndarray
) -> np.ndarray:
    """Fully grow equal-depth leaves from all their ``rows``. ``node_idx`` is each row's leaf."""
    leaves, leaf_pos = np.arange(len(nodes)), node_idx
    while True:
        histogram = build_histogram(layout, rule, nodes["seed"][leaves], rows, leaf_pos)
        first_child = len(nodes)
        nodes = apply_splits(
            layout, nodes, leaves, find_best_splits(layout, rule, histogram)
        )
        leaves = first_child + np.flatnonzero(can_split(rule, nodes[first_child:]))
        if not len(leaves):
            return nodes
        rows, leaf_pos = select_rows_in_leaves(
            leaves, len(nodes), rows, Router(nodes).descend(rows.slots, node_idx, 1)
        )
        node_idx = leaves[leaf_pos]


def can_split(rule: Rule, leaves: np.ndarray) -> np.ndarray:
    """Return a mask of the leaves that meet the depth, size and impurity conditions to split."""
    n, total = leaves["n"], leaves["total"]
    is_impure = (rule.criterion == VARIANCE) | ((0 < total) & (total < n))
    return (leaves["depth"] < rule.max_depth) & (n >= 2 * rule.least_leaf) & is_impure


def select_rows_in_leaves(
    leaves: np.ndarray, n_nodes: int, rows: Rows, node_idx: np.ndarray
) -> tuple[Rows, np.ndarray]:
    """Return the rows whose ``node_idx`` is in ``leaves``, and each row's leaf position."""
    pos_by_node = np.full(n_nodes, -1)
    pos_by_node[leaves] = np.arange(len(leaves))
    leaf_pos = pos_by_node.take(node_idx)
    row_idx = np.flatnonzero(leaf_pos >= 0)
    return (
        (rows, leaf_pos)
        if len(row_idx) == len(leaf_pos)
        else (rows.take(row_idx), leaf_pos.take(row_idx))
    )


def prune_trees(
    nodes: np.ndarray, roots: Sequence[int], max_depth: int, min_samples_split: int
) -> np.ndarray:
    """Prune the trees at ``roots`` as if grown with ``max_depth`` and ``min_samples_split``.

    Sibling leaves that predict the same class are merged.
    """
    depth = nodes["depth"].copy()
    predicts_churn = 2 * nodes["total"] > nodes["n"]
    child = np.where(depth < max_depth, nodes["child"], 0)
    for level in reversed(range(depth.max())):
        parents = np.flatnonzero((depth == level) & (child > 0))
        left, right = child[parents], child[parents] + 1
        child[
            parents[
                (child[left] == 0)
                & (child[right] == 0)
                & (predicts_churn[left] == predicts_churn[right])
            ]
        ] = 0
    child[nodes["n"] < min_samples_split] = 0
    return _extract_reachable(nodes, roots, child)[0]


def prune_for_regrowth(nodes: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """Prune trees to a stricter ``rule``, returning the remaining nodes and the leaves to regrow.

    A best split stays optimal among fewer candidates, so it is kept if both children are large enough.
    """
    child = np.where(nodes["depth"] < rule.max_depth, nodes["child"], 0)
    n = nodes["n"]
    parents = np.flatnonzero(child > 0)
    is_invalid_split = np.zeros(len(nodes), bool)
    is_invalid_split[parents] = (
        np.minimum(n[child[parents]], n[child[parents] + 1]) < rule.least_leaf
    )
    child[is_invalid_split] = 0
    pruned, is_reachable = _extract_reachable(
        nodes, np.flatnonzero(nodes["depth"] == 0), child
    )
    for name in ("column", "low", "high", "gain"):
        pruned[name][pruned["child"] == 0] = 0
    leaves = np.flatnonzero(is_invalid_split[is_reachable] & can_split(rule, pruned))
    return pruned, leaves[np.argsort(pruned["tree"][leaves], kind="stable")]


def _extract_reachable(
    nodes: np.ndarray, roots: Sequence[int], child: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reindexed nodes reachable from ``roots`` via ``child``, and their input mask."""
    is_reachable = np.zeros(len(nodes), bool)
    frontier = np.array(roots)
    while len(frontier):
        is_reachable[frontier] = True
        left = child[frontier][child[frontier] > 0]
        frontier = np.concatenate([left, left + 1])
    reachable = nodes[is_reachable]
    reachable["child"] = np.where(child > 0, np.cumsum(is_reachable)[child] - 1, 0)[
        is_reachable
    ]
    reachable["tree"] = np.searchsorted(nodes["tree"][list(roots)], reachable["tree"])
    return reachable, is_reachable


def _ancestors(nodes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return the indices of all ancestors of ``leaves``, with parents before children."""
    parent = np.full(len(nodes), -1)
    internal_idx = np.flatnonzero(nodes["child"] > 0)
    parent[nodes["child"][internal_idx]] = parent[nodes["child"][internal_idx] + 1] = (
        internal_idx
    )
    is_ancestor = np.zeros(len(nodes), bool)
    frontier = parent[leaves]
    while len(frontier := frontier[frontier >= 0]):
        is_ancestor[frontier] = True
        frontier = parent[frontier]
    return np.flatnonzero(is_ancestor)


def _group_by_tree(nodes: np.ndarray, places: np.ndarray) -> dict[int, np.ndarray]:
    places = places[np.lexsort((places, nodes["tree"][places]))]
    tree_ids = nodes["tree"][places]
    starts = _run_starts(tree_ids)
    return dict(zip(tree_ids[starts].tolist(), np.split(places, starts[1:])))


def _is_term_sampled(
    layout: Layout, rule: Rule, seeds: np.ndarray, node: np.ndarray, term: np.ndarray
) -> np.ndarray:
    """Test if a node samples a term. With few terms, the sample size is exact (rounded up)."""
    sample_size = math.ceil(rule.share * layout.n_terms)
    is_term = term < layout.n_terms
    if sample_size >= layout.n_terms:
        return is_term
    if layout.n_terms > _EXACT_SAMPLING_MAX_TERMS:
        threshold = (sample_size << 64) // layout.n_terms
    else:
        hashes = _splitmix64(
            seeds[:, None] - np.arange(layout.n_terms, dtype=np.uint64)
        )
        threshold = np.sort(hashes)[node, sample_size]
    return is_term & (_splitmix64(seeds[node] - term.astype(np.uint64)) < threshold)


def _impurity_gain(criterion: str, parent: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = parent - right
    left_fraction = left[0] / parent[0]
    right_fraction = right[0] / parent[0]
    if criterion == VARIANCE:
        return (
            left_fraction
            * right_fraction
            * (left[1] / left[0] - right[1] / right[0]) ** 2
        )

    def impurity(n: np.ndarray, n_churned: np.ndarray) -> np.ndarray:
        p_neg, p_pos = (n - n_churned) / n, n_churned / n
        if criterion == "gini":
            return 1 - p_neg * p_neg - p_pos * p_pos
        return -sum(
            p * (np.log(np.where(p > 0, p, 1)) / math.log(2)) for p in (p_neg, p_pos)
        )

    return (
        impurity(*parent)
        - left_fraction * impurity(*left)
        - right_fraction * impurity(*right)
    )


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=-1) != 0)


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    bits = bits * 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)

"""Distributed training of many trees at once over cached blocks of rows.

Each pass over the blocks grows all trees by one level: tasks build histograms by node and slot,
which are then merged per tree. In deep trees the histograms would soon be larger than the data, so
once a node's rows fit in a single task, they are shuffled there and the subtree is grown locally.
Sums are exact and random draws depend only on the row or node, so the trees are independent of
how the data is partitioned.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
from pyspark import RDD

from holdfast.models import nodes as tree_nodes
from holdfast.models.binning import Layout
from holdfast.models.nodes import Histogram, LeafPaths, Rows, Rule

# Maximum cells (rows x features) for growing a whole tree or a subtree in a single task.
TASK_CELLS = 1_000_000
SUBTREE_CELLS = 4_000_000

# Up to this depth, a level has so few nodes that histograms are cheaper to shuffle than rows.
_SHALLOW_DEPTH = 8
_TERMS_PER_PIECE = 50_000
_MOST_COLLECTED_COUNTS = 1_000_000
_COUNTS_PER_PARTITION = 2_000_000
_CELLS_PER_PARTITION = 32_000_000
_SCRATCH_BYTES = 16 << 20

# Takes a block and a tree index, and returns that tree's training rows from the block.
RowSampler = Callable[[object, int], Rows]


def grow(
    blocks: RDD,
    n_rows: int,
    layout: Layout,
    rules: Sequence[Rule],
    sample: RowSampler,
    task_cells: int,
    begun: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Grow one tree per rule on ``n_rows`` training rows and return the nodes.

    To resume partially grown trees, pass ``begun`` as their nodes and their splittable leaves,
    with the leaves ordered by tree.
    """
    roots = tree_nodes.init_roots(len(rules))
    local_leaves = []
    roots["n"] = n_rows
    nodes, leaves = begun or (roots, np.arange(len(rules)))
    max_depths = np.array([rule.max_depth for rule in rules])
    while len(leaves):
        depth = nodes["depth"][leaves]
        max_depth = max_depths[nodes["tree"][leaves]]
        prefer_local = (depth == 0) | (
            max_depth > np.maximum(depth + 2, _SHALLOW_DEPTH)
        )
        prefer_local |= begun is not None
        max_cells = np.where(depth == 0, min(task_cells, TASK_CELLS), task_cells)
        is_local = prefer_local & (nodes["n"][leaves] * layout.width <= max_cells)
        local_leaves += leaves[is_local].tolist()
        leaves, first_child = leaves[~is_local], len(nodes)
        if len(leaves):
            splits = _find_level_splits(blocks, layout, rules, sample, nodes, leaves)
            nodes = tree_nodes.apply_splits(layout, nodes, leaves, splits)
        is_splittable = [
            tree_nodes.can_split(rules[leaf["tree"]], leaf)
            for leaf in nodes[first_child:]
        ]
        leaves = first_child + np.flatnonzero(is_splittable)
    if not local_leaves:
        return nodes
    subtrees = _grow_subtrees(
        blocks, layout, rules, sample, nodes, np.array(local_leaves), task_cells
    )
    # Reset the counts first, since no subtree is returned for a root with an empty sample.
    nodes["n"][local_leaves] = 0
    return _grafted(nodes, subtrees)


@cache
def prepare_worker() -> None:
    """Reduce the overhead of the thousands of short tasks in a fit. Runs once per process.

    Freezing the GC stops the collection after each task from rescanning imported modules. Freeing
    one large array makes the allocator reuse smaller arrays' memory rather than return it to the OS.
    """
    gc.collect()
    gc.freeze()
    np.empty(_SCRATCH_BYTES, np.uint8)


def _find_level_splits(
    blocks: RDD,
    layout: Layout,
    rules: Sequence[Rule],
    sample: RowSampler,
    nodes: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Find the best split for each of ``leaves``, evaluating large vocabularies in chunks."""
    n_chunks = layout.n_terms // _TERMS_PER_PIECE + 1
    paths = LeafPaths(nodes, leaves)
    seeds = {
        tree: nodes["seed"][tree_leaves] for tree, tree_leaves in paths.own.items()
    }

    def build_histograms(partition: Iterable) -> Iterator[tuple[int, Histogram]]:
        for tree, rows, leaf_idx in _route_rows(partition, sample, paths):
            hist = tree_nodes.build_histogram(
                layout, rules[tree], seeds[tree], rows, leaf_idx
            )
            chunk_ids = layout.terms[hist.keys % layout.n_slots] // _TERMS_PER_PIECE
            for chunk in range(n_chunks):
                indices = np.flatnonzero(chunk_ids == chunk)
                chunk_hist = Histogram(
                    hist.keys[indices], hist.sums.take(indices, axis=1), hist.whole
                )
                yield tree * n_chunks + chunk, chunk_hist

    def evaluate_splits(
        partials: Iterable[tuple[int, Histogram]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for key, hist in _merge_histograms(partials):
            yield key, tree_nodes.find_best_splits(layout, rules[key // n_chunks], hist)

    partials = blocks.mapPartitions(
        lambda partition: _merge_histograms(build_histograms(partition))
    )
    trees = np.unique(nodes["tree"][leaves])
    n_counts = len(leaves) * layout.n_slots
    if n_counts * blocks.getNumPartitions() <= _MOST_COLLECTED_COUNTS:
        splits = dict(evaluate_splits(partials.collect()))
    else:
        n_counts = min(n_counts, nodes["n"][leaves].sum() * layout.width)
        n_tasks = _task_count(
            blocks, len(trees) * n_chunks, n_counts / _COUNTS_PER_PARTITION
        )
        splits = (
            partials.partitionBy(n_tasks).mapPartitions(evaluate_splits).collectAsMap()
        )
    candidates = np.hstack(
        [[splits[t * n_chunks + c] for c in range(n_chunks)] for t in trees]
    )
    return candidates[candidates["gain"].argmax(axis=0), np.arange(len(leaves))]


def _grow_subtrees(
    blocks: RDD,
    layout: Layout,
    rules: Sequence[Rule],
    sample: RowSampler,
    nodes: np.ndarray,
    leaves: np.ndarray,
    task_cells: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Shuffle the rows of ``leaves`` to tasks and grow their subtrees to completion locally.

    Small leaves of the same tree are batched together. Returns each batch with its subtree nodes.
    """
    paths = LeafPaths(nodes, leaves)
    batches = []
    spans = defaultdict(list)
    for tree, tree_leaves in paths.own.items():
        cell_offsets = (
            np.cumsum(nodes["n"][tree_leaves]) - nodes["n"][tree_leaves]
        ) * layout.width
        _, starts = np.unique(cell_offsets // max(task_cells / 4, 1), return_index=True)
        for start, stop in pairwise([*starts.tolist(), len(tree_leaves)]):
            spans[tree].append((len(batches), start, stop))
            batches.append(tree_leaves[start:stop])
    batch_roots = [nodes[batch] for batch in batches]

    def key_rows_by_batch(partition: Iterable) -> Iterator[tuple[int, tuple]]:
        for tree, rows, leaf_idx in _route_rows(partition, sample, paths):
            sizes = np.bincount(leaf_idx, minlength=len(paths.own[tree]))
            order = np.argsort(
                leaf_idx.astype(np.min_scalar_type(len(sizes))), kind="stable"
            )
            row_offsets = np.append(0, np.cumsum(sizes))
            for key, start, stop in spans[tree]:
                if len(row_indices := order[row_offsets[start] : row_offsets[stop]]):
                    yield key, (sizes[start:stop], _pack_rows(rows.take(row_indices)))

    def grow_batches(
        partition: Iterable[tuple[int, tuple]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        prepare_worker()
        parts_by_batch = defaultdict(list)
        for key, part in partition:
            parts_by_batch[key].append(part)
        for key, parts in parts_by_batch.items():
            roots, rows = batch_roots[key], Rows.joined(
                [_unpack_rows(*packed) for _, packed in parts]
            )
            leaf_idx = np.concatenate(
                [np.repeat(np.arange(len(roots)), sizes) for sizes, _ in parts]
            )
            yield key, tree_nodes.grow_to_completion(
                layout, rules[roots["tree"][0]], roots, rows, leaf_idx
            )

    n_cells = nodes["n"][leaves].sum() * layout.width
    n_tasks = _task_count(blocks, len(batches), n_cells / _CELLS_PER_PARTITION)
    subtrees = (
        blocks.mapPartitions(key_rows_by_batch)
        .partitionBy(n_tasks)
        .mapPartitions(grow_batches)
        .collectAsMap()
    )
    return [(batches[key], subtrees[key]) for key in sorted(subtrees)]


def _route_rows(
    blocks: Iterable, sample: RowSampler, paths: LeafPaths
) -> Iterator[tuple[int, Rows, np.ndarray]]:
    """Route rows to the leaves in ``paths``.

    For each block and tree, yields the tree index, the rows that reach those leaves, and each
    row's leaf position.
    """
    prepare_worker()
    for block in blocks:
        for tree in paths.own:
            yield tree, *paths.follow(tree, sample(block, tree))


def _merge_histograms(
    partials: Iterable[tuple[int, Histogram]],
) -> Iterable[tuple[int, Histogram]]:
    totals = {}
    for key, hist in partials:
        totals[key] = totals[key].plus(hist) if key in totals else hist
    return totals.items()


def _pack_rows(rows: Rows) -> tuple:
    """Encode each feature's slots as offsets from its minimum, which usually fit in one byte."""
    min_slots = rows.slots.min(axis=1, keepdims=True)
    offsets = [
        column.astype(np.min_scalar_type(column.max()))
        for column in rows.slots - min_slots
    ]
    return min_slots, offsets, rows.weight, rows.target


def _unpack_rows(
    min_slots: np.ndarray, offsets: list, weight: np.ndarray, target: np.ndarray
) -> Rows:
    return Rows(np.array(offsets, min_slots.dtype) + min_slots, weight, target)


def _grafted(
    nodes: np.ndarray, subtrees: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    parts, n_nodes = [nodes], len(nodes)
    for leaves, subtree_nodes in subtrees:
        subtree_nodes = subtree_nodes.copy()
        subtree_nodes["child"][subtree_nodes["child"] > 0] += n_nodes - len(leaves)
        nodes[leaves] = subtree_nodes[: len(leaves)]
        parts.append(subtree_nodes[len(leaves) :])
        n_nodes += len(subtree_nodes) - len(leaves)
    return np.concatenate(parts)


def _task_count(blocks: RDD, n_keys: int, estimated_tasks: float) -> int:
    parallelism = blocks.context.defaultParallelism
    return min(n_keys, parallelism * max(math.ceil(estimated_tasks / parallelism), 1))

"""Train successive shallow trees on the same rows with a few low-cost passes over the data.

One pass sums the targets for every pair of slots (histogram bins). This gives the histogram on both
sides of any split, and therefore two tree levels. Deeper levels use histogram subtraction: only the
smaller sibling is aggregated, and the other is derived from the parent. Sums are exact, so the
trees match those from :func:`growing.grow`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import combinations

import numpy as np
from pyspark import RDD

from holdfast.models import nodes as tree_nodes
from holdfast.models.binning import Layout
from holdfast.models.growing import prepare_worker
from holdfast.models.nodes import Histogram, Rows, Rule

# Maximum depth at which a tree is considered shallow.
MAX_DEPTH = 4

# Above these limits, pairwise aggregation costs more than the pass it saves.
_MAX_FEATURES = 12
_MAX_PAIRS = 250_000
_MOST_COLLECTED_SUMS = 4_000_000

# Returns an item's training rows, optionally only those at the indices in ``places``.
# The item's ``block`` holds encoded slots.
RowSampler = Callable[..., Rows]


class SlotEncoder:
    """Encodes each feature's slots (``own``) as zero-based codes that usually fit in a byte."""

    def __init__(self, layout: Layout):
        features = layout.features[layout.terms[:-1]]
        self.n_slots = layout.n_slots
        self.own = [
            np.flatnonzero(np.append(features == f, True)) for f in range(layout.width)
        ]

    @classmethod
    def if_few(cls, layout: Layout) -> SlotEncoder | None:
        """Return an encoder, or ``None`` if there are no slot pairs or too many to aggregate."""
        if not 2 <= layout.width <= _MAX_FEATURES:
            return None
        return encoder if (encoder := cls(layout)).n_pairs <= _MAX_PAIRS else None

    @property
    def n_pairs(self) -> int:
        """The number of possible code pairs, summed over all feature pairs."""
        return sum(
            len(first) * len(second) for first, second in combinations(self.own, 2)
        )

    def of_slots(self, slots: np.ndarray) -> np.ndarray:
        """Encode an ``(n_features, n_rows)`` array of slots as codes."""
        dtype = np.min_scalar_type(max(map(len, self.own)) - 1)
        all_slots = np.arange(self.n_slots)
        lookups = [
            feature_slots.searchsorted(all_slots).astype(dtype)
            for feature_slots in self.own
        ]
        return np.array([lookup.take(column) for lookup, column in zip(lookups, slots)])

    def of_nodes(self, nodes: np.ndarray) -> np.ndarray:
        """Return a copy of ``nodes`` with split bounds converted from slots to codes."""
        nodes, node_slots = nodes.copy(), [
            self.own[column] for column in nodes["column"]
        ]
        for bound in ("low", "high"):
            nodes[bound] = [
                slots.searchsorted(slot)
                for slots, slot in zip(node_slots, nodes[bound])
            ]
        return nodes

    def tables(self, sums: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Split the last axis of ``sums`` into one code-by-code table per feature pair."""
        tables, stop = {}, 0
        for first, second in combinations(range(len(self.own)), 2):
            shape = len(self.own[first]), len(self.own[second])
            start, stop = stop, stop + shape[0] * shape[1]
            tables[first, second] = sums[..., start:stop].reshape(
                sums.shape[:-1] + shape
            )
        return tables


class ShallowTreeGrower:
    """Grows trees with one ``rule``. Targets may vary, but rows must be fixed and have weight 1."""

    def __init__(self, layout: Layout, codes: SlotEncoder, rule: Rule):
        self._layout = layout
        self._codes = codes
        self._rule = rule
        self._weights = None

    def tree(self, items: RDD, sample: RowSampler) -> np.ndarray:
        """Grow a tree on the rows that ``sample`` extracts from ``items`` and return its nodes."""
        layout = self._layout
        codes = self._codes
        rule = self._rule

        def sum_by_pair(field: str) -> np.ndarray:
            return _aggregate_sums(
                items, partial(_pair_sums, codes, sample, field), codes.n_pairs
            )

        if self._weights is None:
            self._weights = sum_by_pair("weight")
        tables = codes.tables(np.array([self._weights, sum_by_pair("target")]))
        nodes, leaves = tree_nodes.init_roots(1), np.arange(1)
        sums = {0: _between(codes, tables, 0, 0, layout.n_slots)}
        while True:
            histogram = _build_histogram(layout, [sums[leaf] for leaf in leaves])
            first_child = len(nodes)
            splits = tree_nodes.find_best_splits(layout, rule, histogram)
            parents = leaves[splits["gain"] > 0]
            nodes = tree_nodes.apply_splits(layout, nodes, leaves, splits)
            leaves = first_child + np.flatnonzero(
                tree_nodes.can_split(rule, nodes[first_child:])
            )
            if not len(leaves):
                return nodes
            left = nodes["child"][parents]
            if first_child == 1:
                root_split = nodes[["column", "low", "high"]][0].tolist()
                children = left + 1
                child_sums = [_between(codes, tables, *root_split)]
            else:
                children = left + (nodes["n"][left + 1] < nodes["n"][left])
                sum_partition = partial(
                    _leaf_sums, codes, sample, codes.of_nodes(nodes), children.tolist()
                )
                child_sums = _aggregate_sums(
                    items, sum_partition, 2 * len(children) * layout.n_slots
                )
            for parent, child, sibling, totals in zip(
                parents, children, 2 * left + 1 - children, child_sums
            ):
                sums[child], sums[sibling] = totals, sums[parent] - totals


def _aggregate_sums(items: RDD, count: Callable, n_sums: int) -> np.ndarray:
    partition_sums = items.mapPartitions(count)
    fits_on_driver = n_sums * items.getNumPartitions() <= _MOST_COLLECTED_SUMS
    return (partition_sums.reduce if fits_on_driver else partition_sums.treeReduce)(
        np.add
    )


def _pair_sums(
    codes: SlotEncoder, sample: RowSampler, field: str, items: Iterable
) -> Iterator[np.ndarray]:
    """Sum ``field`` over a partition's rows for every pair of codes."""
    prepare_worker()
    sums = np.zeros(codes.n_pairs)
    tables = codes.tables(sums)
    dtype = np.min_scalar_type(max(table.size for table in tables.values()))
    for rows in map(sample, items):
        columns = rows.slots.astype(dtype)
        values = getattr(rows, field).astype(float)
        for (first, second), table in tables.items():
            keys = columns[first] * table.shape[1] + columns[second]
            np.add.at(table.ravel(), keys.astype(np.intp), values)
    yield sums


def _leaf_sums(
    codes: SlotEncoder,
    sample: RowSampler,
    nodes: np.ndarray,
    leaves: list[int],
    items: Iterable,
) -> Iterator[np.ndarray]:
    """Sum a partition's weights and targets by slot for each leaf in ``leaves``."""
    prepare_worker()
    sums = np.zeros((len(leaves), 2, codes.n_slots))
    for item in items:
        leaf_ids = tree_nodes.find_leaves(
            nodes, item.block.slots[:, : item.block.n_fitted]
        )
        row_indices = np.flatnonzero(
            np.any([leaf_ids == leaf for leaf in leaves], axis=0)
        )
        rows = sample(item, places=row_indices)
        leaf_positions = np.searchsorted(leaves, np.arange(len(nodes)))
        leaf_positions = leaf_positions.take(leaf_ids.take(row_indices))
        for slots, column in zip(codes.own, rows.slots):
            keys = leaf_positions * len(slots) + column
            size = len(leaves) * len(slots)
            for stat_index, values in enumerate((None, rows.target)):
                sums[:, stat_index, slots] += np.bincount(keys, values, size).reshape(
                    -1, len(slots)
                )
    yield sums


def _between(
    codes: SlotEncoder, tables: Mapping, column: int, low: int, high: int
) -> np.ndarray:
    """Sum weights and targets by slot for rows whose slot in ``column`` is in ``[low, high]``."""
    sums = np.zeros((2, codes.n_slots))
    column_slots = codes.own[column]
    in_range = (column_slots >= low) & (column_slots <= high)
    for other_column, slots in enumerate(codes.own):
        if other_column != column:
            table = tables[min(column, other_column), max(column, other_column)]
            table_slice = (table if column < other_column else table.swapaxes(1, 2))[
                :, in_range
            ]
            sums[:, slots] += table_slice.sum(axis=1)
    sums[:, column_slots[in_range]] += table_slice.sum(axis=2)
    return sums


def _build_histogram(layout: Layout, node_sums: list[np.ndarray]) -> Histogram:
    sums = np.stack(node_sums, axis=1)
    keys = np.flatnonzero((sums[0] > 0) & (layout.terms < layout.n_terms))
    return Histogram(
        keys, sums.reshape(2, -1).take(keys, axis=1), sums.sum(axis=2) / layout.width
    )

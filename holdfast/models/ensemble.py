"""Fitted tree ensembles and their feature layout: scoring, importances and serialization."""

from __future__ import annotations

import io
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np

from holdfast.models.binning import Layout
from holdfast.models.nodes import (
    SMALL_TREE_NODES,
    NODE,
    Router,
    leaf_means,
    extract_tree,
)

_STORED_FIELDS = [name for name in NODE.names if name != "seed"]


@dataclass(frozen=True)
class Ensemble:
    """A tree or forest that averages leaf probabilities, or sums leaf margins if ``boosted``."""

    layout: Layout
    nodes: np.ndarray
    boosted: bool = False

    def probability(self, slots: np.ndarray) -> np.ndarray:
        """Predict the churn probability for each row."""
        if trees := self._small_boosted_trees:
            total = sum(leaf_means(nodes, slots) for nodes in trees)
        else:
            router, values, trees = self._walk
            total = sum(
                values.take(router.descend(slots, root, depth)) for root, depth in trees
            )
        return (1 + np.tanh(total)) / 2 if self.boosted else total / len(trees)

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over trees with splits."""
        splits = self.nodes[self.nodes["child"] > 0]
        decrease = splits["gain"] * splits["n"]
        normalized = decrease / np.bincount(splits["tree"], decrease)[splits["tree"]]
        feature_totals = np.bincount(splits["column"], normalized, self.layout.width)
        return feature_totals / (feature_totals.sum() or 1)

    def to_bytes(self) -> bytes:
        """Serialize the ensemble as a compressed NumPy archive of plain arrays."""
        buffer = io.BytesIO()
        fields = {name: self.nodes[name] for name in _STORED_FIELDS}
        np.savez_compressed(
            buffer, boosted=self.boosted, **asdict(self.layout), **fields
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Ensemble:
        """Deserialize an ensemble written by :meth:`to_bytes`."""
        with np.load(io.BytesIO(content)) as archive:
            nodes = np.zeros(len(archive["tree"]), NODE)
            for name in _STORED_FIELDS:
                nodes[name] = archive[name]
            layout = Layout(
                archive["features"], int(archive["n_text"]), archive["edges"]
            )
            return cls(layout, nodes, bool(archive["boosted"]))

    @cached_property
    def _small_boosted_trees(self) -> list[np.ndarray]:
        """A boosted model's trees if all are small, since those are faster to score one by one."""
        if (
            not self.boosted
            or (sizes := np.bincount(self.nodes["tree"])).max() > SMALL_TREE_NODES
        ):
            return []
        return [extract_tree(self.nodes, tree) for tree in range(len(sizes))]

    @cached_property
    def _walk(self) -> tuple[Router, np.ndarray, list[tuple[int, int]]]:
        nodes = self.nodes
        roots = np.flatnonzero(self.nodes["depth"] == 0)
        depths = np.zeros(len(roots), np.int32)
        np.maximum.at(depths, nodes["tree"], nodes["depth"])
        values = nodes["total"] / np.maximum(nodes["n"], 1)
        # Exclude trees with an empty bootstrap sample, which can occur on very small datasets.
        trees = [
            (root, depth) for root, depth in zip(roots, depths) if nodes["n"][root] > 0
        ]
        return Router(nodes), values, trees

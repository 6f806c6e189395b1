"""Distributed connected components for graphs of any size.

Each task first contracts its local edges. Large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014) then alternate until only stars remain.
Adjacency lists are never collected: each step aggregates a minimum per node and joins it back,
splitting high-degree nodes to handle skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from holdfast.llm.staging import Stage, join_staged
from holdfast.llm.tasks import Batches, Columns, map_batches

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, stage: Stage, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two non-null integer columns. It is read twice, so it should be materialised.
    """
    n_tasks = max(1, math.ceil(input_edges.count() / links_per_task))
    contract = partial(_contract_batches, limit=links_per_task)
    edges = stage(
        map_batches(input_edges.coalesce(n_tasks), contract, "node bigint, root bigint")
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges, stage)), stage))
    return edges


def _contract_batches(batches: Batches, limit: int) -> Iterator[Columns]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += len(batch)
        if n_buffered >= limit:
            yield _contract_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> Columns:
    """Contract edges into stars by hooking roots onto smaller roots and pointer jumping."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while ((left_root := parent[left]) != (right_root := parent[right])).any():
        np.minimum.at(
            parent, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_leaf = parent != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]}


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = _symmetrize_edges(edges).groupBy("node").agg(count("*"), F.min("root"))
    return (
        degrees.toDF("node", "degree", "least")
        .filter("degree > 1 AND least < node")
        .isEmpty()
    )


def _large_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = stage(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    joined = join_staged(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = stage(edges.groupBy("node").agg(F.min("root").alias("least")))
    neighbour_edges = (
        join_staged(edges, min_neighbours, "node")
        .filter("root != least")
        .select("root", "least")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))

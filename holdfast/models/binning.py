"""Compact feature encoding for tree models: each row stores one integer *slot* per feature.

A slot identifies a bin for numeric features and a one-hot indicator for categorical features, so a
row takes a few bytes regardless of cardinality. Slots follow vocabulary order. The last slot is
reserved for null and unseen categories, which set no indicator.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from holdfast.columns import LABEL, FeatureSet
from holdfast.operators.ordered import running_totals
from holdfast.operators.reshape import value_counts
from holdfast.session import create_small_df, materialize_parquet

BINS = 32

_BLOCK_CELLS = 400_000


class Block(NamedTuple):
    """A batch of encoded rows, each with a random draw.

    The first ``n_fitted`` rows are used for training and the rest for validation.
    """

    slots: np.ndarray
    label: np.ndarray
    draws: np.ndarray
    n_fitted: int


@dataclass(frozen=True)
class Layout:
    """The mapping from vocabulary terms and numeric bins to slots.

    ``features`` holds each term's feature index, with the ``n_text`` text features numbered first.
    ``edges`` holds each numeric feature's bin edges, padded with infinity.
    """

    features: np.ndarray
    n_text: int
    edges: np.ndarray

    def __reduce__(self) -> tuple:
        """Pickle only the fields; tasks recompute the cached properties."""
        return Layout, (self.features, self.n_text, self.edges)

    @property
    def n_terms(self) -> int:
        """The size of the vocabulary."""
        return len(self.features)

    @cached_property
    def numeric_terms(self) -> np.ndarray:
        """The term index of each numeric feature."""
        terms = np.flatnonzero(self.features >= self.n_text)
        return terms[np.argsort(self.features[terms])]

    @property
    def width(self) -> int:
        """The number of slots per row. With no features, a row holds a single null slot."""
        return max(self.n_text + len(self.numeric_terms), 1)

    @property
    def n_slots(self) -> int:
        """The number of distinct slots."""
        return self.n_terms + (BINS - 1) * len(self.numeric_terms) + 1

    def first_slots(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's first slot: its indicator, or its lowest bin if numeric."""
        return terms + (BINS - 1) * np.searchsorted(np.sort(self.numeric_terms), terms)

    @cached_property
    def terms(self) -> np.ndarray:
        """The term index of each slot; ``n_terms`` for the trailing null slot."""
        slots_per_term = np.ones(self.n_terms + 1, np.intp)
        slots_per_term[self.numeric_terms] = BINS
        return np.repeat(np.arange(len(slots_per_term)), slots_per_term)

    def slots(self, columns: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
        """Encode ``columns`` as a slot matrix of shape ``(width, n_rows)``.

        Text columns come first, as term indices (``n_terms`` if missing), then numeric columns.
        """
        slots = np.full(
            (self.width, n_rows), self.n_slots - 1, np.min_scalar_type(self.n_slots)
        )
        for feature_idx, terms in enumerate(columns[: self.n_text]):
            slots[feature_idx] = self.first_slots(terms)
        bins = zip(self.first_slots(self.numeric_terms), self.edges)
        for feature_idx, (first_slot, edges) in enumerate(bins, self.n_text):
            slots[feature_idx] = first_slot + np.searchsorted(
                edges, columns[feature_idx]
            )
        return slots


def term_features(vocabulary: DataFrame, features: FeatureSet) -> np.ndarray:
    """Return each term's feature index, using each feature's index range in the vocabulary."""
    names = [*features.text, *features.numeric]
    spans = (
        vocabulary.groupBy("column_name")
        .agg(F.min("index"), F.max("index") + 1)
        .collect()
    )
    indices = np.zeros(
        max((stop for *_, stop in spans), default=0), np.min_scalar_type(len(names))
    )
    for name, start, stop in sorted(spans, key=lambda span: span[1]):
        indices[start:stop] = names.index(name)
    return indices


def build_blocks(df: DataFrame, input_cols: Sequence[str], layout: Layout) -> RDD:
    """Encode ``df`` as a cached RDD of bounded-size blocks.

    Besides ``input_cols`` and the label, ``df`` must have ``draw`` and ``validates`` columns.
    """

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).sort_by("validates")
        slots = layout.slots(
            [table[name].to_numpy() for name in input_cols], len(table)
        )
        label = table[LABEL].to_numpy()
        n_fitted = int((~table["validates"].to_numpy()).sum())
        block = Block(slots, label.astype(np.uint8), table["draw"].to_numpy(), n_fitted)
        return pa.record_batch({"block": [pickle.dumps(block)]})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) * layout.width >= _BLOCK_CELLS:
                yield serialize_block(buffer)
                buffer = []
        if buffer:
            yield serialize_block(buffer)

    blocks = df.mapInArrow(pack_partition, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def fit_bin_edges(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute roughly equal-frequency bin edges for ``columns``, which must be non-null doubles."""
    if not columns:
        return np.zeros((0, BINS - 1))
    counts_df = value_counts(df, [], columns).withColumn("values", lit(1))
    ranked_df = running_totals(
        counts_df, ["column_name"], ["num_value"], ["n", "values"]
    )
    quantile = expr(f"((n_before + n_through) * {BINS} - 1) div (2 * n_total)").alias(
        "share"
    )
    rank = col("values_before").alias("rank")
    ranked_df = materialize_parquet(
        ranked_df.select("column_name", "num_value", rank, "values_total", quantile)
    )
    starts = (
        ranked_df.groupBy("column_name", "share", "values_total")
        .agg(F.min("rank"))
        .collect()
    )

    cuts = {}
    for name in columns:
        quantiles, n_values, ranks = np.array(
            sorted(s[1:] for s in starts if s[0] == name)
        ).T
        cuts[name] = _bin_start_ranks(quantiles, ranks, n_values[0]).tolist()
    boundary_keys = [
        {"column_name": c, "rank": r - i} for c in cuts for r in cuts[c] for i in (0, 1)
    ]
    keys_df = create_small_df(
        df.sparkSession, boundary_keys, "column_name string, rank bigint"
    )
    boundary_rows = ranked_df.join(
        broadcast(keys_df), keys_df.columns, "semi"
    ).collect()
    values = {(row.column_name, row.rank): row.num_value for row in boundary_rows}
    return np.array(
        [_between([(values[c, r - 1], values[c, r]) for r in cuts[c]]) for c in cuts]
    )


def compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute the same edges as :func:`fit_bin_edges` for a single in-memory column."""
    values, counts = np.unique(column, return_counts=True)
    quantiles = ((2 * np.cumsum(counts) - counts) * BINS - 1) // (2 * len(column))
    cuts = _bin_start_ranks(quantiles, np.arange(len(values)), len(values))
    return _between([(values[rank - 1], values[rank]) for rank in cuts])


def _bin_start_ranks(
    quantiles: np.ndarray, ranks: np.ndarray, n_values: int
) -> np.ndarray:
    """Return the ranks of the distinct values that start a new bin, given their quantile buckets.

    When a frequent value spans several buckets, the unused bins go to the values after it.
    """
    if n_values <= BINS:
        return np.arange(1, n_values)
    bins = np.arange(1, BINS)
    first_ranks = np.append(ranks, n_values)[np.searchsorted(quantiles, bins)]
    cuts = np.maximum.accumulate(np.maximum(first_ranks - bins, 0)) + bins
    return cuts[cuts < n_values]


def _between(boundary_pairs: Sequence[tuple[float, float]]) -> np.ndarray:
    edges = np.full(BINS - 1, np.inf)
    edges[: len(boundary_pairs)] = [
        lower / 2 + upper / 2 for lower, upper in boundary_pairs
    ]
    return edges

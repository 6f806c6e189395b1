"""Distributed logistic regression using Newton's method.

Tasks sum the log loss, gradient and Hessian over cached blocks of rows. These sums do not depend
on ``c``, so all fits share the blocks and warm-start from the solution for c = 1, converging in a
few more passes. For *wide* (high-cardinality) text features, only the Hessian diagonal is computed.
This takes more iterations, but the gradient, and therefore the minimum, remains exact.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from holdfast.columns import LABEL, FeatureSet
from holdfast.operators.joins import lookup_values
from holdfast.session import ship_library

# A dense Hessian over this many terms takes 8 MB.
_MOST_NARROW_TERMS = 1000
_MOST_COLLECTED_SUMS = 8_000_000
_MAX_PASSES = 60
# A fit has converged when a full step would reduce the objective by less than this fraction.
_TOLERANCE = 1e-12


class _PartialSums(NamedTuple):
    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    hessian: np.ndarray

    def plus(self, other: _PartialSums) -> _PartialSums:
        return _PartialSums(*(left + right for left, right in zip(self, other)))


class SharedLogisticSolver:
    """Fits logistic models for any ``c`` on the same ``rows``, which must contain both classes."""

    def __init__(self, rows: DataFrame, vocabulary: DataFrame, features: FeatureSet):
        ship_library(rows.sparkSession)
        sizes = Counter(dict(vocabulary.groupBy("column_name").count().collect()))
        text_cols = sorted(features.text, key=lambda name: sizes[name])
        n_terms = sizes.total()
        n_narrow = sum(
            n <= _MOST_NARROW_TERMS
            for n in accumulate(sizes[name] for name in text_cols)
        )
        narrow_terms = vocabulary.filter(
            ~col("column_name").isin(text_cols[n_narrow:])
        ).collect()
        indices = {term.column_name: term["index"] for term in narrow_terms}
        # The intercept is indexed after the terms, followed by a placeholder for null text.
        self._narrow = np.sort([*(term["index"] for term in narrow_terms), n_terms])
        self._dense = self._narrow.searchsorted(
            [*map(indices.get, features.numeric), n_terms]
        )

        term_exprs = [coalesce(f"{name}_index", lit(n_terms + 1)) for name in text_cols]
        numeric_exprs = [
            coalesce(col(name).cast("double"), lit(0.0)) for name in features.numeric
        ]
        inputs = enumerate([*term_exprs, *numeric_exprs, col(LABEL)])
        encoded_df = lookup_values(rows, vocabulary, text_cols, "index").select(
            *[column.alias(f"input_{index}") for index, column in inputs]
        )
        pack_partition = partial(_pack_blocks, self._narrow, n_narrow, len(text_cols))
        packed_df = encoded_df.mapInArrow(pack_partition, "block binary")
        self._blocks = packed_df.rdd.map(lambda row: pickle.loads(row.block))
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        initial_weights = np.zeros(n_terms + 1)
        self._start = self._minimum(1, initial_weights, self._sums(initial_weights), 1)

    def fit(self, c: float) -> tuple[np.ndarray, int] | None:
        """Return the weights (intercept last) and the pass count, or ``None`` if the fit fails."""
        solution = self._start and self._minimum(c, *self._start)
        return solution and (solution[0], solution[2])

    def _minimum(
        self, c: float, weights: np.ndarray, sums: _PartialSums, passes: int
    ) -> tuple[np.ndarray, _PartialSums, int] | None:
        penalty = np.append(np.full(len(weights) - 1, 1 / c), 0)
        step_size = 1.0
        while passes < _MAX_PASSES:
            objective = sums.loss + penalty @ weights**2 / 2
            gradient = sums.gradient + penalty * weights
            try:
                step = self._step(sums, penalty, gradient)
            except np.linalg.LinAlgError:
                return None
            if not 0 <= (expected_decrease := gradient @ step) < np.inf:
                return None
            if expected_decrease <= _TOLERANCE * objective:
                return weights, sums, passes
            candidate = weights - step_size * step
            passes = passes + 1
            candidate_sums = self._sums(candidate)
            if candidate_sums.loss + penalty @ candidate**2 / 2 < objective:
                weights = candidate
                sums = candidate_sums
                step_size = min(4 * step_size, 1.0)
            else:
                step_size /= 4
        return None

    def _step(
        self, sums: _PartialSums, penalty: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        narrow = self._narrow
        diagonal = sums.diagonal + penalty
        step = gradient / diagonal
        scale = diagonal[narrow] ** -0.5
        hessian = (sums.hessian + np.diag(penalty[narrow])) * np.outer(scale, scale)
        step[narrow] = scale * np.linalg.solve(hessian, scale * gradient[narrow])
        return step

    def _sums(self, weights: np.ndarray) -> _PartialSums:
        sums = self._blocks.mapPartitions(
            partial(_compute_partial_sums, self._narrow, self._dense, weights)
        )
        n_sums = sums.getNumPartitions() * (len(self._narrow) ** 2 + 2 * len(weights))
        return (sums.reduce if n_sums <= _MOST_COLLECTED_SUMS else sums.treeReduce)(
            _PartialSums.plus
        )


def _pack_blocks(
    narrow: np.ndarray, n_narrow: int, n_text: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as a block.

    A block holds the narrow text features as positions in ``narrow``, the wide text features as
    term indices, the numeric values and the labels.
    """
    for batch in batches:
        *inputs, label = (column.to_numpy() for column in batch.columns)
        dtype = np.min_scalar_type(len(narrow))
        positions = [
            narrow.searchsorted(column).astype(dtype) for column in inputs[:n_narrow]
        ]
        block = (
            positions,
            inputs[n_narrow:n_text],
            inputs[n_text:],
            label.astype(np.uint8),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _compute_partial_sums(
    narrow: np.ndarray, dense: np.ndarray, weights: np.ndarray, blocks: Iterable[tuple]
) -> Iterator[_PartialSums]:
    """Sum the loss, gradient and Hessian over ``blocks``.

    ``dense`` holds the positions of the numeric features and the intercept within ``narrow``.
    """
    narrow = np.append(narrow, len(weights))
    weights = np.append(weights, 0)
    loss = 0.0
    gradient = np.zeros_like(weights)
    diagonal = np.zeros_like(weights)
    size = len(narrow)
    narrow_weights = weights[narrow]
    cross_terms = np.zeros((size, size))
    dense_hessian = 0
    for positions, wide, numeric, label in blocks:
        positions = [column.astype(np.intp) for column in positions]
        numeric = np.array([*numeric, np.ones(len(label))])
        sign = 1 - 2.0 * label
        contributions = [*map(narrow_weights.take, positions), *map(weights.take, wide)]
        losses = np.logaddexp(
            0, sign * sum(contributions, narrow_weights[dense] @ numeric)
        )
        error_prob = -np.expm1(-losses)
        residual = sign * error_prob
        curvature = error_prob * (1 - error_prob)
        weighted_numeric = numeric * curvature

        loss += losses.sum()
        gradient[narrow[dense]] += numeric @ residual
        dense_hessian += weighted_numeric @ numeric.T
        for column in positions:
            gradient[narrow] += np.bincount(column, residual, size)
            cross_terms[dense] += [
                np.bincount(column, values, size) for values in weighted_numeric
            ]
        for column, other in combinations(positions, 2):
            np.add.at(cross_terms.ravel(), column * size + other, curvature)
        for column in wide:
            np.add.at(gradient, column, residual)
            np.add.at(diagonal, column, curvature)
    # For an indicator x, x**2 == x, so its diagonal entry equals its cross term with the intercept.
    hessian = cross_terms + cross_terms.T + np.diag(cross_terms[dense[-1]])
    hessian[np.ix_(dense, dense)] = dense_hessian
    diagonal[narrow] = hessian.diagonal()
    yield _PartialSums(loss, gradient[:-1], diagonal[:-1], hessian[:-1, :-1])

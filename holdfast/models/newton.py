"""Regularized logistic regression for many jobs at once, using Newton's method.

Each job's rows are hash-partitioned into blocks of bounded size. The loss, its derivatives and the
holdout counts are sums over blocks, so one pass computes the next step for every unfinished fit.
A single-block job needs no data from other tasks and runs to completion in the first pass. The
objective has a unique minimum, so a job's size affects the execution plan but not the model.
"""

from __future__ import annotations

import pickle
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.columns import LABEL
from holdfast.models.training_set import is_training
from holdfast.operators.evaluation import CONFUSION_COLUMNS
from holdfast.operators.joins import lookup_join, lookup_join_stored
from holdfast.session import ship_library, get_shuffle_partitions, materialize_parquet

INTERCEPT = "intercept"
# Size budget per block. A row costs its number of term pairs plus the bytes in its term names.
BLOCK_COST = 3_000_000

_MAX_PASSES = 300
_TOLERANCE = 1e-12
_MAX_DENSE_SYSTEM_SIZE = 400
_FIT_SCHEMA = pa.schema(
    {
        "job_id": pa.string(),
        "c": pa.float64(),
        "unfinished": pa.binary(),
        "weights": pa.map_(pa.string(), pa.float64()),
        "converged": pa.bool_(),
        **dict.fromkeys(
            ("passes", "start_ms", "end_ms", *CONFUSION_COLUMNS), pa.int64()
        ),
    }
)


def fit_logistic(
    examples: DataFrame, param_grid: DataFrame, block_cost: int = BLOCK_COST
) -> DataFrame:
    """Minimize c times the total log loss plus half the squared weights, excluding the intercept.

    ``param_grid`` holds the distinct ``job_id`` and ``c`` pairs to fit. ``examples`` has ``job_id``,
    ``row_id``, ``side``, a 0/1 ``churn`` label, and the feature maps ``numbers`` and ``texts``.
    Returns one row per fit with its ``weights``, ``converged`` flag and holdout confusion counts.
    """
    ship_library(examples.sparkSession)
    schema = from_arrow_schema(_FIT_SCHEMA)
    jobs = _plan_jobs(examples, param_grid, block_cost)
    first_blocks = _blocks(examples, jobs, col("block") == 0)
    fits = all_fits = materialize_parquet(first_blocks.mapInArrow(_first_pass, schema))
    is_unfinished = col("unfinished").isNotNull()
    distributed_blocks = None
    while not fits.where(is_unfinished).isEmpty():
        if distributed_blocks is None:
            distributed_blocks = materialize_parquet(
                _blocks(examples, jobs, col("n_blocks") > 1)
            )
        # Collect the states for all c into one row per job, so each block is sent to Python once.
        state_list = collect_list("unfinished").alias("unfinished")
        states = fits.where(is_unfinished).groupBy("job_id").agg(state_list)
        partial_sums = lookup_join_stored(
            distributed_blocks, states, ["job_id"], "inner"
        ).mapInArrow(_aggregate_block_sums, "job_id string, c double, part binary")
        fits = materialize_parquet(
            partial_sums.groupBy("job_id", "c").applyInArrow(_step, schema)
        )
        all_fits = all_fits.union(fits)
    return all_fits.where(~is_unfinished).drop("unfinished")


def example_terms() -> Column:
    """Build a row's ``term``/``value`` pairs: intercept, numeric features and ``feature=text``."""

    def make_pair(term: Column, value: Column) -> Column:
        is_present = term.isNotNull() & value.isNotNull()
        return when(is_present, struct(term.alias("term"), value.alias("value")))

    def one_hot_encode(entry: Column) -> Column:
        return make_pair(concat(entry.key, lit("="), entry.value), lit(1.0))

    numeric_terms = transform(
        map_entries("numbers"), lambda e: make_pair(e.key, zeroifnull(e.value))
    )
    text_terms = transform(map_entries("texts"), one_hot_encode)
    return array_compact(
        concat(array(make_pair(lit(INTERCEPT), lit(1.0))), numeric_terms, text_terms)
    )


def _plan_jobs(
    examples: DataFrame, param_grid: DataFrame, block_cost: int
) -> DataFrame:
    rows = examples.select("job_id", "row_id", example_terms().alias("terms"))
    row_cost = F.size("terms") ** 2 + octet_length(array_join("terms.term", ""))
    job_sizes = rows.groupBy("job_id").agg(
        ceil(F.sum(row_cost) / block_cost).alias("n_blocks"),
        F.min("row_id").alias("first_row"),
    )
    c_values = param_grid.groupBy("job_id").agg(collect_list("c").alias("c_values"))
    return materialize_parquet(job_sizes.join(c_values, "job_id", "left"))


def _blocks(examples: DataFrame, jobs: DataFrame, predicate: Column) -> DataFrame:
    """Build the blocks matching ``predicate``. Only multi-block jobs need a row-level lookup."""
    multi_block_jobs = jobs.where(col("n_blocks") > 1).drop("c_values")
    # XOR with the first row's hash so that every job has a block 0 to initialize its fits from.
    block_id = pmod(xxhash64("row_id").bitwiseXOR(xxhash64("first_row")), "n_blocks")
    all_block_ids = explode(sequence(lit(0), col("n_blocks") - 1)).alias("block")
    requested_df = jobs.where(col("c_values").isNotNull())
    requested_df = requested_df.select("job_id", all_block_ids, "n_blocks", "c_values")
    # Fitting is CPU-heavy per byte, so fix the partition count to prevent coalescing by size.
    return (
        lookup_join_stored(examples, multi_block_jobs, ["job_id"])
        .withColumn("block", zeroifnull(block_id))
        .where(predicate)
        .repartition(get_shuffle_partitions(examples.sparkSession), "job_id", "block")
        .withColumns({"terms": example_terms(), "training": is_training()})
        .groupBy("job_id", "block")
        .agg(collect_list(struct("row_id", "training", LABEL, "terms")).alias("rows"))
        .join(requested_df.hint("shuffle_hash"), ["job_id", "block"])
        .withColumn("rows", sort_array("rows"))
    )


@dataclass
class _PartialSums:
    """The loss, gradient and sparse Hessian over ``terms``, plus the holdout confusion counts."""

    terms: pa.Array
    loss: float
    gradient: np.ndarray
    cells: np.ndarray
    hessian: np.ndarray
    confusion: np.ndarray

    def __add__(self, other: _PartialSums) -> _PartialSums:
        merged_terms = pa.concat_arrays([self.terms, other.terms]).dictionary_encode()
        term_idx = merged_terms.indices.to_numpy().astype(np.int64)
        size = len(merged_terms.dictionary)
        all_cells = np.hstack([self.cells, other.cells + len(self.terms)])
        cells, inverse = _unique_cells(term_idx[all_cells], size)
        return _PartialSums(
            merged_terms.dictionary,
            self.loss + other.loss,
            np.bincount(term_idx, np.r_[self.gradient, other.gradient], size),
            cells,
            np.bincount(inverse, np.r_[self.hessian, other.hessian]),
            self.confusion + other.confusion,
        )


@dataclass
class _FitState:
    """Optimizer state for one fit: the best ``weights`` so far and the next ``step`` to try."""

    c: float
    terms: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    step: np.ndarray | float = 0.0
    objective: float = np.inf
    expected_gain: float = np.inf
    confusion: np.ndarray | None = None
    passes: int = 0
    start_ms: int = field(default_factory=lambda: time.time_ns() // 1_000_000)

    @property
    def converged(self) -> bool:
        return self.passes > 0 and bool(
            self.expected_gain <= _TOLERANCE * (self.objective + 1e-3)
        )

    @property
    def finished(self) -> bool:
        return self.converged or self.passes >= _MAX_PASSES

    def candidate(self, terms: pa.Array) -> np.ndarray:
        """Return the candidate weights for ``terms``, using 0 for unseen terms."""
        term_idx = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        return np.append(self.weights - self.step, 0.0)[term_idx]

    def advance(self, sums: _PartialSums) -> None:
        """Accept the candidate and compute the next Newton step, or halve a step that overshot."""
        self.passes += 1
        weights = self.candidate(sums.terms)
        penalty = pc.not_equal(sums.terms, INTERCEPT).cast(pa.float64()).to_numpy()
        objective = self.c * sums.loss + (penalty * weights) @ weights / 2
        if not objective <= self.objective:
            self.step, self.expected_gain = self.step / 2, self.expected_gain / 2
            return
        gradient = self.c * sums.gradient + penalty * weights
        self.step = _solve(sums.cells, self.c * sums.hessian, penalty, gradient)
        self.terms, self.weights, self.confusion = sums.terms, weights, sums.confusion
        self.objective, self.expected_gain = objective, gradient @ self.step

    def record(self, job_id: str) -> dict:
        if not self.finished:
            return {"job_id": job_id, "c": self.c, "unfinished": pickle.dumps(self)}
        return {
            "job_id": job_id,
            "c": self.c,
            "weights": list(zip(self.terms.to_pylist(), self.weights.tolist())),
            "converged": self.converged,
            "passes": self.passes,
            "start_ms": self.start_ms,
            "end_ms": time.time_ns() // 1_000_000,
            **dict(zip(CONFUSION_COLUMNS, self.confusion.tolist())),
        }


class _Block:
    """A subset of one job's rows, stored as a sparse matrix."""

    def __init__(self, rows: pa.StructArray):
        entries = rows.field("terms").flatten()
        lengths = rows.field("terms").value_lengths()
        encoded = entries.field("term").dictionary_encode()
        lengths = lengths.to_numpy()
        self._terms = encoded.dictionary
        self._column = encoded.indices.to_numpy()
        self._row = np.repeat(np.arange(len(rows)), lengths)
        self._value = entries.field("value").to_numpy()
        self._churned = rows.field(LABEL).to_numpy()
        self._training = rows.field("training").to_numpy(zero_copy_only=False)

        self._fitted = np.flatnonzero(self._training[self._row])
        train_columns, self._place = np.unique(
            self._column[self._fitted], return_inverse=True
        )
        self._fitted_terms = self._terms.take(train_columns)
        # Each pair of entries in a training row contributes to one cell of the Hessian.
        lengths = lengths[self._training]
        n_pairs = np.repeat(lengths, lengths)
        row_starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        left = np.repeat(np.arange(len(n_pairs)), n_pairs)
        right = np.arange(len(left)) + (row_starts + n_pairs - np.cumsum(n_pairs))[left]
        self._cells, self._cell = _unique_cells(
            self._place[[left, right]], len(train_columns)
        )
        values = self._value[self._fitted]
        self._pair_row = self._row[self._fitted][left]
        self._product = values[left] * values[right]

    def sums(self, state: _FitState) -> _PartialSums:
        logits = np.bincount(
            self._row, self._value * state.candidate(self._terms)[self._column]
        )
        probs = (1 + np.tanh(logits / 2)) / 2
        entry_gradients = ((probs - self._churned)[self._row] * self._value)[
            self._fitted
        ]
        curvature = np.maximum(
            np.exp(-np.abs(logits)) * np.maximum(probs, 1 - probs) ** 2, 1e-100
        )
        confusion_idx = 2 * (logits < 0) + (self._churned == 0)
        return _PartialSums(
            self._fitted_terms,
            np.logaddexp(0, np.where(self._churned, -logits, logits))[
                self._training
            ].sum(),
            np.bincount(self._place, entry_gradients),
            self._cells,
            np.bincount(self._cell, curvature[self._pair_row] * self._product),
            np.bincount(confusion_idx[~self._training], minlength=4),
        )


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit single-block jobs to completion with warm starts, and initialize multi-block jobs."""
    for job in _iter_blocks(batches):
        states = map(_FitState, sorted(job["c_values"]))
        if job["n_blocks"] == 1:
            states = _fit_in_place(_Block(job["rows"]), states)
        yield pa.RecordBatch.from_pylist(
            [state.record(job["job_id"]) for state in states], _FIT_SCHEMA
        )


def _fit_in_place(block: _Block, states: Iterator[_FitState]) -> Iterator[_FitState]:
    previous = None
    for state in states:
        if previous:
            state.terms, state.weights = previous.terms, previous.weights
        while not state.finished:
            state.advance(block.sums(state))
        yield (previous := state)


def _aggregate_block_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each fit's sums over consecutive blocks of its job before the shuffle."""
    for job_id, job_blocks in groupby(
        _iter_blocks(batches), lambda record: record["job_id"]
    ):
        partials = {}
        for record in job_blocks:
            block = _Block(record["rows"])
            for state in map(pickle.loads, record["unfinished"]):
                sums = block.sums(state)
                partials[state.c] = state, (
                    partials[state.c][1] + sums if state.c in partials else sums
                )
        records = [
            {"job_id": job_id, "c": c, "part": pickle.dumps(p)}
            for c, p in partials.items()
        ]
        yield pa.RecordBatch.from_pylist(records)


def _step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for part in batch["part"]:
            state, sums = pickle.loads(part.as_py())
            total = total + sums if total else sums
    state.advance(total)
    yield pa.RecordBatch.from_pylist(
        [state.record(batch["job_id"][0].as_py())], _FIT_SCHEMA
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for record, rows in zip(batch.drop_columns("rows").to_pylist(), batch["rows"]):
            yield record | {"rows": rows.values}


def _unique_cells(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row, column) pairs, returning the unique pairs and the inverse indices."""
    flat_idx, inverse = np.unique(cells[0] * size + cells[1], return_inverse=True)
    return np.stack(np.divmod(flat_idx, size)), inverse


def _solve(
    cells: np.ndarray, hessian: np.ndarray, penalty: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step. Jacobi scaling and a tiny ridge handle uneven feature scales."""
    (row, column), size = cells, len(gradient)
    scale = (np.bincount(row, hessian * (row == column), size) + penalty) ** -0.5
    values = hessian * scale[row] * scale[column]
    ridge = penalty * scale**2 + _TOLERANCE
    if size <= _MAX_DENSE_SYSTEM_SIZE:
        matrix = np.diag(ridge)
        matrix[row, column] += values
        return scale * np.linalg.solve(matrix, scale * gradient)

    # Use the conjugate gradient method for large systems, as it only needs the nonzero cells.
    solution = np.zeros(size)
    residual = scale * gradient
    direction, error = residual, residual @ residual
    threshold = _TOLERANCE * error
    for _ in range(size):
        if error <= threshold:
            break
        matvec = np.bincount(row, values * direction[column], size) + ridge * direction
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + residual @ residual / error * direction
        error = residual @ residual
    return scale * solution

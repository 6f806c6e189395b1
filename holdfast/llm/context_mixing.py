"""Numerical core of a bitwise context-mixing model, which ``lm_scoring`` runs over a corpus.

Each byte is coded as eight binary decisions. Six predictors estimate each decision from the bit
counts in their own context: the previous 0 to 4 bytes, and the current word prefix. A logistic
mixer combines their logits, using a weight set gated by the observation counts of the two longest
contexts. An adaptive probability map then corrects the result.

A byte and all its contexts are packed into one 64-bit *event*. From the least significant bit, it
holds the target byte, the four preceding bytes, and 24 bits of the word hash. Identical events have
the same coding cost, so they are processed once.

Counts are keyed by their full context. A word is identified by its hash and its last four bytes.
The number of *short* contexts (up to two bytes) is bounded by the alphabet. Longer contexts grow in
number with the corpus, but all contain the event's stem (see :func:`extract_stems`), so events can
be partitioned by stem and processed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from holdfast.llm.tasks import sizes_to_offsets
from holdfast.llm.words import run_lengths, splitmix64

ORDER = 4
END_OF_TEXT = b"\n"

# Masks that select an event's target byte and the 0 to 4 preceding bytes.
_ORDER_MASKS = np.array(
    [(256 << 8 * order) - 1 for order in range(ORDER + 1)], np.uint64
)
_HASH_MASK = ~_ORDER_MASKS[ORDER]
_STEM_BYTES = 3
_NUM_INPUTS = len(_ORDER_MASKS) + 1
_EVIDENCE_LEVELS = 8
_NUM_GATES = _EVIDENCE_LEVELS**2
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 2
_NUM_MAP_CELLS = 256 * _NUM_KNOTS
_INITIAL_WEIGHT = 1 / _NUM_INPUTS
_PRIOR_PRECISION = 20.0
_MAX_STEP_SIZE = 0.25
_PSEUDO_COUNT = np.float32(0.2)

_MAX_WORD_BYTES = 32
_CHUNK_BYTES = 1 << 16
_HASH_BASE = 0x100000001B3
_HASH_POWERS = np.cumprod(
    np.full(_CHUNK_BYTES + _MAX_WORD_BYTES, _HASH_BASE, np.uint64)
)
_INVERSE_HASH_POWERS = np.cumprod(
    np.full(_CHUNK_BYTES + _MAX_WORD_BYTES, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
)
_BIT_SHIFTS = np.arange(7, -1, -1, dtype=np.int32)


def extract_events(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the events of all texts in order, and the number of events per text.

    Each text is normalised to lowercase words joined by single spaces, followed by ``END_OF_TEXT``.
    """
    lines = [b" ".join(text.lower().split()) + END_OF_TEXT for text in texts]
    sizes = np.array([len(line) for line in lines])
    stream = END_OF_TEXT * (_MAX_WORD_BYTES - ORDER) + (END_OF_TEXT * ORDER).join(
        [b"", *lines]
    )
    stream = np.frombuffer(stream, np.uint8)
    events = np.concatenate(
        [
            _extract_chunk_events(
                stream[start : start + _MAX_WORD_BYTES + _CHUNK_BYTES]
            )
            for start in range(0, len(stream) - _MAX_WORD_BYTES, _CHUNK_BYTES)
        ]
    )
    padding_indices = sizes_to_offsets(sizes + ORDER)[1:-1, None] - np.arange(
        1, ORDER + 1
    )
    return np.delete(events, padding_indices.ravel()), sizes


def _extract_chunk_events(chunk: np.ndarray) -> np.ndarray:
    """Extract a chunk's events, using its first ``_MAX_WORD_BYTES`` bytes only as context."""
    size = len(chunk)
    positions = np.arange(size, dtype=np.int32)
    word_start = np.maximum.accumulate(
        ((chunk == ord(" ")) | (chunk == END_OF_TEXT[0])) * (positions + 1)
    )
    word_start = np.maximum(
        word_start[_MAX_WORD_BYTES - 1 : -1], positions[:-_MAX_WORD_BYTES]
    )
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(chunk * _INVERSE_HASH_POWERS[:size], out=prefix_sums[1:])
    word_hash = splitmix64(
        (prefix_sums[_MAX_WORD_BYTES:-1] - prefix_sums[word_start])
        * _HASH_POWERS[_MAX_WORD_BYTES:size]
    )
    last_eight_bytes = np.ndarray(
        size - _MAX_WORD_BYTES, ">u8", chunk, _MAX_WORD_BYTES - 7, (1,)
    )
    return word_hash << 40 | last_eight_bytes & (1 << 40) - 1


def extract_stems(events: np.ndarray) -> np.ndarray:
    """Return each event's stem: the three bytes preceding its target byte."""
    return (events & _ORDER_MASKS[_STEM_BYTES]) >> 8


def truncate_to_short_contexts(events: np.ndarray) -> np.ndarray:
    """Mask out the bits that short contexts do not need, to reduce event cardinality."""
    lengths = _word_prefix_lengths(events)
    # Keep the separator before a short word, since it determines the word's length.
    word_mask = (
        _HASH_MASK | _ORDER_MASKS[np.clip(lengths + 1, _STEM_BYTES - 1, _STEM_BYTES)]
    )
    return events & np.where(
        lengths < _STEM_BYTES, word_mask, _ORDER_MASKS[_STEM_BYTES - 1]
    )


def sum_by_key(
    keys: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` in ascending order and the total occurrences of each."""
    order, starts, _ = run_lengths(keys)
    return keys[order[starts]], np.add.reduceat(
        occurrences[order], starts, dtype=np.int64
    )


class _ContextCounts:
    """Exact counts per key. A key has its context in the high bits and its byte in the low eight."""

    def __init__(self, keys: np.ndarray, occurrences: np.ndarray):
        self._keys, totals = sum_by_key(keys, occurrences)
        self._before = sizes_to_offsets(totals)

    def of_decisions(self, keys: np.ndarray) -> np.ndarray:
        """Return the counts of zeros and ones at each key's eight decisions, shaped ``(2, keys, 8)``.

        Bytes with a common bit prefix form a contiguous key range, which each decision bisects.
        """
        keys, inverse = np.unique(keys, return_inverse=True)
        low = self._before[self._keys.searchsorted(keys >> 8 << 8)]
        high = self._before[self._keys.searchsorted(keys | 0xFF, "right")]
        counts = np.empty((2, len(keys), 8), np.float32)
        for step, shift in enumerate(_BIT_SHIFTS.tolist()):
            middle = self._before[self._keys.searchsorted((keys >> shift | 1) << shift)]
            counts[0, :, step], counts[1, :, step] = middle - low, high - middle
            is_one = (keys >> shift & 1).astype(bool)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts.take(inverse, axis=1)


class ShortContextCounts:
    """Counts for all short contexts, built from all training events (optionally truncated)."""

    def __init__(self, events: np.ndarray, occurrences: np.ndarray):
        self.orders = [
            _ContextCounts(events & mask, occurrences)
            for mask in _ORDER_MASKS[:_STEM_BYTES]
        ]
        keys, is_long = _word_context_keys(events)
        self.words = _ContextCounts(keys[~is_long], occurrences[~is_long])


class Predictors:
    """Predictors for a subset of stems, built from all training ``events`` with those stems."""

    def __init__(
        self,
        short_counts: ShortContextCounts,
        events: np.ndarray,
        occurrences: np.ndarray,
    ):
        higher_orders = [
            _ContextCounts(events & mask, occurrences)
            for mask in _ORDER_MASKS[_STEM_BYTES:]
        ]
        keys, is_long = _word_context_keys(events)
        self._orders = short_counts.orders + higher_orders
        self._short_words = short_counts.words
        self._long_words = _ContextCounts(keys[is_long], occurrences[is_long])

    def predict(self, events: np.ndarray, leave_out: bool) -> Predictions:
        """Run all predictors on the events' bits. ``leave_out`` enables leave-one-out counts."""
        nodes, bits = _to_bit_decisions(events)
        held_out_ones = bits.astype(np.float32) if leave_out else 0
        held_out_zeros = 1 - held_out_ones if leave_out else 0
        logits = np.empty((_NUM_INPUTS, len(bits)), np.float32)
        evidence = []
        for row, counts in zip(logits, self._counts(events)):
            zeros = counts[0].ravel() - held_out_zeros
            ones = counts[1].ravel() - held_out_ones
            np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT), out=row)
            evidence.append(zeros + ones)
        gates = _quantize_evidence(
            evidence[-1]
        ) * _EVIDENCE_LEVELS + _quantize_evidence(evidence[-2])
        return Predictions(logits, gates, nodes, bits)

    def _counts(self, events: np.ndarray) -> Iterator[np.ndarray]:
        for table, mask in zip(self._orders, _ORDER_MASKS):
            yield table.of_decisions(events & mask)
        keys, is_long = _word_context_keys(events)
        counts = np.empty((2, len(events), 8), np.float32)
        counts[:, is_long] = self._long_words.of_decisions(keys[is_long])
        counts[:, ~is_long] = self._short_words.of_decisions(keys[~is_long])
        yield counts


@dataclass(frozen=True)
class Predictions:
    """The predictor logits, gate, bit prefix (``nodes``) and observed bit for each decision."""

    logits: np.ndarray
    gates: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


@dataclass(frozen=True)
class Mixer:
    """A trained mixer with per-gate ``weights`` and the probability map's logit ``corrections``."""

    weights: np.ndarray
    corrections: np.ndarray

    def cost(self, predictions: Predictions) -> np.ndarray:
        """Return the coding cost of each event in bits."""
        inputs = zip(self.weights.T, predictions.logits)
        mixed_logits = sum(
            weights.take(predictions.gates) * logits for weights, logits in inputs
        )
        cell, fraction = _locate_map_cells(mixed_logits, predictions.nodes)
        corrected_logits = (
            mixed_logits
            + self.corrections[cell] * (1 - fraction)
            + self.corrections[1:][cell] * fraction
        )
        neg_margin = np.where(predictions.bits, -corrected_logits, corrected_logits)
        nats = np.maximum(neg_margin, 0) + np.log1p(np.exp(-np.abs(neg_margin)))
        return nats.reshape(-1, 8).sum(axis=1) / np.float32(np.log(2))


class OnlineMixer:
    """Trains a :class:`Mixer` in one pass, taking an online Newton step after predicting each batch.

    Each step scales the gradient by the inverse of the accumulated curvature. This requires no
    learning rate and handles event counts that differ by many orders of magnitude.
    """

    SUMMARY_LENGTH = _NUM_GATES * _NUM_INPUTS * (_NUM_INPUTS + 1) + 2 * _NUM_MAP_CELLS

    def __init__(self):
        self._weights = np.full((_NUM_GATES, _NUM_INPUTS), _INITIAL_WEIGHT)
        self._curvature = np.zeros((_NUM_GATES, _NUM_INPUTS, _NUM_INPUTS))
        self._map_error, self._map_curvature = np.zeros((2, _NUM_MAP_CELLS))

    def learn(self, predictions: Predictions, occurrences: np.ndarray) -> None:
        """Update the weights and the probability map, weighting each event by ``occurrences``."""
        order = np.argsort(predictions.gates, kind="stable")
        gate_offsets = sizes_to_offsets(
            np.bincount(predictions.gates, minlength=_NUM_GATES)
        )
        logits = predictions.logits[:, order].astype(np.float64)
        bits = predictions.bits[order]
        sample_weights = occurrences[order >> 3]
        mixed_logits = np.empty(len(order))
        for gate in np.flatnonzero(np.diff(gate_offsets)):
            gate_slice = slice(gate_offsets[gate], gate_offsets[gate + 1])
            inputs = logits[:, gate_slice]
            weights = self._weights[gate]
            error, curvature = _log_likelihood_derivatives(
                weights @ inputs, bits[gate_slice], sample_weights[gate_slice]
            )
            self._curvature[gate] += (inputs * curvature) @ inputs.T
            step = np.linalg.solve(
                _add_prior_precision(self._curvature[gate]), inputs @ error
            )
            weights += step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)
            mixed_logits[gate_slice] = weights @ inputs

        cell, fraction = _locate_map_cells(mixed_logits, predictions.nodes[order])
        error, curvature = _log_likelihood_derivatives(
            mixed_logits, bits, sample_weights
        )
        for sums, values in (
            (self._map_error, error),
            (self._map_curvature, curvature),
        ):
            sums += np.bincount(cell, values * (1 - fraction), _NUM_MAP_CELLS)
            sums += np.bincount(cell + 1, values * fraction, _NUM_MAP_CELLS)

    def summary(self) -> np.ndarray:
        """Return the training statistics as a flat vector that can be summed across learners."""
        weighted_deltas = self._curvature @ (self._weights - _INITIAL_WEIGHT)[..., None]
        parts = [self._map_error, self._map_curvature, weighted_deltas, self._curvature]
        return np.concatenate([part.ravel() for part in parts])

    @staticmethod
    def merged(summary: np.ndarray) -> Mixer:
        """Build a mixer from summed summaries, weighting each learner by its curvature."""
        sizes = [_NUM_MAP_CELLS, _NUM_MAP_CELLS, _NUM_GATES * _NUM_INPUTS]
        map_error, map_curvature, weighted_deltas, curvature = np.split(
            summary, np.cumsum(sizes)
        )
        precision = _add_prior_precision(
            curvature.reshape(_NUM_GATES, _NUM_INPUTS, _NUM_INPUTS)
        )
        weights = _INITIAL_WEIGHT + np.linalg.solve(
            precision, weighted_deltas.reshape(_NUM_GATES, _NUM_INPUTS, 1)
        )
        corrections = np.clip(map_error / (map_curvature + _PRIOR_PRECISION), -1, 1)
        return Mixer(weights[..., 0].astype(np.float32), corrections.astype(np.float32))


def _to_bit_decisions(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit prefix (with a leading 1) and target bit of each event's eight decisions."""
    prefixes = (
        (events & 0xFF | 0x100).astype(np.int32)[:, None] >> _BIT_SHIFTS
    ).ravel()
    return prefixes >> 1, (prefixes & 1).astype(bool)


def _word_prefix_lengths(events: np.ndarray) -> np.ndarray:
    """Return the length of the word prefix before each target byte, capped at four bytes."""
    lengths = np.zeros(len(events), np.uint8)
    in_word = np.ones(len(events), bool)
    for lag in range(1, ORDER + 1):
        byte = (events >> 8 * lag).astype(np.uint8)
        in_word &= (byte != ord(" ")) & (byte != END_OF_TEXT[0])
        lengths += in_word
    return lengths


def _word_context_keys(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mask out the bytes before each event's word, and flag words that cover the whole stem."""
    lengths = _word_prefix_lengths(events)
    return events & (_HASH_MASK | _ORDER_MASKS[lengths]), lengths >= _STEM_BYTES


def _quantize_evidence(evidence: np.ndarray) -> np.ndarray:
    """Bucket counts on a log scale: 0 for an unseen context, then one level per fourfold increase."""
    return np.minimum(np.log2(3 * evidence + 1.5) / 2, _EVIDENCE_LEVELS - 1).astype(
        np.uint8
    )


def _locate_map_cells(
    logits: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the map cell at or below each logit and the interpolation weight of the next cell."""
    position = np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT) + _MAX_LOGIT
    knot = np.floor(position)
    return nodes * _NUM_KNOTS + knot.astype(np.int64), position - knot


def _log_likelihood_derivatives(
    logits: np.ndarray, bits: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first derivative and the negated second derivative of the log likelihood."""
    probability = 0.5 + 0.5 * np.tanh(logits / 2)
    return sample_weights * (bits - probability), sample_weights * probability * (
        1 - probability
    )


def _add_prior_precision(curvature: np.ndarray) -> np.ndarray:
    return curvature + _PRIOR_PRECISION * np.eye(_NUM_INPUTS)

"""A small bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are passed as one concatenated feature matrix plus their lengths. Each time step is
batched across sequences, longest first, so there is no padding and no maximum sequence length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from holdfast.llm.tasks import sizes_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")
_GRADIENT_CLIP = 1.0


def init_weights(n_inputs: int, embed_dim: int, hidden_dim: int, seed: int) -> Weights:
    """Randomly initialize a dense layer, one LSTM per direction, and an output over all three."""
    rng = np.random.default_rng(seed)
    shapes = {"embed": (n_inputs, embed_dim), "output": (embed_dim + 2 * hidden_dim, 1)}
    shapes |= {
        direction: (embed_dim + hidden_dim, 4 * hidden_dim) for direction in _DIRECTIONS
    }
    weights = {}
    for name, (fan_in, fan_out) in shapes.items():
        weights[name] = rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(
            np.float32
        )
        weights[f"{name}_bias"] = np.zeros(fan_out, np.float32)
    for direction in _DIRECTIONS:
        # Set the forget gate bias to 1 to retain long-range context from the start of training.
        weights[f"{direction}_bias"][hidden_dim : 2 * hidden_dim] = 1
    return weights


def logits(weights: Weights, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each element's logit, conditioned on its full left and right context."""
    return _forward(weights, features, lengths, tapes=None)[0]


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean log loss using backpropagation through time."""
    tapes = {direction: [] for direction in _DIRECTIONS}
    scores, states = _forward(weights, features, lengths, tapes)
    d_scores = ((_sigmoid(scores) - labels) / len(labels))[:, None]
    grads = {"output": states.T @ d_scores, "output_bias": d_scores.sum(axis=0)}

    embed_dim, hidden_dim = _widths(weights)
    d_embedded, *d_outputs = np.split(
        d_scores @ weights["output"].T, [embed_dim, embed_dim + hidden_dim], 1
    )
    for direction, d_output in zip(_DIRECTIONS, d_outputs):
        d_weights = np.zeros_like(weights[direction])
        d_bias = 0
        d_state, d_cell = np.zeros((2, len(lengths), hidden_dim), states.dtype)
        for indices, inputs, gates, candidate, prev_cell, tanh_cell in reversed(
            tapes[direction]
        ):
            n = len(indices)
            input_gate = gates[:, :hidden_dim]
            forget_gate = gates[:, hidden_dim:-hidden_dim]
            output_gate = gates[:, -hidden_dim:]
            d_h = d_state[:n] + d_output[indices]
            d_c = d_cell[:n] + d_h * output_gate * (1 - tanh_cell**2)
            d_gates = np.hstack([d_c * candidate, d_c * prev_cell, d_h * tanh_cell])
            d_preactivations = np.hstack(
                [d_gates * gates * (1 - gates), d_c * input_gate * (1 - candidate**2)]
            )
            d_weights += inputs.T @ d_preactivations
            d_bias += d_preactivations.sum(axis=0)
            d_inputs = d_preactivations @ weights[direction].T
            d_embedded[indices] += d_inputs[:, :embed_dim]
            d_state[:n], d_cell[:n] = d_inputs[:, embed_dim:], d_c * forget_gate
        grads |= {direction: d_weights, f"{direction}_bias": d_bias}

    d_embedded = d_embedded * (states[:, :embed_dim] > 0)
    return grads | {
        "embed": features.T @ d_embedded,
        "embed_bias": d_embedded.sum(axis=0),
    }


def train(
    weights: Weights,
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    epochs: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.01,
) -> Weights:
    """Train a copy of ``weights`` with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets(lengths)
    # Bucket sequences by length, since the longest in a batch determines its number of time steps.
    by_length = np.argsort(lengths * rng.uniform(1, 1.5, len(lengths)))[
        np.sum(lengths == 0) :
    ]
    batches = [
        by_length[i : i + batch_size] for i in range(0, len(by_length), batch_size)
    ]
    schedule = [
        batches[i] for _ in range(epochs) for i in rng.permutation(len(batches))
    ]

    weights = {name: values.copy() for name, values in weights.items()}
    first_moment = dict.fromkeys(weights, 0)
    second_moment = dict.fromkeys(weights, 0)
    for step, batch in enumerate(schedule, start=1):
        indices = concat_ranges(offsets[batch], lengths[batch])
        grads = compute_gradients(
            weights, features[indices], lengths[batch], labels[indices]
        )
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads.values()))
        step_size = learning_rate * (1 - (step - 1) / len(schedule))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in grads.items():
            grad = grad / max(1, grad_norm / _GRADIENT_CLIP)
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return weights


def _forward(
    weights: Weights,
    features: np.ndarray,
    lengths: np.ndarray,
    tapes: dict[str, list] | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass, returning the logits and the states fed to the output layer.

    If ``tapes`` is given, each time step's activations are recorded in it for backpropagation.
    """
    hidden_dim = _widths(weights)[1]
    embedded = np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)
    outputs = np.empty((2, len(features), hidden_dim), embedded.dtype)
    for direction, output in zip(_DIRECTIONS, outputs):
        state = cell = np.zeros((len(lengths), hidden_dim), embedded.dtype)
        for indices in _iter_step_indices(lengths, direction):
            inputs = np.hstack([embedded[indices], state[: len(indices)]])
            prev_cell = cell[: len(indices)]
            preactivations = inputs @ weights[direction] + weights[f"{direction}_bias"]
            gates = _sigmoid(preactivations[:, :-hidden_dim])
            candidate = np.tanh(preactivations[:, -hidden_dim:])
            cell = (
                gates[:, :hidden_dim] * candidate
                + gates[:, hidden_dim:-hidden_dim] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            output[indices] = state = gates[:, -hidden_dim:] * tanh_cell
            if tapes:
                tapes[direction].append(
                    (indices, inputs, gates, candidate, prev_cell, tanh_cell)
                )
    states = np.hstack([embedded, *outputs])
    return (states @ weights["output"] + weights["output_bias"])[:, 0], states


def _iter_step_indices(lengths: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield the input row indices for the sequences still active at each time step."""
    order = np.argsort(-lengths, kind="stable")
    offsets = sizes_to_offsets(lengths)
    starts, stride = (
        (offsets[order], 1) if direction == "forward" else (offsets[order + 1] - 1, -1)
    )
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, n in enumerate(active_counts):
        yield starts[:n] + stride * step


def _widths(weights: Weights) -> tuple[int, int]:
    return weights["embed"].shape[1], weights["forward"].shape[1] // 4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

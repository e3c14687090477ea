"""A bidirectional GRU with attention pooling, and its backward pass.

The network scores windows of rows of an input table. Array axes are gate (update, reset,
candidate), direction, window, unit, so that both directions of all windows advance in one step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def initial_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    def normal(scale: float, *shape: int) -> np.ndarray:
        return (scale * rng.standard_normal(shape)).astype(np.float32)

    return {
        "input": normal(input_size**-0.5, 3, 2, input_size, units),
        "recurrent": normal(0.5 * units**-0.5, 3, 2, units, units),
        "gate_bias": normal(0, 3, 2, 1, units),
        # The two columns give a position's attention score and its logit.
        "heads": normal(units**-0.5, 2, units, 2),
        "bias": normal(0, 1),
    }


def project_inputs(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Precompute each input row's gate projections, for reuse wherever the row occurs."""
    projected = inputs @ weights["input"]
    projected += weights["gate_bias"]
    return projected


def forward(
    weights: Weights, projected: np.ndarray, windows: np.ndarray, training: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return each window's logit and a backward function, which is usable only when ``training``.

    A window lists at least one input row; row 0 is padding and is masked out of the attention. The
    backward function takes the inputs and the gradient of the loss with respect to the logits, and
    returns the gradients with respect to the weights and the inputs.
    """
    _, _, num_rows, units = projected.shape
    table = projected.reshape(3, 2 * num_rows, units)
    steps = np.stack([windows.T, windows.T[::-1] + num_rows], axis=1)
    state = np.zeros((2, len(windows), units), projected.dtype)
    outputs = np.empty((len(steps), 2, len(windows), 2), projected.dtype)
    tape = []
    for step, output in zip(steps, outputs):
        x_proj = table.take(step, axis=1)
        h_proj = state @ weights["recurrent"]
        update, reset = sigmoid(x_proj[:2] + h_proj[:2])
        candidate = np.tanh(x_proj[2] + reset * h_proj[2])
        prev_state, state = state, candidate + update * (state - candidate)
        np.matmul(state, weights["heads"], out=output)
        if training:
            tape.append((prev_state, state, update, reset, candidate, h_proj[2]))
    scores, values = np.moveaxis(outputs[:, 0] + outputs[::-1, 1], -1, 0)
    scores = np.where(windows.T > 0, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(inputs: np.ndarray, d_logit: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_value = attention * d_logit
        d_output = np.stack([d_value * (values - pooled), d_value], axis=-1)
        d_output = np.stack([d_output, d_output[::-1]], axis=1)
        gradients = {
            name: np.zeros_like(weights[name]) for name in ("recurrent", "heads")
        }
        d_x_proj = np.empty((3, 2, len(steps), len(windows), units), projected.dtype)
        d_state = np.zeros_like(state)
        for t in reversed(range(len(steps))):
            prev_state, next_state, update, reset, candidate, candidate_h_proj = tape[t]
            gradients["heads"] += next_state.mT @ d_output[t]
            d_state += d_output[t] @ weights["heads"].mT
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            d_x_proj[:, :, t] = d_update, d_reset, d_candidate
            d_h_proj = np.stack([d_update, d_reset, d_candidate * reset])
            gradients["recurrent"] += prev_state.mT @ d_h_proj
            d_state = d_state * update + (d_h_proj @ weights["recurrent"].mT).sum(
                axis=0
            )
        d_x_proj[:, 1] = d_x_proj[:, 1, ::-1].copy()
        d_x_proj = d_x_proj.reshape(3, 2, -1, units)
        row_indices = windows.T.ravel()
        gradients["input"] = inputs[row_indices].T @ d_x_proj
        gradients["gate_bias"] = d_x_proj.sum(axis=2, keepdims=True)
        gradients["bias"] = d_logit.sum(keepdims=True)
        d_input = (d_x_proj @ weights["input"].mT).sum(axis=(0, 1))
        return gradients, scatter_add_rows(row_indices, d_input, len(inputs))

    return pooled + weights["bias"], backward


def scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add ``rows`` at ``indices`` into a zero matrix with ``size`` rows."""
    sums = [np.bincount(indices, column, size) for column in rows.T]
    return np.stack(sums, axis=1).astype(rows.dtype)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), which updates the weights in place."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self.steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            mean = self.means[name]
            mean_square = self.squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            denominator = np.sqrt(mean_square / (1 - 0.99**self.steps)) + 1e-8
            self.weights[name] -= (
                learning_rate / (1 - 0.9**self.steps) * mean / denominator
            )

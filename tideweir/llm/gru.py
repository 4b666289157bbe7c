"""Training and inference for a bidirectional GRU that labels every byte of a sequence.

Sequences are the columns of a ``[time, sequence]`` array of symbols. Both directions are computed in the same
vectorized operations, so hidden states have shape ``[direction, sequence, unit]``. The gate order is
reset, update, candidate (Cho et al., 2014).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# The padding symbol saturates the update gate, which leaves the hidden state unchanged.
PADDING = 256
_GATE_SATURATION = 1e4

_RESET, _UPDATE, _CANDIDATE = range(3)
_N_SYMBOLS = PADDING + 1


class Weights(NamedTuple):
    """Shapes: ``[gate, direction * symbol, unit]``, ``[gate, direction, unit, unit]``, ``[direction, label, unit]``."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray


def init_weights(n_units: int, n_labels: int, rng: np.random.Generator) -> Weights:
    shapes = [
        (3, 2 * _N_SYMBOLS, n_units),
        (3, 2, n_units, n_units),
        (2, n_labels, n_units),
    ]
    scales = [0.05, n_units**-0.5, n_units**-0.5]
    weights = Weights(
        *(
            rng.normal(0, scale, shape).astype(np.float32)
            for scale, shape in zip(scales, shapes)
        )
    )
    weights.inputs[_UPDATE] += 1
    weights.inputs[_UPDATE, PADDING::_N_SYMBOLS] = _GATE_SATURATION
    return weights


def predict_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the label probabilities at each position, with shape ``[time, label, sequence]``."""
    n_steps, n_sequences = symbols.shape
    state = _init_hidden_state(weights, n_sequences)
    direction_logits = np.empty(
        (n_steps, 2, weights.outputs.shape[1], n_sequences), state.dtype
    )
    for t, indices in enumerate(_get_input_indices(symbols)):
        state, _, _ = _forward_step(weights, state, indices)
        np.matmul(weights.outputs, state.swapaxes(1, 2), out=direction_logits[t])
    return _softmax(direction_logits[:, 0] + direction_logits[::-1, 1])


def compute_loss_and_gradient(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean cross-entropy over non-padding positions, and its gradient by backpropagation through time."""
    input_indices = _get_input_indices(symbols)
    activations = [(_init_hidden_state(weights, symbols.shape[1]), None, None)]
    for indices in input_indices:
        activations.append(_forward_step(weights, activations[-1][0], indices))
    states = np.stack([state for state, _, _ in activations])
    direction_logits = weights.outputs @ states[1:].swapaxes(2, 3)
    probabilities = _softmax(direction_logits[:, 0] + direction_logits[::-1, 1])

    one_hot = labels[:, None] == np.arange(probabilities.shape[1])[:, None]
    loss_weights = (
        (symbols != PADDING) / max(np.count_nonzero(symbols != PADDING), 1)
    ).astype(states.dtype)[:, None]
    loss = -float((loss_weights * one_hot * np.log(probabilities + 1e-30)).sum())
    d_logits = loss_weights * (probabilities - one_hot)
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_output_states = d_direction_logits.swapaxes(2, 3) @ weights.outputs

    d_gates = np.empty((3, *d_output_states.shape), states.dtype)
    d_recurrent = np.zeros_like(weights.recurrent)
    d_state = 0
    for t in reversed(range(len(symbols))):
        (reset, update, candidate), gated_hidden = activations[t + 1][1:]
        d_state = d_state + d_output_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_update = d_state * (states[t] - candidate) * update * (1 - update)
        d_gates[:, t] = d_hidden_proj = np.stack(
            [d_candidate * gated_hidden * (1 - reset), d_update, d_candidate]
        )
        d_hidden_proj[_CANDIDATE] *= reset
        d_recurrent += states[t].swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (
            d_hidden_proj @ weights.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    n_units = states.shape[-1]
    flat_indices = (input_indices[..., None] * n_units + np.arange(n_units)).ravel()
    d_inputs = np.stack(
        [
            np.bincount(flat_indices, d_gate.ravel(), weights.inputs[0].size)
            for d_gate in d_gates
        ]
    )
    return loss, Weights(
        d_inputs.reshape(weights.inputs.shape),
        d_recurrent,
        (d_direction_logits @ states[1:]).sum(axis=0),
    )


def train(
    weights: Weights,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float = 0.03,
) -> Weights:
    """Train ``weights`` in place on (symbols, labels) batches using Adam.

    Gradients are clipped by global norm, and the learning rate decays linearly to zero.
    """
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        _, grads = compute_loss_and_gradient(weights, *next_batch())
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        clip_divisor = max(
            sum(float((grad * grad).sum()) for grad in grads) ** 0.5, 1.0
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _init_hidden_state(weights: Weights, n_sequences: int) -> np.ndarray:
    return np.zeros((2, n_sequences, weights.inputs.shape[-1]), weights.inputs.dtype)


def _get_input_indices(symbols: np.ndarray) -> np.ndarray:
    """Map symbols to row indices into the input weights, with shape ``[time, direction, sequence]``."""
    return np.stack([symbols, symbols[::-1] + _N_SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _forward_step(
    weights: Weights, state: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the next hidden state, the gate activations and the reset-gated projection of the previous state."""
    gates = weights.inputs.take(indices, axis=1)
    hidden_proj = state @ weights.recurrent

    # Compute the sigmoid via tanh to avoid overflow.
    sigmoid_gates = gates[:_CANDIDATE]
    sigmoid_gates += hidden_proj[:_CANDIDATE]
    sigmoid_gates *= 0.5
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5

    candidate = gates[_CANDIDATE]
    gated_hidden = hidden_proj[_CANDIDATE]
    gated_hidden *= gates[_RESET]
    candidate += gated_hidden
    np.tanh(candidate, out=candidate)

    next_state = state - candidate
    next_state *= gates[_UPDATE]
    next_state += candidate
    return next_state, gates, gated_hidden


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits

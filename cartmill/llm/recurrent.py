"""NumPy forward and backward passes for a bidirectional gated recurrent unit (GRU) with attention pooling.

Arrays have shape (time, direction, feature, window), so each step is vectorized over both directions and all windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

type Weights = dict[str, np.ndarray]
type Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "state": 0.5 * sample_normal(2, 3 * n_hidden, n_hidden),
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": sample_normal(2 * n_hidden),
        "output": sample_normal(2 * n_hidden),
        "offset": np.zeros(1, np.float32),
    }


def window_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> tuple[np.ndarray, Backward]:
    """Compute one logit per window of ``inputs`` (time, feature, window), attending only where ``mask`` is true.

    Also returns a backward function that maps the logit gradients to the weight and input gradients. It is only valid
    when ``training`` is true.
    """
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["state"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
    activations = []
    for t in range(n_steps):
        input_proj = weights["input"] @ bidir_inputs[t]
        state_proj = weights["state"] @ states[t]
        input_proj += weights["bias"]
        gates = sigmoid(input_proj[:, n_hidden:] + state_proj[:, n_hidden:])
        update, reset = gates[:, :n_hidden], gates[:, n_hidden:]
        candidate = np.tanh(input_proj[:, :n_hidden] + reset * state_proj[:, :n_hidden])
        np.add(candidate, update * (states[t] - candidate), out=states[t + 1])
        if training:
            activations.append((update, reset, candidate, state_proj[:, :n_hidden]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    values = weights["output"] @ outputs
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_scores = d_values * (values - pooled)
        d_outputs = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1
        )
        d_input_proj, d_state_proj = np.empty(
            (2, n_steps, 2, 3 * n_hidden, n_windows), inputs.dtype
        )
        d_recurrent = 0
        for t, (update, reset, candidate, candidate_state_proj) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_states[t] + d_recurrent
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (states[t] - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            np.concatenate(
                [d_candidate, d_update, d_reset], axis=1, out=d_input_proj[t]
            )
            np.concatenate(
                [d_candidate * reset, d_update, d_reset], axis=1, out=d_state_proj[t]
            )
            d_recurrent = d_state * update + weights["state"].mT @ d_state_proj[t]
        d_bidir_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ bidir_inputs.mT).sum(axis=0),
            "state": (d_state_proj @ states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("tfw,tw->f", outputs, d_scores),
            "output": np.einsum("tfw,tw->f", outputs, d_values),
            "offset": d_logits.sum(keepdims=True),
        }
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["offset"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )

"""A bidirectional GRU with attention pooling and manual backpropagation, in NumPy.

Arrays are laid out as (time, feature, window), so that each step works on contiguous rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class AttentiveGru:
    """Maps each window, a sequence of input vectors, to one logit."""

    def __init__(self, inputs: int, hidden_size: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        self.hidden = hidden_size
        # In the first three arrays, axis 0 is the direction and the rows stack the update gate,
        # the reset gate and the candidate state.
        self.weights: Weights = {
            "input": init_weights(2, 3 * hidden_size, inputs) / 2,
            "state": init_weights(2, 3 * hidden_size, hidden_size) / 2,
            "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
            "keys": init_weights(hidden_size, 2 * hidden_size),
            "query": init_weights(hidden_size),
            "output": np.zeros(2 * hidden_size, np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def forward(
        self, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
        """Return the logits and a function mapping their gradient to weight and input gradients.

        ``mask`` has shape (time, window) and marks non-padding steps. Each window must have at
        least one such step.
        """
        weights = self.weights
        float_mask = mask.astype(inputs.dtype)
        fwd_states, backprop_fwd = self._run(0, inputs, float_mask)
        rev_states, backprop_rev = self._run(1, inputs[::-1], float_mask[::-1])
        states = np.concatenate([fwd_states, rev_states[::-1]], axis=1)
        keys = np.tanh(weights["keys"] @ states)
        scores = np.where(mask, weights["query"] @ keys, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        step_logits = weights["output"] @ states
        pooled = (attention * step_logits).sum(axis=0)

        def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
            d_step_logits = (attention * d_logits)[:, None]
            d_scores = d_step_logits * (step_logits - pooled)[:, None]
            d_keys = d_scores * weights["query"][:, None] * (1 - keys**2)
            d_states = (
                d_step_logits * weights["output"][:, None] + weights["keys"].T @ d_keys
            )
            fwd_grads, d_fwd_inputs = backprop_fwd(d_states[:, : self.hidden])
            rev_grads, d_rev_inputs = backprop_rev(d_states[::-1, self.hidden :])
            gradients = {
                **{
                    name: np.stack([fwd_grads[name], rev_grads[name]])
                    for name in fwd_grads
                },
                "keys": _summed_outer(d_keys, states),
                "query": (d_scores * keys).sum(axis=(0, 2)),
                "output": (d_step_logits * states).sum(axis=(0, 2)),
                "bias": d_logits.sum(keepdims=True),
            }
            return gradients, d_fwd_inputs + d_rev_inputs[::-1]

        return pooled + weights["bias"], backward

    def _run(
        self, direction: int, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return one direction's states and backward function. Padding leaves the state as is."""
        dim, num_steps = self.hidden, len(inputs)
        w_input = self.weights["input"][direction]
        w_state = self.weights["state"][direction]
        states = np.zeros((num_steps + 1, dim, inputs.shape[2]), inputs.dtype)
        cache = []
        for step in range(num_steps):
            input_proj = w_input @ inputs[step] + self.weights["gate_bias"][direction]
            state_proj = w_state @ states[step]
            gates = sigmoid(input_proj[: 2 * dim] + state_proj[: 2 * dim])
            update, reset, recurrent = (
                gates[:dim] * mask[step],
                gates[dim:],
                state_proj[2 * dim :],
            )
            candidate = np.tanh(input_proj[2 * dim :] + reset * recurrent)
            states[step + 1] = states[step] + update * (candidate - states[step])
            cache.append((update, reset, recurrent, candidate))

        def backward(d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
            d_input_proj = np.zeros((num_steps, 3 * dim, inputs.shape[2]), inputs.dtype)
            d_state_proj = np.zeros_like(d_input_proj)
            d_state = 0
            for step in reversed(range(num_steps)):
                update, reset, recurrent, candidate = cache[step]
                d_state = d_state + d_states[step]
                d_update = d_state * (candidate - states[step]) * update * (1 - update)
                d_candidate = d_state * update * (1 - candidate**2)
                d_reset = d_candidate * recurrent * reset * (1 - reset)
                d_input_proj[step] = np.concatenate([d_update, d_reset, d_candidate])
                d_state_proj[step] = np.concatenate(
                    [d_update, d_reset, d_candidate * reset]
                )
                d_state = d_state * (1 - update) + w_state.T @ d_state_proj[step]
            gradients = {
                "input": _summed_outer(d_input_proj, inputs),
                "state": _summed_outer(d_state_proj, states[:-1]),
                "gate_bias": d_input_proj.sum(axis=(0, 2))[:, None],
            }
            return gradients, w_input.T @ d_input_proj

        return states[1:], backward


class Adam:
    """The Adam optimiser with the original paper's decay rates. Updates ``weights`` in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _summed_outer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.tensordot(left, right, axes=((0, 2), (0, 2)))

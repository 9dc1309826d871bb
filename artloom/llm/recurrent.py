"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, window). The second direction reads the steps in reverse, so one
batched matrix multiplication per step covers both directions.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return random weights where every input increases the output, so the initial input gradients agree in sign."""

    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": np.hstack(
            [
                sample_normal(2, 2 * hidden_size, input_size),
                abs(sample_normal(2, hidden_size, input_size)),
            ]
        ),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 4,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": abs(sample_normal(2 * hidden_size)),
        "output": abs(sample_normal(2 * hidden_size)),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass
class ForwardPass:
    """Result of a forward pass. ``logits`` has one value per window; the rest is cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, remember: bool = False
) -> ForwardPass:
    """Run a forward pass over ``inputs`` (step, feature, window). ``mask`` is false for trailing padding."""
    hidden_size = weights["recurrent"].shape[2]
    stacked_inputs = _stack_directions(inputs, inputs)
    stacked_mask = _stack_directions(mask, mask)[:, :, None].astype(np.float32)
    states = np.empty(
        (len(stacked_inputs), 2, hidden_size, stacked_inputs.shape[3]), inputs.dtype
    )
    steps = []
    state = np.zeros_like(states[0])
    for step in range(len(stacked_inputs)):
        input_proj = weights["input"] @ stacked_inputs[step]
        hidden_proj = weights["recurrent"] @ state
        input_proj += weights["bias"]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:] * stacked_mask[step]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * hidden_proj[:, 2 * hidden_size :]
        )
        if remember:
            steps.append(
                (state, reset, update, candidate, hidden_proj[:, 2 * hidden_size :])
            )
        state = np.add(state, update * (candidate - state), out=states[step])

    states = np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ states, -1e4)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights["offset"]
    return ForwardPass(logits, stacked_inputs, steps, states, attention)


def backward(
    weights: Weights, run: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate through time and return the weight gradients and the input gradients."""
    hidden_size = weights["recurrent"].shape[2]
    d_step_logits = run.attention * d_logits
    d_attn_scores = d_step_logits * (
        weights["output"] @ run.states - (run.logits - weights["offset"])
    )
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["offset"] += d_logits.sum()
    gradients["output"] += np.einsum("sfw,sw->f", run.states, d_step_logits)
    gradients["attention"] += np.einsum("sfw,sw->f", run.states, d_attn_scores)
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_attn_scores[:, None]
    )
    d_states = _stack_directions(d_states[:, :hidden_size], d_states[:, hidden_size:])

    d_inputs, d_state = np.empty_like(run.inputs), 0
    for step in reversed(range(len(run.steps))):
        state, reset, update, candidate, hidden_proj = run.steps[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_gates = [
            d_candidate * hidden_proj * reset * (1 - reset),
            d_state * (candidate - state) * update * (1 - update),
        ]
        d_input_proj, d_hidden_proj = (
            np.concatenate([*d_gates, grad], axis=1)
            for grad in (d_candidate, d_candidate * reset)
        )
        gradients["input"] += d_input_proj @ run.inputs[step].mT
        gradients["recurrent"] += d_hidden_proj @ state.mT
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_inputs[step] = weights["input"].mT @ d_input_proj
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self.rate = learning_rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = self.rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _stack_directions(forward_seq: np.ndarray, backward_seq: np.ndarray) -> np.ndarray:
    return np.stack([forward_seq, backward_seq[::-1]], axis=1)

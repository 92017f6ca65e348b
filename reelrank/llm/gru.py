"""A bidirectional GRU (Cho et al., 2014) with attention pooling, implemented in numpy.

Arrays use a batch-last layout, and both directions are computed together along an axis
of length two, so each time step takes only a few operations on long contiguous rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Each direction's rows are ordered: update gate, reset gate, candidate state."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * n_hidden, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return np.tanh(values * 0.5) * 0.5 + 0.5


def compute_logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Compute one logit per sequence in ``inputs[step, feature, sequence]``."""
    return _pool(
        weights, _compute_hidden_states(weights, _stack_bidirectional(inputs))
    )[0]


def compute_logits_with_gradient(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the same logits as ``compute_logits``, along with a backward function.

    The backward function maps the loss gradient with respect to the logits to the weight and input gradients.
    """
    cache: list[tuple[np.ndarray, ...]] = []
    inputs = _stack_bidirectional(inputs)
    states = _compute_hidden_states(weights, inputs, cache)
    logits, attention, step_logits = _pool(weights, states)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_attention_scores = d_step_logits * (step_logits - logits)
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_attention_scores[:, None]
        d_forward_states, d_reverse_states = np.split(d_states, 2, axis=1)
        d_input_proj, d_hidden_proj = _backprop_through_time(
            weights, cache, np.stack([d_forward_states, d_reverse_states[::-1]], axis=1)
        )
        d_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ inputs.mT).sum(axis=0),
            "recurrent": (
                d_hidden_proj @ np.stack([activations[0] for activations in cache]).mT
            ).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tfs,ts->f", states, d_attention_scores),
            "output": np.einsum("tfs,ts->f", states, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return logits, backward


def _stack_bidirectional(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)


def _compute_hidden_states(
    weights: Weights,
    inputs: np.ndarray,
    cache: list[tuple[np.ndarray, ...]] | None = None,
) -> np.ndarray:
    """Return the hidden states of both directions, indexed by ``[step, feature, sequence]``.

    If ``cache`` is given, each step's activations are appended to it for backpropagation.
    """
    n_hidden = weights["recurrent"].shape[-1]
    states = np.zeros((len(inputs) + 1, 2, n_hidden, inputs.shape[-1]), inputs.dtype)
    for step, (step_inputs, state) in enumerate(zip(inputs, states)):
        input_proj = weights["input"] @ step_inputs + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        candidate_hidden_proj = hidden_proj[:, -n_hidden:]
        candidate = np.tanh(input_proj[:, -n_hidden:] + reset * candidate_hidden_proj)
        np.add(state, update * (candidate - state), out=states[step + 1])
        if cache is not None:
            cache.append((state, update, reset, candidate_hidden_proj, candidate))
    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)


def _pool(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply attention pooling and return the pooled logits, attention weights and per-step logits.

    The output layer is linear, so pooling the per-step logits is equivalent to applying it to the pooled states.
    """
    attention_scores = weights["attention"] @ states
    step_logits = weights["output"] @ states + weights["output_bias"]
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (attention * step_logits).sum(axis=0), attention, step_logits


def _backprop_through_time(
    weights: Weights, cache: list[tuple[np.ndarray, ...]], d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients with respect to each step's input and hidden-state projections."""
    d_input_proj = []
    d_hidden_proj = []
    d_state_from_next = 0
    for (
        state,
        update,
        reset,
        candidate_hidden_proj,
        candidate,
    ), d_state_from_pool in zip(reversed(cache), d_states[::-1]):
        d_state = d_state_from_pool + d_state_from_next
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_hidden_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_state_from_next = (
            d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[-1]
        )
    return np.stack(d_input_proj[::-1]), np.stack(d_hidden_proj[::-1])

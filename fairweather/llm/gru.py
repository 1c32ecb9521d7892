"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Byte windows are the columns of a (time, batch) array. The two directions are vectorized along an additional axis, and
the reset gate, update gate and candidate state are stacked along another.
"""

from typing import NamedTuple

import numpy as np

NUM_BYTE_VALUES = 256
MAX_GRADIENT_NORM = 1.0


class GruNetwork(NamedTuple):
    inputs: (
        np.ndarray
    )  # (gate, direction and byte, unit): embedding, input weights and bias fused into one table
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1, 1)


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> GruNetwork:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    init_std = hidden_size**-0.5
    return GruNetwork(
        sample_normal(0.3, 3, 2 * NUM_BYTE_VALUES, hidden_size),
        sample_normal(init_std, 3, 2, hidden_size, hidden_size),
        sample_normal(init_std, 2, num_classes, hidden_size),
        sample_normal(0, num_classes, 1, 1),
    )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the input table indices for both directions, with shape (time, direction, batch)."""
    windows = windows.astype(np.intp)
    return np.stack([windows, windows[::-1] + NUM_BYTE_VALUES], axis=1)


def _compute_hidden_states(
    network: GruNetwork, input_indices: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return hidden states of shape (direction, time, batch, unit). Save backprop activations in ``cache`` if given."""
    seq_len, _, batch_size = input_indices.shape
    states = np.empty(
        (2, seq_len, batch_size, network.recurrent.shape[-1]), network.inputs.dtype
    )
    state = np.zeros_like(states[:, 0])
    for step in range(seq_len):
        input_proj = network.inputs.take(input_indices[step], axis=1)
        hidden_proj = state @ network.recurrent
        gates = input_proj[:2]
        gates += hidden_proj[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset, update, candidate = input_proj
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        if cache is not None:
            cache.append((state, reset, update, candidate, hidden_proj[2]))
        state = np.add(candidate, update * (state - candidate), out=states[:, step])
    return states


def _classify(network: GruNetwork, states: np.ndarray) -> np.ndarray:
    _, seq_len, batch_size, hidden_size = states.shape
    forward, backward = (
        network.outputs @ states.reshape(2, -1, hidden_size).swapaxes(1, 2)
    ).reshape(2, -1, seq_len, batch_size)
    scores = forward + backward[:, ::-1] + network.bias
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def predict_position_probabilities(
    network: GruNetwork, windows: np.ndarray
) -> np.ndarray:
    """Return the class probabilities at every position, with shape (class, time, batch)."""
    return _classify(
        network, _compute_hidden_states(network, _bidirectional_indices(windows))
    )


def compute_gradients(
    network: GruNetwork, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> GruNetwork:
    """Compute the gradient of the cross-entropy loss against each window's label, as a weighted sum over positions."""
    input_indices = _bidirectional_indices(windows)
    cache = []
    states = _compute_hidden_states(network, input_indices, cache)
    _, seq_len, batch_size, hidden_size = states.shape
    grad_logits = _classify(network, states)
    grad_logits[labels, :, np.arange(batch_size)] -= 1
    grad_logits *= weights
    grad_logits_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
        2, len(grad_logits), -1
    )
    grad_from_outputs = (
        grad_logits_by_direction.swapaxes(1, 2) @ network.outputs
    ).reshape(states.shape)

    grad_input_proj = np.empty((3, seq_len, 2, batch_size, hidden_size), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_state = np.zeros_like(states[:, 0])
    for step in reversed(range(seq_len)):
        prev_state, reset, update, candidate, candidate_hidden_proj = cache[step]
        grad_state += grad_from_outputs[:, step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_reset = grad_candidate * candidate_hidden_proj * reset * (1 - reset)
        grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
        grad_input_proj[:, step] = grad_reset, grad_update, grad_candidate
        grad_hidden_proj = np.stack([grad_reset, grad_update, grad_candidate * reset])
        grad_recurrent += prev_state.swapaxes(1, 2) @ grad_hidden_proj
        grad_state = grad_state * update + (
            grad_hidden_proj @ network.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    flat_indices = (
        input_indices[..., None] * hidden_size + np.arange(hidden_size)
    ).ravel()
    grad_inputs = np.stack(
        [
            np.bincount(
                flat_indices, grad_gate.ravel(), 2 * NUM_BYTE_VALUES * hidden_size
            )
            for grad_gate in grad_input_proj
        ]
    )
    return GruNetwork(
        grad_inputs.reshape(network.inputs.shape).astype(states.dtype),
        grad_recurrent,
        grad_logits_by_direction @ states.reshape(2, -1, hidden_size),
        grad_logits.sum(axis=(1, 2), keepdims=True),
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    loss_mask: np.ndarray,
    hidden_size: int,
    num_steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> GruNetwork:
    """Train a network with Adam on the positions selected by ``loss_mask``, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    network = init_network(hidden_size, labels.max() + 1, rng)
    first_moments = [np.zeros_like(param) for param in network]
    second_moments = [np.zeros_like(param) for param in network]
    inverse_freq = 1 / np.bincount(labels)[labels]
    for step, batch in enumerate(
        rng.choice(
            len(labels), (num_steps, batch_size), p=inverse_freq / inverse_freq.sum()
        ),
        1,
    ):
        weights = loss_mask[:, batch] / np.float32(max(loss_mask[:, batch].sum(), 1))
        grads = compute_gradients(network, windows[:, batch], labels[batch], weights)
        clip_factor = MAX_GRADIENT_NORM / max(
            sum(float((grad**2).sum()) for grad in grads) ** 0.5, MAX_GRADIENT_NORM
        )
        step_size = (
            learning_rate
            * min(1.0, 2 * (1 - (step - 1) / num_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_factor * grad - first_moment)
            second_moment += 0.01 * ((clip_factor * grad) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network

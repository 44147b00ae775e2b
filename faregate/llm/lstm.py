"""A small bidirectional LSTM for binary sequence labelling, implemented in NumPy."""

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np

from faregate.llm.batches import iter_group_slices

UNLABELLED = -1

_ROWS_PER_BATCH = 8192


class Sequences(Protocol):
    """Concatenated, non-empty sequences of feature vectors.

    Sequence `i` spans `bounds[i]:bounds[i + 1]`.
    """

    bounds: np.ndarray

    def __getitem__(self, indices: np.ndarray | slice) -> np.ndarray: ...


class Weights(NamedTuple):
    """Parameters for a dense layer, one LSTM per direction, and a linear output over all three."""

    embed: np.ndarray
    embed_bias: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights, with the forget gate biases set to 1."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape)

    weights = Weights(
        sample_normal(input_size, hidden_size),
        np.zeros(hidden_size),
        sample_normal(2, 2 * hidden_size, 4 * hidden_size),
        np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)),
        sample_normal(3 * hidden_size, 1)[:, 0],
        np.zeros(1),
    )
    return Weights(*(param.astype(np.float32) for param in weights))


def log_odds(weights: Weights, sequences: Sequences) -> np.ndarray:
    """Return the positive-class logit for every item, batching sequences of similar length."""
    starts = sequences.bounds[:-1]
    lengths = np.diff(sequences.bounds)
    logits = np.zeros(sequences.bounds[-1], np.float32)
    batch_starts = range(0, len(logits), _ROWS_PER_BATCH)
    embedded = np.vstack(
        [_embed(weights, sequences[i : i + _ROWS_PER_BATCH]) for i in batch_starts]
    )
    length_order = np.argsort(lengths)
    for bucket in iter_group_slices(np.log2(lengths[length_order]).astype(int)):
        batch = _Batch(starts[length_order[bucket]], lengths[length_order[bucket]])
        inputs = embedded[batch.items]
        hidden_states = np.array(
            [
                step.state
                for step in _forward_steps(weights, batch.spread(inputs, inputs))
            ]
        )
        encoded = np.hstack([inputs, *batch.gather(hidden_states)])
        logits[batch.items] = encoded @ weights.output + weights.output_bias
    return logits


def compute_gradients(
    weights: Weights,
    sequences: Sequences,
    labels: np.ndarray,
    sequence_indices: np.ndarray,
) -> Weights:
    """Compute gradients of the mean cross-entropy over labelled items in the selected sequences."""
    batch = _Batch(
        sequences.bounds[sequence_indices], np.diff(sequences.bounds)[sequence_indices]
    )
    features = sequences[batch.items]
    targets = labels[batch.items]
    hidden_size = len(weights.embed_bias)
    inputs = _embed(weights, features)
    steps = list(_forward_steps(weights, batch.spread(inputs, inputs)))
    encoded = np.hstack(
        [inputs, *batch.gather(np.array([step.state for step in steps]))]
    )
    probs = _sigmoid(encoded @ weights.output + weights.output_bias)
    is_labelled = targets != UNLABELLED
    d_logits = ((probs - targets) * is_labelled / max(is_labelled.sum(), 1)).astype(
        inputs.dtype
    )

    d_inputs, *d_directions = np.split(np.outer(d_logits, weights.output), 3, axis=1)
    d_hidden_states = batch.spread(*d_directions)
    d_gate_inputs, d_preacts = [], []
    d_hidden = d_cell = 0
    for step, d_output in zip(reversed(steps), d_hidden_states[::-1]):
        in_gate, forget_gate, out_gate, candidate = step.gates
        d_hidden = d_hidden + d_output
        d_cell = d_cell + d_hidden * out_gate * (1 - step.squashed**2)
        gate_grads = [
            d_cell * candidate * in_gate * (1 - in_gate),
            d_cell * step.cell_before * forget_gate * (1 - forget_gate),
            d_hidden * step.squashed * out_gate * (1 - out_gate),
            d_cell * in_gate * (1 - candidate**2),
        ]
        d_preacts.append(np.concatenate(gate_grads, axis=2))
        d_gate_inputs.append(d_preacts[-1] @ weights.gates.mT)
        d_hidden = d_gate_inputs[-1][..., hidden_size:]
        d_cell = d_cell * forget_gate

    d_inputs = (
        d_inputs + sum(batch.gather(np.array(d_gate_inputs)[::-1, ..., :hidden_size]))
    ) * (1 - inputs**2)
    d_preacts = np.concatenate(d_preacts[::-1], axis=1)
    return Weights(
        features.T @ d_inputs,
        d_inputs.sum(axis=0),
        np.concatenate([step.seen for step in steps], axis=1).mT @ d_preacts,
        d_preacts.sum(axis=1, keepdims=True),
        encoded.T @ d_logits,
        d_logits.sum(keepdims=True),
    )


def train(
    sequences: Sequences,
    labels: np.ndarray,
    epochs: int,
    hidden_size: int = 24,
    batch_size: int = 16,
) -> Weights:
    """Train the model using Adam with a decaying learning rate.

    Labels must be 0, 1 or `UNLABELLED`. Training is deterministic.
    """
    rng = np.random.default_rng(0)
    weights = init_weights(sequences[:1].shape[1], hidden_size, rng)
    length_order = np.argsort(np.diff(sequences.bounds), kind="stable")
    batches = np.split(length_order, range(batch_size, len(length_order), batch_size))
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, batch_idx in enumerate(batch_order, 1):
        learning_rate = (
            0.015
            * (1.02 - step / len(batch_order))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(weights, sequences, labels, batches[batch_idx])
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * (
                first_moment / (np.sqrt(second_moment) + 1e-7) + 0.02 * param
            )
    return weights


class _Batch:
    """Arranges sequences as (time step, direction, sequence), right-padding both directions."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self._shape = lengths.max(), 2, len(lengths)
        self._step, self._sequence = np.nonzero(
            np.arange(lengths.max())[:, None] < lengths
        )
        self._step_back = lengths[self._sequence] - 1 - self._step
        self.items = starts[self._sequence] + self._step

    def spread(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        padded = np.zeros((*self._shape, forward.shape[1]), forward.dtype)
        padded[self._step, 0, self._sequence] = forward
        padded[self._step_back, 1, self._sequence] = backward
        return padded

    def gather(self, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            padded[self._step, 0, self._sequence],
            padded[self._step_back, 1, self._sequence],
        )


class _Step(NamedTuple):
    seen: np.ndarray
    gates: tuple[np.ndarray, ...]
    cell_before: np.ndarray
    squashed: np.ndarray
    state: np.ndarray


def _forward_steps(weights: Weights, padded_inputs: np.ndarray) -> Iterator[_Step]:
    hidden = cell = np.zeros_like(padded_inputs[0])
    dim = padded_inputs.shape[-1]
    for inputs in padded_inputs:
        gate_inputs = np.concatenate([inputs, hidden], axis=2)
        preacts = gate_inputs @ weights.gates + weights.gate_bias
        gates = _sigmoid(preacts[..., : 3 * dim])
        candidate = np.tanh(preacts[..., 3 * dim :])
        in_gate = gates[..., :dim]
        forget_gate = gates[..., dim:-dim]
        out_gate = gates[..., -dim:]
        prev_cell = cell
        cell = forget_gate * cell + in_gate * candidate
        cell_tanh = np.tanh(cell)
        hidden = out_gate * cell_tanh
        yield _Step(
            gate_inputs,
            (in_gate, forget_gate, out_gate, candidate),
            prev_cell,
            cell_tanh,
            hidden,
        )


def _embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.tanh(features @ weights.embed + weights.embed_bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

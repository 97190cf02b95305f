"""Linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array and delimited by ``bounds``. Each timestep is vectorised
across sequences, so the number of Python-level iterations is the length of the longest sequence
rather than the total number of items.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# One training sequence: the feature indices and label of each item.
SEQUENCE_SCHEMA = "features array<array<int>>, labels array<int>"

_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF defined by its feature weights and transition scores.

    ``weights[f, y]`` scores feature f for label y, and ``transitions[x, y]`` scores label y
    following label x. The last row of ``transitions`` holds the start-of-sequence scores.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labelling of each sequence, given per-item emission scores.

        A label whose margin exceeds the maximum possible transition gain must be on the best path.
        Viterbi runs only on the segments between such items, including the boundary transitions.
        """
        labels = scores.argmax(axis=1)
        margins = np.take_along_axis(scores, labels[:, None], 1) - scores
        is_ambiguous = np.zeros(len(scores), bool)
        for is_candidate in (margins <= self._swings().take(labels, axis=0)).T:
            is_ambiguous |= is_candidate
        indices = np.flatnonzero(is_ambiguous)
        if not len(indices):
            return labels

        is_boundary = np.zeros(len(scores) + 1, bool)
        is_boundary[bounds] = True
        segment_scores = scores[indices].astype(np.float64)
        segment_starts = np.flatnonzero(
            is_boundary[indices] | ~is_ambiguous[indices - 1]
        )
        segment_scores[segment_starts] += self.transitions[
            np.where(is_boundary[indices], -1, labels[indices - 1])[segment_starts]
        ]
        precedes_fixed = ~is_boundary[indices + 1] & ~is_ambiguous.take(
            indices + 1, mode="clip"
        )
        segment_scores[precedes_fixed] += self.transitions[
            :-1, labels[indices[precedes_fixed] + 1]
        ].T
        labels[indices] = _viterbi(
            segment_scores,
            np.append(segment_starts, len(indices)),
            self.transitions[:-1],
        )
        return labels

    def _swings(self) -> np.ndarray:
        """Return the maximum gain in an item's two transitions when relabelling it from x to y."""
        incoming = self.transitions
        outgoing = self.transitions[:-1]
        max_gains = (incoming[:, None, :] - incoming[:, :, None]).max(axis=0)
        max_gains += (outgoing[None] - outgoing[:, None]).max(axis=2).clip(min=0)
        np.fill_diagonal(max_gains, -1)
        return max_gains.astype(self.weights.dtype)


def fit_crf(
    sequences: DataFrame, n_features: int, n_labels: int, *, l2: float, steps: int = 50
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised likelihood for up to ``steps`` L-BFGS iterations.

    The sequences are collected to the driver, so the caller must limit their size. Every item needs
    at least one feature. With empty input, all weights are zero and the model predicts label 0.
    """
    weights = np.zeros((n_features, n_labels), np.float32)
    table = sequences.toArrow()
    if not len(table):
        return LinearChainCRF(weights, np.zeros((n_labels + 1, n_labels)))
    item_features = pc.list_flatten(table["features"])
    active_features, features = np.unique(
        pc.list_flatten(item_features).to_numpy(), return_inverse=True
    )
    sample = TrainingSample(
        features,
        pc.list_value_length(item_features).to_numpy(),
        pc.list_flatten(table["labels"]).to_numpy(),
        np.append(0, np.cumsum(pc.list_value_length(table["labels"]).to_numpy())),
    )

    def objective(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            flat_params.reshape(-1, n_labels), sample
        )
        return (
            loss + l2 / 2 * _deterministic_dot(flat_params, flat_params),
            gradient.ravel() + l2 * flat_params,
        )

    initial_params = np.zeros((len(active_features) + n_labels + 1) * n_labels)
    fitted_params = _minimize_lbfgs(objective, initial_params, steps).reshape(
        -1, n_labels
    )
    weights[active_features] = fitted_params[: len(active_features)]
    return LinearChainCRF(weights, fitted_params[len(active_features) :])


@dataclass(frozen=True)
class TrainingSample:
    """Flattened feature indices, per-item feature counts and labels, and sequence boundaries."""

    features: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray


def negative_log_likelihood(
    parameters: np.ndarray, sample: TrainingSample
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient with the forward-backward algorithm.

    ``parameters`` holds the feature weights followed by the transition scores.
    """
    n_labels = parameters.shape[1]
    labels = sample.labels
    weights, transitions = np.split(parameters, [-n_labels - 1])
    feature_offsets = np.cumsum(sample.sizes) - sample.sizes
    timesteps = _indices_by_timestep(sample.bounds)
    scores = np.column_stack(
        [
            np.add.reduceat(label_weights[sample.features], feature_offsets)
            for label_weights in weights.T
        ]
    )
    scores -= scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)

    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scale = np.empty((len(exp_scores), 1))
    for step, indices in enumerate(timesteps):
        unscaled = exp_scores[indices] * (
            forward[indices - 1] @ exp_transitions[:-1] if step else exp_transitions[-1]
        )
        scale[indices] = unscaled.sum(axis=1, keepdims=True)
        forward[indices] = unscaled / scale[indices]
    expected_counts = np.zeros_like(exp_transitions)
    for indices in reversed(timesteps[1:]):
        weighted_backward = exp_scores[indices] * backward[indices] / scale[indices]
        backward[indices - 1] = weighted_backward @ exp_transitions[:-1].T
        expected_counts[:-1] += (
            forward[indices - 1].T @ weighted_backward * exp_transitions[:-1]
        )
    score_grads = forward * backward
    expected_counts[-1] = score_grads[timesteps[0]].sum(axis=0)

    prev_labels = np.roll(labels, 1)
    all_indices = np.arange(len(labels))
    prev_labels[timesteps[0]] = n_labels
    observed_counts = np.bincount(
        prev_labels * n_labels + labels, minlength=exp_transitions.size
    ).reshape(exp_transitions.shape)
    score_grads[all_indices, labels] -= 1
    weight_grads = [
        np.bincount(sample.features, np.repeat(label_grads, sample.sizes), len(weights))
        for label_grads in score_grads.T
    ]
    loss = (
        np.log(scale).sum()
        - scores[all_indices, labels].sum()
        - (observed_counts * transitions).sum()
    )
    return loss, np.vstack(
        [np.column_stack(weight_grads), expected_counts - observed_counts]
    )


def _indices_by_timestep(bounds: np.ndarray) -> list[np.ndarray]:
    """Group item indices by timestep: each sequence's first item, then its second, and so on."""
    lengths = np.diff(bounds)
    starts = bounds[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    return [starts[:count] + step for step, count in enumerate(active_counts[:-1])]


def _viterbi(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    timesteps = _indices_by_timestep(bounds)[1:]
    backpointers = np.zeros(scores.shape, np.int8)
    for indices in timesteps:
        path_scores = scores[indices - 1, :, None] + transitions
        backpointers[indices] = path_scores.argmax(axis=1)
        scores[indices] += path_scores.max(axis=1)
    labels = scores.argmax(axis=1)
    for indices in reversed(timesteps):
        labels[indices - 1] = backpointers[indices, labels[indices]]
    return labels


def _deterministic_dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product in a fixed summation order, as BLAS results vary with thread count."""
    return float((a * b).sum())


def _minimize_lbfgs(objective: Callable, params: np.ndarray, steps: int) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        if _deterministic_dot(gradient, gradient) < 1e-8:
            break
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(
                _deterministic_dot(param_delta, direction)
                / _deterministic_dot(param_delta, grad_delta)
            )
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= _deterministic_dot(*history[-1]) / _deterministic_dot(
                history[-1][1], history[-1][1]
            )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha
                - _deterministic_dot(grad_delta, direction)
                / _deterministic_dot(param_delta, grad_delta)
            ) * param_delta
        direction /= max(1.0, np.abs(direction).max())
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * _deterministic_dot(gradient, direction):
            direction /= 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params

from itertools import product

import numpy as np
import pytest

from weightbook.llm.crf import LinearChainCRF, TrainingSample, negative_log_likelihood


def compute_path_scores(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    paths = product(range(scores.shape[1]), repeat=len(scores))
    return {
        path: sum(
            emission[y] + transitions[x, y]
            for emission, x, y in zip(scores, (-1, *path), path)
        )
        for path in paths
    }


@pytest.mark.parametrize("confidence", [0.3, 3, 30])
def test_decode_returns_highest_scoring_path(confidence):
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 1, 6, 9, 13, 13])
    for _ in range(40):
        model = LinearChainCRF(np.zeros((1, 3)), rng.normal(size=(4, 3)))
        scores = rng.normal(size=(13, 3)) * confidence
        expected = []
        for sequence_scores in np.split(scores, bounds[1:-1]):
            path_scores = compute_path_scores(sequence_scores, model.transitions)
            expected += max(path_scores, key=path_scores.get)
        assert model.decode(scores, bounds).tolist() == expected


def test_likelihood_and_gradient_equal_brute_force():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 5, (7, 2))
    labels = rng.integers(0, 3, 7)
    sample = TrainingSample(
        features.ravel(), np.full(7, 2), labels, np.array([0, 2, 6, 7])
    )
    parameters = rng.normal(size=(9, 3))

    def brute_force_loss(weights):
        loss = 0
        for start, stop in zip(sample.bounds, sample.bounds[1:]):
            path_scores = compute_path_scores(
                weights[features[start:stop]].sum(axis=1), weights[5:]
            )
            loss += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(labels[start:stop])]
            )
        return loss

    loss, gradient = negative_log_likelihood(parameters, sample)
    perturbations = np.eye(parameters.size).reshape(-1, 9, 3) * 1e-6
    numerical_gradient = [
        (brute_force_loss(parameters + delta) - loss) / 1e-6 for delta in perturbations
    ]
    assert loss == pytest.approx(brute_force_loss(parameters))
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-4)

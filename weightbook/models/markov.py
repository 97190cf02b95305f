"""Forward-backward algorithm for a two-state hidden Markov model (Rabiner, 1989), run on executors.

Both states have zero-mean Gaussian emissions and differ only in standard deviation. Null
observations are treated as missing, so their state is inferred from neighbouring observations.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MIN_DEVIATION = 0.05
_PSEUDO_COUNT = 1e-3


@dataclass(frozen=True)
class PhaseModel:
    """HMM parameters, where state 0 is calm and state 1 is turbulent.

    ``transition[i][j]`` is the probability of moving from state ``i`` to state ``j``.
    """

    start: list[float]
    transition: list[list[float]]
    deviation: list[float]

    def infer(self, series: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each observation's turbulent-state posterior and the sufficient statistics.

        The statistics are additive across batches: the log-likelihood, followed by the expected
        start counts, transition counts, state counts and sums of squares. Each time step is
        vectorised across all series, which must be non-empty.
        """
        values = series.flatten().fill_null(0.0).to_numpy()
        observed = series.flatten().is_valid().to_numpy(zero_copy_only=False)
        lengths = series.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        step_indices = [
            starts[lengths > day] + day for day in range(lengths.max(initial=0))
        ]
        transition = np.array(self.transition)
        stddev = np.array(self.deviation)

        log_density = -0.5 * (values[:, None] / stddev) ** 2 - np.log(stddev)
        log_density[~observed] = 0
        max_log_density = log_density.max(axis=1, keepdims=True)
        density = np.exp(log_density - max_log_density)

        forward = np.empty_like(density)
        norm = np.empty_like(max_log_density)
        for day, idx in enumerate(step_indices):
            joint = (forward[idx - 1] @ transition if day else self.start) * density[
                idx
            ]
            norm[idx] = joint.sum(axis=1, keepdims=True)
            forward[idx] = joint / norm[idx]

        backward = np.ones_like(density)
        transition_counts = np.zeros_like(transition)
        for idx in reversed(step_indices[1:]):
            weighted_backward = density[idx] * backward[idx] / norm[idx]
            backward[idx - 1] = weighted_backward @ transition.T
            transition_counts += transition * (forward[idx - 1].T @ weighted_backward)

        posterior = forward * backward
        stats = [
            [(np.log(norm) + max_log_density).sum()],
            posterior[starts].sum(axis=0),
            transition_counts.ravel(),
            posterior[observed].sum(axis=0),
            values**2 @ posterior,
        ]
        return posterior[:, 1].clip(0, 1), np.concatenate(stats)

    @classmethod
    def from_evidence(cls, stats: np.ndarray) -> tuple["PhaseModel", float]:
        """Re-estimate the parameters from sufficient statistics (M-step).

        Return the new model and the previous model's log-likelihood per observation.
        """
        (
            (log_likelihood,),
            start_counts,
            transition_counts,
            state_counts,
            sum_squares,
        ) = np.split(stats, [1, 3, 7, 9])
        start_counts = start_counts + _PSEUDO_COUNT
        transition_counts = transition_counts.reshape(2, 2) + _PSEUDO_COUNT
        stddev = np.sqrt(sum_squares / (state_counts + _PSEUDO_COUNT)).clip(
            min=_MIN_DEVIATION
        )
        state_order = np.argsort(stddev, kind="stable")
        transition = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        model = cls(
            start=(start_counts / start_counts.sum())[state_order].tolist(),
            transition=transition[np.ix_(state_order, state_order)].tolist(),
            deviation=stddev[state_order].tolist(),
        )
        return model, log_likelihood / state_counts.sum()

"""A linear-chain conditional random field with two states, 0 and 1.

Sequences are concatenated: ``features`` has one row per element, and ``lengths`` holds the number
of elements in each sequence.
"""

from typing import NamedTuple

import numpy as np

from shelflift.llm.optimizing import minimize
from shelflift.llm.texts import expand_runs

_LEARNING_RATE = 0.2


class ChainModel(NamedTuple):
    """Parameters of a binary linear-chain CRF.

    The emission score is ``features @ weights`` for state 1 and zero for state 0.
    ``transitions[a, b]`` is the score of a transition from state a to state b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode the most likely states of every sequence. Ties resolve to state 0."""
        (t00, t01), (t10, t11) = self.transitions.tolist()
        start_mask = (expand_runs(lengths)[1] == 0).tolist()

        # With two states, it is enough to track the best path score for state 1 minus state 0.
        margins, margin = [], 0.0
        for score, is_start in zip(
            (features @ self.weights).tolist(), start_mask, strict=True
        ):
            margin = score + (
                0 if is_start else max(t01, margin + t11) - max(t00, margin + t10)
            )
            margins.append(margin)

        states, transition_delta = [], 0.0
        for margin, is_start in zip(
            reversed(margins), reversed(start_mask), strict=True
        ):
            states.append(margin + transition_delta > 0)
            transition_delta = (
                0.0 if is_start else t11 - t01 if states[-1] else t10 - t00
            )
        return np.array(states[::-1], bool)

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute state-1 marginals and expected transition counts using forward-backward."""
        positions = expand_runs(lengths)[1]
        step_indices = [
            np.flatnonzero(positions == n) for n in range(1, lengths.max(initial=0))
        ]
        emissions = np.exp(np.outer(features @ self.weights, [-0.5, 0.5]))
        exp_transitions = np.exp(self.transitions)
        forward = _normalize_rows(emissions)
        backward = np.ones_like(emissions)
        for idx in step_indices:
            forward[idx] = _normalize_rows(
                forward[idx - 1] @ exp_transitions * emissions[idx]
            )
        for idx in reversed(step_indices):
            backward[idx - 1] = _normalize_rows(
                (emissions[idx] * backward[idx]) @ exp_transitions.T
            )
        idx = np.flatnonzero(positions)
        pairwise = (
            forward[idx - 1, :, None]
            * exp_transitions
            * (emissions * backward)[idx, None, :]
        )
        expected_counts = _normalize_rows(pairwise.reshape(-1, 4)).sum(0).reshape(2, 2)
        return _normalize_rows(forward * backward)[:, 1], expected_counts

    def refit(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
        prior_precision: float = 1.0,
        steps: int = 150,
    ) -> "ChainModel":
        """Fit a MAP estimate to ``states``, using a Gaussian prior centered on this model."""
        model = ChainModel(self.weights.copy(), self.transitions.copy())
        idx = np.flatnonzero(expand_runs(lengths)[1])
        observed_counts = np.bincount(
            2 * states[idx - 1] + states[idx], minlength=4
        ).reshape(2, 2)

        def compute_gradients() -> list[np.ndarray]:
            marginals, expected_counts = model.expectations(features, lengths)
            return [
                (marginals - states) @ features
                + prior_precision * (model.weights - self.weights),
                expected_counts
                - observed_counts
                + prior_precision * (model.transitions - self.transitions),
            ]

        minimize(model, compute_gradients, steps, _LEARNING_RATE)
        return model


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(1, keepdims=True)

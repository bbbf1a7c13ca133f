"""A linear-chain conditional random field with two labels, bad (0) and good (1).

With two labels, every forward-backward message is a single log-odds value, so each step is
vectorised across all sequences.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature weights for the good label and ``transitions[previous, current]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return P(good) at each position of the sequences delimited by ``offsets``."""
        forward, backward = self.messages(features @ self.weights, offsets)
        return _sigmoid(forward + backward)

    def messages(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages as log-odds of the good label.

        The forward message covers a position and all before it; the backward message, all after it.
        """
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        starts, ends, step = offsets[:-1], offsets[1:], 1
        while (active := ends - starts > step).any():
            starts, ends = starts[active], ends[active]
            forward_idx = starts + step
            backward_idx = ends - step
            forward[forward_idx] += _propagate_log_odds(
                forward[forward_idx - 1], self.transitions
            )
            next_log_odds = backward[backward_idx] + emissions[backward_idx]
            backward[backward_idx - 1] = _propagate_log_odds(
                next_log_odds, self.transitions.T
            )
            step += 1
        return forward, backward


def fit(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising the mean conditional log-likelihood with L2 regularisation."""

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[4:], parameters[:4].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            build_model(parameters), features, labels, offsets
        )
        count = max(len(labels), 1)
        loss = loss / count + l2_penalty * (parameters @ parameters) / 2
        return loss, gradient / count + l2_penalty * parameters

    return build_model(_minimize_bfgs(objective, np.zeros(4 + features.shape[1])))


def negative_log_likelihood(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient (transitions, then weights) for non-empty labelled sequences."""
    emissions = features @ model.weights
    forward, backward = model.messages(emissions, offsets)
    non_start_idx = np.delete(np.arange(len(labels)), offsets[:-1])
    good_indicator = np.array([0.0, 1.0])
    pair_scores = (
        model.transitions[:, :, None]
        + good_indicator[:, None, None] * forward[non_start_idx - 1]
        + good_indicator[None, :, None] * (emissions + backward)[non_start_idx]
    )
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
    expected_counts = (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2).ravel()
    observed_counts = np.bincount(
        labels[non_start_idx - 1] * 2 + labels[non_start_idx], minlength=4
    )

    bad_score = np.logaddexp(
        model.transitions[0, 0], forward[non_start_idx - 1] + model.transitions[1, 0]
    )
    log_partition = bad_score.sum() + np.logaddexp(0, forward[offsets[1:] - 1]).sum()
    loss = (
        log_partition - emissions @ labels - observed_counts @ model.transitions.ravel()
    )
    residuals = _sigmoid(forward + backward) - labels
    return loss, np.concatenate(
        [expected_counts - observed_counts, residuals @ features]
    )


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    good_score = np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1])
    return good_score - np.logaddexp(transitions[0, 0], log_odds + transitions[1, 0])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise a strictly convex objective using BFGS with a backtracking line search."""
    inverse_hessian = identity = np.eye(len(point))
    value, gradient = objective(point)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -inverse_hessian @ gradient
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        gradient_delta = trial[1] - gradient
        curvature = gradient_delta @ step
        update = identity - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            update @ inverse_hessian @ update.T + np.outer(step, step) / curvature
        )
        point, (value, gradient) = point + step, trial
    return point

"""Logistic regression on a bounded in-memory training set, with a Gaussian prior on the weights."""

import numpy as np

_MAX_NEWTON_ITERATIONS = 30


def fit_logistic(
    design_matrix: np.ndarray,
    successes: np.ndarray,
    trials: np.ndarray | float = 1.0,
    *,
    penalty: float,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit weights such that `design_matrix @ weights` gives each row's log odds of success.

    `penalty` is the L2 regularization strength towards `prior`, which is the result given no data.
    """

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        neg_log_likelihood = (
            trials * np.logaddexp(0, logits) - successes * logits
        ).sum()
        return neg_log_likelihood + penalty * np.square(weights - prior).sum() / 2

    weights = np.zeros(design_matrix.shape[1]) + prior
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (successes - trials * probs) - penalty * (
            weights - prior
        )
        hessian = (design_matrix.T * (trials * probs * (1 - probs))) @ design_matrix
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        weights = min(
            (weights + step_size * step for step_size in (1, 0.3, 0.1, 0.01, 0)),
            key=loss,
        )
    return weights

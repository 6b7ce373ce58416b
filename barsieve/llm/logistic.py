"""Logistic regression on a few features of a bounded sample."""

import numpy as np

MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights by damped Newton's method, with L2 regularization towards `prior`.

    Returns the prior if there are no training examples.
    """
    weights = prior.astype(float)
    for _ in range(MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + l2_penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    # Round off floating-point differences caused by the summation order of the examples.
    return weights.round(6)

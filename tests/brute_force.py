"""Brute-force reference implementations of the library's distributed computations."""

from collections.abc import Iterable

import numpy


def pairwise_auc(pairs: Iterable[tuple[float, int]]) -> float | None:
    """Compute ROC AUC from (score, target) pairs by comparing every positive with every negative."""
    pairs = list(pairs)
    positives, negatives = (
        numpy.array([score for score, target in pairs if target == label])
        for label in (1, 0)
    )
    if not (len(positives) and len(negatives)):
        return None
    return float(
        numpy.mean((numpy.sign(positives[:, None] - negatives[None, :]) + 1) / 2)
    )


def auc_of(rows: Iterable) -> float | None:
    """Compute ``pairwise_auc`` from rows with ``probability_of_1`` and ``target`` fields."""
    return pairwise_auc((row.probability_of_1, row.target) for row in rows)


def logistic_loss(coefficients, design, targets, weights) -> float:
    """Compute weighted log loss with an L2 penalty. Column 0 of the design matrix is the unpenalised intercept."""
    margins = (2 * targets - 1) * (design @ coefficients)
    return float(
        weights @ numpy.logaddexp(0, -margins) + coefficients[1:] @ coefficients[1:] / 2
    )


def fit_logistic_coefficients(design, targets, weights):
    """Find the coefficients that minimise ``logistic_loss`` using Newton's method."""
    penalty = numpy.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = numpy.zeros(design.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + numpy.exp(-design @ coefficients))
        gradient = (
            design.T @ (weights * (probabilities - targets)) + penalty @ coefficients
        )
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design + penalty
        coefficients -= numpy.linalg.solve(hessian, gradient)
    return coefficients

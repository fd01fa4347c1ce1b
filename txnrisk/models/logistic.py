"""L2-regularised logistic regression, solved to its exact optimum.

Newton's method needs about ten passes over the data, each summing one small matrix across the partitions.
A first-order solver needs far more for the same precision, because rare one-hot features make the problem
ill-conditioned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel

from txnrisk.models.examples import (
    UNWEIGHTED,
    Chunk,
    ClassWeights,
    Examples,
    sum_arrays,
)

MAX_ITERATIONS = 1_000

# Take a final step once the predicted relative loss reduction is below this tolerance. Convergence is quadratic,
# so the remaining error is about its square.
_CONVERGENCE_TOLERANCE = 1e-12


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic regression."""

    coefficients: list[float]
    intercept: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's fraud probability. Row-wise summation ensures identical rows get identical scores."""
        return sigmoid((vectors * self.coefficients).sum(axis=1) + self.intercept)


def _loss_terms(
    chunk: Chunk, weights: ClassWeights, parameters: np.ndarray
) -> np.ndarray:
    """Return the chunk's weighted log loss, gradient and flattened Hessian, concatenated into one array."""
    design_matrix = np.column_stack([chunk.vectors, np.ones(len(chunk.labels))])
    sample_weights = np.take(weights, chunk.labels)
    margins = design_matrix @ parameters
    probabilities = sigmoid(margins)
    loss = sample_weights @ np.logaddexp(
        0, np.where(chunk.labels == 1, -margins, margins)
    )
    gradient = (sample_weights * (probabilities - chunk.labels)) @ design_matrix
    hessian = (
        design_matrix.T * (sample_weights * probabilities * (1 - probabilities))
    ) @ design_matrix
    return np.r_[loss, gradient, hessian.ravel()]


def fit_logistic(
    examples: Examples, weights: ClassWeights = UNWEIGHTED, l2_penalty: float = 1.0
) -> LinearModel:
    """Minimise the weighted sum of log losses plus `l2_penalty`/2 times the sum of squared coefficients."""
    n_features = examples.n_slots
    ridge = np.r_[np.full(n_features, l2_penalty), 0.0]
    params = np.zeros(n_features + 1)
    current_loss = np.inf
    step = np.zeros(n_features + 1)
    chunks = examples.chunks().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(MAX_ITERATIONS):
            trial_params = params - step
            terms = sum_arrays(
                chunks.map(
                    partial(_loss_terms, weights=weights, parameters=trial_params)
                )
            )
            loss = terms[0] + ridge @ trial_params**2 / 2
            if loss > current_loss * (1 + _CONVERGENCE_TOLERANCE):
                step = step / 2
                continue
            gradient = terms[1 : n_features + 2] + ridge * trial_params
            hessian = terms[n_features + 2 :].reshape(n_features + 1, -1) + np.diag(
                ridge
            )
            params, current_loss, step = (
                trial_params,
                loss,
                np.linalg.solve(hessian, gradient),
            )
            if gradient @ step <= _CONVERGENCE_TOLERANCE * loss:
                *coefficients, intercept = (params - step).tolist()
                return LinearModel(coefficients, intercept)
    finally:
        chunks.unpersist()
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_ITERATIONS} passes"
    )

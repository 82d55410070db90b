"""A second-order factorization machine for binary classification (Rendle, ICDM 2010).

Each feature has a linear weight and a low-dimensional latent vector. Pairwise interactions are
inner products of these vectors, so all pairs are modelled in time linear in the number of non-zero
features.
"""

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
# Penalties apply to the total loss, not per example, so regularization weakens with more data.
_WEIGHT_PENALTY = 0.1
_FACTOR_PENALTY = 0.5


@dataclass(frozen=True)
class SparseRows:
    """Sparse COO matrix with `count` rows, where entry (`rows[i]`, `columns[i]`) is `values[i]`."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, terms, self.count)


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters, with one entry in `weights` and one column in `factors` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, data: SparseRows) -> np.ndarray:
        margin = self.bias + data.row_sums(self.weights[data.columns] * data.values)
        for factor in self.factors:
            terms = factor[data.columns] * data.values
            margin += (data.row_sums(terms) ** 2 - data.row_sums(terms**2)) / 2
        return (1 + np.tanh(margin / 2)) / 2


def fit(
    data: SparseRows, labels: np.ndarray, n_features: int, rank: int
) -> FactorizationMachine:
    """Minimise log loss with Adam, using an L1 penalty on weights and an L2 penalty on factors.

    Training is deterministic. With no training examples, every predicted probability is 0.5.
    """
    initial_factors = np.random.default_rng(0).normal(0, 0.1, rank * n_features)
    params = np.concatenate([np.zeros(1 + n_features), initial_factors])
    weights = params[1 : 1 + n_features]
    factors = params[1 + n_features :].reshape(rank, n_features)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        errors = (
            FactorizationMachine(params[0], weights, factors).probabilities(data)
            - labels
        )
        weighted_errors = errors[data.rows] * data.values
        gradient_parts = [
            [errors.sum()],
            np.bincount(data.columns, weighted_errors, n_features)
            + _WEIGHT_PENALTY * np.sign(weights),
        ]
        for factor in factors:
            terms = factor[data.columns] * data.values
            other_terms = data.row_sums(terms)[data.rows] - terms
            factor_gradient = np.bincount(
                data.columns, weighted_errors * other_terms, n_features
            )
            gradient_parts.append(factor_gradient + _FACTOR_PENALTY * factor)
        gradient = np.concatenate(gradient_parts)
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return FactorizationMachine(float(params[0]), weights, factors)

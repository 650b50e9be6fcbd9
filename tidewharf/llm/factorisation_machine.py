"""A second-order factorisation machine for sparse rows (Rendle, 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

STEPS = 500
BATCH_ROWS = 64
LEARNING_RATE = 0.2
L2_PENALTY = 1e-3

# Feature indexes (unique within the row) and their values. Rows must not be empty.
SparseRow = tuple[np.ndarray, np.ndarray]


class SparseBatch(NamedTuple):
    """Sparse rows concatenated into flat arrays."""

    indexes: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-feature ``terms`` within each row."""
        return np.add.reduceat(terms, np.cumsum(self.sizes) - self.sizes)


def as_batch(rows: Sequence[SparseRow]) -> SparseBatch:
    """Concatenate sparse rows into a batch."""
    indexes, values = zip(*rows)
    return SparseBatch(
        np.concatenate(indexes),
        np.concatenate(values),
        np.array(list(map(len, indexes))),
    )


class FactorisationMachine(NamedTuple):
    """Per-feature linear weights and latent factors, whose dot products weight pairwise interactions."""

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, batch: SparseBatch) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return self.forward(batch)[0]

    def forward(self, batch: SparseBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, the factors scaled by feature value, and their per-row sums.

        The pairwise interaction term is half the difference between the squared sum and the sum of
        squares, so it takes linear time in the number of features.
        """
        terms = self.factors[batch.indexes] * batch.values[:, None]
        sums = batch.row_sums(terms)
        linear = batch.row_sums(self.weights[batch.indexes] * batch.values)
        interactions = (
            np.vecdot(sums, sums) - batch.row_sums(np.einsum("ij,ij->i", terms, terms))
        ) / 2
        return (1 + np.tanh((linear + interactions) / 2)) / 2, terms, sums


def fit_factorisation_machine(
    rows: Sequence[SparseRow], labels: np.ndarray, num_features: int, rank: int
) -> FactorisationMachine:
    """Minimise L2-regularised log loss with ``STEPS`` AdaGrad updates on seeded random mini-batches.

    With no training rows, the model always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    parameters = np.zeros((num_features, 1 + rank))
    model = FactorisationMachine(parameters[:, 0], parameters[:, 1:])
    if not rows:
        return model
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    grad_sq_sum = np.full_like(parameters, 0.01)

    for _ in range(STEPS):
        row_ids = rng.choice(len(rows), min(len(rows), BATCH_ROWS), replace=False)
        batch = as_batch([rows[row_id] for row_id in row_ids])
        probabilities, terms, sums = model.forward(batch)
        linear_grads = (
            np.repeat(probabilities - labels[row_ids], batch.sizes)
            * batch.values
            / len(row_ids)
        )
        other_term_sums = np.repeat(sums, batch.sizes, axis=0) - terms

        active_features, inverse = np.unique(batch.indexes, return_inverse=True)
        grad_columns = [
            np.bincount(inverse, linear_grads * factor)
            for factor in (1, *other_term_sums.T)
        ]
        gradient = (
            np.column_stack(grad_columns) + L2_PENALTY * parameters[active_features]
        )
        grad_sq_sum[active_features] += gradient**2
        parameters[active_features] -= (
            LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_features])
        )
    return model

"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent vector, and two features interact through the inner
product of their vectors. The sum over all pairs is half the difference between the squared sum and
the sum of squares, so a row is scored in time linear in its number of features.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np

RANK = 8
EPOCHS = 4
MIN_STEPS = 400
LEARNING_RATE = 0.2
REG_PARAM = 0.002

_INIT_SCALE = 0.02
_INITIAL_CURVATURE = 0.05


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row, given one value per non-zero entry."""
        return np.bincount(self.rows, entry_values, self.height)


class FactorisationMachine:
    """Row 0 of ``parameters`` holds the linear weights; the other rows hold the latent factors."""

    def __init__(self, num_features: int, rank: int = RANK):
        self.parameters = np.zeros((1 + rank, num_features), np.float32)

    def _forward(self, batch: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row probabilities, each entry's scaled latent factors, and their row sums."""
        terms = self.parameters.take(batch.columns, axis=1) * batch.values
        linear, factors = terms[0], terms[1:]
        factor_sums = np.array([batch.row_sums(factor) for factor in factors]).reshape(
            -1, batch.height
        )
        unary_terms = batch.row_sums(linear - np.square(factors).sum(axis=0) / 2)
        logits = unary_terms + np.square(factor_sums).sum(axis=0) / 2
        return (1 + np.tanh(logits / 2)) / 2, factors, factor_sums

    def probabilities(self, batch: SparseRows) -> np.ndarray:
        """Return the predicted probability of the positive class for each row."""
        return self._forward(batch)[0]

    def fit(
        self,
        get_batch: Callable[[int], tuple[SparseRows, np.ndarray]],
        num_batches: int,
        seed: int = 0,
    ) -> None:
        """Minimise the L2-regularised log loss with AdaGrad, on mini-batches built on demand.

        Features absent from every batch keep a zero weight and vector, so they never affect scores.
        """
        if not num_batches:
            return
        rng = np.random.default_rng(seed)
        is_seen = np.zeros(self.parameters.shape[1], bool)
        for batch_index in range(num_batches):
            is_seen[get_batch(batch_index)[0].columns] = True
        self.parameters[1:] = (
            rng.normal(0, _INIT_SCALE, self.parameters[1:].shape) * is_seen
        )
        sum_sq_grads = np.full_like(self.parameters, _INITIAL_CURVATURE)
        for _ in range(max(EPOCHS, ceil(MIN_STEPS / num_batches))):
            for batch_index in rng.permutation(num_batches):
                feature_ids, gradient = self._gradient(*get_batch(batch_index))
                sum_sq_grads[:, feature_ids] += np.square(gradient)
                self.parameters[:, feature_ids] -= (
                    LEARNING_RATE * gradient / np.sqrt(sum_sq_grads[:, feature_ids])
                )

    def _gradient(
        self, batch: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's active features and the loss gradient for their parameters."""
        probabilities, factors, factor_sums = self._forward(batch)
        linear_grads = (probabilities - labels)[batch.rows] * batch.values
        entry_grads = linear_grads, *(
            linear_grads * (factor_sums.take(batch.rows, axis=1) - factors)
        )
        feature_ids, inverse = np.unique(batch.columns, return_inverse=True)
        gradient = np.array([np.bincount(inverse, grads) for grads in entry_grads])
        return feature_ids, gradient + REG_PARAM * self.parameters[:, feature_ids]

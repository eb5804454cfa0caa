"""A second-order factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from dataclasses import dataclass

import numpy as np

from pricelake.llm.arrays import lengths_to_offsets, segment_sums, concat_ranges

BATCH_ROWS = 128
LEARNING_RATE = 0.3
REG_PARAM = 1e-4
INIT_STD = 0.02
# Start AdaGrad's squared-gradient accumulator above zero so a rare word cannot take a full step on one example.
INITIAL_ACCUMULATOR = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``i`` holds the features and values at ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


@dataclass
class FactorisationMachine:
    """A model with a linear weight and latent factors per feature. Factor dot products weight pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing interactions in linear time as (square of sum - sum of squares) / 2."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = np.stack(
            [segment_sums(factor_terms, rows.bounds) for factor_terms in terms]
        )
        interactions = (
            np.square(sums).sum(axis=0)
            - segment_sums(np.square(terms).sum(axis=0), rows.bounds)
        ) / 2
        logits = (
            self.bias
            + segment_sums(self.weights[rows.features] * rows.values, rows.bounds)
            + interactions
        )
        return np.exp(-np.logaddexp(0, -logits)), terms, sums

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with mini-batch AdaGrad. With no training rows, the model always predicts 0.5."""
        rng = np.random.default_rng(0)
        params = np.zeros((1 + rank, n_features), np.float32)
        model = cls(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
            params[0],
            params[1:],
        )
        is_seen = np.zeros(n_features, bool)
        is_seen[rows.features] = True
        model.factors[:, is_seen] = rng.normal(0, INIT_STD, (rank, is_seen.sum()))
        accumulator = np.full_like(params, INITIAL_ACCUMULATOR)
        for _ in range(steps if len(labels) else 0):
            batch_indices = rng.choice(
                len(labels), min(BATCH_ROWS, len(labels)), replace=False
            )
            grad = (
                model._gradient(rows.take(batch_indices), labels[batch_indices])
                + REG_PARAM * params
            )
            accumulator += np.square(grad)
            params -= LEARNING_RATE * grad / np.sqrt(accumulator)
        return model

    def _gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean loss: one row for the linear weights, then one per latent factor."""
        probabilities, terms, sums = self._forward(rows)
        lengths = np.diff(rows.bounds)
        errors = (
            np.repeat((probabilities - labels) / len(labels), lengths) * rows.values
        )
        grads = [
            errors,
            *(
                errors * (np.repeat(factor_sums, lengths) - factor_terms)
                for factor_sums, factor_terms in zip(sums, terms)
            ),
        ]
        return np.array(
            [np.bincount(rows.features, grad, len(self.weights)) for grad in grads],
            np.float32,
        )

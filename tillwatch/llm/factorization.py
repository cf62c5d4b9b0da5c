"""A factorization machine (Rendle, 2010) over binary features.

Each feature has a weight and a latent factor vector. Each pair of features contributes the dot
product of their factors, so the model can learn interactions even if neither has an effect alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwatch.llm import arrays
from tillwatch.llm.adam import Adam

# Prior probability of the positive class.
_PRIOR = 0.1
_BATCH_ROWS = 4_096
_LEARNING_RATE = 0.3
_FACTOR_INIT_SCALE = 0.05
_MIN_FACTOR_PENALTY = 1


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier over sparse rows, given as flat feature indices and row offsets."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        factors = self.factors[features]
        return self._probabilities(features, offsets, arrays.row_sums(factors, offsets))

    def _probabilities(
        self, features: np.ndarray, offsets: np.ndarray, factor_sums: np.ndarray
    ) -> np.ndarray:
        # The squared sum counts each pairwise interaction twice and each self-interaction once.
        linear_terms = self.weights - np.square(self.factors).sum(axis=1) / 2
        interactions = np.square(factor_sums).sum(axis=1) / 2
        return (
            1
            + np.tanh(
                (
                    self.bias
                    + arrays.row_sums(linear_terms[features], offsets)
                    + interactions
                )
                / 2
            )
        ) / 2

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int,
        steps: int = 400,
    ) -> FactorizationMachine:
        """Fit the model by minimising logistic loss with a per-feature L1 penalty.

        A feature's parameters shrink to exactly zero unless it explains about as many examples as
        its penalty, so a long row with many irrelevant features is scored like a short one.
        """
        rng = np.random.default_rng(0)
        num_features = len(penalties)
        parameters = np.zeros(1 + num_features * (1 + rank))
        bias, weights, factors = np.split(parameters, [1, 1 + num_features])
        model = cls(bias, weights, factors.reshape(num_features, rank))
        positive_rate = (labels.sum() + _PRIOR) / (len(labels) + 1)
        bias[:] = np.log(positive_rate / (1 - positive_rate))
        if not num_features:
            return model
        factors[:] = rng.normal(0, _FACTOR_INIT_SCALE, len(factors))

        factor_penalties = np.repeat(np.maximum(penalties, _MIN_FACTOR_PENALTY), rank)
        l1_penalties = np.concatenate([[0], penalties, factor_penalties]) / len(labels)
        optimiser = Adam(parameters)
        for learning_rate in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False):
            rows = rng.permutation(len(labels))[:_BATCH_ROWS]
            lengths = offsets[rows + 1] - offsets[rows]
            batch = features[arrays.concat_ranges(offsets[rows], lengths)]
            gradient = model._gradient(batch, lengths, labels[rows])
            shrinkage = l1_penalties * optimiser.step(
                gradient, learning_rate, damping=0.1 / len(rows)
            )
            parameters -= parameters.clip(-shrinkage, shrinkage)
        return model

    def _gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        offsets = arrays.lengths_to_offsets(lengths)
        num_features = len(self.weights)
        factor_sums = arrays.row_sums(self.factors[features], offsets)
        errors = (self._probabilities(features, offsets, factor_sums) - labels) / len(
            labels
        )
        d_weights = np.bincount(features, np.repeat(errors, lengths), num_features)
        d_factors = -d_weights[:, None] * self.factors
        for column, component_sums in zip(d_factors.T, factor_sums.T):
            column += np.bincount(
                features, np.repeat(errors * component_sums, lengths), num_features
            )
        return np.concatenate([[errors.sum()], d_weights, d_factors.ravel()])

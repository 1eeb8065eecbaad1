"""A second-order factorization machine for sparse binary features, with log loss (Rendle, 2010).

A row's log odds are the sum of a bias, one weight per feature, and the dot product of the latent
factors of each pair of its features. The pairwise term takes time linear in the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Adam's epsilon. Limits the step size for parameters whose gradients have stayed small.
_DAMPING = 0.3


class _RaggedIndex:
    """Maps groups to member lists. Equal-length lists are stacked for vectorized summation."""

    def __init__(self, group_ids: np.ndarray, members: np.ndarray):
        members, sizes = members[np.argsort(group_ids, kind="stable")], np.bincount(
            group_ids
        )
        offsets = np.cumsum(sizes) - sizes
        order = np.argsort(sizes, kind="stable")
        unique_sizes, bucket_starts = np.unique(sizes[order], return_index=True)
        self._matrices = [
            (bucket_groups, members[offsets[bucket_groups] + np.arange(size)[:, None]])
            for size, bucket_groups in zip(
                unique_sizes, np.split(order, bucket_starts[1:])
            )
        ]

    def totals(self, values: np.ndarray, num_groups: int) -> np.ndarray:
        """Sum ``values`` by group, turning one column per member into ``num_groups`` columns."""
        member_values = np.ascontiguousarray(values.T)
        totals = np.zeros((num_groups, len(values)))
        for bucket_groups, members in self._matrices:
            totals[bucket_groups] = member_values.take(members, axis=0).sum(axis=0)
        return totals.T


@dataclass(frozen=True)
class FeatureSets:
    """A sparse binary feature matrix in coordinate (COO) format, with no duplicate entries."""

    row: np.ndarray
    feature: np.ndarray
    rows: int

    @cached_property
    def by_row(self) -> _RaggedIndex:
        return _RaggedIndex(self.row, self.feature)

    @cached_property
    def by_feature(self) -> _RaggedIndex:
        return _RaggedIndex(self.feature, self.row)


class FactorizationMachine(NamedTuple):
    """Model parameters. ``factors`` has one row per latent dimension and one column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, sets: FeatureSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability of label 1 and its summed latent factors."""
        linear_terms = self.weights - 0.5 * (self.factors**2).sum(axis=0)
        totals = sets.by_row.totals(np.vstack([linear_terms, self.factors]), sets.rows)
        log_odds = self.bias + totals[0] + 0.5 * (totals[1:] ** 2).sum(axis=0)
        return 0.5 + 0.5 * np.tanh(0.5 * log_odds), totals[1:]

    def gradient(self, sets: FeatureSets, labels: np.ndarray) -> FactorizationMachine:
        """Compute the gradient of the summed log loss."""
        predictions, factor_sums = self.forward(sets)
        error = predictions - labels
        totals = sets.by_feature.totals(
            np.vstack([error, error * factor_sums]), len(self.weights)
        )
        return FactorizationMachine(
            error.sum(keepdims=True), totals[0], totals[1:] - self.factors * totals[0]
        )


class RegularizationPenalties(NamedTuple):
    """Per-feature regularization strengths for the weights and latent factors."""

    weight_l1: np.ndarray
    weight_l2: np.ndarray
    factor_l2: np.ndarray


def fit_machine(
    sets: FeatureSets,
    labels: np.ndarray,
    penalties: RegularizationPenalties,
    rank: int = 4,
    steps: int = 200,
    rate: float = 0.2,
) -> FactorizationMachine:
    """Fit using full-batch Adam, with elastic net on the weights and an L2 penalty on the factors.

    The penalties are fixed while the loss is summed over examples, so the effective regularization
    weakens as the training set grows.
    """
    l1, l2, factor_l2 = penalties
    num_features = len(l1)
    num_positives = labels.sum()
    prior_log_odds = np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    initial_factors = np.random.default_rng(0).normal(0, 0.01, (rank, num_features))
    model = FactorizationMachine(
        np.array([prior_log_odds]), np.zeros(num_features), initial_factors
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bias_grad, weight_grad, factor_grad = model.gradient(sets, labels)
        grads = (
            bias_grad,
            weight_grad + l2 * model.weights,
            factor_grad + factor_l2 * model.factors,
        )
        learning_rate = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for param, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.05 * (grad**2 - second_moment)
            step_size = learning_rate / (
                np.sqrt(second_moment / (1 - 0.95**step)) + _DAMPING
            )
            step_size *= 0.25 if param is model.factors else 1.0
            param -= step_size * first_moment / (1 - 0.9**step)
            if param is model.weights:
                param -= np.clip(param, -step_size * l1, step_size * l1)
    return model

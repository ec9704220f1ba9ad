"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``damping`` is an L2 penalty that shrinks low-support leaves towards 0."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 20
    learning_rate: float = 0.1
    damping: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Models log odds as a sum of lookup table entries, with one table per feature and per selected feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bin_indices = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bin_indices[feature] for feature in term)]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit main effects by cyclic gradient boosting, then the feature pairs that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    if not len(labels):
        return AdditiveModel(0.0, [], {})
    edges = [_compute_bin_edges(column, params.bins) for column in features.T]
    bin_indices = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def fit_term_tree(term: Term) -> tuple[float, np.ndarray, np.ndarray]:
        shape = [len(edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index(
            [bin_indices[feature] for feature in term], shape
        )
        predictions = logistic(log_odds)
        derivatives = [labels - predictions, predictions * (1 - predictions)]
        histograms = np.stack(
            [
                np.bincount(cell_indices, derivative, np.prod(shape)).reshape(shape)
                for derivative in derivatives
            ]
        )
        return *_fit_shallow_tree(histograms, params.damping), cell_indices

    def boost(terms: list[Term], cycles: int) -> None:
        for term in terms * cycles:
            _, leaf_values, cell_indices = fit_term_tree(term)
            tables[term] = tables.get(term, 0.0) + params.learning_rate * leaf_values
            log_odds[:] += params.learning_rate * leaf_values.ravel()[cell_indices]

    nonconstant_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    boost([(feature,) for feature in nonconstant_features], params.cycles)
    ranked_pairs = sorted(
        combinations(nonconstant_features, 2), key=lambda pair: -fit_term_tree(pair)[0]
    )
    boost(ranked_pairs[: params.pairs], params.pair_cycles)
    return AdditiveModel(intercept, edges, tables)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges: half at quantiles, and half evenly spaced to also cover gaps in the distribution."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    edges = np.unique(
        np.concatenate(
            [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
        )
    )
    return edges[edges < values.max()]


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, features.T)
    ]


def _fit_shallow_tree(
    histograms: np.ndarray, l2_penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per feature, from gradient and Hessian histograms.

    Returns its gain and each bin's Newton step. Cumulative sums evaluate all candidate splits at once.
    """
    leaf_sums = [histograms]
    for axis in range(1, histograms.ndim):
        left_sums = [np.cumsum(leaf, axis) for leaf in leaf_sums]
        leaf_sums = [
            child
            for left in left_sums
            for child in (left, np.take(left, [-1], axis) - left)
        ]
    gains = sum(gradient**2 / (hessian + l2_penalty) for gradient, hessian in leaf_sums)
    best_splits = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_values = [
        gradient[best_splits] / (hessian[best_splits] + l2_penalty)
        for gradient, hessian in leaf_sums
    ]
    branch_indices = [
        (np.arange(size) > split).astype(int)
        for size, split in zip(gains.shape, best_splits)
    ]
    return (
        float(gains[best_splits]),
        np.reshape(leaf_values, [2] * len(best_splits))[np.ix_(*branch_indices)],
    )

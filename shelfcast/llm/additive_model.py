"""A generalised additive classifier with pairwise interactions, based on Lou et al. (2013).

A row's log-odds are a sum of lookup table entries, with one table per feature and one per selected
feature pair. The tables are fitted by cyclic gradient boosting of shallow trees, term by term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each cycle adds one tree of maximum depth `depth` to every term."""

    cycles: int = 40
    pair_cycles: int = 20
    n_pairs: int = 8
    bins: int = 64
    pair_bins: int = 16
    depth: int = 2
    rate: float = 0.1
    l2: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and lookup tables whose size is bounded by the hyperparameters."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Empty or single-class input yields an intercept-only model of the smoothed positive rate.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept)
    log_odds = np.full(len(samples), intercept)

    edges = [_bin_edges(column, params.bins) for column in samples.T]
    main_effects = [_init_term((feature,), edges) for feature in range(len(edges))]
    _boost(main_effects, samples, labels, log_odds, params.cycles, params)

    interactions = _select_interactions(
        samples, _gradients_and_hessians(labels, log_odds), params
    )
    _boost(interactions, samples, labels, log_odds, params.pair_cycles, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges: half are quantiles, and half are evenly spaced to cover gaps and tails."""
    levels = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, levels), values.min() + levels * np.ptp(values)
    )


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(features, term_edges, np.zeros([len(e) + 1 for e in term_edges]))


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-sample gradient and negated Hessian of the log-likelihood."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    term: Term, bin_indices: np.ndarray, grad_hess: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians in each bin of a term, stacked along the last axis."""
    sums = [np.bincount(bin_indices, weights, term.table.size) for weights in grad_hess]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _leaf_score(sums: np.ndarray, l2: float) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + l2)


def _split_scores(histogram: np.ndarray, l2: float) -> np.ndarray:
    """Score each split on the first axis. For pairs, both children are also split on the second."""
    left_sums = histogram.cumsum(axis=0)[:-1]
    child_sums = np.stack([left_sums, histogram.sum(axis=0) - left_sums])
    if histogram.ndim == 2:
        return _leaf_score(child_sums, l2).sum(axis=0)
    quadrant = child_sums.cumsum(axis=2)
    return (
        (_leaf_score(quadrant, l2) + _leaf_score(quadrant[:, :, -1:] - quadrant, l2))
        .max(axis=2)
        .sum(axis=0)
    )


def _find_best_split(histogram: np.ndarray, l2: float) -> tuple[float, int, int]:
    """Return the gain, axis and index of the best split; gain is 0 if none improves the score."""
    parent_score = _leaf_score(histogram.reshape(-1, 2).sum(axis=0), l2)
    best = (0.0, 0, 0)
    for axis in range(histogram.ndim - 1):
        if histogram.shape[axis] > 1:
            scores = _split_scores(histogram.swapaxes(0, axis), l2)
            best = max(
                best,
                (float(scores.max() - parent_score), axis, int(scores.argmax()) + 1),
            )
    return best


def _fit_tree(histogram: np.ndarray, depth: int, l2: float) -> np.ndarray:
    """Fit a regression tree and return the leaf value (a Newton step) for each bin."""
    gain, axis, split_index = _find_best_split(histogram, l2) if depth else (0.0, 0, 0)
    if gain > 0:
        children = np.split(histogram, [split_index], axis)
        return np.concatenate(
            [_fit_tree(child, depth - 1, l2) for child in children], axis
        )
    gradient, hessian = histogram.reshape(-1, 2).sum(axis=0)
    return np.full(histogram.shape[:-1], gradient / (hessian + l2))


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting, updating each term's table and `log_odds` in place."""
    indices_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, bin_indices in zip(terms, indices_by_term):
            histogram = _histogram(
                term, bin_indices, _gradients_and_hessians(labels, log_odds)
            )
            step = params.rate * _fit_tree(histogram, params.depth, params.l2)
            term.table[...] += step
            log_odds += step.ravel()[bin_indices]


def _select_interactions(
    samples: np.ndarray, grad_hess: Sequence[np.ndarray], params: BoostingParams
) -> list[Term]:
    """Select the top feature pairs, ranked by the gain of a four-leaf tree."""
    edges = [_bin_edges(column, params.pair_bins) for column in samples.T]
    bins = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, samples.T)
    ]

    def compute_gain(term: Term) -> float:
        bin_indices = np.ravel_multi_index(
            [bins[f] for f in term.features], term.table.shape
        )
        return _find_best_split(_histogram(term, bin_indices, grad_hess), params.l2)[0]

    candidates = [
        _init_term(pair, edges) for pair in combinations(range(len(edges)), 2)
    ]
    return sorted(candidates, key=compute_gain, reverse=True)[: params.n_pairs]

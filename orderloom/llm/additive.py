"""A generalised additive classifier with pairwise interactions.

Follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013. Features are binned,
and cyclic gradient boosting adds one shallow tree at a time to each feature's lookup table. The feature
pairs that best explain the residuals get two-dimensional tables in the same way. A score is the sum of
one cell from each table, so each table can be interpreted as that term's contribution to the log-odds.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS = 64
# Number of feature bins merged into each row or column of a pairwise table.
_PAIR_BIN_FACTOR = 4
_TREE_DEPTH = 2
_LEARNING_RATE = 0.05
_L2_PENALTY = 2.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature, and a log-odds table for each feature and selected pair."""

    edges: np.ndarray
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        return _sigmoid(
            self.intercept
            + sum(
                table.take(_cell_indices(bins, term))
                for term, table in self.tables.items()
            )
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 60, pairs: int = 8
) -> AdditiveModel:
    """Fit the model to binary (0/1) labels. With no training rows, every predicted probability is 0.5."""
    binning_features = features if len(features) else np.zeros((1, features.shape[1]))
    edges = np.quantile(binning_features, np.arange(1, _BINS) / _BINS, axis=0).T
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    scores = np.full(len(labels), intercept)

    tables = _boost(
        {(column,): _cell_indices(bins, (column,)) for column in range(len(bins))},
        labels,
        scores,
        rounds,
    )
    grad_hess = _compute_gradients_and_hessians(labels, scores)
    candidates = combinations(range(len(bins)), 2)
    pair_gains = {
        pair: _quadrant_gains(
            _build_histogram(_cell_indices(bins, pair), pair, grad_hess)
        ).max()
        for pair in candidates
    }
    top_pairs = sorted(pair_gains, key=pair_gains.get, reverse=True)[:pairs]
    tables |= _boost(
        {pair: _cell_indices(bins, pair) for pair in top_pairs}, labels, scores, rounds
    )
    return AdditiveModel(edges, intercept, tables)


def _boost(
    cells_by_term: dict[Term, np.ndarray],
    labels: np.ndarray,
    scores: np.ndarray,
    rounds: int,
) -> dict:
    """Fit a lookup table for each term, adding its contribution to ``scores`` in place."""
    tables = {term: np.zeros(_term_shape(term)) for term in cells_by_term}
    for _ in range(rounds):
        for term, cells in cells_by_term.items():
            sums = _build_histogram(
                cells, term, _compute_gradients_and_hessians(labels, scores)
            )
            update = _LEARNING_RATE * (
                _fit_tree(sums, _TREE_DEPTH) if len(term) == 1 else _fit_pair_tree(sums)
            )
            tables[term] += update
            scores += update.take(cells)
    return tables


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to a histogram of gradients and Hessians, and return each cell's leaf value."""
    gains = {}
    for axis in range(1, sums.ndim if depth else 0):
        cumulative = sums.sum(axis=tuple(set(range(1, sums.ndim)) - {axis})).cumsum(
            axis=1
        )
        gain = (
            _gain(cumulative[:, :-1])
            + _gain(cumulative[:, -1:] - cumulative[:, :-1])
            - _gain(cumulative[:, -1])
        )
        if gain.max(initial=0) > 0:
            gains[axis, gain.argmax() + 1] = gain.max()
    if not gains:
        return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _L2_PENALTY))
    axis, split_index = max(gains, key=gains.get)
    return np.concatenate(
        [_fit_tree(child, depth - 1) for child in np.split(sums, [split_index], axis)],
        axis - 1,
    )


def _fit_pair_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a pairwise tree, choosing the root by quadrant gain because no single split reveals a pure interaction."""
    split_index = _quadrant_gains(sums)[:-1].max(axis=1).argmax() + 1
    return np.concatenate(
        [
            _fit_tree(child, _TREE_DEPTH - 1)
            for child in np.split(sums, [split_index], axis=1)
        ]
    )


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Compute the gain of every four-quadrant split of a pairwise histogram."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _compute_gradients_and_hessians(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(scores)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    cells: np.ndarray, term: Term, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    shape = _term_shape(term)
    return np.array(
        [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in grad_hess
        ]
    )


def _bin_features(features: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_BINS,) if len(term) == 1 else (_BINS // _PAIR_BIN_FACTOR,) * 2


def _cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    return np.ravel_multi_index(
        [bins[column] // _PAIR_BIN_FACTOR for column in term], _term_shape(term)
    )


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-scores))

"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``ridge`` is the L2 regularization strength for leaf values."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 3
    ridge: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees, stored in parallel arrays. A leaf is its own left and right child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees level by level."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return _sigmoid(self.value[nodes].sum(axis=1))


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit an ensemble by minimizing logistic loss with Newton steps on binned features.

    A constraint of 1 makes the probability non-decreasing in that feature, -1 makes it
    non-increasing, and 0 leaves it unconstrained. With no training rows, every prediction is 0.5.
    """
    builder = _TreeBuilder(features, np.array(monotone_constraints), config)
    prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    roots = [builder.add_leaf(np.arange(len(labels)), prior_log_odds)]
    for _ in range(config.trees):
        predictions = _sigmoid(builder.margins)
        roots.append(
            builder.add_tree(predictions - labels, predictions * (1 - predictions))
        )
    columns = (np.array(column) for column in zip(*builder.nodes))
    return TreeEnsemble(*columns, np.array(roots), config.depth)


class _TreeBuilder:
    """Appends trees to a node list and tracks each training row's margin (sum of leaf values)."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        config: BoostingConfig,
    ):
        self._directions = monotone_constraints[:, None]
        self._settings = config
        self._edges = [_bin_edges(column, config.bins) for column in features.T]
        binned = [
            np.searchsorted(edges, column)
            for edges, column in zip(self._edges, features.T)
        ]
        self._cells = (
            np.stack(binned, axis=1)
            + np.arange(len(monotone_constraints)) * config.bins
        )
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.margins = np.zeros(len(features))

    def add_leaf(self, rows: np.ndarray, value: float) -> int:
        self.margins[rows] += value
        self.nodes.append((0, np.inf, len(self.nodes), len(self.nodes), value))
        return len(self.nodes) - 1

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> int:
        stats = np.stack([gradients, hessians, np.ones(len(gradients))])
        return self._grow(
            stats, np.arange(len(gradients)), self._settings.depth, -np.inf, np.inf
        )

    def _grow(
        self, stats: np.ndarray, rows: np.ndarray, depth: int, low: float, high: float
    ) -> int:
        """Grow a subtree, clipping leaf values to ``[low, high]`` to enforce monotonicity."""
        split = self._best_split(stats, rows, low, high) if depth else None
        if split is None:
            value, _ = self._best_value(stats[:, rows].sum(axis=1), low, high)
            return self.add_leaf(rows, self._settings.rate * value)

        feature, split_bin, midpoint = split
        child_bounds = {0: [(low, high)] * 2, 1: [(low, midpoint), (midpoint, high)]}
        child_bounds[-1] = child_bounds[1][::-1]
        left_bounds, right_bounds = child_bounds[self._directions[feature, 0]]
        goes_left = (
            self._cells[rows, feature] <= feature * self._settings.bins + split_bin
        )
        left = self._grow(stats, rows[goes_left], depth - 1, *left_bounds)
        right = self._grow(stats, rows[~goes_left], depth - 1, *right_bounds)
        self.nodes.append((feature, self._edges[feature][split_bin], left, right, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self, stats: np.ndarray, rows: np.ndarray, low: float, high: float
    ) -> tuple[int, int, float] | None:
        """Return the highest-gain split's feature, bin and the midpoint of its child values."""
        shape = len(self._directions), self._settings.bins
        bin_indices = self._cells[rows].ravel()
        histograms = [
            np.bincount(bin_indices, np.repeat(s[rows], shape[0]), np.prod(shape))
            for s in stats
        ]
        left = np.reshape(histograms, (-1, *shape)).cumsum(axis=2)
        total = left[..., -1:]
        left_value, left_gain = self._best_value(left, low, high)
        right_value, right_gain = self._best_value(total - left, low, high)
        gain = left_gain + right_gain - self._best_value(total, low, high)[1]
        gain[np.minimum(left[2], total[2] - left[2]) < self._settings.min_leaf_rows] = 0
        gain[self._directions * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), shape)
        if gain[best] <= 1e-6:
            return None
        return int(best[0]), int(best[1]), (left_value[best] + right_value[best]) / 2

    def _best_value(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        gradient = sums[0]
        hessian = sums[1] + self._settings.ridge
        value = np.clip(-gradient / hessian, low, high)
        return value, -value * (gradient + hessian * value / 2)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Pick fewer than ``n_bins`` thresholds between adjacent values, at quantiles and widest gaps."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    gap_indices = np.argsort(-np.diff(values), kind="stable")[: n_bins // 4]
    quantile_indices = np.linspace(
        0, len(midpoints) - 1, n_bins - 1 - len(gap_indices)
    ).astype(int)
    return midpoints[np.union1d(quantile_indices, gap_indices)]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2

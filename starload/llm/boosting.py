"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays for vectorized batch scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble with all nodes stored in parallel arrays.

    At each node, a row is routed to ``left`` if its ``feature`` is at most ``threshold``, otherwise to ``left + 1``.
    A leaf points to itself and has an infinite threshold, so all rows can take the same number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability. Each iteration advances all rows one level in all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            right_mask = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.left[nodes] + right_mask
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting on the logistic loss, with histogram-based split finding."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 128
    min_leaf_rows: int = 2
    shrinkage: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> TreeEnsemble:
        """Fit an ensemble with per-feature monotonic constraints: 1 non-decreasing, -1 non-increasing, 0 none."""
        quantiles = np.linspace(0, 1, self.n_bins)
        edges = [
            np.unique(np.quantile(column, quantiles)) if len(column) else column
            for column in features.T
        ]
        thresholds = [(edge[:-1] + edge[1:]) / 2 for edge in edges]
        bins = np.column_stack(
            [
                np.searchsorted(cuts, column)
                for cuts, column in zip(thresholds, features.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), bias)
        nodes, roots = [], []

        def grow_tree(
            node: int, rows: np.ndarray, depth: int, bounds: tuple[float, float]
        ) -> None:
            split = depth < self.depth and self._best_split(
                bins[rows], grad[rows], hess[rows], constraints, bounds
            )
            if not split:
                leaf_value = self.learning_rate * self._step(
                    grad[rows].sum(), hess[rows].sum(), bounds
                )
                margins[rows] += leaf_value
                nodes[node] = (0, np.inf, node, leaf_value)
                return
            feature, split_bin, midpoint = split
            left = len(nodes)
            nodes[node] = (feature, thresholds[feature][split_bin], left, 0.0)
            nodes.extend([None, None])
            # Bounding each child's values at the midpoint preserves monotonicity through all deeper splits.
            split_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
            child_bounds = (
                split_bounds[:: constraints[feature]]
                if constraints[feature]
                else [bounds, bounds]
            )
            left_mask = bins[rows, feature] <= split_bin
            grow_tree(left, rows[left_mask], depth + 1, child_bounds[0])
            grow_tree(left + 1, rows[~left_mask], depth + 1, child_bounds[1])

        for _ in range(self.n_trees):
            probabilities = _sigmoid(margins)
            grad, hess = probabilities - labels, probabilities * (1 - probabilities)
            roots.append(len(nodes))
            nodes.append(None)
            grow_tree(roots[-1], np.arange(len(labels)), 0, (-np.inf, np.inf))
        return TreeEnsemble(
            *map(np.array, zip(*nodes)), np.array(roots), self.depth, bias
        )

    def _step(self, grad, hess, bounds: tuple[float, float]):
        return np.clip(-grad / (hess + self.shrinkage), *bounds)

    def _loss(self, grad, hess, bounds: tuple[float, float]):
        step = self._step(grad, hess, bounds)
        return grad * step + (hess + self.shrinkage) * step**2 / 2

    def _best_split(
        self, bins, grad, hess, constraints, bounds
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, mean of the child steps), or None if there is no gain."""

        def cumulative_histogram(weights):
            return np.array(
                [
                    np.bincount(column, weights, self.n_bins).cumsum()
                    for column in bins.T
                ]
            )

        n_left = cumulative_histogram(None)
        left = cumulative_histogram(grad), cumulative_histogram(hess)
        right = grad.sum() - left[0], hess.sum() - left[1]
        left_step = self._step(*left, bounds)
        right_step = self._step(*right, bounds)
        gain = (
            self._loss(grad.sum(), hess.sum(), bounds)
            - self._loss(*left, bounds)
            - self._loss(*right, bounds)
        )
        gain[np.minimum(n_left, len(bins) - n_left) < self.min_leaf_rows] = 0
        gain[np.array(constraints)[:, None] * (right_step - left_step) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_step[best] + right_step[best]) / 2)
            if gain[best] > 1e-6
            else None
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2

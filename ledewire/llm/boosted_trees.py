"""Gradient-boosted binary classification trees with monotonic constraints (Chen and Guestrin, 2016).

Trees are complete and stored in level order, so the children of node ``n`` are ``2n + 1`` and
``2n + 2``. Scoring is vectorized over all rows and trees, with one array lookup per level.
"""

from typing import NamedTuple

import numpy as np

from ledewire.llm.arrays import sigmoid

THRESHOLDS_PER_FEATURE = 64
RIDGE = 1.0
MIN_HESSIAN = 0.25


class Forest(NamedTuple):
    """Arrays of shape (trees, nodes). A row goes right if its feature exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        num_trees, num_nodes = self.value.shape
        tree_idx = np.arange(num_trees)
        node_idx = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_nodes.bit_length() - 1):
            feature_values = np.take_along_axis(
                features, self.feature[tree_idx, node_idx], axis=1
            )
            node_idx = (
                2 * node_idx + 1 + (feature_values > self.threshold[tree_idx, node_idx])
            )
        return sigmoid(self.base + self.value[tree_idx, node_idx].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 3,
    learning_rate: float = 0.2,
) -> Forest:
    """Minimize the logistic loss with histogram-based Newton boosting.

    The probability is non-decreasing in features with constraint 1 and non-increasing in those with
    -1; 0 leaves a feature unconstrained. With no training rows, every probability is 0.5.
    """
    bin_edges = np.stack([_candidate_thresholds(column) for column in features.T])
    bins = np.stack(
        [np.searchsorted(edges, col) for edges, col in zip(bin_edges, features.T)]
    )
    shape = (num_trees, 2 ** (max_depth + 1) - 1)
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape), base_margin
    )
    log_odds = np.full(len(labels), base_margin)
    for tree in range(num_trees):
        probs = sigmoid(log_odds)
        grad_hess = np.stack([labels - probs, probs * (1 - probs)])
        stack = [(0, np.arange(len(labels)), -np.inf, np.inf)]
        while stack:
            node, rows, low, high = stack.pop()
            if node >= 2**max_depth - 1:
                leaf_value = learning_rate * _newton_step(
                    grad_hess[:, rows].sum(axis=1), low, high
                )
                forest.value[tree, node] = leaf_value
                log_odds[rows] += leaf_value
            elif split := _best_split(
                bins[:, rows], grad_hess[:, rows], constraints, low, high
            ):
                feature, split_bin, midpoint = split
                forest.feature[tree, node] = feature
                forest.threshold[tree, node] = bin_edges[feature, split_bin]
                # Bound both children of a constrained split at the midpoint, so that deeper
                # splits cannot violate monotonicity.
                left_bounds, right_bounds = {
                    -1: ((midpoint, high), (low, midpoint)),
                    0: ((low, high), (low, high)),
                    1: ((low, midpoint), (midpoint, high)),
                }[constraints[feature]]
                goes_right = bins[feature, rows] > split_bin
                stack.append((2 * node + 1, rows[~goes_right], *left_bounds))
                stack.append((2 * node + 2, rows[goes_right], *right_bounds))
            else:
                stack.append((2 * node + 1, rows, low, high))
    return forest


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Combine quantiles with evenly spaced thresholds, which also cover gaps between classes."""
    if not len(values):
        return np.zeros(THRESHOLDS_PER_FEATURE)
    levels = np.linspace(0.01, 0.99, THRESHOLDS_PER_FEATURE // 2)
    quantiles = np.quantile(values, levels)
    return np.sort([*quantiles, *(quantiles[0] + levels * np.ptp(quantiles))])


def _newton_step(sums: np.ndarray, low: float, high: float) -> np.ndarray:
    """Return the Newton step for the summed residuals and Hessians, clipped to the bounds."""
    return np.clip(sums[0] / (sums[1] + RIDGE), low, high)


def _best_split(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return the feature and bin of the best valid split, and the midpoint of its child values."""

    def compute_gain(sums: np.ndarray) -> np.ndarray:
        value = _newton_step(sums, low, high)
        return value * (2 * sums[0] - value * (sums[1] + RIDGE))

    num_bins = THRESHOLDS_PER_FEATURE + 1
    cum_hist = np.cumsum(
        [[np.bincount(row, stat, num_bins) for row in bins] for stat in grad_hess], 2
    )
    left = cum_hist[..., :-1]
    parent = cum_hist[..., -1:]
    right = parent - left
    left_value = _newton_step(left, low, high)
    right_value = _newton_step(right, low, high)
    is_valid = (constraints[:, None] * (right_value - left_value) >= 0) & (
        np.minimum(left[1], right[1]) >= MIN_HESSIAN
    )
    gains = np.where(
        is_valid, compute_gain(left) + compute_gain(right) - compute_gain(parent), 0.0
    )
    if gains.max() <= 1e-9:
        return None
    feature = int(gains.max(axis=1).argmax())
    # Tied thresholds span a range of empty bins; pick the middle one to maximize the margin.
    best_bins = np.flatnonzero(gains[feature] == gains.max())
    split_bin = int(best_bins[len(best_bins) // 2])
    return (
        feature,
        split_bin,
        (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
    )

"""Histogram-based gradient boosting for binary classification, with trees stored in flat arrays."""

from dataclasses import dataclass

import numpy as np

from ringwatch.llm.logistic import sigmoid, smoothed_log_odds


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 128
    l2: float = 1.0
    min_leaf_hessian: float = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that do not split.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees at once, level by level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(matrix), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(matrix, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_boosted_trees(
    matrix: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no training examples, every probability is 0.5."""
    edges = np.array(
        [_compute_bin_edges(column, settings.n_bins) for column in matrix.T]
    )
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, matrix.T, strict=True)
        ]
    )
    bias = smoothed_log_odds(labels)
    margins = np.full(len(labels), bias)
    trees = []
    for _ in range(settings.n_trees):
        predicted = sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes, splits = np.zeros(len(labels), np.intp), []
        for level in range(settings.depth):
            features, split_bins = _find_best_splits(
                bins, nodes, 2**level, gradients, hessians, settings
            )
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(labels))] > split_bins[nodes]
            )
            splits.append((features, edges[features, split_bins]))
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**settings.depth)
            for values in (gradients, hessians)
        )
        leaves = -settings.learning_rate * grad_sum / (hess_sum + settings.l2)
        margins += leaves[nodes]
        trees.append((*map(np.concatenate, zip(*splits, strict=True)), leaves))
    return BoostedTrees(*map(np.array, zip(*trees, strict=True)), bias)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, ending in infinity. Half are quantiles; the rest are evenly spaced to cover gaps."""
    edges = np.full(n_bins, np.inf)
    if len(values):
        fractions = np.arange(n_bins // 2) / (n_bins // 2)
        inner_edges = np.union1d(
            np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
        )
        edges[: len(inner_edges)] = inner_edges
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin that goes left, using cumulative histograms."""
    n_bins = settings.n_bins
    hist_indices = bins + nodes * n_bins
    left_grad, left_hess = (
        np.array([np.bincount(row, values, n_nodes * n_bins) for row in hist_indices])
        .reshape(-1, n_nodes, n_bins)
        .cumsum(2)
        for values in (gradients, hessians)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    scores = left_grad**2 / (left_hess + settings.l2) + right_grad**2 / (
        right_hess + settings.l2
    )
    gains = np.where(
        np.minimum(left_hess, right_hess) >= settings.min_leaf_hessian,
        scores - scores[..., -1:],
        0,
    )

    features = gains.max(axis=2).argmax(axis=0)
    gains = gains[features, np.arange(n_nodes)]
    # Empty bins cause ties between split points. Pick the middle one, which leaves the widest margin.
    tie_counts = (gains == gains.max(axis=1, keepdims=True)).cumsum(axis=1)
    middle_bins = (2 * tie_counts >= tie_counts[:, -1:]).argmax(axis=1)
    return features, np.where(gains.max(axis=1) > 0, middle_bins, n_bins - 1)

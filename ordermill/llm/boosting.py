"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. `shrinkage` is the L2 penalty on leaves; `least_weight` is the minimum Hessian sum per child."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    shrinkage: float = 1.0
    least_weight: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. Node `i` has children `2i + 1` and, above its threshold, `2i + 2`."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all rows one level at a time."""
        trees = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(values), len(trees)), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                values, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return sigmoid(self.prior + self.leaves[trees, nodes - n_internal_nodes].sum(1))


def fit_forest(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Minimize the logistic loss with one Newton step per tree. With no training rows, every prediction is 0.5."""
    edges = np.array([_compute_bin_edges(column, params.bins) for column in values.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, values.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds, trees = np.full(len(labels), prior), []
    for _ in range(params.trees):
        predicted = sigmoid(log_odds)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes, features, bins = np.zeros(len(labels), np.intp), [], []
        for level in range(params.depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, 1 << level, gradients, hessians, params
            )
            nodes = 2 * nodes + (
                binned[split_features[nodes], np.arange(len(nodes))] > split_bins[nodes]
            )
            features.extend(split_features)
            bins.extend(split_bins)
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, 1 << params.depth)
            for weights in (gradients, hessians)
        )
        leaves = -params.learning_rate * grad_sum / (hess_sum + params.shrinkage)
        log_odds += leaves[nodes]
        trees.append((features, edges[features, bins], leaves))
    return Forest(prior, *map(np.array, zip(*trees)))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of `n_bins` bins, midway between quantiles. Unused edges and the last edge are infinite."""
    quantiles = (
        np.unique(np.quantile(column, np.linspace(0, 1, n_bins), method="nearest"))
        if len(column)
        else column
    )
    midpoints = (quantiles[1:] + quantiles[:-1]) / 2
    return np.append(midpoints, np.full(n_bins - len(midpoints), np.inf))


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the last bin that goes left. If no split has a gain, all rows go left."""
    hist_indices = binned + nodes * params.bins

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, n_nodes * params.bins)
                for indices in hist_indices
            ],
            float,
        )
        return (
            histograms.reshape(len(hist_indices), n_nodes, params.bins)
            .swapaxes(0, 1)
            .cumsum(2)
        )

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.shrinkage)

    left_grad = cumulative_histograms(gradients)
    left_hess = cumulative_histograms(hessians)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        score(left_grad, left_hess)
        + score(total_grad - left_grad, total_hess - left_hess)
        - score(total_grad, total_hess)
    )
    gains[np.minimum(left_hess, total_hess - left_hess) < params.least_weight] = 0
    gains = gains.reshape(n_nodes, -1)
    return np.divmod(
        np.where(gains.max(1) > 0, gains.argmax(1), params.bins - 1), params.bins
    )

"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row, with the children of node n at 2n + 1 and 2n + 2.

    A sample goes to the right child if its feature value exceeds the threshold. Unsplit nodes have infinite thresholds.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior_log_odds: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample. Each level is vectorized over all samples and trees."""
        n_trees, n_internal_nodes = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(
            self.prior_log_odds + self.leaves[tree, node - n_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
    n_bins: int = 128,
) -> BoostedTrees:
    """Fit the trees by minimizing log loss with Newton steps. With no samples, the model always predicts 0.5."""
    n_samples, n_features = samples.shape
    edges = np.vstack([_bin_edges(column, n_bins) for column in samples.T])
    binned = np.column_stack(
        [
            np.searchsorted(edge, column)
            for edge, column in zip(edges, samples.T, strict=True)
        ]
    )
    feature_bins = binned + np.arange(n_features) * n_bins
    model = BoostedTrees(
        np.zeros((n_trees, 2**depth - 1), np.int64),
        np.zeros((n_trees, 2**depth - 1)),
        np.zeros((n_trees, 2**depth)),
        float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1))),
    )
    log_odds = np.full(n_samples, model.prior_log_odds)
    for tree in range(n_trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        node = np.zeros(n_samples, np.int64)
        for n_nodes in 2 ** np.arange(depth):
            shape = (n_nodes, n_features, n_bins)
            bin_indices = (feature_bins + node[:, None] * n_features * n_bins).ravel()
            feature, split_bin = _find_best_splits(
                _cumulative_histogram(bin_indices, residuals, shape),
                _cumulative_histogram(bin_indices, hessians, shape),
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (
                binned[np.arange(n_samples), feature[node]] > split_bin[node]
            )
        newton_steps = np.bincount(node, residuals, 2**depth) / (
            np.bincount(node, hessians, 2**depth) + _L2_REGULARIZATION
        )
        model.leaves[tree] = learning_rate * newton_steps
        log_odds += model.leaves[tree, node]
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two values. The last edge is infinite."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = sorted_values[np.arange(1, n_bins + 1) * len(values) // n_bins]
    return (
        quantiles
        + sorted_values[np.searchsorted(sorted_values[:-1], quantiles, "right")]
    ) / 2


def _cumulative_histogram(
    bin_indices: np.ndarray, weights: np.ndarray, shape: tuple[int, int, int]
) -> np.ndarray:
    """Return the sum of ``weights`` up to and including each bin, per node and feature."""
    return (
        np.bincount(bin_indices, np.repeat(weights, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
    )


def _find_best_splits(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin of its left child. The final bin means no split."""
    right_residuals = residuals[..., -1:] - residuals
    right_hessians = hessians[..., -1:] - hessians
    gains = residuals**2 / (hessians + _L2_REGULARIZATION) + right_residuals**2 / (
        right_hessians + _L2_REGULARIZATION
    )
    return np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[2])

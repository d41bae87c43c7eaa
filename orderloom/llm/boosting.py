"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored one tree per array row.

    Node ``n`` has children ``2n+1`` and ``2n+2``. A sample goes right if its feature value exceeds
    the threshold, which is infinite for unsplit nodes. ``examples`` is the training set size.
    """

    examples: int
    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample, vectorized over samples and trees."""
        n_trees, n_splits = self.features.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(self.bias + self.leaves[tree_ids, nodes - n_splits].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. ``ridge`` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest by minimizing log loss with Newton steps. With no data, it predicts 0.5."""
        edges = np.array([self._edges(column) for column in samples.T])
        binned = np.array(
            [
                col_edges.searchsorted(column)
                for col_edges, column in zip(edges, samples.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), bias)
        fitted_trees = []
        for tree_id in range(self.trees):
            probs = _sigmoid(margins)
            derivatives = probs - labels, probs * (1 - probs)
            features, bins, leaf_ids = self._grow(binned, derivatives, tree_id)
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, deriv, 1 << self.depth) for deriv in derivatives
            )
            leaf_values = -self.learning_rate * grad_sum / (hess_sum + self.ridge)
            margins += leaf_values[leaf_ids]
            fitted_trees.append((features, edges[features, bins], leaf_values))
        return Forest(len(labels), bias, *map(np.array, zip(*fitted_trees)))

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Compute upper bin edges as midpoints between values, at quantiles and the widest gaps."""
        values, counts = np.unique(column, return_counts=True)
        widest_gaps = np.argsort(-np.diff(values), kind="stable")[: self.bins // 8]
        ranks = np.linspace(
            0, len(column), self.bins - len(widest_gaps), endpoint=False
        )[1:]
        split_indices = np.union1d(counts.cumsum().searchsorted(ranks), widest_gaps)
        split_indices = split_indices[split_indices < len(values) - 1]
        edges = (values[split_indices] + values[split_indices + 1]) / 2
        return np.pad(edges, (0, self.bins - len(edges)), constant_values=np.inf)

    def _grow(
        self, binned: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray], seed: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow one tree, returning each node's split feature and bin, and each sample's leaf index.

        Each tree subsamples half of the features so that the forest does not rely on a single one.
        """
        sampled_features = np.random.default_rng(seed).permutation(len(binned))[
            : (len(binned) + 1) // 2
        ]
        features = []
        bins = []
        nodes = np.zeros(binned.shape[1], np.int64)
        for level in range(self.depth):
            hist_indices = nodes * self.bins + binned[sampled_features]
            left_grad, left_hess = (
                self._up_to_bin(hist_indices, deriv, 1 << level)
                for deriv in derivatives
            )
            right_grad = left_grad[..., -1:] - left_grad
            right_hess = left_hess[..., -1:] - left_hess
            scores = left_grad**2 / (left_hess + self.ridge) + right_grad**2 / (
                right_hess + self.ridge
            )
            gains = (scores - scores[..., -1:]).reshape(1 << level, -1)
            best_feature, best_bin = np.divmod(gains.argmax(axis=1), self.bins)
            features.append(sampled_features[best_feature])
            bins.append(np.where(gains.max(axis=1) > 1e-9, best_bin, self.bins - 1))
            sample_bins = binned[features[-1][nodes], np.arange(len(nodes))]
            nodes = 2 * nodes + (sample_bins > bins[-1][nodes])
        return np.concatenate(features), np.concatenate(bins), nodes

    def _up_to_bin(
        self, hist_indices: np.ndarray, values: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Build cumulative histograms of the values, indexed by node, feature and bin."""
        sums = [
            np.bincount(idx, values, n_nodes * self.bins).reshape(n_nodes, -1)
            for idx in hist_indices
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)

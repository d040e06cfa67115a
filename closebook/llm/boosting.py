"""Gradient-boosted trees for binary classification (Friedman, 2001), stored as plain arrays for scoring in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from closebook.llm.arrays import sigmoid

BINS = 64
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` branches to ``2n + 2`` above its threshold, else to ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit each tree level by level, using histograms of the negative gradient and Hessian of the logistic loss."""
        n_samples, n_features = inputs.shape
        bin_edges = np.array([_compute_bin_edges(column) for column in inputs.T])
        bin_ids = np.column_stack(
            [
                np.searchsorted(bin_edges[column], inputs[:, column])
                for column in range(n_features)
            ]
        )
        bin_ids += BINS * np.arange(n_features)
        n_splits = (1 << depth) - 1
        model = cls(
            np.zeros((n_trees, n_splits), int),
            np.zeros((n_trees, n_splits)),
            np.zeros((n_trees, n_splits + 1)),
        )

        margins = np.zeros(n_samples)
        for tree in range(n_trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            node_ids = np.zeros(n_samples, int)
            for n_nodes in (1 << level for level in range(depth)):
                hist_indices = (bin_ids + node_ids[:, None] * n_features * BINS).ravel()
                residual_sums, hessian_sums = (
                    np.bincount(
                        hist_indices,
                        values.repeat(n_features),
                        n_nodes * n_features * BINS,
                    )
                    .reshape(n_nodes, n_features, BINS)
                    .cumsum(2)
                    for values in (residuals, hessians)
                )
                gains = _gain(residual_sums, hessian_sums) + _gain(
                    residual_sums[..., -1:] - residual_sums,
                    hessian_sums[..., -1:] - hessian_sums,
                )
                best_feature, best_bin = np.divmod(
                    gains.reshape(n_nodes, -1).argmax(axis=1), BINS
                )
                model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = best_feature
                model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                    best_feature, best_bin
                ]
                node_ids = 2 * node_ids + (
                    inputs[np.arange(n_samples), best_feature[node_ids]]
                    > bin_edges[best_feature, best_bin][node_ids]
                )
            residual_sums, hessian_sums = (
                np.bincount(node_ids, values, n_splits + 1)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + LEAF_L2_PENALTY)
            )
            margins += model.leaves[tree, node_ids]
        return model

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's summed leaf values: the uncalibrated log odds of the positive class."""
        n_trees, n_leaves = self.leaves.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(inputs), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(
                inputs, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return self.leaves[tree_ids, node_ids - (n_leaves - 1)].sum(axis=1)


def _gain(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
    return residual_sums**2 / (hessian_sums + LEAF_L2_PENALTY)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of ``BINS`` bins, at midpoints between observed values. The last bin is unbounded."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, BINS - 1).astype(int)]
    return np.append(midpoints, np.full(BINS - len(midpoints), np.inf))

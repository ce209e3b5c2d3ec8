"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense features.

The sample is only a few megabytes. MLlib would launch a Spark job for every level of every tree, and that
overhead would far exceed the computation. The fitted models are a few small arrays that any task can apply.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 256

# L2 regularization on leaf values. Shrinks leaves with few samples towards zero.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees whose leaf values sum to log odds (Friedman, 2001).

    Attributes:
        features, thresholds: each tree's splits, one per internal node in level order. Greater values go right.
        leaves: each tree's leaf values.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        step: float,
    ) -> "BoostedTrees":
        """Fit trees on gradient histograms of the logistic loss, using Newton updates with learning rate ``step``."""
        bin_edges = np.array([_cuts(column) for column in samples.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        logits, fitted_trees = np.zeros(len(samples)), []
        for _ in range(trees):
            probs = sigmoid(logits)
            features, split_bins, leaves, leaf_idx = _grow_tree(
                bins, labels - probs, probs * (1 - probs), depth
            )
            logits += step * leaves[leaf_idx]
            fitted_trees.append(
                (features, bin_edges[features, split_bins], step * leaves)
            )
        return cls(*map(np.array, zip(*fitted_trees)))

    def rate(self, samples: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated probability of label 1 for each row of features."""
        logits = np.zeros(len(samples))
        row_idx = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.int64)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node + 1 + (samples[row_idx, features[node]] > thresholds[node])
                )
            logits += leaves[node - len(features)]
        return sigmoid(logits)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from model scores (``ratings``) to observed probabilities of label 1 (``chances``)."""

    ratings: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

        Two pseudo-observations, at 0 and 1, anchor the curve where data is sparse.
        """
        unique_scores, inverse = np.unique(
            np.append(scores, [0, 1]), return_inverse=True
        )
        positive_counts = np.bincount(inverse, np.append(labels, [0, 1]))
        counts = np.bincount(inverse)
        pools = []
        for max_score, positives, count in zip(
            unique_scores.tolist(), positive_counts.tolist(), counts.tolist()
        ):
            min_score = max_score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_score, max_score, positives, count))
        table = np.array(pools)
        return cls(table[:, :2].ravel(), (table[:, 2] / table[:, 3]).repeat(2))

    def apply(self, scores: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, interpolating linearly between pools."""
        return np.interp(scores, self.ratings, self.chances)


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS - 1`` ascending bin edges: midpoints of distinct quantiles, padded with the maximum."""
    quantiles = np.unique(np.quantile(values, np.linspace(0, 1, NUM_BINS)))
    edges = np.append((quantiles[:-1] + quantiles[1:]) / 2, quantiles[-1])
    return edges[np.minimum(np.arange(NUM_BINS - 1), len(edges) - 1)]


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit one tree. Return each split's feature and last left bin, the leaf values, and each sample's leaf index."""
    num_samples, num_features = bins.shape
    node, splits = np.zeros(num_samples, np.int64), []
    for level in range(depth):
        shape = (1 << level, num_features, NUM_BINS)
        histogram_idx = (
            (node[:, None] * num_features + np.arange(num_features)) * NUM_BINS + bins
        ).ravel()
        cum_grad, cum_hess = (
            np.bincount(histogram_idx, values.repeat(num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        gains = cum_grad**2 / (cum_hess + L2_PENALTY) + (
            cum_grad[..., -1:] - cum_grad
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + L2_PENALTY)
        feature, split_bin = np.divmod(
            gains[..., :-1].reshape(shape[0], -1).argmax(axis=1), NUM_BINS - 1
        )
        splits.append((feature, split_bin))
        node = 2 * node + (
            bins[np.arange(num_samples), feature[node]] > split_bin[node]
        )
    leaves = np.bincount(node, gradients, 1 << depth) / (
        np.bincount(node, hessians, 1 << depth) + L2_PENALTY
    )
    return *map(np.concatenate, zip(*splits)), leaves, node


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)

"""Gradient-boosted trees for binary classification, stored as arrays for use in parsing tasks.

Scoring in the task that parses a page avoids exploding it into node rows and shuffling them back.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0
_FEATURE_FRACTION = 0.4
# Rows with a gradient magnitude below this are subsampled in each round and reweighted to compensate.
_CONVERGENCE_THRESHOLD = 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A sample goes right if it exceeds the split threshold."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Predict per-sample log-odds from ``values`` of shape ``(num_features, num_samples)``."""
        num_samples = values.shape[1]
        flat_values = np.ascontiguousarray(values.T).ravel()
        offsets = np.arange(num_samples) * len(values)
        scores = np.zeros(num_samples)
        for features, thresholds, leaves in zip(
            self.features, self.limits, self.leaves
        ):
            node = np.ones(num_samples, np.intp)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (
                    flat_values.take(offsets + features.take(node))
                    > thresholds.take(node)
                )
            scores += leaves.take(node - len(leaves))
        return scores


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as (``bins`` row, last left bin)."""
    histogram_indices = (
        bins + _NUM_BINS * (np.arange(len(bins))[:, None] + len(bins) * node)
    ).ravel()
    left_gradient, left_hessian = (
        np.bincount(
            histogram_indices,
            np.tile(weights, len(bins)),
            num_nodes * len(bins) * _NUM_BINS,
        )
        .reshape(num_nodes, len(bins), _NUM_BINS)
        .cumsum(axis=2)
        for weights in (gradient, hessian)
    )
    gain = left_gradient**2 / (left_hessian + _L2_REGULARIZATION)
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain += (left_gradient[..., -1:] - left_gradient) ** 2 / (
        right_hessian + _L2_REGULARIZATION
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)


def fit_trees(
    values: np.ndarray,
    labels: np.ndarray,
    *,
    rounds: int = 120,
    depth: int = 5,
    learning_rate: float = 0.3
) -> BoostedTrees:
    """Fit boosted trees deterministically using logistic loss, Newton steps and quantile splits."""
    rng = np.random.default_rng(0)
    bin_edges = np.quantile(
        values, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=1, method="lower"
    ).T
    bin_edges[:, 0], bin_edges[:, -1] = values.min(axis=1), np.inf
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, values)], np.uint8
    )
    shape = (rounds, 2**depth)
    model = BoostedTrees(
        np.zeros(shape, np.intp), np.zeros(shape, np.float32), np.zeros(shape)
    )
    scores = np.zeros(len(labels))
    all_rows = np.arange(len(labels))
    for features, thresholds, leaves in zip(model.features, model.limits, model.leaves):
        probability = 1 / (1 + np.exp(-scores))
        sampling_rate = np.clip(
            np.abs(labels - probability) / _CONVERGENCE_THRESHOLD, 0.01, 1
        )
        sampled_rows = np.flatnonzero(rng.random(len(labels)) < sampling_rate)
        gradient = ((labels - probability) / sampling_rate)[sampled_rows]
        hessian = (probability * (1 - probability) / sampling_rate)[sampled_rows]
        sampled_features = rng.permutation(len(bins))[
            : int(np.ceil(_FEATURE_FRACTION * len(bins)))
        ]
        sampled_bins, node = bins[sampled_features][:, sampled_rows], np.zeros(
            len(labels), np.intp
        )
        for num_nodes in 2 ** np.arange(depth):
            best_candidate, split_bin = _find_best_splits(
                sampled_bins, node[sampled_rows], num_nodes, gradient, hessian
            )
            split_feature = features[num_nodes : 2 * num_nodes] = sampled_features[
                best_candidate
            ]
            thresholds[num_nodes : 2 * num_nodes] = bin_edges[split_feature, split_bin]
            node = 2 * node + (bins[split_feature[node], all_rows] > split_bin[node])
        gradient_sum, hessian_sum = (
            np.bincount(node[sampled_rows], weights, 2**depth)
            for weights in (gradient, hessian)
        )
        leaves[:] = learning_rate * gradient_sum / (hessian_sum + _L2_REGULARIZATION)
        scores += leaves[node]
    return model

"""Histogram-based gradient boosting for binary classification, with all trees flattened into three arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 256


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``min_leaf_weight`` is the minimum sum of Hessians, p(1 - p), in each child."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_weight: float = 0.1
    feature_share: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class BoostedTreesModel:
    """Concatenated complete binary trees of equal depth, each in heap order: node i has children 2i + 1, 2i + 2.

    A row goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    prior: float
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over samples and trees, level by level."""
        n_internal = 2**self.depth - 1
        tree_ids = np.arange(len(self.features) // n_internal)
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(self.depth):
            idx = tree_ids * n_internal + nodes
            nodes = (
                2 * nodes
                + 1
                + (
                    np.take_along_axis(samples, self.features[idx], axis=1)
                    > self.thresholds[idx]
                )
            )
        return sigmoid(
            self.prior
            + self.leaves[tree_ids * (n_internal + 1) + nodes - n_internal].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def train_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTreesModel:
    """Fit trees to the logistic loss with Newton boosting. With no training samples, the model predicts 0.5."""
    edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), prior)
    rng = np.random.default_rng(config.seed)
    features, thresholds, leaves = [], [], []
    for _ in range(config.trees):
        probs = sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(len(bins))[
            : max(1, round(config.feature_share * len(bins)))
        ]
        nodes = np.zeros(len(labels), np.int64)
        for level in range(config.depth):
            best_feature, split_bin = _find_best_splits(
                bins[sampled_features], nodes, 2**level, residuals, hessians, config
            )
            features.append(sampled_features[best_feature])
            thresholds.append(edges[sampled_features[best_feature], split_bin])
            nodes = 2 * nodes + (
                bins[features[-1][nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 2**config.depth)
            for values in (residuals, hessians)
        )
        leaves.append(
            config.learning_rate * residual_sum / (hessian_sum + config.ridge)
        )
        log_odds += leaves[-1][nodes]
    return BoostedTreesModel(
        prior, config.depth, *map(np.concatenate, (features, thresholds, leaves))
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: quantiles for dense regions, plus uniform steps for gaps between clusters."""
    edges = np.full(_NUM_BINS, np.inf)
    if len(values):
        fractions = np.linspace(0, 1, _NUM_BINS // 2, endpoint=False)[1:]
        cut_points = np.union1d(
            np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
        )
        edges[: len(cut_points)] = cut_points
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and the highest bin that goes left (the final bin if no split has gain)."""
    hist_indices = nodes * _NUM_BINS + bins

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, n_nodes * _NUM_BINS).reshape(n_nodes, _NUM_BINS)
            for idx in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + config.ridge)

    left_resid = build_cumulative_histograms(residuals)
    left_hess = build_cumulative_histograms(hessians)
    total_resid = left_resid[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        score(left_resid, left_hess)
        + score(total_resid - left_resid, total_hess - left_hess)
        - score(total_resid, total_hess)
    )
    gains[np.minimum(left_hess, total_hess - left_hess) < config.min_leaf_weight] = 0

    best_feature = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(n_nodes), best_feature]
    is_best = gains == gains.max(axis=1, keepdims=True)
    # Empty bins produce tied splits; pick the middle one to maximize the margin.
    middle_bin = (
        2 * is_best.cumsum(axis=1) >= is_best.sum(axis=1, keepdims=True)
    ).argmax(axis=1)
    return best_feature, np.where(gains.max(axis=1) > 1e-9, middle_bin, _NUM_BINS - 1)

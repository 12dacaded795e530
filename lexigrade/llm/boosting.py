"""Shared helpers for the two boosted quality models: feature binning, logistic loss gradients and split gain."""

import numpy as np

# L2 regularization strength for leaf values.
LEAF_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_margin(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return ascending bin edges between adjacent values, with half at quantiles and half in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) <= n_bins:
        return (distinct[:-1] + distinct[1:]) / 2
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, n_bins // 2, endpoint=False))
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2 - 1]
    lower_indices = np.union1d(
        np.minimum(quantile_indices, len(distinct) - 2), gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return one row of bin indices per feature. Edge ``i`` is the inclusive upper bound of bin ``i``."""
    return np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, features.T)
        ]
    )


def gradients_and_hessians(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative gradient and the Hessian of the logistic loss as two rows."""
    probabilities = sigmoid(margins)
    return np.array([labels - probabilities, probabilities * (1 - probabilities)])


def histogram(bins: np.ndarray, grad_hess: np.ndarray, n_bins: int) -> np.ndarray:
    return np.array(
        [np.bincount(bins, weights, n_bins) for weights in grad_hess], float
    )


def leaf_value(sums: np.ndarray) -> np.ndarray:
    """Return the Newton step for summed :func:`gradients_and_hessians`."""
    return sums[0] / (sums[1] + LEAF_L2_PENALTY)


def leaf_gain(sums: np.ndarray, value: np.ndarray | None = None) -> np.ndarray:
    """Return the second-order loss reduction for a leaf ``value``, which defaults to the optimal value."""
    value = leaf_value(sums) if value is None else value
    return value * sums[0] - value**2 * (sums[1] + LEAF_L2_PENALTY) / 2


def split_sums(sums: np.ndarray, axis: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right sums for every candidate split along one histogram axis."""
    left, total = np.split(np.cumsum(sums, axis), [sums.shape[axis] - 1], axis)
    return left, total - left

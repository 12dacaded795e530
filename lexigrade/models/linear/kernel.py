"""Explicit feature map that approximates the Gaussian (RBF) kernel for use with the linear solver.

With ``s(x) = exp(-gamma |x|^2)`` the kernel is ``s(x) s(z) exp(2 gamma x.z)``. The first two Taylor terms of the
exponential dominate for sparse text and are represented exactly: ``s(x)`` and ``s(x) sqrt(2 gamma) x``.
The *remainder* comes mostly from the most frequent terms. The Nystroem method (Williams and Seeger, 2001) projects it
onto *landmarks*, which are training texts restricted to those terms. The approximation error on the kernel diagonal
becomes a private feature of each text. The map is deterministic, and every document is used.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from lexigrade.models.linear import sparse
from lexigrade.models.linear.design import (
    GROUPS,
    TEXT_KEY,
    ModelLayout,
    term_scale,
    features_matmul,
)
from lexigrade.runtime.blocks import Block, Blocks

# Number of most frequent terms kept in a landmark.
LANDMARK_TERMS = 256


@dataclass(frozen=True)
class GaussianMap:
    """Gaussian kernel feature map. ``landmarks`` has a row per landmark and a column per (common term, kind) pair."""

    gamma: float
    landmarks: np.ndarray

    def remainders(self, features: np.ndarray, squared_norms: np.ndarray) -> np.ndarray:
        """Compute the text-landmark kernel remainder from the texts' common-term features and squared norms."""
        product = (
            2
            * self.gamma
            * np.einsum("df,lf->dl", features.astype(float), self.landmarks)
        )
        norm_term = self.gamma * (
            squared_norms[:, None] + (self.landmarks**2).sum(axis=1)
        )
        return np.exp(product - norm_term) - np.exp(-norm_term) * (1 + product)

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix that maps :meth:`remainders` to features."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.remainders(self.landmarks, (self.landmarks**2).sum(axis=1))
        )
        cutoff = max(1e-6 * eigenvalues.max(initial=0), 1e-12)
        return (
            eigenvectors
            * (eigenvalues > cutoff)
            / np.sqrt(np.maximum(eigenvalues, cutoff))
        )


def fit_gaussian_maps(
    blocks: Blocks, layout: ModelLayout, landmark_keys: np.ndarray
) -> list[GaussianMap | None]:
    """Fit a feature map per model (None for linear models), using only the landmarks in that model's training set.

    Gamma ``auto`` is 1/F for F features, and ``scale`` is 1/(F v), where v is the variance of all training feature
    values, zeros included.
    """
    spaces = _group_by_feature_space(layout)
    maps = [None] * len(layout.tasks)
    stats = blocks.total(
        _compute_feature_stats, list(spaces), np.sort(landmark_keys), large=True
    )
    for first_model, models_by_gamma in spaces.items():
        n_features = max(
            round(stats["terms"][first_model]) * len(layout.tasks[first_model].blocks),
            1,
        )
        n_values = n_features * max(
            layout.n_documents(layout.tasks[first_model].parts), 1
        )
        variance = (
            stats["squares"][first_model] / n_values
            - (stats["sum"][first_model] / n_values) ** 2
        )
        presets = {
            "auto": 1 / n_features,
            "scale": 1 / (n_features * variance) if variance > 0 else 1 / n_features,
        }
        for gamma, models in models_by_gamma.items():
            feature_map = GaussianMap(
                float(presets.get(gamma, gamma)),
                stats["landmarks", first_model].astype(float),
            )
            for model in models:
                maps[model] = feature_map
    return maps


def with_kernel_features(
    blocks: Blocks, layout: ModelLayout, maps: list[GaussianMap | None]
) -> Blocks:
    spaces = {
        first_model: [
            (models, maps[models[0]], maps[models[0]].whitening())
            for models in models_by_gamma.values()
        ]
        for first_model, models_by_gamma in _group_by_feature_space(layout).items()
    }
    return blocks.update(lambda block: _map_features(block, spaces))


def _group_by_feature_space(
    layout: ModelLayout,
) -> dict[int, dict[float | str, list[int]]]:
    """Group the Gaussian models by feature space, keyed by its first model's index, and then by gamma."""
    first_models = {}
    spaces = defaultdict(lambda: defaultdict(list))
    for model, task in enumerate(layout.tasks):
        if task.gamma is not None:
            spaces[first_models.setdefault((task.parts, task.blocks), model)][
                task.gamma
            ].append(model)
    return spaces


def _common_features(block: Block, model: int) -> np.ndarray:
    """Return the texts' dense features for the most frequent terms, in landmark column order."""
    n_texts, _, n_kinds = block["scale"].shape
    features = np.zeros((n_texts, LANDMARK_TERMS, n_kinds), np.float32)
    for terms in (block[group] for group in GROUPS):
        ids = terms["ids"][terms["ids"] < LANDMARK_TERMS]
        scales = term_scale(block, terms["df"][: len(ids)])[
            :, block["split_of_model"][model]
        ]
        features[:, ids] = (
            sparse.first_rows_to_dense(terms["by_term"], len(ids), n_texts).T[
                :, :, None
            ]
            * scales
        )
    return (features * block["scale"][:, model, None]).reshape(n_texts, -1)


def _compute_feature_stats(
    block: Block, firsts: list[int], landmark_keys: np.ndarray
) -> dict:
    copies = block["copies"][:, block["split_of_model"]]
    keys = block["texts"][TEXT_KEY[0]].to_numpy()
    repeated_term_sums = sum(
        features_matmul(block, group, np.float32(1)) for group in GROUPS
    )
    stats = {
        "sum": (repeated_term_sums * copies).sum(0, float) + block["private_sum"],
        "squares": (sum(block["squares"].values()) * copies).sum(0, float),
        "terms": block["vocabulary_share"],
    }
    for model in firsts:
        features = _common_features(block, model)
        is_landmark = np.isin(keys, landmark_keys) & (copies[:, model] > 0)
        stats["landmarks", model] = np.zeros(
            (len(landmark_keys), features.shape[1]), np.float32
        )
        stats["landmarks", model][np.searchsorted(landmark_keys, keys[is_landmark])] = (
            features[is_landmark]
        )
    return stats


def _map_features(
    block: Block, spaces: dict[int, list[tuple[list[int], GaussianMap, np.ndarray]]]
) -> Block:
    squares = block["squares"]
    diagonal_error = np.zeros_like(block["squares"]["private"])
    for first_model, kernels in spaces.items():
        features = _common_features(block, first_model)
        sq_norms = sum(sq[:, first_model] for sq in squares.values())
        for models, kernel, whitening in kernels:
            damping = np.exp(-kernel.gamma * sq_norms.astype(float))[:, None]
            projected = np.einsum(
                "dl,fl->df", kernel.remainders(features, sq_norms), whitening.T.copy()
            )
            dense = np.hstack([damping, projected])
            linear_factor = damping * np.sqrt(2 * kernel.gamma)
            # Flush to zero: these values are tiny for outlier texts, and subnormal floats slow down every product.
            dense[np.abs(dense) < 1e-9] = linear_factor[linear_factor < 1e-9] = 0
            block["dense"].append(
                (models, sparse.compress_matrix(dense.astype(np.float32)))
            )
            block["scale"][:, models] *= linear_factor[:, :, None]
            for sq in squares.values():
                sq[:, models] *= linear_factor**2
            approx_diagonal = (dense**2).sum(axis=1) + linear_factor[
                :, 0
            ] ** 2 * sq_norms
            diagonal_error[:, models] = np.maximum(1 - approx_diagonal, 0)[:, None]
    squares["private"] += diagonal_error
    return block | {"missed": diagonal_error}

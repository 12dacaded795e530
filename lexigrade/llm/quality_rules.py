"""Quality filtering with two heuristic rules and gradient-boosted trees with monotonic constraints."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.llm import boosting
from lexigrade.llm.columns import utf8_bytes, with_computed_columns
from lexigrade.llm.statistics import (
    FEATURES,
    build_feature_matrix,
    sample_labelled_documents,
    text_counts,
)

# With other features held fixed, the score is non-increasing in features marked -1 and non-decreasing in those marked 1.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "capital_share": -1,
    "exclamations_per_word": -1,
    "repeat_word_share": -1,
    "duplicate_line_share": -1,
    "distinct_word_share": 1,
}

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays. Leaves point to themselves, so traversal always takes ``depth`` steps."""

    intercept: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        n_trees: int = 50,
        max_depth: int = 3,
        rate: float = 0.2,
        n_bins: int = 128,
    ) -> "BoostedTrees":
        """Fit with logistic loss. ``constraints`` marks features as increasing (1), decreasing (-1) or unconstrained (0)."""
        edges = [boosting.compute_bin_edges(column, n_bins) for column in features.T]
        bins = boosting.bin_features(features, edges)
        intercept = boosting.prior_margin(labels)
        margins = np.full(len(labels), intercept)
        nodes = []

        def build_tree(
            rows: np.ndarray,
            grad_hess: np.ndarray,
            remaining_depth: int,
            bounds: tuple[float, float],
        ) -> int:
            """Append the subtree for ``rows``, clipping leaf values to ``bounds``, and return its root index."""
            split = (
                _find_best_split(bins[:, rows], grad_hess, constraints, bounds, n_bins)
                if remaining_depth
                else None
            )
            if split is None:
                value = rate * np.clip(
                    boosting.leaf_value(grad_hess.sum(axis=1)), *bounds
                )
                margins[rows] += value
                nodes.append((0, np.inf, len(nodes), len(nodes), value))
            else:
                feature, split_bin, child_bounds = split
                left_mask = bins[feature, rows] <= split_bin
                branches = zip((left_mask, ~left_mask), child_bounds)
                children = [
                    build_tree(
                        rows[mask], grad_hess[:, mask], remaining_depth - 1, limits
                    )
                    for mask, limits in branches
                ]
                nodes.append((feature, edges[feature][split_bin], *children, 0.0))
            return len(nodes) - 1

        all_rows = np.arange(len(labels))
        unbounded = (-np.inf, np.inf)
        roots = [
            build_tree(
                all_rows,
                boosting.gradients_and_hessians(margins, labels),
                max_depth,
                unbounded,
            )
            for _ in range(n_trees)
        ]
        return cls(intercept, max_depth, np.array(roots), *map(np.array, zip(*nodes)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorizing the traversal over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            left_mask = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(left_mask, self.left[nodes], self.right[nodes])
        return boosting.sigmoid(self.intercept + self.value[nodes].sum(axis=1))


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    monotone: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    max_rows: int = 50_000,
    key: str = "doc_id",
    text: str = "text",
) -> BoostedTrees:
    """Train a classifier for the 0/1 ``label`` column on the text of at most ``max_rows`` labelled documents.

    Null labels are ignored. If there are no labelled documents, the model scores every text 0.5 and rejects none.
    Ties in split gain are broken by the lowest feature index, then the lowest threshold.
    """
    if unknown := monotone.keys() - FEATURES.keys():
        raise ValueError(f"no such features: {sorted(unknown)}")
    constraints = np.array([monotone.get(name, 0) for name in FEATURES])
    return BoostedTrees.fit(
        *sample_labelled_documents(documents, labels, label, max_rows, key, text),
        constraints,
    )


def apply_quality_rules(
    documents: DataFrame,
    model: BoostedTrees,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Add ``REPORTED_COUNTS`` computed over the full text, the model's ``score``, ``base_failed`` and ``kept``.

    A text fails the heuristic rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of its words are in repeated trigrams. It is kept if it passes both rules and scores at least 0.5. All
    counts are 0 for null and empty texts. Long texts are not chunked and need about 25 times their size in memory.
    """

    def score_texts(chunk: pa.Array) -> dict:
        counts = text_counts(chunk)
        return {**counts, "score": model.probabilities(build_feature_matrix(counts))}

    schema = ", ".join(
        [*(f"{name} bigint" for name in REPORTED_COUNTS), "score double"]
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("score") >= 0.5),
    }
    return with_computed_columns(
        documents, score_texts, schema, utf8_bytes(text)
    ).withColumns(flag_columns)


def _find_best_split(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
    n_bins: int,
) -> tuple[int, int, list[tuple[float, float]]] | None:
    """Return the best split as (feature, last left bin, child bounds), or None if no valid split reduces the loss.

    For a constrained feature, the midpoint of the two child values bounds both subtrees to preserve monotonicity.
    """
    histograms = np.stack(
        [boosting.histogram(feature_bins, grad_hess, n_bins) for feature_bins in bins],
        axis=1,
    )
    left, right = boosting.split_sums(histograms)
    left_value, right_value, parent_value = (
        np.clip(boosting.leaf_value(sums), *bounds)
        for sums in (left, right, left + right)
    )
    gains = (
        boosting.leaf_gain(left, left_value)
        + boosting.leaf_gain(right, right_value)
        - boosting.leaf_gain(left + right, parent_value)
    )
    gains[constraints[:, None] * (right_value - left_value) < 0] = 0
    feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature, split_bin] < 1e-6:
        return None
    midpoint = (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2
    increasing_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
    return (
        feature,
        split_bin,
        {0: [bounds, bounds], 1: increasing_bounds, -1: increasing_bounds[::-1]}[
            constraints[feature]
        ],
    )

"""An interpretable quality classifier: an additive model with pairwise interactions (Lou et al., 2013).

The log-odds of good quality are a sum of lookup table entries, with one table per document statistic and one per
selected pair. Each table is the sum of many shallow trees, boosted round-robin to avoid bias from feature order.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.llm import boosting
from lexigrade.llm.columns import utf8_bytes, with_computed_columns
from lexigrade.llm.statistics import (
    build_feature_matrix,
    sample_labelled_documents,
    text_counts,
)


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` over one or two ``features``, with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = [edges[feature] for feature in features]
        return cls(
            features,
            term_edges,
            np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
        )

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        return np.ravel_multi_index(
            boosting.bin_features(matrix[:, self.features], self.edges),
            self.table.shape,
        )

    def shallow_tree(
        self, cell_indices: np.ndarray, grad_hess: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit the best tree with one split per axis, and return it as a lookup table along with its gain."""
        leaves = [
            boosting.histogram(cell_indices, grad_hess, self.table.size).reshape(
                2, *self.table.shape
            )
        ]
        for axis in range(1, self.table.ndim + 1):
            leaves = [
                child for leaf in leaves for child in boosting.split_sums(leaf, axis)
            ]
        gains = sum(map(boosting.leaf_gain, leaves))
        if not gains.size:
            return np.zeros_like(self.table), 0.0
        splits = np.unravel_index(gains.argmax(), gains.shape)
        leaf_values = np.reshape(
            [boosting.leaf_value(leaf)[splits] for leaf in leaves], [2] * len(splits)
        )
        branches = (
            (np.arange(size) > split).astype(int)
            for size, split in zip(self.table.shape, splits)
        )
        return leaf_values[np.ix_(*branches)], float(gains.max())


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        matrix: np.ndarray,
        labels: np.ndarray,
        n_pairs: int = 6,
        cycles: int = 60,
        rate: float = 0.05,
        n_bins: int = 128,
        pair_bins: int = 16,
    ) -> "AdditiveModel":
        """Boost the main effects, then the ``n_pairs`` pairwise interactions that best explain the residuals."""
        intercept = boosting.prior_margin(labels)
        features = range(matrix.shape[1])
        margins = np.full(len(labels), intercept)

        def boost(terms: list[Term]) -> list[Term]:
            indexed_terms = [(term, term.cells(matrix)) for term in terms]
            for term, cell_indices in indexed_terms * cycles:
                step = (
                    rate
                    * term.shallow_tree(
                        cell_indices, boosting.gradients_and_hessians(margins, labels)
                    )[0]
                )
                term.table[...] += step
                margins[...] += step.ravel()[cell_indices]
            return terms

        main_edges, pair_edges = (
            [boosting.compute_bin_edges(col, n) for col in matrix.T]
            for n in (n_bins, pair_bins)
        )
        main_effects = boost(
            [Term.blank((feature,), main_edges) for feature in features]
        )
        grad_hess = boosting.gradients_and_hessians(margins, labels)
        interactions = [
            Term.blank(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions.sort(
            key=lambda term: -term.shallow_tree(term.cells(matrix), grad_hess)[1]
        )
        return cls(intercept, main_effects + boost(interactions[:n_pairs]))

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        return boosting.sigmoid(
            self.intercept
            + sum(term.table.ravel()[term.cells(matrix)] for term in self.terms)
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 50_000,
    key: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Fit a classifier for a binary ``label`` on the text of at most ``max_rows`` labelled documents.

    Null labels are ignored. With no labelled documents, the model scores every text 0.5. Ties in gain go to the
    lowest split threshold and, for interactions, to the first pair in feature order.
    """
    return AdditiveModel.fit(
        *sample_labelled_documents(documents, labels, label, max_rows, key, text)
    )


def score_quality(
    documents: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when the score is at least 0.5.

    The full text is the only input. Null and empty texts are scored with all statistics set to 0. Long texts are not
    truncated, and computing their statistics takes about 25 times their size in memory.
    """

    def score_texts(chunk: pa.Array) -> dict:
        return {"score": model.probabilities(build_feature_matrix(text_counts(chunk)))}

    scored = with_computed_columns(
        documents, score_texts, "score double", utf8_bytes(text)
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

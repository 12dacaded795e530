"""Reference cross-validation using exact solvers on document Gram matrices."""

from collections import Counter

import numpy as np

from tests import brute_force

_COLUMN_BATCH_SIZE = 1_000


class SparseTermCounts:
    """Term counts in COO format (row, term, count). Terms found in multiple documents get the lowest IDs."""

    def __init__(self, documents):
        doc_freq = Counter(term for counts in documents for term in counts)
        term_ids = {
            term: term_id for term_id, (term, _) in enumerate(doc_freq.most_common())
        }
        triples = [
            (row, term_ids[term], n)
            for row, counts in enumerate(documents)
            for term, n in counts.items()
        ]
        self.rows, self.terms, self.counts = np.array(triples).T
        self.size = len(documents)
        self.n_shared = sum(n > 1 for n in doc_freq.values())

    def gram(self, train_mask, with_tfidf=False):
        """Return the Gram matrix of all documents, with vocabulary and IDF weights fitted on the training rows."""
        doc_freq = np.bincount(self.terms, train_mask[self.rows])[self.terms]
        counts = self.counts * (doc_freq > 0)
        if not with_tfidf:
            return self._products(counts)
        weights = counts * (np.log((train_mask.sum() + 1) / (doc_freq + 1)) + 1)
        norms = np.sqrt(np.bincount(self.rows, weights**2))[self.rows]
        return self._products(counts) + self._products(weights / np.maximum(norms, 1))

    def _products(self, values):
        gram = np.diag(
            np.bincount(self.rows, values**2 * (self.terms >= self.n_shared), self.size)
        )
        for start in range(0, self.n_shared, _COLUMN_BATCH_SIZE):
            in_batch = (start <= self.terms) & (
                self.terms < min(start + _COLUMN_BATCH_SIZE, self.n_shared)
            )
            dense = np.zeros((self.size, _COLUMN_BATCH_SIZE))
            dense[self.rows[in_batch], self.terms[in_batch] - start] = values[in_batch]
            gram += dense @ dense.T
        return gram


def build_nested_folds(labels, n_outer, n_inner):
    """Return (train, test) masks for the outer folds and the stratified inner folds of the first training split."""
    outer = np.array(brute_force.assign_contiguous_folds(labels, n_outer))
    inner = np.full(len(labels), -1)
    for label in set(labels):
        class_indices = np.flatnonzero((labels == label) & (outer > 0))
        inner[class_indices] = brute_force.assign_contiguous_folds(
            class_indices, n_inner
        )
    return (
        [(outer != fold, outer == fold) for fold in range(n_outer)],
        [((inner != fold) & (outer > 0), inner == fold) for fold in range(n_inner)],
    )


def solve_logistic_regression(kernel, y, cost):
    """Fit kernel logistic regression with Newton's method and return one coefficient per document."""
    coefficients = np.zeros(len(y))
    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, y * (kernel @ coefficients)))
        residuals = cost * y * error_probs - coefficients
        if np.abs(residuals).max() < 1e-8:
            return coefficients
        curvature = cost * error_probs * (1 - error_probs)
        coefficients += np.linalg.solve(
            np.eye(len(y)) + curvature[:, None] * kernel, residuals
        )
    raise AssertionError("the exact solver did not converge")


def squared_hinge_lower_bound(kernel, y, cost, n_epochs=300):
    """Compute a lower bound on the squared-hinge objective using dual coordinate ascent."""
    dual_matrix = kernel * np.outer(y, y) + np.eye(len(y)) / (2 * cost)
    alpha = np.zeros(len(y))
    for row in np.tile(np.arange(len(y)), n_epochs):
        alpha[row] = max(
            alpha[row] + (1 - dual_matrix[row] @ alpha) / dual_matrix[row, row], 0
        )
    return alpha.sum() - alpha @ dual_matrix @ alpha / 2

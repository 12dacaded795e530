"""Test the sentiment and article models at their default settings against exact solutions of the dual problem."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from lexigrade.plans import linear
from tests import brute_force
from tests.exact_folds import (
    SparseTermCounts,
    solve_logistic_regression,
    build_nested_folds,
)
from tests.support import accuracy_over_baseline, session_settings
from tests.test_linear import solve_smo

pytestmark = pytest.mark.slow


class ReviewFeatures:
    """Sentiment review features, keyed by (block, term), and their Gram matrix."""

    def __init__(self, data_dir):
        lexicon = brute_force.build_lexicon(brute_force.load_tagged_sentences(data_dir))
        rows = [
            row
            for row in brute_force.reviews(data_dir)
            if row["sentiment"].lower() in ("pos", "neg")
        ]
        token_lists = (brute_force.normalize_tokens(row["tokens"]) for row in rows)
        tagged = (
            [f"{word}_POS-{lexicon.get(word, 'NN')}" for word in words]
            for words in token_lists
        )
        counts = list(map(brute_force.ngram_counts, tagged))
        self.trains = np.array([row["corpus"] == "train" for row in rows])
        self.signs = np.array(
            [1.0 if row["sentiment"].lower() == "pos" else -1.0 for row in rows]
        )
        doc_freqs = Counter(
            term
            for document, is_train in zip(counts, self.trains)
            if is_train
            for term in document
        )
        self.training_terms = SparseTermCounts(
            [document for document, is_train in zip(counts, self.trains) if is_train]
        )
        postings = defaultdict(list)
        for doc_idx, document in enumerate(counts):
            for term, weight in brute_force.tfidf(
                document, doc_freqs, self.trains.sum()
            ).items():
                postings["count", term].append((doc_idx, document[term]))
                postings["tfidf", term].append((doc_idx, weight))
        self.features = {
            feature: tuple(map(np.array, zip(*entries)))
            for feature, entries in postings.items()
        }
        self.gram = np.zeros((len(rows), len(rows)))
        for doc_indices, values in self.features.values():
            self.gram[doc_indices[:, None], doc_indices] += np.outer(values, values)

    def exact_margins(self, kernel, cost):
        coefficients, intercept = solve_smo(
            kernel[self.trains][:, self.trains], self.signs[self.trains], cost
        )
        return kernel[:, self.trains] @ coefficients + intercept

    def exact_accuracies(self, train_fold, test_fold, param_grid):
        """Return the accuracy of each (gamma, kernel) pair on one fold of the training reviews."""
        gram = self.training_terms.gram(train_fold, with_tfidf=True)
        signs = self.signs[self.trains]
        accuracies = {}
        for gamma in {
            gamma if kernel == "rbf" else None for gamma, kernel in param_grid
        }:
            kernel = (
                np.exp(-gamma * (np.diag(gram)[:, None] + np.diag(gram) - 2 * gram))
                if gamma
                else gram
            )
            coefficients, intercept = solve_smo(
                kernel[np.ix_(train_fold, train_fold)], signs[train_fold], 1
            )
            margins = kernel[np.ix_(test_fold, train_fold)] @ coefficients + intercept
            accuracies[gamma] = np.mean((margins > 0) == (signs[test_fold] > 0))
        return [
            accuracies[gamma if kernel == "rbf" else None]
            for gamma, kernel in param_grid
        ]

    def gaussian_kernel(self):
        squared_norms = np.diag(self.gram)
        n_entries = len(self.features) * self.trains.sum()
        mean = (
            sum(
                values[self.trains[doc_indices]].sum()
                for doc_indices, values in self.features.values()
            )
            / n_entries
        )
        gamma = 1 / (
            len(self.features)
            * (squared_norms[self.trains].sum() / n_entries - mean**2)
        )
        return np.exp(-gamma * (squared_norms[:, None] + squared_norms - 2 * self.gram))


@pytest.fixture(scope="module")
def reviews(data_dir):
    return ReviewFeatures(data_dir)


def extract_margins(rows):
    return np.array(
        [row["margin"] for row in sorted(rows, key=lambda row: row["line_id"])]
    )


def exact_logistic_accuracy(gram, labels, train_fold, test_fold, cost):
    """Return the test accuracy of one-vs-rest logistic regression, treating the intercept as an extra feature."""
    classes = np.unique(labels[train_fold])
    train_gram = gram[np.ix_(train_fold, train_fold)] + 1
    models = [
        solve_logistic_regression(
            train_gram, np.where(labels[train_fold] == label, 1, -1), cost
        )
        for label in classes
    ]
    return np.mean(
        classes[
            ((gram[np.ix_(test_fold, train_fold)] + 1) @ np.transpose(models)).argmax(
                axis=1
            )
        ]
        == labels[test_fold]
    )


def summarize_trials(rows):
    trials = defaultdict(list)
    for row in rows:
        trials[row["trial"]].append(row)
    means = {
        trial: np.mean([row["accuracy"] for row in trial_rows])
        for trial, trial_rows in trials.items()
    }
    best_accuracy = max(mean for trial, mean in means.items() if trial)
    return (
        trials,
        means,
        min(
            trial
            for trial, mean in means.items()
            if trial and mean >= best_accuracy - 1e-9
        ),
    )


def test_rbf_svm_approximates_exact_solution_regardless_of_partitioning(
    spark, run, data_dir, reviews
):
    exact = reviews.exact_margins(reviews.gaussian_kernel(), 1)[~reviews.trains]
    gold = reviews.signs[~reviews.trains]
    fitted_margins = extract_margins(run(linear.svm_rbf, data_dir))
    for margins in (
        fitted_margins,
        extract_margins(run(linear.score_saved_kernel_model, data_dir)),
    ):
        assert np.corrcoef(margins, exact)[0, 1] > 0.97
        assert np.mean(margins * gold > 0) == pytest.approx(
            np.mean(exact * gold > 0), abs=0.02
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}, cores=3):
        np.testing.assert_allclose(
            extract_margins(run(linear.svm_rbf, data_dir)), fitted_margins, atol=1e-4
        )


def test_saved_linear_models_score_every_document(run, data_dir):
    scores = defaultdict(lambda: defaultdict(list))
    for row in run(linear.score_saved_linear_model, data_dir):
        scores[row["task"]][row["doc_id"]].append(row)
    assert (
        set(scores["hyperp"])
        == set(scores["bias"])
        == {row["row_id"] for row in brute_force.load_articles(data_dir)}
    )
    for rows in scores["bias"].values():
        best_row = min(rows, key=lambda row: (-row["margin"], row["label"]))
        assert {row["predicted"] for row in rows} == {best_row["label"]}
    for task in ("hyperp", "sentiment"):
        assert all(
            (row["predicted"] == row["label"]) == (row["margin"] > 0)
            for [row] in scores[task].values()
        )
    for documents in scores.values():
        held_out = [
            rows[0] for rows in documents.values() if rows[0]["corpus"] == "test"
        ]
        assert accuracy_over_baseline(held_out) > (
            0.15 if len(documents) - len(held_out) >= 1_000 else 0.05
        )


def test_gamma_search_cross_validates_best_params(run, data_dir, reviews):
    trials, means, best_trial = summarize_trials(run(linear.svm_gamma_search, data_dir))
    trial_params = [
        {(row["gamma"], row["kernel"]) for row in trials[trial]} for trial in range(7)
    ]
    assert trial_params[1:] == [
        {(gamma, kernel)} for gamma in (0.1, 0.5, 1) for kernel in ("linear", "rbf")
    ]
    assert (
        trial_params[0] == trial_params[best_trial]
        and means[1] == means[3] == means[5]
        and means[0] > 0.7
    )
    fold_sizes = Counter(
        brute_force.assign_contiguous_folds(range(reviews.trains.sum()), 10)
    )
    assert {row["fold_no"]: row["n"] for row in trials[0]} == fold_sizes
    assert {sum(row["n"] for row in trials[trial]) for trial in range(1, 7)} == {
        fold_sizes.total() - fold_sizes[0]
    }

    (outer_folds, inner_folds), param_grid = build_nested_folds(
        reviews.signs[reviews.trains], 10, 5
    ), [pair for [pair] in trial_params]
    exact = [
        *np.mean(
            [reviews.exact_accuracies(*fold, param_grid[:1]) for fold in outer_folds],
            axis=0,
        ),
        *np.mean(
            [reviews.exact_accuracies(*fold, param_grid[1:]) for fold in inner_folds],
            axis=0,
        ),
    ]
    for trial, (_, kernel) in enumerate(param_grid):
        assert means[trial] == pytest.approx(
            exact[trial], abs=0.02 if kernel == "linear" else 0.1
        )


def test_article_grid_search_cross_validates_best_params(run, data_dir):
    rows = run(linear.article_grid_search_job, data_dir)
    train_rows = [
        row for row in brute_force.load_articles(data_dir) if row["corpus"] == "train"
    ]
    train_rows.sort(key=lambda row: row["row_id"])
    fold_sizes = Counter(brute_force.assign_contiguous_folds(train_rows, 5))
    term_counts = SparseTermCounts([row["counts"] for row in train_rows])
    for task in ("hyperp", "bias"):
        trials, means, best_trial = summarize_trials(
            row for row in rows if row["task"] == task
        )
        costs = [{row["c_value"] for row in trials[trial]} for trial in range(4)]
        assert costs[1:] == [{0.1}, {0.5}, {1}] and costs[0] == costs[best_trial]
        assert {row["fold_no"]: row["n"] for row in trials[0]} == fold_sizes
        assert sum(row["n"] for row in trials[1]) == fold_sizes.total() - fold_sizes[0]
        assert (
            means[0]
            > max(Counter(row[task] for row in train_rows).values()) / len(train_rows)
            + 0.1
        )

        labels = np.array([row[task] for row in train_rows])
        outer_folds, inner_folds = (
            [(term_counts.gram(fold[0]), labels, *fold) for fold in folds]
            for folds in build_nested_folds(labels, 5, 5)
        )
        for trial, [cost] in enumerate(costs):
            exact = [
                exact_logistic_accuracy(*fold, cost)
                for fold in (inner_folds if trial else outer_folds)
            ]
            assert means[trial] == pytest.approx(np.mean(exact), abs=0.05)

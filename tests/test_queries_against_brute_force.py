"""Test queries with well-defined results that SQL cannot express against plain Python reference implementations."""

import io
import lzma
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lexigrade.plans import embeddings, features, ingest, linear, splits, streams, text
from tests import brute_force
from tests.support import read_parquet_rows


def test_treebank_tokens(run, data_dir):
    lines = [
        row
        for row in read_parquet_rows(data_dir, "sentence_lines")
        if "\t" in (row["raw_line"] or "")
    ]
    expected = {
        row["line_id"]: brute_force.treebank_tokenize(row["raw_line"].split("\t")[1])
        for row in lines
    }
    rows = run(text.tokenize_words, data_dir)
    assert {row["line_id"]: row["tokens"].split() for row in rows} == expected
    assert all(row["n_tokens"] == len(expected[row["line_id"]]) for row in rows)


def test_stems(run, data_dir):
    expected = {
        row["line_id"]: (" ".join(row["stems"]), len(row["stems"]))
        for row in brute_force.topic_features(data_dir)[0]
    }
    assert {
        row["line_id"]: (row["stems"], row["n_stems"])
        for row in run(text.stem_tokens, data_dir)
    } == expected


def test_pruned_vocabulary(run, data_dir):
    _, vocabulary = brute_force.topic_features(data_dir)
    expected = [
        (stem, term_id, *frequencies)
        for term_id, (stem, frequencies) in enumerate(vocabulary.items())
    ]
    assert (
        sorted(tuple(row.values()) for row in run(features.prune_vocabulary, data_dir))
        == expected
    )


def test_stemmed_tfidf(run, data_dir):
    reviews, _ = brute_force.topic_features(data_dir)
    expected = sorted(
        (row["line_id"], *entry) for row in reviews for entry in row["weights"].items()
    )
    actual = sorted(
        tuple(row.values()) for row in run(features.stemmed_tfidf, data_dir)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose([row[2] for row in actual], [row[2] for row in expected])


def _build_topic_matrices(data_dir):
    reviews, vocabulary = brute_force.topic_features(data_dir)
    train, test = (
        [row for row in reviews if row["corpus"] == corpus]
        for corpus in ("train", "test")
    )
    return (
        train,
        test,
        *(
            brute_force.to_dense_matrix([row["weights"] for row in split], vocabulary)
            for split in (train, test)
        ),
    )


def test_approximate_similar_words(run, large_dir):
    words = [
        row
        for row in read_parquet_rows(large_dir, "word_vectors")
        if any(row["vector"])
    ]
    word_to_index = {row["word"]: i for i, row in enumerate(words)}
    matrix = np.array([row["vector"] for row in words])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -2)
    top10_cutoffs = np.partition(cosines, -10)[:, -10]

    rows = sorted(
        run(embeddings.similar_words_approximate, large_dir),
        key=lambda row: (row["word"], -round(row["similarity"], 9), row["neighbour"]),
    )
    assert [row["place"] for row in rows] == list(range(1, 11)) * len(words)
    query_idx, neighbour_idx = (
        [word_to_index[row[column]] for row in rows] for column in ("word", "neighbour")
    )
    np.testing.assert_allclose(
        [row["similarity"] for row in rows], cosines[query_idx, neighbour_idx]
    )
    assert (
        np.mean(cosines[query_idx, neighbour_idx] >= top10_cutoffs[query_idx] - 1e-9)
        >= 0.9
    )


def _count_training_ngrams(data_dir):
    totals = Counter()
    for article in brute_force.load_articles(data_dir):
        totals.update(article["counts"] if article["corpus"] == "train" else {})
    return totals


def test_vocabulary_size_estimate(run, data_dir):
    totals = _count_training_ngrams(data_dir)
    rows = run(features.vocabulary_size_estimate, data_dir)
    assert sorted(row["n_words"] for row in rows) == [1, 2, 3]
    for row in rows:
        counts = [
            n for term, n in totals.items() if term.count(" ") + 1 == row["n_words"]
        ]
        assert row["occurrences"] == sum(counts)
        assert row["distinct_terms"] == pytest.approx(len(counts), rel=0.03)


def test_frequent_ngrams(run, data_dir):
    totals = _count_training_ngrams(data_dir)
    rows = run(features.frequent_ngrams_estimate, data_dir)
    assert all(row["cf"] == totals[row["term"]] for row in rows)
    assert sorted(row["cf"] for row in rows) == sorted(totals.values())[-3000:]


def _read_pandas_frames(data_dir):
    """Map each article file ID to its pandas DataFrame, or None if it is unreadable or lacks required columns."""
    pdf_by_file_id = {}
    for file in read_parquet_rows(data_dir, "article_files"):
        try:
            content = lzma.decompress(file["payload"]).decode()
            pdf = pd.read_csv(
                io.StringIO(content, newline=""), sep="\t", dtype=str
            ).iloc[:, 1:]
        except (TypeError, lzma.LZMAError, UnicodeDecodeError, pd.errors.ParserError):
            pdf = pd.DataFrame()
        pdf_by_file_id[file["file_id"]] = (
            pdf if {"id", "hyperp", "bias", "text"} <= set(pdf) else None
        )
    return pdf_by_file_id


def test_article_records_match_pandas(run, data_dir):
    expected = [
        (
            file_id,
            record_idx,
            row["id"],
            {"true": True, "false": False}.get((row["hyperp"] or "").lower()),
            row["bias"],
            row["text"],
            None not in row.values(),
        )
        for file_id, pdf in sorted(_read_pandas_frames(data_dir).items())
        if pdf is not None
        for record_idx, row in enumerate(pdf.replace({np.nan: None}).to_dict("records"))
    ]
    rows = run(ingest.read_article_tsv, data_dir)
    assert (
        sorted(
            tuple(value for name, value in row.items() if name != "corpus")
            for row in rows
        )
        == expected
    )


def test_article_ingest_stats_match_pandas(run, data_dir):
    expected = {
        file_id: (False, 0, 0) if pdf is None else (True, len(pdf), len(pdf.dropna()))
        for file_id, pdf in _read_pandas_frames(data_dir).items()
    }
    rows = run(streams.stream_article_ingest, data_dir)
    assert {
        row["file_id"]: (row["readable"], row["n_records"], row["n_complete"])
        for row in rows
    } == expected


def test_shuffle_is_deterministic_permutation_uncorrelated_with_input_order(
    run, data_dir
):
    train_rows = sorted(
        (
            row
            for row in brute_force.load_articles(data_dir)
            if row["corpus"] == "train"
        ),
        key=lambda row: row["row_id"],
    )
    rows = sorted(run(splits.shuffle_rows, data_dir), key=lambda row: row["row_id"])
    assert all(
        row[name] == article[name]
        for row, article in zip(rows, train_rows, strict=True)
        for name in ("row_id", "hyperp", "bias", "text")
    )
    positions = np.array([row["pos"] for row in rows])
    assert sorted(positions) == list(range(len(rows)))
    assert abs(np.corrcoef(positions, np.arange(len(rows)))[0, 1]) < 5 / math.sqrt(
        len(rows)
    )
    assert (np.abs(np.diff(positions)) == 1).sum() <= 15


def _relative_optimality_gap(vectors, signs, weights, loss, cost):
    """Return the relative gap between the objective at ``weights`` and the minimum found by Newton's method."""
    term_to_index = {term: i for i, term in enumerate(weights)}
    rows, columns, values = map(
        np.array,
        zip(
            *(
                (row, term_to_index[term], x)
                for row, vector in enumerate(vectors)
                for term, x in vector.items()
            )
        ),
    )
    assert len(set(columns)) == len(term_to_index)
    values = values * np.array(signs)[rows]

    def matvec(w):
        return np.bincount(rows, values * w[columns])

    def rmatvec(v):
        return np.bincount(columns, values * v[rows])

    def objective(w):
        return w @ w / 2 + cost * loss(matvec(w))[0].sum()

    initial_weights = best_weights = np.array(list(weights.values()))
    for _ in range(30):
        _, loss_grad, loss_hess = loss(matvec(best_weights))
        residual = direction = -(best_weights + cost * rmatvec(loss_grad))
        if residual @ residual < 1e-6:
            return objective(initial_weights) / objective(best_weights) - 1
        step = np.zeros_like(best_weights)
        for _ in range(60):
            hessian_product = direction + cost * rmatvec(loss_hess * matvec(direction))
            alpha = residual @ residual / (direction @ hessian_product)
            step, prev_residual, residual = (
                step + alpha * direction,
                residual,
                residual - alpha * hessian_product,
            )
            direction = (
                residual
                + residual @ residual / (prev_residual @ prev_residual) * direction
            )
        best_weights = min(
            (best_weights + step / 2**halvings for halvings in range(6)), key=objective
        )
    raise AssertionError("Newton's method did not converge")


def test_logistic_objective_is_within_one_percent_of_optimum(run, data_dir):
    def logistic_loss(margin):
        error_prob = np.exp(-np.logaddexp(0, margin))
        return np.logaddexp(0, -margin), -error_prob, error_prob * (1 - error_prob)

    train_rows = [
        row for row in brute_force.load_articles(data_dir) if row["corpus"] == "train"
    ]
    weights = {
        row["term"]: row["weight"] for row in run(linear.logistic_binary, data_dir)
    }
    vectors = [{**row["counts"], "": 1} for row in train_rows]
    signs = [1 if row["hyperp"] else -1 for row in train_rows]
    assert (
        _relative_optimality_gap(vectors, signs, weights, logistic_loss, cost=1) < 0.01
    )


def test_squared_hinge_objective_is_within_one_percent_of_optimum(run, data_dir):
    def squared_hinge_loss(margin):
        slack = np.maximum(1 - margin, 0)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    lexicon = brute_force.build_lexicon(brute_force.load_tagged_sentences(data_dir))
    train_rows = [
        row
        for row in brute_force.reviews(data_dir)
        if row["corpus"] == "train" and row["sentiment"].lower() in ("pos", "neg")
    ]
    counts = [
        brute_force.ngram_counts(
            [
                f"{word}_POS-{lexicon.get(word, 'NN')}"
                for word in brute_force.normalize_tokens(row["tokens"])
            ]
        )
        for row in train_rows
    ]
    doc_freqs = Counter(term for document in counts for term in document)
    vectors = [
        {("intercept", ""): 1}
        | {("count", term): n for term, n in document.items()}
        | {
            ("tfidf", term): weight
            for term, weight in brute_force.tfidf(
                document, doc_freqs, len(counts)
            ).items()
        }
        for document in counts
    ]
    weights = {
        (row["block"], row["term"]): row["weight"]
        for row in run(linear.svm_squared_hinge, data_dir)
    }
    signs = [1 if row["sentiment"].lower() == "pos" else -1 for row in train_rows]
    assert (
        _relative_optimality_gap(vectors, signs, weights, squared_hinge_loss, cost=0.02)
        < 0.01
    )

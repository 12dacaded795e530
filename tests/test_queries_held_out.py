"""Model training queries predict the expected rows and outperform the baseline."""

import math
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pytest

from lexigrade.jobs import word_similarity
from lexigrade.plans import embeddings, ingest, linear, text
from lexigrade.sources.tables import read_table
from tests import brute_force
from tests.support import accuracy_over_baseline, read_parquet_rows

pytestmark = pytest.mark.slow


def _group_rows(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def _load_sentiment_reviews(data_dir, corpus):
    return [
        row
        for row in brute_force.reviews(data_dir)
        if row["corpus"] == corpus and row["sentiment"].lower() in ("pos", "neg")
    ]


def test_context_tagger_outperforms_lexicon_baseline(run, data_dir):
    sentences = brute_force.load_tagged_sentences(data_dir)
    train_size = len(sentences) * 3 // 4
    lexicon = brute_force.build_lexicon(sentences[:train_size])
    rows = run(text.train_context_tagger, data_dir)
    assert sorted(tuple(row.values())[:4] for row in rows) == [
        (sentence_id, *pair)
        for sentence_id, pairs in sentences[train_size:]
        for pair in pairs
    ]
    accuracy = np.mean([row["predicted"] == row["gold"] for row in rows])
    assert accuracy > max(
        0.9,
        np.mean(
            [lexicon.get(row["token"].lower(), "NN") == row["gold"] for row in rows]
        ),
    )


def test_article_job(run, large_dir):
    rows = run(linear.article_bias_job, large_dir)
    test_file_ids = {
        row["file_id"]
        for row in read_parquet_rows(large_dir, "article_files")
        if row["corpus"] == "test"
    }
    complete_records = [
        row for row in run(ingest.read_article_tsv, large_dir) if row["complete"]
    ]
    test_records = [row for row in complete_records if row["file_id"] in test_file_ids]
    record_key = itemgetter("file_id", "record_no", "article_id")
    assert sorted(map(record_key, rows)) == sorted(map(record_key, test_records))
    for label_index in (0, 1):
        assert (
            accuracy_over_baseline(
                [
                    {
                        name: row[name].split()[label_index]
                        for name in ("gold", "predicted")
                    }
                    for row in rows
                ]
            )
            > 0.15
        )


def test_article_cross_validation(run, data_dir):
    train_rows = [
        row for row in brute_force.load_articles(data_dir) if row["corpus"] == "train"
    ]
    rows_by_task = _group_rows(
        run(linear.article_cross_validation_job, data_dir), "task"
    )
    hyperp_folds, bias_folds = (
        {row["row_id"]: row["fold_no"] for row in rows_by_task[task]}
        for task in ("hyperp", "bias")
    )
    assert hyperp_folds == bias_folds
    assert sorted(hyperp_folds.values()) == brute_force.assign_contiguous_folds(
        train_rows, 5
    )
    assert all(accuracy_over_baseline(rows) > 0.1 for rows in rows_by_task.values())


def test_article_feature_sets(run, data_dir):
    rows_by_feature_set = _group_rows(
        run(linear.article_feature_comparison, data_dir), "feature_set"
    )
    assert set(rows_by_feature_set) == {"count", "union"}
    for rows in rows_by_feature_set.values():
        assert all(row["predicted"] == (row["probability"] > 0.5) for row in rows)
        assert accuracy_over_baseline(rows) > 0.05


def test_one_vs_rest_selects_highest_scoring_label(run, data_dir):
    predictions = []
    for rows in _group_rows(
        run(linear.logistic_one_vs_rest, data_dir), "row_id"
    ).values():
        best = min(rows, key=lambda row: (-row["score"], row["label"]))
        assert len(rows) == 5 and [row for row in rows if row["chosen"]] == [best]
        predictions.append({"gold": best["gold"], "predicted": best["label"]})
    assert accuracy_over_baseline(predictions) > 0.05


def test_sentiment_svm_job(run, data_dir):
    rows = sorted(
        run(linear.review_sentiment_svm_job, data_dir), key=lambda row: row["line_id"]
    )
    rows_by_corpus = _group_rows(rows, "corpus")
    assert [
        row["fold_no"] for row in rows_by_corpus["train"]
    ] == brute_force.assign_contiguous_folds(
        _load_sentiment_reviews(data_dir, "train"), 10
    )
    assert [row["fold_no"] for row in rows_by_corpus["test"]] == [None] * len(
        _load_sentiment_reviews(data_dir, "test")
    )
    assert all((row["predicted"] == "pos") == (row["margin"] > 0) for row in rows)
    assert all(
        accuracy_over_baseline(corpus_rows) > 0.2
        for corpus_rows in rows_by_corpus.values()
    )


@pytest.mark.parametrize(
    "query, margin",
    [(linear.svm_hinge, 0.1), (linear.svm_rbf, 0.05)],
    ids=["linear", "gaussian"],
)
def test_hinge_loss_models(run, data_dir, query, margin):
    rows = run(query, data_dir)
    assert sorted(row["line_id"] for row in rows) == [
        row["line_id"] for row in _load_sentiment_reviews(data_dir, "test")
    ]
    assert accuracy_over_baseline(rows) > margin


def test_random_baseline_has_chance_level_accuracy(run, data_dir):
    rows = run(linear.cross_validate_baseline, data_dir)
    fold_sizes = Counter(
        brute_force.assign_contiguous_folds(
            _load_sentiment_reviews(data_dir, "train"), 10
        )
    )
    assert {row["fold_no"]: row["n"] for row in rows} == fold_sizes
    assert np.mean([row["accuracy"] for row in rows]) == pytest.approx(0.5, abs=0.06)


def test_cost_sweep(run, data_dir):
    fold_sizes = Counter(
        brute_force.assign_contiguous_folds(
            _load_sentiment_reviews(data_dir, "train"), 10
        )
    )
    folds_by_cost = _group_rows(run(linear.svm_cost_sweep, data_dir), "c_value")
    assert sorted(folds_by_cost) == [0.1, 0.3, 0.5, 0.8, 1, 3, 5]
    for folds in folds_by_cost.values():
        assert {row["fold_no"]: row["n"] for row in folds} == fold_sizes
        assert all(
            0.7
            <= row["mean_accuracy"]
            == pytest.approx(np.mean([fold["accuracy"] for fold in folds]))
            for row in folds
        )


def test_grid_search_cross_validates_best_cost(run, data_dir):
    fold_sizes = Counter(
        brute_force.assign_contiguous_folds(
            _load_sentiment_reviews(data_dir, "train"), 10
        )
    )
    rows_by_stage = _group_rows(run(linear.svm_grid_search, data_dir), "stage")
    folds_by_cost = _group_rows(rows_by_stage["search"], "c_value")
    assert {
        cost: sum(row["n"] for row in folds) for cost, folds in folds_by_cost.items()
    } == dict.fromkeys((0.1, 0.5, 1), fold_sizes.total() - fold_sizes[0])
    best_cost = max(
        sorted(folds_by_cost),
        key=lambda cost: round(
            np.mean([row["accuracy"] for row in folds_by_cost[cost]]), 9
        ),
    )
    assert {
        (row["c_value"], row["fold_no"]): row["n"] for row in rows_by_stage["outer"]
    } == {(best_cost, fold): n for fold, n in fold_sizes.items()}
    assert all(
        np.mean([row["accuracy"] for row in rows]) >= 0.7
        for rows in rows_by_stage.values()
    )


def test_kernel_search_evaluates_only_best_model_on_holdout(run, data_dir):
    rows = sorted(
        run(linear.svm_kernel_search, data_dir),
        key=lambda row: (row["c_value"], row["gamma"] != "scale", row["kernel"]),
    )
    best = max(rows, key=lambda row: row["mean_accuracy"])
    assert len(rows) == 8
    assert [row for row in rows if row["best"]] == [best]
    assert [row for row in rows if row["holdout_accuracy"] is not None] == [best]
    assert min(best["mean_accuracy"], best["holdout_accuracy"]) >= 0.7
    assert rows[0]["mean_accuracy"] == rows[2]["mean_accuracy"]


def _load_entities(data_dir):
    lines = sorted(
        (row["line_id"], *(row["raw_line"] or "").split()[:2])
        for row in read_parquet_rows(data_dir, "entity_lines")
    )
    return [line for line in lines if len(line) == 3]


def test_word_vectors_cluster_by_pos_tag(run, large_dir):
    texts = (
        row["raw_line"].split("\t")[1]
        for row in read_parquet_rows(large_dir, "sentence_lines")
        if "\t" in (row["raw_line"] or "")
    )
    rows = run(embeddings.train_word_vectors, large_dir)
    assert {row["word"]: row["n"] for row in rows} == Counter(
        token for line in texts for token in brute_force.treebank_tokenize(line)
    )
    assert all(
        len(row["vector"]) == 100
        and any(row["vector"])
        and np.isfinite(row["vector"]).all()
        for row in rows
    )

    tags_by_token = defaultdict(list)
    for _, pairs in brute_force.load_tagged_sentences(large_dir):
        for _, token, tag in pairs:
            tags_by_token[token].append(tag)
    frequent_words = [
        row for row in rows if row["n"] >= 20 and row["word"] in tags_by_token
    ]
    tags = np.array(
        [
            brute_force.most_common_label(tags_by_token[row["word"]])
            for row in frequent_words
        ]
    )
    vectors = np.array([row["vector"] for row in frequent_words])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        np.mean(tags[(vectors @ vectors.T - 2 * np.eye(len(tags))).argmax(1)] == tags)
        >= 0.4
    )


def test_word_similarity_job(run, data_dir):
    rows_by_probe = _group_rows(run(embeddings.word_similarity_job, data_dir), "probe")
    assert set(rows_by_probe) == {"airplane", "cat", "government", "ocean", "church"}
    for probe, rows in rows_by_probe.items():
        assert [
            row["place"] for row in sorted(rows, key=lambda row: -row["similarity"])
        ] == list(range(1, 11))
        assert all(
            row["word"] != probe and -1 <= row["similarity"] <= 1 for row in rows
        )


def test_similar_words_are_nearest_neighbors_in_saved_vectors(
    spark, small_dir, tmp_path
):
    word_similarity.train(read_table(spark, small_dir, "sentence_lines"), str(tmp_path))
    similar_words = (
        word_similarity.write_similar_words(spark, str(tmp_path), ["the"])
        .orderBy("place")
        .collect()
    )
    saved_vectors = spark.read.parquet(f"{tmp_path}/vectors").collect()
    unit_vectors = {
        row.word: np.array(row.vector) / np.linalg.norm(row.vector)
        for row in saved_vectors
    }
    assert [row.word for row in similar_words] == sorted(
        unit_vectors, key=lambda word: -unit_vectors[word] @ unit_vectors["the"]
    )[1:11]

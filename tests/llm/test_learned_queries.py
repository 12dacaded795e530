"""Check model-based queries against plain Python references, using deliberately corrupted held-out labels."""

import math
import re
from bisect import bisect_left
from itertools import combinations, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from lexigrade.llm import boosting, queries
from lexigrade.llm.additive_model import AdditiveModel, fit_quality_classifier
from lexigrade.llm.language import Encoder
from lexigrade.llm.quality_rules import fit_quality_rules
from lexigrade.sources.tables import read_table, create_local_table
from tests.llm import plain
from tests.llm.test_urls import mean_log_likelihood
from tests.support import read_parquet_rows


def hash_bucket(row, modulus):
    return crc32(b"%d" % row["doc_id"]) % modulus


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


@pytest.fixture(scope="module")
def spoilt_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("spoilt")
    corruptions = {
        "labels": lambda row: (
            {"quality": 1 - row["quality"]} if hash_bucket(row, 3) == 1 else {}
        ),
        "documents": lambda row: {"lang": "xx"} if hash_bucket(row, 4) == 2 else {},
    }
    for name, corrupt in corruptions.items():
        rows = [row | corrupt(row) for row in read_parquet_rows(small_dir, name)]
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def features(text):
    words = plain.split_words(text)
    counts = plain.text_counts(text)
    n_words = max(len(words), 1)
    n_characters = max(counts["word_chars"], 1)
    n_lines = max(sum(bool(plain.split_words(line)) for line in text.split("\n")), 1)
    return [
        len(words),
        counts["word_chars"] / n_words,
        len(words) / n_lines,
        counts["n_symbols"] / n_characters,
        *(
            len(re.findall(pattern, text)) / n_characters
            for pattern in ("[A-Z]", "[0-9]")
        ),
        text.count("!") / n_words,
        sum(word[-1] in ".?!" for word in words) / n_words,
        sum(
            len(word.encode()) <= 3 and (word[0].isalpha() or not word[0].isascii())
            for word in words
        )
        / n_words,
        len(set(words)) / n_words,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"] / n_lines,
    ]


def assert_scores(rows, data_dir, margin):
    expected = {
        row["doc_id"]: sigmoid(margin(features(row["text"])))
        for row in read_parquet_rows(data_dir, "documents")
    }
    assert {row["doc_id"]: row["score"] for row in rows} == pytest.approx(expected)


def test_cyclic_boosting_matches_exhaustive_shallow_tree_search():
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, 4, (120, 3)).astype(float)
    labels = rng.random(120)
    margins = np.full(120, boosting.prior_margin(labels))

    def find_best_tree(columns):
        probs, trees = 1 / (1 + np.exp(-margins)), []
        for thresholds in product((0.5, 1.5, 2.5), repeat=len(columns)):
            leaves, values = (matrix[:, columns] > thresholds) @ 2 ** np.arange(
                len(columns)
            ), np.zeros(120)
            for in_leaf in (leaves == leaf for leaf in set(leaves)):
                values[in_leaf] = (labels - probs)[in_leaf].sum() / (
                    (probs * (1 - probs))[in_leaf].sum() + 1
                )
            trees.append((values @ (labels - probs), values))
        return max(trees, key=lambda tree: tree[0])

    for columns in [(0,), (1,), (2,)] * 5:
        margins += 0.3 * find_best_tree(columns)[1]
    for columns in (
        sorted(combinations(range(3), 2), key=lambda pair: -find_best_tree(pair)[0])[:2]
        * 5
    ):
        margins += 0.3 * find_best_tree(columns)[1]
    model = AdditiveModel.fit(matrix, labels, n_pairs=2, cycles=5, rate=0.3)
    assert model.probabilities(matrix).tolist() == pytest.approx(
        list(map(sigmoid, margins))
    )


def test_quality_scores_match_table_lookups_and_ignore_held_out_labels(
    spark, run, small_dir, spoilt_dir
):
    train_rows = [
        (row["doc_id"], row["quality"])
        for row in read_parquet_rows(small_dir, "labels")
        if hash_bucket(row, 3) != 1
    ]
    labels_df = create_local_table(spark, train_rows, "doc_id bigint, quality int")
    model = fit_quality_classifier(read_table(spark, small_dir, "documents"), labels_df)

    def compute_margin(values):
        bins = (
            tuple(map(bisect_left, term.edges, np.take(values, term.features)))
            for term in model.terms
        )
        return model.intercept + sum(
            term.table[bin_index] for term, bin_index in zip(model.terms, bins)
        )

    assert_scores(run(queries.quality_scores, spoilt_dir), small_dir, compute_margin)


def test_quality_verdicts_match_recursive_tree_traversal(spark, run, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    trees = fit_quality_rules(read_table(spark, small_dir, "documents"), labels_df)

    def get_leaf_value(node, values):
        child = (
            trees.left[node]
            if values[trees.feature[node]] <= trees.threshold[node]
            else trees.right[node]
        )
        return trees.value[node] if child == node else get_leaf_value(child, values)

    rows = run(queries.quality_verdicts, small_dir)
    assert_scores(
        rows,
        small_dir,
        lambda values: trees.intercept
        + sum(get_leaf_value(root, values) for root in trees.roots),
    )
    assert all(
        row["kept"] == (row["score"] >= 0.5 and not row["base_failed"]) for row in rows
    )


def test_predicted_language_is_nearest_training_prototype(run, small_dir, spoilt_dir):
    documents = read_parquet_rows(small_dir, "documents")
    prototypes = {}
    profiles = np.vstack(
        list(Encoder().profiles(pa.array([row["text"].encode() for row in documents])))
    )
    for row, profile in zip(documents, profiles):
        if hash_bucket(row, 4) != 2:
            prototypes[row["lang"]] = prototypes.get(row["lang"], 0) + profile
    actual = {
        row["doc_id"]: (row["lang_pred"], row["score"])
        for row in run(queries.document_languages, spoilt_dir)
    }
    for row, profile in zip(documents, profiles):
        scores = {
            lang: profile @ prototype / math.hypot(*prototype)
            for lang, prototype in prototypes.items()
        }
        nearest = max(sorted(scores), key=scores.get)
        expected = (
            (nearest, max(scores[nearest], 0) / math.hypot(*profile))
            if profile.any()
            else ("und", 0)
        )
        assert actual[row["doc_id"]] == pytest.approx(expected)


def test_url_probabilities_match_logistic_fit_of_log_likelihood_ratios(run, small_dir):
    urls = {row["page_id"]: row["url"] for row in read_parquet_rows(small_dir, "pages")}
    verdicts = {
        url: rule.verdict
        for url in urls.values()
        if (rule := plain.match_url_rule(url, queries.URL_RULES)[2])
    }
    held_out = [
        url
        for url in verdicts
        if int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 5 == 0
    ]
    train_sets = [
        [url for url in verdicts.keys() - held_out if verdicts[url] == label]
        for label in ("allow", "block")
    ]

    def log_likelihood_ratio(url):
        return mean_log_likelihood(url, train_sets[0], 4) - mean_log_likelihood(
            url, train_sets[1], 4
        )

    design = np.array([(round(log_likelihood_ratio(url), 3), 1) for url in held_out])
    allowed, coef = np.array([verdicts[url] == "allow" for url in held_out]), np.array(
        [1.0, 0.0]
    )
    for _ in range(5_000):
        coef += (
            design.T @ (allowed - 1 / (1 + np.exp(-design @ coef))) - (coef - (1, 0))
        ) / (1 + (design**2).sum())
    expected = {
        page_id: sigmoid(coef @ (log_likelihood_ratio(url), 1))
        for page_id, url in urls.items()
    }
    actual = {
        row["page_id"]: row["allow_probability"]
        for row in run(queries.url_verdicts, small_dir)
    }
    assert actual == pytest.approx(expected, abs=1e-5)

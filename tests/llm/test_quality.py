"""Tests for document statistics and the two quality models."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexigrade.llm.additive_model import (
    AdditiveModel,
    fit_quality_classifier,
    score_quality,
)
from lexigrade.llm.quality_rules import (
    BoostedTrees,
    apply_quality_rules,
    fit_quality_rules,
)
from lexigrade.llm.statistics import sample_labelled_documents, text_counts
from lexigrade.sources.tables import create_local_table
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_rows,
    generate_text,
)


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, quality int")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab é#\n\r\u00a0", max_size=60), min_size=1, max_size=5))
def test_text_counts_match_reference(texts):
    counts = text_counts(pa.array(texts).cast(pa.binary()))
    for row, text in enumerate(texts):
        expected = plain.text_counts(text) | {
            "n_distinct_words": len(set(plain.split_words(text)))
        }
        assert {name: counts[name][row] for name in expected} == expected


def test_learning_xor_requires_pairwise_interaction_term():
    matrix = np.random.default_rng(0).random((3000, 4))
    labels = ((matrix[:, 1] > 0.5) != (matrix[:, 3] > 0.5)).astype(float)
    baseline, pairwise = (
        AdditiveModel.fit(matrix[:2000], labels[:2000], n_pairs) for n_pairs in (0, 1)
    )
    accuracies = [
        ((model.probabilities(matrix[2000:]) >= 0.5) == labels[2000:]).mean()
        for model in (baseline, pairwise)
    ]
    assert pairwise.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_boosted_trees_respect_monotonic_constraints():
    rng = np.random.default_rng(1)
    matrix = rng.random((3000, 3))
    signal = np.sin(14 * matrix) @ [1, 1, 1] + 3 * (matrix[:, 0] - matrix[:, 1])
    trees = BoostedTrees.fit(
        matrix, (signal + rng.normal(size=3000) > 0).astype(float), np.array([1, -1, 0])
    )

    def compute_score_deltas(feature):
        sweep = np.repeat(matrix[:40], 100, axis=0)
        sweep[:, feature] = np.tile(np.linspace(0, 1, 100), 40)
        return np.diff(trees.probabilities(sweep).reshape(40, 100))

    assert (
        compute_score_deltas(0).min() >= -1e-12 < 0.01 < compute_score_deltas(0).max()
    )
    assert (
        compute_score_deltas(1).max() <= 1e-12 and compute_score_deltas(1).min() < -0.01
    )
    assert (
        compute_score_deltas(2).min() < -0.01 and compute_score_deltas(2).max() > 0.01
    )


def test_base_rules_take_precedence_over_learned_rules(spark):
    clean = [generate_text(seed, 80) for seed in range(40)]
    # Deliberately corrupt the clean texts to create negative examples.
    noisy = [text.replace(" ", "### ") for text in clean]
    trees = fit_quality_rules(
        documents(spark, clean + noisy),
        make_labels_df(spark, [(n, int(n < 40)) for n in range(80)]),
    )
    at_limit, over_limit = (
        f"{generate_text(1, n)} {generate_text(2, 30)} {generate_text(1, n)}"
        for n in (15, 16)
    )
    texts = [
        generate_text(50, 50),
        generate_text(50, 49),
        at_limit,
        over_limit,
        generate_text(51, 90).replace(" ", "$$$ "),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_ordered_rows(apply_quality_rules(documents(spark, texts), trees))
    assert [row["base_failed"] for row in rows] == [
        False,
        True,
        False,
        True,
        False,
        *[True] * len(EDGE_CASE_TEXTS),
    ]
    assert [row["kept"] for row in rows] == [
        True,
        False,
        True,
        False,
        False,
        *[False] * len(EDGE_CASE_TEXTS),
    ]


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark,
        [generate_text(seed, 10) for seed in range(30)],
        ids=[*range(9), None, *[9] * 20],
    )
    labels_df = make_labels_df(
        spark, [(0, 1), (0, 0), (1, None), (2, 7), (None, 1), (9, 1), (99, 1)]
    )
    assert sorted(
        sample_labelled_documents(docs_df, labels_df, "quality", 100, "doc_id", "text")[
            1
        ]
    ) == [0.5, *[1.0] * 20]
    assert (
        len(
            sample_labelled_documents(
                docs_df, labels_df, "quality", 5, "doc_id", "text"
            )[1]
        )
        == 5
    )


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = documents(spark, [generate_text(0, 60), *EDGE_CASE_TEXTS])
    labels_df = make_labels_df(spark, [])
    scored = collect_ordered_rows(
        score_quality(docs_df, fit_quality_classifier(docs_df, labels_df))
    )
    assert {(row["score"], row["predicted"]) for row in scored} == {(0.5, 1)}
    assert collect_ordered_rows(
        apply_quality_rules(docs_df, fit_quality_rules(docs_df, labels_df))
    )[0]["kept"]


def test_rejects_monotonic_constraint_on_unknown_feature(spark):
    with pytest.raises(ValueError, match="no such features"):
        fit_quality_rules(
            documents(spark, []), make_labels_df(spark, []), monotone={"colour": 1}
        )

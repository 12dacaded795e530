"""Test Naive Bayes on eight short reviews against hand-computed posteriors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lexigrade.models import naive_bayes
from lexigrade.models.naive_bayes import (
    EQUAL,
    FITTED,
    NaiveBayes,
    Smoothing,
    explode_posteriors,
)
from lexigrade.operators.terms import term_occurrences
from lexigrade.sources.tables import create_local_table
from tests.support import (
    LARGE_TABLE_CONF,
    make_documents_df,
    session_settings,
    collect_sorted_tuples,
)

TEXTS = [
    "good good book",
    "bad film",
    "good music",
    "bad bad lens",
    "good film",
    "great book",
    "bad book zzz",
    "zzz",
]
GOLD_LABELS = ["pos", "neg", "pos", "neg", "pos", "pos", "neg", "odd"]


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents_df(spark, TEXTS).withColumn(
        "gold", F.lit(GOLD_LABELS)[F.col("id")]
    )


def fit(documents):
    return NaiveBayes.fit(term_occurrences(documents), documents)


def collect_predictions(model, documents, smoothing=Smoothing()):
    return collect_sorted_tuples(
        model.predict(term_occurrences(documents), ["id"], smoothing),
        "id",
        "predicted",
        F.round("probability", 9),
    )


@pytest.mark.parametrize(
    "prior_kind, expected",
    [
        (FITTED, [("neg", 32 / 59), ("pos", 2 / 3)]),
        (EQUAL, [("neg", 64 / 91), ("neg", 1 / 2)]),
    ],
)
def test_reloaded_model_returns_expected_posteriors(
    spark, documents, tmp_path, prior_kind, expected
):
    fit(documents.filter("id < 6")).save(str(tmp_path))
    rows = collect_predictions(
        NaiveBayes.load(spark, str(tmp_path)),
        documents.filter("id >= 6"),
        Smoothing(1, prior_kind),
    )
    assert [row[1:] for row in rows] == [
        (label, pytest.approx(probability)) for label, probability in expected
    ]


def test_held_out_models_match_per_fold_fits(documents):
    folds_df = documents.withColumn("fold_no", (F.col("id") % 3).cast("int"))
    smoothing = Smoothing(0.1, EQUAL)
    cv_model = NaiveBayes.fit_held_out(term_occurrences(folds_df), folds_df, 3)
    expected = []
    for fold in range(3):
        model = fit(folds_df.filter(F.col("fold_no") != fold))
        assert model.n_terms[0] == cv_model.n_terms[fold]
        expected += collect_predictions(
            model, folds_df.filter(F.col("fold_no") == fold), smoothing
        )
    assert collect_predictions(cv_model, folds_df, smoothing) == sorted(expected)


def test_merge_classes_matches_refit_on_merged_labels(documents):
    merged = fit(documents).merge_classes(
        lambda label: F.regexp_replace(label, "odd", "neg")
    )
    refitted = fit(documents.replace("odd", "neg", "gold"))
    assert collect_predictions(merged, documents) == collect_predictions(
        refitted, documents
    )


def test_class_paging_and_model_pruning_preserve_predictions(
    spark, documents, monkeypatch
):
    expected = collect_predictions(fit(documents), documents)
    batch_terms_df = term_occurrences(documents.filter("id >= 6"))
    monkeypatch.setattr(naive_bayes, "PAGE", 2)
    with session_settings(spark, LARGE_TABLE_CONF):
        model = fit(documents)
        assert collect_predictions(model, documents) == expected
        predictions_df = model.predict(batch_terms_df, ["id"], small_batch=True)
        assert (
            collect_sorted_tuples(
                predictions_df, "id", "predicted", F.round("probability", 9)
            )
            == expected[6:]
        )


def test_can_predict_class_with_no_term_overlap(spark, monkeypatch):
    """The only class containing the document's terms has so many tokens that a smaller class without them scores higher."""
    monkeypatch.setattr(naive_bayes, "PAGE", 1)
    small_class_rows = [
        (f"light{i % 23}", [f"own{i % 23}"] * (i % 23 % 5)) for i in range(60)
    ]
    rows = (
        [("heavy", ["rare", *["filler"] * 9_000])] * 3
        + small_class_rows
        + [("heavy", ["rare"] * n) for n in (0, 1, 1, 4)]
    )
    indexed_rows = [(doc_id, doc_id % 3, *row) for doc_id, row in enumerate(rows)]
    folds_df = create_local_table(
        spark, indexed_rows, "id bigint, fold_no int, gold string, tokens array<string>"
    )
    model = NaiveBayes.fit_held_out(term_occurrences(folds_df), folds_df, 3)
    grid = [Smoothing(), Smoothing(0.5, EQUAL)]
    sparse, dense = (
        collect_sorted_tuples(
            model.predict_each(
                term_occurrences(folds_df), ["id"], grid, posteriors=with_posteriors
            ).drop("posteriors")
        )
        for with_posteriors in (False, True)
    )
    assert sparse == [(*row[:3], pytest.approx(row[3], rel=1e-9)) for row in dense]
    assert all(row[2].startswith("light") for row in sparse[-6:])


def test_posteriors_are_numerically_stable_for_long_documents(spark, documents):
    predictions_df = fit(documents).predict(
        term_occurrences(make_documents_df(spark, ["bad " * 5000])),
        ["id"],
        posteriors=True,
    )
    assert collect_sorted_tuples(explode_posteriors(predictions_df, [])) == [
        ("neg", 1),
        ("odd", 0),
        ("pos", 0),
    ]


def test_handles_empty_vocabulary_and_empty_training_set(documents):
    empty_tokens_df = documents.withColumn("tokens", F.slice("tokens", 1, 0))
    assert collect_predictions(fit(empty_tokens_df), documents)[0] == (0, "pos", 0.5)
    assert collect_predictions(fit(documents.filter("id < 0")), documents)[0] == (
        0,
        None,
        None,
    )

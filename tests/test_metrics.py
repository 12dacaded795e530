"""Test metrics against hand-computed values. Class c is never predicted and d is never a gold label."""

import pytest
from pyspark.sql import functions as F

from lexigrade.operators import metrics
from lexigrade.sources.tables import create_local_table
from tests.support import (
    LARGE_TABLE_CONF,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def cells(spark):
    rows = [
        *zip("aaabbc", "aabbda", [0, 0, 1, 1, 1, 1]),
        ("a", None, 0),
        (None, "a", 0),
    ]
    return metrics.confusion_counts(
        create_local_table(spark, rows, "gold string, predicted string, fold_no int"),
        ["fold_no"],
    )


@pytest.fixture(scope="module")
def pooled(cells):
    return cells.drop("fold_no")


def build_rounded_report(cells, labels=None):
    report = metrics.classification_report(cells, labels=labels)
    return collect_sorted_tuples(
        report,
        "row_kind",
        "label",
        *(F.round(column, 4) for column in metrics.SCORE_COLUMNS),
        "support"
    )


def test_classification_report(pooled):
    assert build_rounded_report(pooled) == [
        ("accuracy", "", 0.5, 0.5, 0.5, 6),
        ("class", "a", 0.6667, 0.6667, 0.6667, 3),
        ("class", "b", 0.5, 0.5, 0.5, 2),
        ("class", "c", 0, 0, 0, 1),
        ("class", "d", 0, 0, 0, 0),
        ("macro", "", 0.2917, 0.2917, 0.2917, 6),
        ("weighted", "", 0.5, 0.5, 0.5, 6),
    ]


def test_classification_report_with_explicit_labels(pooled):
    assert build_rounded_report(pooled, ["a", "b", "z"]) == [
        ("accuracy", "", 0.5, 0.5, 0.5, 6),
        ("class", "a", 0.6667, 0.6667, 0.6667, 3),
        ("class", "b", 0.5, 0.5, 0.5, 2),
        ("class", "z", 0, 0, 0, 0),
        ("macro", "", 0.3889, 0.3889, 0.3889, 5),
        ("micro", "", 0.6, 0.6, 0.6, 5),
        ("weighted", "", 0.6, 0.6, 0.6, 5),
    ]


def test_fold_means_are_not_pooled(cells):
    assert collect_sorted_tuples(metrics.fold_means(cells)) == [
        (2, (1 + 0.25) / 2, (1 + 0.125) / 2)
    ]


def test_confusion_matrix_fills_zeros_and_has_null_share_for_zero_support(pooled):
    matrix = collect_sorted_tuples(
        metrics.with_gold_share(metrics.confusion_matrix(pooled))
    )
    assert [row[2] for row in matrix] == [
        2,
        1,
        0,
        0,
        0,
        1,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [row[3] for row in matrix[8:]] == [1, 0, 0, 0, None, None, None, None]
    assert collect_sorted_tuples(
        metrics.confusion_matrix(pooled, labels=["b", "c"]), "n"
    ) == [(0,), (0,), (0,), (1,)]


@pytest.mark.parametrize(
    "by, labels, n_cells",
    [
        ([], None, 16),
        ([], "abz", 9),
        (["fold_no"], None, 1 + 16),
        (["fold_no"], "abz", 9 + 9),
    ],
)
def test_confusion_matrix_avoids_cross_joins(spark, cells, pooled, by, labels, n_cells):
    counts_df = (
        cells.withColumn("fold_no", F.nullif("fold_no", F.lit(1))) if by else pooled
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        matrix = metrics.confusion_matrix(counts_df, by, labels)
        assert not [
            node
            for node in ("Cartesian", "NestedLoop")
            if node in get_physical_plan(matrix)
        ]
        assert matrix.count() == n_cells


@pytest.mark.parametrize(
    "options, left",
    [({}, 16), ({"zeros": True}, 5), ({"diagonal": True}, 12), ({"threshold": 1}, 1)],
)
def test_filter_cells_applies_options_independently(pooled, options, left):
    assert (
        metrics.filter_cells(metrics.confusion_matrix(pooled), **options).count()
        == left
    )


def test_majority_vote_breaks_ties_by_first_occurrence(spark):
    votes = create_local_table(spark, enumerate("czaaz"), "id int, label string")
    assert collect_sorted_tuples(metrics.majority_vote(votes, [], "label", "id")) == [
        ("z", 2, 5)
    ]

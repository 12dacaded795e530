"""Tests for high-cardinality labels. Labels are raw fields from dirty input, so there may be thousands."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lexigrade.jobs.review_bayes import SMOOTHING_GRID, build_token_features
from lexigrade.models.naive_bayes import NaiveBayes
from lexigrade.operators import metrics
from lexigrade.plans import (
    bayes,
    bayes_sql,
    features,
    features_sql,
    inputs,
    splits,
    splits_sql,
)
from lexigrade.sources.tables import in_test, in_train
from tests.support import assert_same_table, run_sql, collect_sorted_tuples

pytestmark = pytest.mark.slow

N_UNEXPECTED_LABELS = 2_100


@pytest.fixture(scope="module")
def stray_dir(small_dir, tmp_path_factory):
    """Copy the smallest tables and append synthetic training lines, each with a unique label."""
    output_dir = tmp_path_factory.mktemp("stray")
    templates = {
        "review_lines": "g{0} s{0} --- word{0} again{1}",
        "compound_lines": "a\tb\tr{0}",
        "run_scores": None,
    }
    for name, template in templates.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        lines = (
            [template.format(i, i % 7) for i in range(N_UNEXPECTED_LABELS)]
            if template
            else []
        )
        rows = [
            {"line_id": -i, "corpus": "train", "raw_line": line}
            for i, line in enumerate(lines)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (splits.stratified_kfold_assign, splits_sql.STRATIFIED_FOLDS),
        (features.argmax_decode, features_sql.PREDICTED_RELATIONS),
        (bayes.review_topic_bayes_job, bayes_sql.HELD_OUT_TOPIC_SCORES),
    ],
    ids=["folds", "decoding", "bayes"],
)
def test_results_match_reference_sql(spark, stray_dir, query, statement):
    assert_same_table(query(spark, stray_dir).toArrow(), run_sql(statement, stray_dir))


def test_sparse_predictions_match_dense_without_collecting_labels(
    spark, stray_dir, monkeypatch
):
    reviews_df = inputs.reviews(spark, stray_dir).select(
        "line_id", "corpus", F.col("genre").alias("gold"), "text"
    )
    terms_df = build_token_features(reviews_df, "line_id")
    dataframe_cls = type(reviews_df)
    collected_row_counts = []

    def collect_spy(df, original_collect=dataframe_cls.collect):
        collected_row_counts.append(len(rows := original_collect(df)))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    model = NaiveBayes.fit(terms_df.filter(in_train()), reviews_df.filter(in_train()))
    sparse_df, dense_df = (
        model.predict_each(
            terms_df.filter(in_test()),
            ["line_id"],
            SMOOTHING_GRID,
            posteriors=with_posteriors,
        ).drop("posteriors")
        for with_posteriors in (False, True)
    )
    assert_same_table(sparse_df.toArrow(), dense_df.toArrow())
    assert max(collected_row_counts) < 20


def test_confusion_matrix_includes_all_label_pairs(spark):
    counts_df = spark.range(N_UNEXPECTED_LABELS).selectExpr(
        "string(id) AS gold", "string(id DIV 2) AS predicted", "id AS n"
    )
    totals = metrics.confusion_matrix(counts_df).agg(F.count("*"), F.sum("n")).first()
    assert totals == (N_UNEXPECTED_LABELS**2, sum(range(N_UNEXPECTED_LABELS)))

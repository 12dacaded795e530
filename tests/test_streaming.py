"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lexigrade.jobs.review_bayes import build_token_features
from lexigrade.models.naive_bayes import NaiveBayes
from lexigrade.plans import ingest, inputs, streams_sql
from lexigrade.sources.tables import in_test, in_train
from lexigrade.streaming import articles, batches, guesses, reviews
from tests.support import (
    assert_same_table,
    run_sql,
    read_parquet_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, data_dir, tmp_path, monkeypatch):
    """Stream a table as three files of shuffled rows. The second micro-batch fails after writing and is replayed."""

    def run_stream(table_name, start_query):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        input_dir.mkdir()
        original_start = batches.start

        def failing_start(stream, process_batch, *args, **kwargs):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise RuntimeError("stopped before the commit")

            return original_start(stream, process_then_fail, *args, **kwargs)

        def write_and_process(*parts):
            for part in parts:
                pq.write_table(
                    table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
                )
            start_query(
                batches.read_stream(
                    spark, str(input_dir), table_name, files_per_batch=1
                ),
                output_dir,
            ).awaitTermination()

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(batches, "start", failing_start)
            write_and_process(0, 1)
        write_and_process(2)
        assert Path(output_dir, "checkpoint", "commits", "2").exists()
        return output_dir

    return run_stream


def test_article_stream(spark, data_dir, deliver):
    output_dir = deliver("article_files", articles.land_articles)
    expected_df = (
        ingest.read_article_tsv(spark, data_dir).filter("complete").drop("complete")
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/articles").drop("batch")
    ) == collect_sorted_tuples(expected_df)
    ledger_df = articles.read_ledger(spark, output_dir)
    assert ledger_df.count() == len(read_parquet_rows(data_dir, "article_files"))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/quarantine"), "file_id"
    ) == collect_sorted_tuples(ledger_df.filter("NOT readable"), "file_id")


def test_scoring_stream(spark, data_dir, deliver, tmp_path):
    train_df = (
        inputs.reviews(spark, data_dir)
        .filter(in_train())
        .withColumn("gold", F.col("genre"))
    )
    NaiveBayes.fit(build_token_features(train_df, "line_id"), train_df).save(
        f"{tmp_path}/model"
    )
    output_dir = deliver(
        "review_lines",
        lambda lines_df, output_dir: reviews.score_reviews(
            lines_df.filter(in_test()), f"{tmp_path}/model", output_dir
        ),
    )
    assert_same_table(
        reviews.read_predictions(spark, output_dir).toArrow(),
        run_sql(streams_sql.TEST_TOPICS, data_dir),
    )


def test_model_stream(spark, data_dir, deliver):
    output_dir = deliver(
        "review_lines",
        lambda lines_df, output_dir: reviews.update_model(
            lines_df.filter(in_train()), output_dir
        ),
    )
    assert_same_table(
        reviews.read_model(spark, output_dir).toArrow(),
        run_sql(streams_sql.SENTIMENT_LIKELIHOODS, data_dir),
    )
    lines = [
        row
        for row in read_parquet_rows(data_dir, "review_lines")
        if row["corpus"] == "train"
    ]
    malformed_ids = sorted(
        (row["line_id"],) for row in lines if len((row["raw_line"] or "").split()) < 2
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{output_dir}/quarantine"), "line_id")
        == malformed_ids
    )


def test_latest_prediction_stream(spark, data_dir, deliver):
    table = guesses.get_current_table(
        spark, deliver("run_guesses", guesses.track_current_guesses)
    )
    assert_same_table(
        table.read().toArrow(), run_sql(streams_sql.LATEST_PREDICTIONS, data_dir)
    )


def test_daily_accuracy_stream(spark, data_dir, deliver):
    table = guesses.get_daily_table(
        spark, deliver("run_guesses", guesses.track_daily_accuracy)
    )
    assert_same_table(
        table.read().toArrow(), run_sql(streams_sql.DAILY_ACCURACY, data_dir)
    )

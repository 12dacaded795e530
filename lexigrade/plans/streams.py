"""Run the streaming jobs on a data directory until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.jobs.review_bayes import build_token_features
from lexigrade.models.naive_bayes import NaiveBayes
from lexigrade.plans import inputs
from lexigrade.runtime.storage import scratch_folder
from lexigrade.sources.tables import in_test, in_train, table_path
from lexigrade.streaming import articles, guesses, reviews
from lexigrade.streaming.batches import read_stream


def stream_article_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the article files as a stream and return the per-file ingestion log."""
    output_dir = scratch_folder(spark, "article-stream")
    articles.land_articles(
        _stream(spark, data_dir, "article_files"), output_dir
    ).awaitTermination()
    return articles.read_ledger(spark, output_dir)


def stream_review_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a topic classifier on the training reviews, then score the test reviews as a stream."""
    output_dir = scratch_folder(spark, "review-scoring")
    train_reviews = (
        inputs.reviews(spark, data_dir)
        .filter(in_train())
        .select("line_id", F.col("genre").alias("gold"), "text")
    )
    NaiveBayes.fit(build_token_features(train_reviews, "line_id"), train_reviews).save(
        f"{output_dir}/model"
    )
    test_stream = _stream(spark, data_dir, "review_lines").filter(in_test())
    reviews.score_reviews(
        test_stream, f"{output_dir}/model", output_dir
    ).awaitTermination()
    return reviews.read_predictions(spark, output_dir)


def stream_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment model incrementally on a stream of training reviews and return the model."""
    output_dir = scratch_folder(spark, "model-stream")
    reviews.update_model(
        _stream(spark, data_dir, "review_lines").filter(in_train()), output_dir
    ).awaitTermination()
    return reviews.read_model(spark, output_dir)


def stream_current_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return the latest prediction per run, task and article."""
    output_dir = scratch_folder(spark, "current-guesses")
    guesses.track_current_guesses(
        _stream(spark, data_dir, "run_guesses"), output_dir
    ).awaitTermination()
    return guesses.get_current_table(spark, output_dir).read()


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return the accuracy per run, task and day."""
    output_dir = scratch_folder(spark, "daily-accuracy")
    guesses.track_daily_accuracy(
        _stream(spark, data_dir, "run_guesses"), output_dir
    ).awaitTermination()
    return guesses.get_daily_table(spark, output_dir).read()


def _stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table_name), table_name)

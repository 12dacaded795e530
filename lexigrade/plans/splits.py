"""Hold-out splits, cross-validation folds and random ordering of the corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.jobs.compounds import DEV_ROWS
from lexigrade.operators import metrics
from lexigrade.operators.ordering import rank_and_count, with_random_position
from lexigrade.operators.splits import (
    contiguous_folds,
    head_size,
    ordered_split,
    stratified_folds,
)
from lexigrade.plans import inputs
from lexigrade.sources.tables import in_train


def split_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reviews in input order and assign the first 75% to the training set and the rest to the test set."""
    ranked, row_count = rank_and_count(
        inputs.reviews(spark, data_dir).select("line_id"), ["line_id"]
    )
    return ranked.withColumn(
        "side", F.when(F.col("pos") < head_size(row_count), "train").otherwise("test")
    )


def split_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labelled compounds in input order and assign the last 3,066 to the development set."""
    ranked, row_count = rank_and_count(
        inputs.read_compounds(spark, data_dir).filter(in_train()).select("line_id"),
        ["line_id"],
    )
    return ranked.withColumn(
        "side", F.when(F.col("pos") < row_count - DEV_ROWS, "train").otherwise("dev")
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training reviews to ten contiguous folds."""
    return contiguous_folds(
        inputs.reviews(spark, data_dir).filter(in_train()).select("line_id"),
        "line_id",
        10,
    )


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training reviews to five folds, stratified by sentiment."""
    reviews = (
        inputs.reviews(spark, data_dir)
        .filter(in_train())
        .select("line_id", F.lower("sentiment").alias("label"))
    )
    return stratified_folds(reviews, "line_id", "label", 5)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete training article a reproducible random position."""
    articles = (
        inputs.read_complete_articles(spark, data_dir)
        .filter(in_train())
        .select("row_id", "hyperp", "bias", "text")
    )
    return with_random_position(articles, "row_id").select(
        "row_id", "pos", "hyperp", "bias", "text"
    )


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre and sentiment class distributions in the held-out 25% of the reviews."""
    test_reviews = ordered_split(inputs.reviews(spark, data_dir), "line_id").filter(
        F.col("side") == "test"
    )
    return metrics.class_shares(test_reviews, ["genre", "sentiment"])

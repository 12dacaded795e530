"""Naive Bayes on reviews, documents and articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.jobs import articles, review_bayes
from lexigrade.models.naive_bayes import explode_posteriors
from lexigrade.operators import metrics
from lexigrade.plans import inputs
from lexigrade.runtime.storage import scratch_folder
from lexigrade.sources.tables import in_test, in_train, read_table


def review_sentiment_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job end to end and return predictions for the 25% holdout set."""
    lines = read_table(spark, data_dir, "review_lines")
    return review_bayes.run(
        lines, scratch_folder(spark, "review-sentiment"), "sentiment"
    )["predictions"]


def review_topic_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic job end to end and return per-class metrics for the 25% holdout set."""
    lines = read_table(spark, data_dir, "review_lines")
    return review_bayes.run(lines, scratch_folder(spark, "review-topic"), "genre")[
        "class_scores"
    ]


def review_sentiment_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job end to end on TF-IDF weights instead of counts."""
    lines = read_table(spark, data_dir, "review_lines")
    return review_bayes.run(
        lines, scratch_folder(spark, "review-sentiment"), "sentiment", tfidf=True
    )["predictions"]


def naive_bayes_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic posteriors for every review, using a model trained on the first 75%."""
    reviews = inputs.reviews(spark, data_dir).select(
        "line_id", F.col("genre").alias("gold"), "text"
    )
    scored = review_bayes.predict_holdout(reviews, "line_id", posteriors=True)
    return explode_posteriors(scored, ["line_id", "side"]).select(
        "line_id", "label", "side", "probability"
    )


def document_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by language and return per-language metrics for the 25% holdout set."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", F.col("lang").alias("gold"), "text"
    )
    predictions = review_bayes.predict_holdout(
        documents.dropna(subset="gold"), "doc_id"
    )
    return metrics.class_scores(metrics.confusion_counts(predictions))


def cross_validate_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment model's 10-fold cross-validation accuracy on the training reviews."""
    return review_bayes.cross_validate(
        _read_labelled_reviews(spark, data_dir, "sentiment").filter(in_train()),
        "line_id",
    )


def grid_search_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the topic model's smoothing and priors by 5-fold accuracy, then evaluate the best model on the test set."""
    reviews = _read_labelled_reviews(spark, data_dir, "genre")
    return review_bayes.grid_search(
        reviews.filter(in_train()), reviews.filter(in_test()), "line_id"
    )


def joint_classification_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test article's hyperpartisan flag and bias independently from all n-grams, then pair them."""
    tables = inputs.tables(spark, data_dir, "articles", "stop_words")
    return articles.run_bayes(*tables, scratch_folder(spark, "article-bayes"))[
        "predictions"
    ]


def _read_labelled_reviews(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return inputs.reviews(spark, data_dir).select(
        "line_id", "corpus", F.lower(label_col).alias("gold"), "text"
    )

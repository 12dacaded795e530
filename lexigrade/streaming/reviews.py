"""Streaming Naive Bayes for reviews: scoring with a saved model, and incremental training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexigrade.functions.text import whitespace_tokens
from lexigrade.models.naive_bayes import NaiveBayes
from lexigrade.operators.joins import lookup_join
from lexigrade.operators.terms import tokenize_documents, term_occurrences
from lexigrade.runtime.partitioning import repartition_by_document
from lexigrade.runtime.storage import materialize
from lexigrade.sources.corpora import parse_reviews
from lexigrade.sources.merge_table import MergeTable
from lexigrade.streaming import batches

_PREDICTIONS_SCHEMA = "line_id bigint, predicted string, probability double"


def score_reviews(
    lines: DataFrame, model_path: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each review's predicted label to ``predictions``, and malformed lines to ``quarantine``."""
    model = NaiveBayes.load(lines.sparkSession, model_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        reviews, rejected = parse_reviews(batch)
        predictions = model.predict(
            term_occurrences(_tokenize_reviews(reviews)), ["line_id"], small_batch=True
        )
        batches.append(
            {"predictions": predictions, "quarantine": rejected}, output, batch_id
        )

    return batches.start(lines, process_batch, output, interval)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    return batches.read_appended(spark, output, "predictions", _PREDICTIONS_SCHEMA)


def update_model(
    lines: DataFrame,
    output: str,
    target: str = "sentiment",
    interval: str | None = None,
) -> StreamingQuery:
    """Add each batch's token counts per ``target`` label to the stored model. The sums are order-independent."""
    counts_table = _get_counts_table(lines.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        reviews, rejected = parse_reviews(batch)
        # Also count each review once under a null term, so the priors are part of the same atomic commit.
        term = F.explode(F.array_append("tokens", F.lit(None).cast("string")))
        occurrences = _tokenize_reviews(reviews).select(
            F.col(target).alias("label"), term.alias("term"), F.lit(1).alias("n")
        )
        batches.append({"quarantine": rejected}, output, batch_id)
        counts_table.merge(occurrences, batch_id)

    return batches.start(lines, process_batch, output, interval)


def read_model(spark: SparkSession, output: str, alpha: float = 1.0) -> DataFrame:
    """Return the count ``n``, the label's ``n_reviews`` and the smoothed ``log_likelihood`` per label and term."""
    counts = materialize(_get_counts_table(spark, output).read())
    is_token = F.col("term").isNotNull()
    label_totals = counts.groupBy("label").agg(
        F.sum(F.when(~is_token, F.col("n"))).alias("n_reviews"),
        F.sum(F.when(is_token, F.col("n"))).alias("n_tokens"),
        F.count("term").alias("n_terms"),
    )
    vocabulary_size = counts.agg(F.count_distinct("term")).scalar()
    likelihood = (F.col("n") + alpha) / (F.col("n_tokens") + alpha * vocabulary_size)
    joined = lookup_join(
        counts.filter(is_token),
        materialize(label_totals),
        "label",
        "inner",
        demand="n_terms",
    )
    return joined.select(
        "label", "term", "n", "n_reviews", F.log(likelihood).alias("log_likelihood")
    )


def _tokenize_reviews(reviews: DataFrame) -> DataFrame:
    return tokenize_documents(
        repartition_by_document(reviews, "line_id"), whitespace_tokens
    )


def _get_counts_table(spark: SparkSession, output: str) -> MergeTable:
    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("label", "term").agg(F.sum("n").alias("n"))

    return MergeTable(
        spark, f"{output}/model", "label string, term string, n bigint", sum_counts
    )

"""Deduplicate prediction and score logs, keeping the latest record per key.

Both logs are aggregated on their full key, so a very large run does not cause data skew.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigrade.functions.arrays import first_argmax
from lexigrade.operators.joins import lookup_join
from lexigrade.operators.ordering import latest_per_key
from lexigrade.runtime.storage import materialize, scratch_folder

FLAG_TASK, BIAS_TASK = "hyperp", "bias"
PREDICTION_KEY = ("run_id", "task", "row_id")


def get_latest_predictions(log: DataFrame, *columns: str) -> DataFrame:
    """Return the latest prediction for each run, task and article."""
    return latest_per_key(log, PREDICTION_KEY, "guess_id", columns)


def pair_task_predictions(log: DataFrame) -> DataFrame:
    """Pivot to one row per run and article with each task's latest gold label and prediction, or null if missing."""

    def latest_for(task: str) -> Column:
        return F.max_by(
            F.struct("gold", "guess"), F.when(F.col("task") == task, F.col("guess_id"))
        )

    pairs = log.groupBy("run_id", "row_id").agg(
        latest_for(FLAG_TASK).alias("flag"), latest_for(BIAS_TASK).alias("bias")
    )
    fields = (
        F.col(task)[field].alias(f"{task}_{field}")
        for task in ("flag", "bias")
        for field in ("gold", "guess")
    )
    return pairs.select("run_id", "row_id", *fields)


def aligned_guesses(log: DataFrame, articles: DataFrame) -> DataFrame:
    """Return paired predictions with their ``article_id`` and a ``status`` flagging a missing article or prediction."""
    article_ids = articles.select("row_id", "article_id", F.lit(True).alias("found"))
    status = (
        F.when(F.col("found").isNull(), "no_article")
        .when(F.col("flag_guess").isNull(), "no_flag")
        .when(F.col("bias_guess").isNull(), "no_bias")
        .otherwise("ok")
    )
    joined = lookup_join(pair_task_predictions(log), article_ids, "row_id")
    return joined.select(
        "run_id",
        "row_id",
        "article_id",
        "flag_guess",
        "bias_guess",
        status.alias("status"),
    )


def accuracy_by_attribute(
    predictions: DataFrame, articles: DataFrame, attribute: str
) -> DataFrame:
    """Compute accuracy by task and article ``attribute`` across all runs, treating a null attribute as empty."""
    per_article = (
        predictions.dropna(subset=["gold", "guess"])
        .groupBy("task", "row_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("gold") == F.col("guess")).alias("n_correct"),
        )
    )
    attribute_values = articles.select(
        "row_id", F.coalesce(attribute, F.lit("")).alias(attribute)
    )
    accuracy = F.sum("n_correct") / F.sum("n")
    return (
        per_article.join(attribute_values, "row_id")
        .groupBy("task", attribute)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_articles"),
            accuracy.alias("accuracy"),
        )
    )


def decode_scores(score_log: DataFrame) -> DataFrame:
    """Replace ``scores`` with its argmax, ``class_index``, to avoid shuffling the vectors."""
    return score_log.withColumn("class_index", first_argmax(F.col("scores"))).drop(
        "scores"
    )


def iter_attempts(score_log: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per attempt rank: every run's first attempt, then any second attempts, and so on.

    Each DataFrame has the ``class_index`` per run and line, taken from the line's latest score within the attempt.
    """
    attempt_rank = F.row_number().over(Window.partitionBy("run_id").orderBy("attempt"))
    attempts = materialize(
        score_log.groupBy("run_id", "attempt").count().withColumn("turn", attempt_rank)
    )
    scores = lookup_join(
        decode_scores(score_log),
        attempts,
        ["run_id", "attempt"],
        "inner",
        demand="count",
    )
    latest_scores = latest_per_key(
        scores, ["turn", "run_id", "line_id"], "score_id", ["attempt", "class_index"]
    )
    latest_scores.write.partitionBy("turn").parquet(
        path := scratch_folder(score_log.sparkSession, "attempts")
    )
    partitioned_scores = score_log.sparkSession.read.schema(
        latest_scores.schema
    ).parquet(path)
    for attempt_index in range(attempts.agg(F.max("turn")).first()[0] or 1):
        yield partitioned_scores.filter(F.col("turn") == attempt_index + 1).drop("turn")

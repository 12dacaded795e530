"""Evaluate logged predictions from external classifiers, using each run's latest prediction per article and task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.functions.labels import BIASES, VALID_PAIRS, joint_label
from lexigrade.operators import metrics
from lexigrade.operators.guesses import (
    BIAS_TASK,
    accuracy_by_attribute,
    aligned_guesses,
    get_latest_predictions,
    pair_task_predictions,
)
from lexigrade.operators.significance import compare_runs
from lexigrade.plans import inputs
from lexigrade.sources.tables import read_table

RUN_AND_TASK = ("run_id", "task")
RARE_ERROR_THRESHOLD = 2


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's flag and bias predictions to their articles, with a status marking unmatched rows."""
    return aligned_guesses(*inputs.tables(spark, data_dir, "run_guesses", "articles"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per run, task and fold; holdout runs have a null fold."""
    return metrics.accuracy(
        _confusion_counts(_read_prediction_log(spark, data_dir), "fold_no"),
        [*RUN_AND_TASK, "fold_no"],
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with summary rows, for every run and task."""
    return metrics.classification_report(
        _confusion_counts(_read_prediction_log(spark, data_dir)), RUN_AND_TASK
    )


def f1_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and micro, macro and weighted F1 for every run and task."""
    return metrics.f1_averages(
        _confusion_counts(_read_prediction_log(spark, data_dir)), RUN_AND_TASK
    )


def fold_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted means of per-fold accuracy and macro F1 for each cross-validation run."""
    return metrics.fold_means(
        _confusion_counts(_read_prediction_log(spark, data_dir), "fold_no").dropna(
            subset="fold_no"
        ),
        RUN_AND_TASK,
    )


def joint_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's flag and bias as a joint label over the five valid combinations."""
    pairs = pair_task_predictions(_read_prediction_log(spark, data_dir)).select(
        "run_id",
        joint_label(F.col("flag_gold"), F.col("bias_gold")).alias("gold"),
        joint_label(F.col("flag_guess"), F.col("bias_guess")).alias("predicted"),
    )
    report = metrics.classification_report(
        metrics.confusion_counts(pairs, ["run_id"]), ["run_id"], VALID_PAIRS
    )
    label = F.when(F.col("row_kind") == "class", F.col("label")).otherwise(
        F.col("row_kind")
    )
    return report.withColumn("label", label).drop("row_kind")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for every run and task, including zero-count cells."""
    return metrics.confusion_matrix(
        _confusion_counts(_read_prediction_log(spark, data_dir)), RUN_AND_TASK
    ).withColumnRenamed("predicted", "guess")


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's confusion matrix over the five bias classes, normalized by gold label."""
    counts = _confusion_counts(
        _read_prediction_log(spark, data_dir).filter(F.col("task") == BIAS_TASK)
    ).drop("task")
    matrix = metrics.confusion_matrix(counts, ["run_id"], BIASES)
    return metrics.with_gold_share(matrix, ["run_id"]).withColumnRenamed(
        "predicted", "guess"
    )


def confusion_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the misclassifications that occur more than twice per run and task."""
    counts = _confusion_counts(_read_prediction_log(spark, data_dir))
    frequent_errors = metrics.filter_cells(
        counts, zeros=True, diagonal=True, threshold=RARE_ERROR_THRESHOLD
    )
    return frequent_errors.withColumnRenamed("predicted", "guess")


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a majority vote across runs for each article and task, breaking ties by earliest prediction."""
    votes = get_latest_predictions(
        _read_prediction_log(spark, data_dir), "guess_id", "guess"
    ).dropna(subset="guess")
    majority_labels = metrics.majority_vote(
        votes, ["task", "row_id"], "guess", tie_break="guess_id"
    )
    return majority_labels.withColumnRenamed("guess", "label")


def accuracy_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by article publisher, pooled across all runs."""
    predictions = get_latest_predictions(
        _read_prediction_log(spark, data_dir), "gold", "guess"
    )
    return accuracy_by_attribute(
        predictions, read_table(spark, data_dir, "articles"), "publisher"
    )


def compare_runs_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each pair of runs on the articles both scored, with a paired significance test."""
    predictions = get_latest_predictions(
        _read_prediction_log(spark, data_dir), "gold", "guess"
    ).dropna(subset=["gold", "guess"])
    return compare_runs(
        predictions.withColumn("right", F.col("gold") == F.col("guess"))
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_guesses")


def _confusion_counts(prediction_log: DataFrame, *extra_group_cols: str) -> DataFrame:
    predictions = get_latest_predictions(
        prediction_log, "gold", "guess", *extra_group_cols
    ).withColumnRenamed("guess", "predicted")
    return metrics.confusion_counts(predictions, [*RUN_AND_TASK, *extra_group_cols])

"""Holdout and out-of-fold decision values for linear models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.models.linear.losses import Loss
from lexigrade.models.linear.model import fit_linear
from lexigrade.models.linear.saved import GaussianModel, LinearModel
from lexigrade.models.linear.tasks import LinearTask
from lexigrade.operators.splits import training_folds
from lexigrade.sources.tables import in_test, in_train


def fit_model(
    documents: DataFrame,
    tasks: Sequence[LinearTask],
    loss: Loss,
    ngrams: tuple[int, int],
) -> LinearModel | GaussianModel:
    """Fit linear tasks with shared features, or a single Gaussian task, on all documents."""
    full_data_tasks = [replace(task, parts=(0,)) for task in tasks]
    fit = fit_linear(
        documents.withColumn("part", F.lit(0)), full_data_tasks, loss, ngrams
    )
    return fit.model(range(len(tasks)))


def held_out_margins(
    documents: DataFrame,
    tasks: Sequence[LinearTask],
    loss: Loss,
    ngrams: tuple[int, int],
) -> DataFrame:
    """Fit on the ``train`` corpus and return the ``test`` corpus with ``margins``, one per task."""
    split_documents = documents.withColumn("part", F.when(in_train(), 0).otherwise(1))
    fit = fit_linear(
        split_documents, [replace(task, parts=(0,)) for task in tasks], loss, ngrams
    )
    return fit.margins().filter(in_test()).drop("part")


def out_of_fold_margins(
    documents: DataFrame,
    tasks: Sequence[LinearTask],
    loss: Loss,
    ngrams: tuple[int, int],
    n_folds: int,
    refit: bool = False,
) -> DataFrame:
    """Compute each document's ``margins``, one per task, using features and models fitted on the other folds.

    Documents with a null ``fold_no`` are excluded from training. With ``refit`` they are scored by models fitted on
    all folds.
    """
    splits = [
        training_folds(range(n_folds), held_out) for held_out in range(n_folds + refit)
    ]
    fold_tasks = [replace(task, parts=split) for split in splits for task in tasks]
    fit = fit_linear(
        documents.withColumn("part", F.coalesce("fold_no", F.lit(n_folds))),
        fold_tasks,
        loss,
        ngrams,
    )
    fold_margins = F.slice("margins", F.col("part") * len(tasks) + 1, len(tasks))
    return fit.margins().withColumn("margins", fold_margins).drop("part")

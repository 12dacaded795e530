"""Helpers that build the evaluation tables written by jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigrade.operators import metrics
from lexigrade.runtime.storage import materialize

Tables = dict[str, DataFrame]


def materialize_confusion_cells(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialise confusion matrix counts per group, such as model or fold, for reuse by downstream reports."""
    return materialize(metrics.confusion_counts(predictions, group_cols))


def materialize_cells_with_baseline(
    predictions: DataFrame, model_name: str, baseline: Column
) -> DataFrame:
    """Materialise confusion matrix counts for a model and a baseline on the same rows, keyed by ``model``."""
    with_baseline = predictions.select(
        "gold", baseline.alias("baseline"), F.col("predicted").alias(model_name)
    )
    return materialize_confusion_cells(
        with_baseline.unpivot("gold", ["baseline", model_name], "model", "predicted"),
        ["model"],
    )


def build_metric_tables(
    cells: DataFrame, group_cols: Sequence[str] = (), include_confusion: bool = False
) -> Tables:
    """Build ``accuracy`` with F1 averages, the per-class ``report`` and, optionally, the ``confusion`` matrix."""
    tables = {
        "accuracy": metrics.f1_averages(cells, group_cols),
        "report": metrics.classification_report(cells, group_cols),
    }
    return (
        {**tables, "confusion": metrics.confusion_matrix(cells, group_cols)}
        if include_confusion
        else tables
    )

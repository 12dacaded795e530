"""Label encoding: conversions between class labels, indices and one-hot vectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lexigrade.functions.arrays import literal_array, one_hot
from lexigrade.operators.joins import lookup_join
from lexigrade.operators.ordering import with_position


def collect_class_aggregates(
    df: DataFrame, label: str, *aggregates: Column
) -> list[Row]:
    """Collect one row of aggregates per non-null label to the driver, in code-point order.

    Intended for models that score every class for every document, where the list is no larger than one output row.
    Otherwise, join to the result of :func:`build_label_index`.
    """
    return sorted(
        df.filter(F.col(label).isNotNull()).groupBy(label).agg(*aggregates).collect()
    )


def class_counts(df: DataFrame, label: str) -> dict[str, int]:
    return dict(collect_class_aggregates(df, label, F.count("*")))


def label_to_index(label: Column, classes: Sequence[str]) -> Column:
    """Return the index of ``label`` in ``classes``, or -1 if it is not found."""
    return (F.array_position(literal_array(classes, "string"), label) - 1).cast("int")


def index_to_label(index: Column, classes: Sequence[str]) -> Column:
    """Return the label at ``index``, or null if it is out of range."""
    return F.get(literal_array(classes, "string"), index)


def build_label_index(df: DataFrame, label: str) -> DataFrame:
    """Return the distinct labels with their count ``n`` and a zero-based ``label_id`` in code-point order."""
    return with_position(
        df.groupBy(label).agg(F.count("*").alias("n")), [label], "label_id"
    )


def with_one_hot(df: DataFrame, label_index: DataFrame, label: str) -> DataFrame:
    """Add ``label_id`` and ``one_hot`` from a :func:`build_label_index` table. Binary labels get length-2 vectors."""
    indexed = (
        lookup_join(df, label_index, label, demand="n")
        .drop("n")
        .withColumn("label_id", F.col("label_id").cast("int"))
    )
    return indexed.withColumn(
        "one_hot", one_hot(F.col("label_id"), label_index.count())
    )

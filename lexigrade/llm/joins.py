"""Skew join between a large table with hot keys and another large table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.llm.columns import unique_column_name


def skewed_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a sort-merge join whose skewed partitions adaptive query execution (AQE) can split across tasks.

    AQE splits them only if both sides come directly from a shuffle and nothing downstream relies on its partitioning.
    Packing the join keys into one struct ensures both, because no upstream or downstream aggregation has the same
    keys. It also makes the join null-safe.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join_key = unique_column_name(df, "key")
    right = lookup.withColumn(join_key, F.struct(*keys)).drop(*keys).hint("merge")
    return (
        df.withColumn(join_key, F.struct(*keys))
        .join(right, join_key, how)
        .drop(join_key)
    )

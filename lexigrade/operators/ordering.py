"""Row numbering, top-k and latest-row selection, without shuffling a whole table or group into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigrade.functions.arrays import literal_array
from lexigrade.operators.joins import lookup_join
from lexigrade.runtime.storage import materialize

# Number of low bits in which monotonically_increasing_id() stores the row's index within its partition.
_ROW_BITS = 33


def rank_and_count(
    df: DataFrame, order: Sequence[Column | str], name: str = "pos"
) -> tuple[DataFrame, int]:
    """Return the rows numbered consecutively from 0, and the row count. ``order`` must have no ties.

    Rows are range-partitioned and sorted, then offset by the row count of all preceding partitions.
    """
    sorted_df = _range_sort(df, order)
    partition_offset, total = _partition_offsets(sorted_df, F.lit(1))
    local_index = F.col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    return (
        sorted_df.select(*df.columns, (partition_offset + local_index).alias(name)),
        total,
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "pos",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number. With ``within``, numbering restarts per group; groups may be of any size."""
    numbered, _ = rank_and_count(df, [*within, *order], name)
    if not within:
        return numbered
    group_stats = materialize(
        numbered.groupBy(*within).agg(
            F.min(name).alias("_first"), F.count("*").alias("_size")
        )
    )
    joined = lookup_join(numbered, group_stats, within, "inner", demand="_size")
    return joined.select(*df.columns, (F.col(name) - F.col("_first")).alias(name))


def with_offset(
    df: DataFrame, order: Sequence[Column | str], size: str, name: str = "offset"
) -> DataFrame:
    """Add the cumulative sum of ``size`` over all preceding rows, excluding the current row."""
    sorted_df = _range_sort(df, order)
    partition_offset, _ = _partition_offsets(sorted_df, F.col(size))
    running_total = F.sum(size).over(Window.partitionBy("_partition").orderBy("_slot"))
    return sorted_df.select(
        *df.columns, (partition_offset + running_total - F.col(size)).alias(name)
    )


def with_random_position(
    df: DataFrame, key: str, seed: int = 0, name: str = "pos"
) -> DataFrame:
    """Add each row's position in a random permutation that depends only on the seed and the keys."""
    return with_position(df, [F.xxhash64(F.lit(seed), key), key], name)


def top_k(
    df: DataFrame,
    group: str,
    order: Sequence[Column | str],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Spark applies the limit per partition before the shuffle."""
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(group).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= k)


def latest_per_key(
    df: DataFrame, key: Sequence[str], version: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``version`` for each key, preserving null values."""
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*columns), version).alias("_row"))
        .select(*key, "_row.*")
    )


def _range_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so the partitioning is only stable once materialized.
    position_columns = {
        "_partition": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_columns))


def _partition_offsets(sorted_df: DataFrame, amount: Column) -> tuple[Column, int]:
    """Return the sum of ``amount`` over preceding partitions and the grand total. Collects one value per partition."""
    totals = dict(sorted_df.groupBy("_partition").agg(F.sum(amount)).collect())
    sizes = (totals.get(partition, 0) for partition in range(max(totals, default=0)))
    return F.get(
        literal_array(accumulate(sizes, initial=0), "bigint"), "_partition"
    ), sum(totals.values())

"""Skew-aware lookup joins for vocabularies, lexicons, models and word vectors."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from lexigrade.runtime.partitioning import needs_more_tasks, task_count
from lexigrade.runtime.storage import materialize

# Session config keys: the broadcast size threshold, and the maximum rows per join key in a single task.
BROADCAST_BYTES = "spark.lexigrade.broadcastBytes"
ROWS_PER_KEY = "spark.lexigrade.rowsPerKey"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
DEFAULT_ROWS_PER_KEY = 100_000

MAX_HOT_KEYS = 100_000
MAX_HASHED_PARTITION_BYTES = 32 * 2**20


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    demand: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key, handling key skew in ``df``.

    The table is scanned first to estimate its size, so it should be stored or materialised. A small table is
    broadcast. A large one is shuffled, with each hot key salted in proportion to its row count. ``demand`` names a
    column of the table that estimates the number of ``df`` rows per key, such as a document frequency; without it
    the keys of ``df`` are counted. ``how`` is ``left`` or ``inner``.
    """
    return Lookup(table, on, demand).join(df, how)


class Lookup:
    """A lookup table whose statistics are computed once and reused across joins. See :func:`lookup_join`.

    A table larger than ``most_bytes`` is not broadcast, regardless of the session's threshold.
    """

    def __init__(
        self,
        table: DataFrame,
        on: str | Sequence[str],
        demand: str | None = None,
        most_bytes: float = math.inf,
    ) -> None:
        self.table = table
        self.keys = [on] if isinstance(on, str) else list(on)
        self.demand = demand
        row_bytes = reduce(
            add,
            (
                _estimate_bytes(table[field.name], field.dataType)
                for field in table.schema
            ),
        )
        key_freq = F.col(demand) if demand else F.lit(0)
        self.table_bytes, self.total, self.hottest = _collect_totals(
            table, F.sum(row_bytes), F.sum(key_freq), F.max(key_freq)
        )
        broadcast_threshold = table.sparkSession.conf.get(
            BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)
        )
        self.is_small = self.table_bytes <= min(int(broadcast_threshold), most_bytes)

    def narrowed_to(self, df: DataFrame) -> "Lookup":
        """Filter a large table to the keys in a small batch ``df``, using a scan instead of a shuffle."""
        if self.is_small:
            return self
        demand = self.demand or "_demand"
        key_counts = materialize(df.groupBy(*self.keys).agg(F.count("*").alias(demand)))
        matched = lookup_join(
            self.table.drop(demand), key_counts, self.keys, "inner"
        ).select(*self.table.columns)
        return Lookup(materialize(matched), self.keys, self.demand)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        table = self.table
        keys = self.keys
        demand = self.demand
        conf = df.sparkSession.conf
        if self.is_small:
            return df.join(F.broadcast(table), keys, how)

        if demand:
            key_counts = table.select(*keys, F.col(demand).alias("count"))
            n_rows = self.total
            max_count = self.hottest
        else:
            key_counts = df.groupBy(*keys).count()
            n_rows, max_count = _collect_totals(
                key_counts, F.sum("count"), F.max("count")
            )
        # At most MAX_HOT_KEYS keys can each exceed 1/MAX_HOT_KEYS of the rows, which bounds the hot-key broadcast.
        rows_per_key = max(
            int(conf.get(ROWS_PER_KEY, str(DEFAULT_ROWS_PER_KEY))),
            n_rows / MAX_HOT_KEYS,
        )
        if max_count <= rows_per_key:
            return self._shuffle_join(
                *(side.withColumn("_salt", F.lit(0)) for side in (df, table)),
                how,
                n_rows,
            )

        # Identify hot keys by hash so that the broadcast stays small even if the keys are long.
        hot_keys = (
            key_counts.filter(F.col("count") > rows_per_key)
            .groupBy(F.xxhash64(*keys).alias("_hash"))
            .agg(F.ceil(F.max("count") / rows_per_key).cast("int").alias("_ways"))
        )
        n_salts = F.coalesce("_ways", F.lit(1))

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            joined = side.withColumn("_hash", F.xxhash64(*keys)).join(
                F.broadcast(hot_keys), "_hash", "left"
            )
            return joined.select(*side.columns, salt.alias("_salt"))

        row_salt = F.pmod(row_hash(df), n_salts).cast("int")
        exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        return self._shuffle_join(
            add_salt(df, row_salt), add_salt(table, exploded_salts), how, n_rows
        )

    def _shuffle_join(
        self, df: DataFrame, table: DataFrame, how: str, n_rows: int
    ) -> DataFrame:
        """Join on the salted key, with its hash first because integers sort much faster than similar strings."""
        spark = df.sparkSession
        on = ["_salt", *self.keys]
        key_hash = F.xxhash64(*self.keys, "_salt")
        # Null keys never match and may be common, so spread those rows across partitions to avoid skew.
        has_null_key = reduce(or_, (F.col(key).isNull() for key in self.keys))
        left = df.withColumn(
            "_salt", F.when(has_null_key, row_hash(df)).otherwise(key_hash)
        )
        right = table.withColumn("_salt", key_hash)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if needs_more_tasks(spark, n_rows):
            n_partitions = task_count(spark, n_rows)
            left = left.repartition(n_partitions, *on)
            right = right.repartition(n_partitions, *on)
        # A shuffle hash join is faster, but only a sort-merge join can spill to disk.
        strategy = (
            "shuffle_hash"
            if self.table_bytes / n_partitions <= MAX_HASHED_PARTITION_BYTES
            else "merge"
        )
        return left.join(right.hint(strategy), on, how).drop("_salt")


def row_hash(df: DataFrame) -> Column:
    """Hash each row's integer and string columns.

    Partitioning must be deterministic across task retries, so doubles, whose low-order bits can vary, are excluded.
    """
    hash_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    )
    return F.xxhash64(F.lit(1), *hash_cols)


def _collect_totals(df: DataFrame, *aggregates: Column) -> list[int]:
    return [value or 0 for value in df.agg(*aggregates).first()]


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value within a row, in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value).cast("long")) + 16
    if isinstance(kind, StructType):
        return reduce(
            add,
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return F.zeroifnull(F.array_size(value).cast("long") * 8) + 24
    if isinstance(kind, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
        return F.zeroifnull(element_bytes) + 24
    return F.lit(8)

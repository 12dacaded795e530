"""Ordered hold-out sets and cross-validation folds.

An ordered split is defined by a few boundary ids. Only the ids are sorted to find them; the full rows,
including their text, are compared with the boundaries without being shuffled.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.arrays import literal_array
from lexigrade.operators.joins import lookup_join
from lexigrade.operators.ordering import rank_and_count
from lexigrade.runtime.storage import materialize

TRAIN_SHARE = 0.75


def head_size(total: int, train_share: float = TRAIN_SHARE) -> int:
    """Return the training set size for an ordered split of ``total`` rows."""
    return math.floor(train_share * total)


def fold_for_position(position: Column, total: int, n_folds: int) -> Column:
    """Map a position among ``total`` rows to the zero-based index of its contiguous fold."""
    return _fold_from_starts(
        literal_array(_fold_starts(total, n_folds), "bigint"), position
    )


def ordered_split(
    df: DataFrame, key: str, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Add ``side``: ``train`` for the first ``train_share`` of the rows in ``key`` order, and ``test`` for the rest."""
    ranks, total = rank_and_count(df.select(key), [key])
    return _split_at_rank(df, key, ranks, head_size(total, train_share), "test")


def tail_split(df: DataFrame, key: str, n_dev: int) -> DataFrame:
    """Add ``side``: ``dev`` for the last ``n_dev`` rows in ``key`` order, and ``train`` for the rest.

    If that would leave the training set empty, only the last quarter is held out.
    """
    ranks, total = rank_and_count(df.select(key), [key])
    return _split_at_rank(
        df, key, ranks, total - n_dev if total > n_dev else head_size(total), "dev"
    )


def contiguous_folds(
    df: DataFrame, key: str, n_folds: int, name: str = "fold_no"
) -> DataFrame:
    """Add a zero-based fold index by splitting the rows into contiguous ranges of their integer ``key``."""
    ranks, total = rank_and_count(df.select(key), [key])
    starts = _collect_keys_at_positions(
        ranks, key, _fold_starts(total, n_folds)
    ).values()
    return df.withColumn(
        name, _fold_from_starts(literal_array(starts, "bigint"), F.col(key))
    )


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int, name: str = "fold_no"
) -> DataFrame:
    """Like :func:`contiguous_folds`, but split within each label, so every fold preserves the class proportions."""
    ranks, _ = rank_and_count(df.select(label, key).dropna(), [label, key])
    label_stats = materialize(
        ranks.groupBy(label).agg(
            F.min("pos").alias("_first"), F.count("*").alias("_size")
        )
    )
    fold_start_sql = (
        f"_first + fold * (_size DIV {n_folds}) + least(fold, _size % {n_folds})"
    )
    is_fold_start = F.expr(
        f"exists(sequence(0, {n_folds - 1}), fold -> pos = {fold_start_sql})"
    )
    boundary_rows = lookup_join(
        ranks, label_stats, label, "inner", demand="_size"
    ).filter(is_fold_start)
    starts = materialize(
        boundary_rows.groupBy(label, "_size").agg(F.collect_list(key).alias("_starts"))
    )
    joined = lookup_join(df, starts, label, demand="_size")
    return joined.select(
        *df.drop(name).columns,
        _fold_from_starts(F.col("_starts"), F.col(key)).alias(name),
    )


def training_folds(folds: Sequence[int], held_out: int) -> tuple[int, ...]:
    return tuple(fold for fold in folds if fold != held_out)


def _fold_starts(total: int, n_folds: int) -> list[int]:
    """Return the start position of each non-empty fold; the first ``total % n_folds`` folds get one extra row."""
    base_size, remainder = divmod(total, n_folds)
    return [
        fold * base_size + min(fold, remainder) for fold in range(min(n_folds, total))
    ]


def _collect_keys_at_positions(
    ranks: DataFrame, key: str, positions: Iterable[int]
) -> dict[int, int]:
    return dict(
        ranks.filter(F.col("pos").isin(list(positions))).select("pos", key).collect()
    )


def _split_at_rank(
    df: DataFrame, key: str, ranks: DataFrame, n_train: int, held_out: str
) -> DataFrame:
    boundary_key = _collect_keys_at_positions(ranks, key, [n_train]).get(n_train)
    is_train = F.lit(True) if boundary_key is None else F.col(key) < boundary_key
    return df.withColumn("side", F.when(is_train, "train").otherwise(held_out))


def _fold_from_starts(starts: Column, value: Column) -> Column:
    return F.array_size(F.filter(starts, lambda start: start <= value)) - 1

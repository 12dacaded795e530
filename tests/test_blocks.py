"""Test Blocks with more partitions than the per-task aggregation fan-in."""

import os
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lexigrade.runtime.blocks import FAN_IN, Blocks, block_count
from lexigrade.runtime.randomness import keyed_normal
from lexigrade.runtime.storage import get_shared_dir
from tests.support import get_physical_plan, session_settings, collect_sorted_tuples


def packed(spark, n_rows, count):
    return Blocks.pack(
        spark.range(n_rows),
        ["id"],
        count,
        lambda table: {"ids": table["id"].to_numpy()},
    )


@pytest.mark.parametrize("tasks", [8, 2 * FAN_IN], ids=["in_tasks", "in_a_tree"])
def test_totals_skip_empty_blocks(spark, tasks):
    with session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        totals = packed(spark, 40, 2 * FAN_IN + 1).total(
            lambda block, factor: {"sum": block["ids"].sum() * factor}, 2
        )
    assert totals == {"sum": 2 * sum(range(40))}


def test_each_block_receives_sums_for_its_keys(spark):
    def count_by_key(block, modulus):
        keys, counts = np.unique(block["ids"] % modulus - 3, return_counts=True)
        return keys, counts[:, None].astype(np.float32)

    blocks = packed(spark, 100, 5)
    joined = blocks.with_vectors(
        blocks.sum_by_key(count_by_key, 1, 30).rows,
        blocks.holders(lambda block: count_by_key(block, 30)[0]),
    )
    schema = "key bigint, n float"
    result_df = joined.rows(
        lambda block: pa.table(
            {"key": count_by_key(block, 30)[0], "n": block["vectors"]}
        ),
        schema,
    )
    assert set(map(tuple, result_df.collect())) == {
        (key - 3, 4 if key < 10 else 3) for key in range(30)
    }


def test_sum_by_key_handles_wide_vectors_across_many_blocks(spark):
    def emit_vectors(block):
        return block["ids"] % 2, np.outer(block["ids"], np.arange(100)).astype(
            np.float32
        )

    sums = dict(
        packed(spark, 1000, FAN_IN**2 + 1).sum_by_key(emit_vectors, 100).rows.collect()
    )
    assert sums == {
        key: [sum(range(key, 1000, 2)) * index for index in range(100)]
        for key in (0, 1)
    }


def test_state_updates_do_not_shuffle_or_rewrite_packed_data(spark):
    initial = packed(spark, 100, 20).with_state(lambda block: 0)
    n_entries_before = len(os.listdir(urlparse(get_shared_dir(spark)).path))
    updated = initial.with_state(
        lambda block, step: block["state"] + step * len(block["ids"]), 2
    )
    assert updated.total(lambda block: {"sum": block["state"]}) == {"sum": 200}
    assert updated.packed is initial.packed and "Exchange" not in get_physical_plan(
        updated.table
    )
    assert len(os.listdir(urlparse(get_shared_dir(spark)).path)) <= n_entries_before


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(func):
        def wrapper(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            return func(*args)

        return wrapper

    blocks = packed(spark, 64, 3)
    sums = blocks.sum_by_key(
        fail_first_attempt(
            lambda block: (np.array([0]), np.float32([[len(block["ids"])]]))
        ),
        1,
    )
    joined = blocks.with_vectors(sums.rows, blocks.holders(lambda block: np.array([0])))
    normalized = joined.with_state(
        fail_first_attempt(lambda block: len(block["ids"]) / block["vectors"].item())
    )
    assert normalized.total(
        fail_first_attempt(lambda block: {"all": block["state"]})
    ) == {"all": 1}


def test_block_count_scales_to_bound_block_size():
    assert [block_count(size, 10, 1000) for size in (0, 30, 80, 10**9)] == [
        1,
        3,
        8,
        10**6,
    ]


def test_shared_dir_is_reused_within_application(spark):
    assert get_shared_dir(spark) == get_shared_dir(spark)
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_dir(spark)


def test_keyed_normal_is_standard_normal_and_deterministic_per_key():
    samples = keyed_normal(np.arange(-500, 500), 100, seed=1)
    np.testing.assert_allclose(
        [samples.mean(), samples.std(), (samples**4).mean() / 3], [0, 1, 1], atol=0.03
    )
    np.testing.assert_array_equal(
        keyed_normal(np.array([7]), 100, seed=1)[0], samples[507]
    )


@pytest.mark.parametrize("tasks", [8, 2 * FAN_IN])
def test_driver_collects_one_copy_of_large_aggregate(spark, monkeypatch, tasks):
    df_class, collected = type(spark.range(0)), []
    to_arrow = df_class.toArrow
    weights = np.arange(600_000, dtype=np.float32).reshape(-1, 3) % 1000

    def compute_partial_sums(block, factors):
        return {
            ("sum", "terms"): factors * np.float32(len(block["ids"])),
            "none": np.zeros((0, 2)),
            "n": 1,
        }

    with session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        blocks = packed(spark, 1000, 40)
        monkeypatch.setattr(
            df_class,
            "toArrow",
            lambda df: collected.append(to_arrow(df)) or collected[-1],
        )
        totals = blocks.total(compute_partial_sums, weights)
    np.testing.assert_array_equal(totals["sum", "terms"], weights * 1000)
    assert totals["n"] == 40 and totals["none"].shape == (0, 2)
    assert (
        weights.nbytes
        <= sum(table.nbytes for table in collected)
        < 1.1 * weights.nbytes
    )


def test_with_vectors_puts_one_block_in_each_partition(spark):
    blocks = packed(spark, 1000, 20)
    sums = blocks.sum_by_key(
        lambda block: (block["ids"], np.ones((len(block["ids"]), 1), np.float32)), 1
    )
    joined = blocks.with_vectors(sums.rows, blocks.holders(lambda block: block["ids"]))
    assert [
        size
        for _, size in joined.table.groupBy(F.spark_partition_id()).count().collect()
    ] == [1] * 20


def test_with_vectors_batches_vectors_per_block(spark):
    blocks = packed(spark, 6_000, 2)
    vectors_df = spark.range(6_000).selectExpr("id AS key", "array(id, -id) AS vector")
    joined = blocks.with_vectors(vectors_df, blocks.holders(lambda block: block["ids"]))
    assert joined.vectors.selectExpr("max(size(vectors))").first()[0] < 20
    matches = joined.total(
        lambda block: {
            "n": (block["vectors"] == np.outer(block["ids"], [1, -1]).ravel()).sum()
        }
    )
    assert matches == {"n": 12_000}


def test_plan_size_estimates_stay_bounded_across_iterations(spark):
    blocks = packed(spark, 10, 2)
    key_index = blocks.holders(lambda block: block["ids"])
    for _ in range(3):
        sums = blocks.sum_by_key(
            lambda block: (block["ids"], np.ones((len(block["ids"]), 1), np.float32)), 1
        )
        joined = blocks.with_vectors(sums.rows, key_index)
        blocks = joined.with_state(
            lambda block: block.get("state", 0) + block["vectors"].sum()
        )
    assert (
        int(
            str(
                blocks.states.rows._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 2**63
    )
    assert "Exchange" not in get_physical_plan(blocks.table)
    assert blocks.total(lambda block: {"sum": block["state"]}) == {"sum": 30}


@pytest.mark.parametrize("n_blocks", [1, 5])
def test_with_sums_shuffles_one_row_per_task(spark, n_blocks):
    def emit_vectors(block, modulus):
        keys, counts = np.unique(
            block["ids"][: 0 if block["number"] == 3 else None] % modulus - 3,
            return_counts=True,
        )
        return keys[::-1], np.outer(counts[::-1], np.arange(100))

    def to_table(keys, vectors):
        return pa.table({"key": keys, "n": vectors.reshape(-1, 100)[:, 99]})

    blocks = packed(spark, 6_000, n_blocks)
    schema = "key bigint, n bigint"
    expected_sums = Counter()
    sent = collect_sorted_tuples(
        blocks.rows(lambda block: to_table(*emit_vectors(block, 700)), schema)
    )
    for key, n in sent:
        expected_sums[key] += n
    with blocks.with_sums(emit_vectors, 700) as summed:
        received = collect_sorted_tuples(
            summed.rows(
                lambda block: to_table(emit_vectors(block, 700)[0], block["vectors"]),
                schema,
            )
        )
        assert summed.vectors.selectExpr("max(size(sums))").first()[0] == n_blocks
    assert received == [(key, expected_sums[key]) for key, _ in sent]


def test_block_state_join_limits_bytes_per_task(spark, monkeypatch):
    monkeypatch.setattr("lexigrade.runtime.blocks.JOINED_BYTES", 350_000)
    blocks = packed(spark, 1000, 12).with_state(
        lambda block: np.ones(100_000, np.uint8)
    )
    with session_settings(spark, {}, cores=2):
        bytes_by_task = blocks.total(
            lambda block: {TaskContext.get().partitionId(): block["state"].sum()}
        )
    assert (
        sum(bytes_by_task.values()) == 1_200_000
        and max(bytes_by_task.values()) <= 350_000
    )

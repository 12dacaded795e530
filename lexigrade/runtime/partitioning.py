"""Partitioning and concurrency helpers for distributing work across the cluster's cores."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lexigrade.runtime.session import temporary_settings

MAX_CONCURRENT_ACTIONS = 12

# Session setting: approximate limit on the tokens or terms one task groups, sorts or joins, when their count is known.
ROWS_PER_TASK = "spark.lexigrade.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2**21


def task_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the largest of the core count, the configured shuffle partitions and the tasks needed for ``n_rows``."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    required = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    )
    return max(spark.sparkContext.defaultParallelism, configured, required)


def needs_more_tasks(spark: SparkSession, n_rows: int) -> bool:
    return task_count(spark, n_rows) > task_count(spark)


def scoped_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager:
    """Temporarily raise the shuffle partition count to fit ``n_rows``.

    Threads running actions inside the context must not change settings. Unlike a repartition, this preserves map-side
    partial aggregation, which keeps hot keys from skewing the shuffle.
    """
    settings = {"spark.sql.shuffle.partitions": str(task_count(spark, n_rows))}
    return (
        temporary_settings(spark, settings)
        if needs_more_tasks(spark, n_rows)
        else nullcontext()
    )


def repartition_by_document(
    documents_df: DataFrame, *key_columns: str, n_rows: int = 0
) -> DataFrame:
    """Repartition documents by their unique key before tokenization.

    Tokens take ten times the space of the text, and can then be regrouped per document without a shuffle. The partition
    count is based on the expected output size ``n_rows``, because adaptive execution would only consider the text size.
    """
    return documents_df.repartition(
        task_count(documents_df.sparkSession, n_rows), *key_columns
    )


def ensure_parallelism(df: DataFrame, *key_columns: str, n_rows: int = 0) -> DataFrame:
    """Repartition an input that has fewer files than the cluster has cores, or that expands to a large ``n_rows``."""
    spark = df.sparkSession
    n_files = len(df._jdf.inputFiles())
    needs_repartition = (
        0 < n_files < spark.sparkContext.defaultParallelism
        or needs_more_tasks(spark, n_rows)
    )
    return (
        repartition_by_document(df, *key_columns, n_rows=n_rows)
        if needs_repartition
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

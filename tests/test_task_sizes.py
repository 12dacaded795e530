"""Tasks are sized by data volume, regardless of the session's partition count."""

import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexigrade.jobs.recipes import build_topic_term_counts
from lexigrade.models.word2vec import Word2Vec
from lexigrade.operators.joins import BROADCAST_BYTES, lookup_join
from lexigrade.plans import bayes, bayes_sql, features, features_sql
from lexigrade.runtime.partitioning import ROWS_PER_TASK
from lexigrade.runtime.storage import get_shared_dir
from tests.support import (
    assert_same_table,
    run_sql,
    session_settings,
    collect_sorted_tuples,
)


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1], ids=["broadcast", "shuffled"])
def test_stem_counts_have_bounded_partition_size(spark, broadcast_bytes):
    reviews_df = spark.range(2_000).selectExpr(
        "id AS line_id", "'train' AS corpus", "'a' AS genre", "'a b c' AS text"
    )
    with session_settings(
        spark, {ROWS_PER_TASK: 250, BROADCAST_BYTES: broadcast_bytes}
    ):
        assert max_partition_size(build_topic_term_counts(reviews_df)[0]) < 400


def test_topic_tokens_have_low_storage_overhead(spark):
    text_expr = "if(id > 0, repeat('The cats sat.  ', 100), NULL) AS text"
    reviews_df = spark.range(1_000).selectExpr(
        "id AS line_id", "'train' AS corpus", "'a' AS genre", text_expr
    )
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_dirs = set(shared_dir.iterdir())
    counts_df, _ = build_topic_term_counts(reviews_df)
    stored_bytes = sum(
        file.stat().st_size
        for table_dir in set(shared_dir.iterdir()) - existing_dirs
        for file in table_dir.iterdir()
    )
    assert 0 < stored_bytes < 1.5 * 1_000 * 1_500
    expected = [(0, None, 1), (1, "cat", 100), (1, "sat", 100), (1, "the", 100)]
    assert (
        collect_sorted_tuples(counts_df.filter("line_id < 2"), "line_id", "term", "n")
        == expected
    )


def test_shuffle_lookup_join_has_bounded_partition_size(spark):
    df = spark.range(6_000)
    lookup_df = spark.range(6_000).withColumn("value", F.col("id") + 1)
    with session_settings(spark, {ROWS_PER_TASK: 250, BROADCAST_BYTES: -1}):
        joined_df = lookup_join(df, lookup_df, "id")
        assert (
            max_partition_size(joined_df) < 400
            and joined_df.filter("value = id + 1").count() == 6_000
        )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            features.build_vocabulary, features_sql.ARTICLE_VOCABULARY, id="vocabulary"
        ),
        pytest.param(features.tfidf_vectorize, features_sql.ARTICLE_TFIDF, id="tfidf"),
        pytest.param(
            features.feature_union, features_sql.COUNTS_WITH_TFIDF, id="union"
        ),
        pytest.param(
            bayes.joint_classification_bayes,
            bayes_sql.PAIRED_ARTICLE_LABELS,
            id="article_bayes",
        ),
        pytest.param(
            bayes.review_sentiment_tfidf_job,
            bayes_sql.HELD_OUT_SENTIMENTS_BY_TFIDF,
            id="review_bayes",
        ),
    ],
)
def test_partitions_scale_with_term_count_without_changing_results(
    spark, small_dir, monkeypatch, query, statement
):
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df, **kwargs):
        checkpointed_df = original_checkpoint(df, **kwargs)
        if "term" in checkpointed_df.columns:
            partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    settings = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(
        spark, settings | {ROWS_PER_TASK: 2_000, BROADCAST_BYTES: -1}, cores=2
    ):
        assert_same_table(
            query(spark, small_dir).toArrow(), run_sql(statement, small_dir)
        )
        assert (
            max(partition_counts) > 2
            and spark.conf.get("spark.sql.shuffle.partitions") == "2"
        )


def test_word2vec_block_training_does_not_copy_vectors():
    word_ids = np.arange(30_000, dtype=np.int32)
    model = Word2Vec()
    block = {
        "number": 0,
        "hashes": word_ids.astype(np.int64),
        "tokens": word_ids,
        "sentences": word_ids // 10,
        "tickets": word_ids,
    }
    for iteration in range(2):
        tracemalloc.start()
        _, sums = model._train(block, iteration)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak_bytes < 1.5 * sums.nbytes
        block["vectors"] = sums.ravel()

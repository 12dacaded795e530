"""Test join, ranking, split and feature operators on small inputs, including the large-table code paths."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexigrade.jobs.recipes import build_topic_term_counts
from lexigrade.operators import joins, ordering, splits, terms, vocabulary
from lexigrade.operators.classes import class_counts
from lexigrade.operators.sketches import frequent_terms
from lexigrade.operators.tagging import fit_lexicon, tag_tokens
from lexigrade.operators.vocabulary import Pruning, Vocabulary
from lexigrade.sources.tables import create_local_table
from tests import brute_force
from tests.support import (
    LARGE_TABLE_CONF,
    make_documents_df,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)


@pytest.fixture
def large_table_paths(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third of the join keys are 0 and a third are null) and a lookup table."""
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return (
        spark.range(6000).select("id", join_key.alias("key")),
        spark.range(0, 6000, 2).toDF("key").withColumn("value", F.col("key") + 1),
    )


def test_small_lookup_table_is_broadcast(skewed):
    assert "BroadcastHashJoin [key" in get_physical_plan(
        joins.lookup_join(*skewed, "key")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hashed_bytes", [0, 2**20], ids=["merge", "hash"])
def test_large_lookup_join_avoids_partition_skew(
    skewed, large_table_paths, monkeypatch, how, hashed_bytes
):
    monkeypatch.setattr(joins, "MAX_HASHED_PARTITION_BYTES", hashed_bytes)
    skewed_df, lookup_df = skewed
    joined_df = joins.lookup_join(skewed_df, lookup_df, "key", how)
    assert "BroadcastHashJoin [key" not in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 6000 / 4
    )


def test_positions_within_groups_that_span_partitions(spark, large_table_paths):
    rows = [(i % 3 and i % 5, i * i) for i in range(500)]
    numbered_df = ordering.with_position(
        create_local_table(spark, rows[::-1], "run int, id bigint"),
        ["id"],
        within=["run"],
    )
    assert collect_sorted_tuples(numbered_df) == [
        (*row, sum(other[0] == row[0] and other < row for other in rows))
        for row in sorted(rows)
    ]


def test_random_position_depends_on_seed_not_partitioning(spark):
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            ordering.with_random_position(
                spark.range(0, 99, 1, n_partitions), "id", seed
            )
        )
        for n_partitions, seed in ((1, 0), (7, 0), (1, 1))
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("size", [0, 1, 7, 23])
def test_splits_and_folds_handle_any_input_size(spark, large_table_paths, size):
    df = spark.range(size).select((F.col("id") * 3 - 10).alias("id")).repartition(3)
    n_train = size * 3 // 4
    n_dev = 5 if size > 5 else size - size * 3 // 4
    assert [
        split for _, split in collect_sorted_tuples(splits.ordered_split(df, "id"))
    ] == ["train"] * n_train + ["test"] * (size - n_train)
    assert [
        split for _, split in collect_sorted_tuples(splits.tail_split(df, "id", 5))
    ] == ["train"] * (size - n_dev) + ["dev"] * n_dev
    assignments = collect_sorted_tuples(splits.contiguous_folds(df, "id", 10))
    assert [fold for _, fold in assignments] == brute_force.assign_contiguous_folds(
        range(size), 10
    )


def test_stratified_folds_split_each_label_independently(spark, large_table_paths):
    labels = random.Random(0).sample("a" * 23 + "b" * 10 + "c" * 2, 35)
    assignments = collect_sorted_tuples(
        splits.stratified_folds(
            create_local_table(spark, enumerate(labels), "id bigint, label string"),
            "id",
            "label",
            5,
        )
    )
    for target_label in "abc":
        folds = [fold for _, label, fold in assignments if label == target_label]
        assert folds == brute_force.assign_contiguous_folds(folds, 5)


def test_ngram_counts_match_brute_force_and_preserve_all_documents(spark):
    texts = ["a b a b a", "a", "", "b c"]
    documents_df = make_documents_df(spark, texts)
    expected = [
        (doc_id, *entry)
        for doc_id, text in enumerate(texts)
        for entry in sorted(brute_force.ngram_counts(text.split()).items())
    ]
    counts_df = terms.term_counts(documents_df, (1, 3))
    occurrences_df = terms.term_occurrences(documents_df, (1, 3))
    assert collect_sorted_tuples(counts_df.dropna(), "id", "term", "n") == expected
    assert (
        collect_sorted_tuples(occurrences_df.dropna().groupBy("id", "term").count())
        == expected
    )
    for df in (counts_df, occurrences_df):
        assert collect_sorted_tuples(df.where("term IS NULL"), "id") == [(2,)]
    assert collect_sorted_tuples(
        terms.term_counts(documents_df, (3, 3)), "id", "term"
    ) == [
        (0, "a b a"),
        (0, "b a b"),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_term_counts_do_not_truncate_long_documents(spark):
    tokens = F.transform(
        F.sequence(F.lit(1), F.lit(200_000)), lambda i: (i % 50_000).cast("string")
    )
    counts_df = terms.term_counts(
        spark.range(1).select("id", tokens.alias("tokens")), (1, 3)
    )
    assert collect_sorted_tuples(
        counts_df.groupBy("n_words").agg(F.sum("n"), F.count("*"))
    ) == [(n_words, 200_001 - n_words, 50_000) for n_words in (1, 2, 3)]


@pytest.mark.parametrize("inline_limit", [0, 10], ids=["joined", "inline"])
def test_stop_words_match_exactly(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(terms, "MAX_INLINE_STOP_WORDS", inline_limit)
    stop_words_df = create_local_table(
        spark, zip(["the", "and", "the", None]), "word string"
    )
    filtered_df = terms.remove_stop_words(
        make_documents_df(spark, ["The cat and the cat", "the", ""]), stop_words_df
    )
    assert collect_sorted_tuples(filtered_df) == [
        (0, ["The", "cat", "cat"]),
        (1, []),
        (2, []),
    ]


def test_tokenize_documents_accepts_custom_analyzer(spark):
    @F.pandas_udf("string")
    def swap_case(texts: pd.Series) -> pd.Series:
        return texts.str.swapcase()

    texts_df = create_local_table(spark, [(0, "Ab|c")], "id int, text string")
    assert collect_sorted_tuples(
        terms.tokenize_documents(texts_df, lambda text: F.split(text, r"\|"), swap_case)
    ) == [(0, ["aB", "C"])]
    assert collect_sorted_tuples(
        terms.tokenize_documents(
            make_documents_df(spark, ["A b !"]), None, column="tokens"
        )
    ) == [(0, ["A", "b", "!"])]


def test_tfidf_ignores_out_of_vocabulary_terms(spark, large_table_paths):
    texts = [
        "good good book",
        "bad film",
        "good music",
        "bad bad lens",
        "good film",
        "great book",
        "book zzz",
        "zzz",
    ]
    counts_df = terms.term_counts(make_documents_df(spark, texts))
    weights_df = (
        Vocabulary.fit(counts_df.where("id < 6"), 6)
        .tfidf(counts_df, "id")
        .where("id IN (0, 6, 7)")
    )
    assert collect_sorted_tuples(weights_df, "id", "term", F.round("weight", 6)) == [
        (0, "book", 0.509571),
        (0, "good", 0.860429),
        (6, "book", 1),
    ]


@pytest.mark.parametrize(
    "pruning, kept",
    [
        (Pruning(min_df=0.07), "bcd"),
        (Pruning(min_df=8), "cd"),
        (Pruning(max_df=1), "a"),
        (Pruning(max_df=1.0), "abcd"),
        (Pruning(2, 50, 1), "b"),
    ],
)
@pytest.mark.parametrize("merge_limit", [0, 10], ids=["ranked", "merged"])
def test_pruning_accepts_fractional_and_absolute_thresholds(
    spark, monkeypatch, pruning, kept, merge_limit
):
    monkeypatch.setattr(vocabulary, "MAX_MERGED_TERMS", merge_limit)
    terms_df = create_local_table(
        spark,
        [("a", 1, 99), ("c", 8, 9), ("b", 7, 9), ("d", 100, 100)],
        "term string, df bigint, cf bigint",
    )
    assert collect_sorted_tuples(pruning.apply(terms_df, 100), "term") == list(
        zip(kept)
    )


@pytest.mark.parametrize("n_reviews, kept", [(8, ["rare"]), (9, ["common"])])
def test_max_df_is_ignored_when_min_df_exceeds_it(spark, n_reviews, kept):
    rows = [
        (line_id, "train", "books", "common rare" if line_id < 2 else "common")
        for line_id in range(n_reviews)
    ]
    reviews_df = create_local_table(
        spark, rows, "line_id bigint, corpus string, genre string, text string"
    )
    assert collect_sorted_tuples(
        build_topic_term_counts(reviews_df, Pruning(min_df=0.25, max_df=2))[1].terms,
        "term",
    ) == list(zip(kept))


def test_frequent_terms_are_exact_when_sketch_capacity_is_exceeded(spark):
    rng = random.Random(0)
    words = [str(int(rng.paretovariate(0.05))) for _ in range(9000)]
    words += [f"rare{i}" for i in range(40_000)]
    top_terms = collect_sorted_tuples(
        frequent_terms(
            create_local_table(spark, zip(words), "term string"),
            20,
            counters_per_term=8,
        )
    )
    counts = Counter(words)
    assert all(counts[term] == n for term, n in top_terms)
    assert sorted(n for _, n in top_terms) == sorted(counts.values())[-20:]


def test_tagging_by_lexicon(spark, large_table_paths):
    sentences = [
        (["Run", "run", None, "the"], ["VB", "NNS", "DT", None]),
        (["the"], ["DT"]),
    ]
    lexicon_df = fit_lexicon(
        create_local_table(spark, sentences, "tokens array<string>, tags array<string>")
    )
    assert collect_sorted_tuples(lexicon_df) == [
        ("run", "NNS", 2, 1),
        ("the", "DT", 1, 1),
    ]
    tagged_df = tag_tokens(
        make_documents_df(spark, ["the zebra " * 40, ""]), lexicon_df
    )
    assert collect_sorted_tuples(tagged_df) == [
        (0, ["the_POS-DT", "zebra_POS-NN"] * 40, 40),
        (1, [], 0),
    ]


def test_class_counts_handle_high_cardinality(spark):
    assert class_counts(spark.range(2_001), "id") == dict.fromkeys(range(2_001), 1)

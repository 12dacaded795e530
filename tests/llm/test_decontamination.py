"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexigrade.llm import bloom
from lexigrade.llm.decontamination import (
    SuffixAutomaton,
    decontaminate,
    find_candidate_texts,
)
from lexigrade.sources.tables import create_local_table
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_rows,
    generate_overlapping_texts,
    generate_text,
)
from tests.support import LARGE_TABLE_CONF, session_settings


def make_benchmark_df(spark, items):
    return create_local_table(spark, items, "item_id bigint, text string")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(sequences, text):
    lengths = [
        length
        for _, length in SuffixAutomaton(map(str.encode, sequences)).stream(
            text.encode()
        )
    ]
    substrings = {""} | {
        seq[start:stop]
        for seq in sequences
        for stop in range(13)
        for start in range(stop)
    }
    ends = range(1, len(text) + 1)
    assert lengths == [
        max(size for size in range(end + 1) if text[end - size : end] in substrings)
        for end in ends
    ]


@pytest.mark.parametrize("index_bytes", [2**21, 500])
def test_hits_and_item_ids_match_reference(spark, index_bytes):
    texts = generate_overlapping_texts(
        3, 70, ["A ", "a, ", "b-", "c_", "É ", "é\n", "7 ", "d'", "e "]
    )
    items = [
        *enumerate(texts[:8]),
        (20, "A b c"),
        (21, "b c"),
        (21, "7 7 7"),
        (22, "?!"),
        (23, None),
        (None, "one"),
    ]
    texts = texts[6:] + EDGE_CASE_TEXTS
    rows = collect_ordered_rows(
        decontaminate(
            documents(spark, texts),
            make_benchmark_df(spark, items),
            6,
            index_bytes=index_bytes,
        )
    )
    for row, (mask, matched_ids) in zip(
        rows, plain.find_benchmark_matches(texts, items, 6), strict=True
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(mask),
            sum(mask),
            matched_ids,
        )
        assert row["hit_spans"] == plain.spans(mask)
        original_words, clean_words = (
            plain.normalized_words(row[name]) for name in ("text", "clean_text")
        )
        assert list(clean_words) == plain.unmasked(original_words, mask)


def test_match_length_and_coverage_thresholds(spark):
    item_words = generate_text(0, 30).split()
    overlap_12, overlap_13, overlap_20 = (
        " ".join(item_words[2 : 2 + size]) for size in (12, 13, 20)
    )
    long_text = f"{generate_text(2, 90_000)} {overlap_20.upper()}!"
    texts = [
        overlap_12,
        f"{overlap_13} {generate_text(1, 247)}",
        f"{overlap_13} {generate_text(1, 248)}",
        long_text,
    ]
    rows = collect_ordered_rows(
        decontaminate(
            documents(spark, texts),
            make_benchmark_df(spark, [(5, " ".join(item_words))]),
        )
    )
    actual = [(row["n_hit"], row["longest_match"], row["contaminated"]) for row in rows]
    assert actual == [(0, 0, False), (13, 13, True), (13, 13, False), (20, 20, False)]
    assert rows[2]["clean_text"] == generate_text(1, 248)


@pytest.mark.parametrize(
    "overrides", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def test_sharded_benchmark_scans_twice_and_matches_unsharded_result(spark, overrides):
    items = [
        *((i, generate_text(i, 20)) for i in range(8)),
        (8, " ".join(generate_text(0, 9).split()[-2:])),
        (9, None),
    ]
    texts = [
        *(f"{generate_text(50 + i, 40)} {generate_text(i, 9 + i)}" for i in range(8)),
        *EDGE_CASE_TEXTS,
    ]
    extra_columns = dict.fromkeys(
        ["suspect", "hashes", "_digest0", "_salt", "a.b"], F.lit("theirs")
    )
    docs_df = documents(spark, texts * 2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema).withColumns(
        extra_columns
    )
    with session_settings(spark, overrides):
        sharded_rows = collect_ordered_rows(
            decontaminate(
                instrumented_df, make_benchmark_df(spark, items), index_bytes=250
            )
        )
    assert rows_read.value == 2 * len(sharded_rows)
    assert sharded_rows == collect_ordered_rows(
        decontaminate(
            docs_df.withColumns(extra_columns), make_benchmark_df(spark, items)
        )
    )
    assert [row["longest_match"] for row in sharded_rows[:8]] == [
        2,
        0,
        0,
        0,
        13,
        14,
        15,
        16,
    ]


def test_only_texts_with_matching_ngram_are_candidates(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, generate_text(1, 300)), (2, "Short, item!"), (3, "?"), (4, None)]
    )
    matching_texts = [
        f"{generate_text(2, 30)} {generate_text(1, 13)} {generate_text(3, 30)}",
        "a SHORT item here",
    ]
    docs_df = documents(
        spark,
        [*matching_texts * 3, f"{generate_text(1, 12)} end", "short", *EDGE_CASE_TEXTS],
    )
    assert sorted(
        row.text.decode()
        for row in find_candidate_texts(docs_df, benchmark_df, 13).collect()
    ) == sorted(matching_texts)


@pytest.mark.parametrize(
    "max_bits, most_others", [(bloom.MAX_BITS, 5), (2**15, 10_000)]
)
def test_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch, max_bits, most_others
):
    monkeypatch.setattr(bloom, "MAX_BITS", max_bits)
    members, non_members = np.split(
        np.random.default_rng(0).integers(2**64, size=105_000, dtype=np.uint64), [5000]
    )
    hashes_df = create_local_table(
        spark,
        zip(members.view(np.int64).reshape(50, -1).tolist()),
        "hashes array<bigint>",
    )
    bloom_filter = bloom.BloomFilter.of(hashes_df, "hashes")
    assert bloom_filter.cells.value.nbytes * 8 <= max_bits
    assert (
        len(bloom_filter.passing(members)) == len(members)
        and len(bloom_filter.passing(non_members)) <= most_others
    )


def test_empty_benchmark_flags_no_contamination(spark):
    rows = collect_ordered_rows(
        decontaminate(documents(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, []))
    )
    assert [(row["clean_text"], row["contaminated"]) for row in rows] == [
        (text or "", False) for text in EDGE_CASE_TEXTS
    ]

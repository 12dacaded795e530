"""Check passage- and byte-level deduplication against brute-force window counts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexigrade.llm.prefix_free import (
    PrefixFreeParse,
    rank_strings,
    remove_repeated_bytes,
    split_skewed_anchors,
)
from lexigrade.llm.ragged import Bytes, Ragged, Words, positions_to_rows
from lexigrade.llm.suffix_trees import (
    Subtrees,
    plan_prefixes,
    remove_repeated_passages,
    suffix_paths,
)
from lexigrade.llm.windows import SEGMENTS_SCHEMA, Windows, deduplicate_segments
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_rows,
    generate_overlapping_texts,
    generate_text,
)

small_alphabet_sequences = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=70).map(bytes),
    min_size=1,
    max_size=6,
)


def assert_passages_removed(spark, texts, window, ids=None, **options):
    rows = collect_ordered_rows(
        remove_repeated_passages(documents(spark, texts, ids), window, **options)
    )
    sequences = [tuple(plain.split_words(text)) for text in texts]
    for row, words, mask in zip(
        rows, sequences, plain.compute_repeat_masks(sequences, window), strict=True
    ):
        assert (row["n_words"], row["n_removed"], row["removed_spans"]) == (
            len(words),
            sum(mask),
            plain.spans(mask),
        )
        assert plain.split_words(row["kept_text"]) == plain.unmasked(words, mask)
        assert any(mask) or row["kept_text"] == (row["text"] or "")
    return rows


def assert_bytes_removed(spark, texts, length, ids=None, **options):
    rows = collect_ordered_rows(
        remove_repeated_bytes(documents(spark, texts, ids), length, **options)
    )
    sequences = [(text or "").encode() for text in texts]
    for row, encoded, mask in zip(
        rows, sequences, plain.compute_repeat_masks(sequences, length), strict=True
    ):
        assert (row["n_bytes"], row["n_removed"], row["removed_spans"]) == (
            len(encoded),
            sum(mask),
            plain.spans(mask),
        )
        assert row["kept_bytes"] == bytes(plain.unmasked(encoded, mask))
    return rows


@pytest.mark.parametrize("window, group_size", [(1, 400_000), (6, 40), (12, 400_000)])
def test_removes_repeated_passages_of_varying_lengths(spark, window, group_size):
    texts = generate_overlapping_texts(
        window,
        80,
        ["the ", "the\n", "The ", "of  ", "é\t", *(f"w{i} " for i in range(8))],
    )
    assert_passages_removed(
        spark, texts + EDGE_CASE_TEXTS, window, group_size=group_size
    )


@pytest.mark.parametrize("length, shard_bytes", [(1, 2**21), (12, 60), (30, 2**21)])
def test_removes_repeated_bytes_of_varying_lengths(spark, length, shard_bytes):
    texts = generate_overlapping_texts(
        length, 80, ["a", "b", "ab", " ", "é", "è", "\x00", "東"]
    )
    assert_bytes_removed(
        spark, texts + EDGE_CASE_TEXTS, length, shard_bytes=shard_bytes
    )


def test_keeps_repeated_passages_shorter_than_window(spark):
    full_window = generate_text(1, 35)
    too_short = generate_text(2, 34)
    texts = [
        f"first\n{full_window}\nlast  line",
        f"other {full_window}",
        f"x {too_short} y",
        f"z {too_short}",
        "no " * 35,
        "yes " * 36,
    ]
    rows = assert_passages_removed(spark, texts, 35)
    assert [row["n_removed"] for row in rows] == [35, 35, 0, 0, 0, 36]
    assert rows[0]["kept_text"] == "first\nlast  line"


def test_byte_matches_do_not_cross_document_boundaries(spark):
    passage = generate_text(3, 60)[:200]
    texts = [
        passage[:120],
        passage[120:],
        passage,
        "x" * 200,
        "y" * 201,
        f"é{generate_text(4, 60)}",
        f"ũ{generate_text(4, 60)}",
    ]
    rows = assert_bytes_removed(spark, texts, 200)
    assert [row["n_removed"] for row in rows[:5]] == [0, 0, 0, 0, 201]
    assert rows[5]["kept_bytes"] == b"\xc3"


@pytest.mark.parametrize(
    "check, length", [(assert_passages_removed, 35), (assert_bytes_removed, 200)]
)
def test_handles_long_texts_duplicates_and_null_ids(spark, check, length):
    long_text = generate_text(5, 40_000)
    duplicate = generate_text(6, 80)
    texts = [
        long_text,
        long_text[100_000:101_000],
        "ab ac " * 20_000,
        *[duplicate] * 30,
        generate_text(7, 90),
        generate_text(8, 90),
        generate_text(9, 90),
    ]
    check(spark, texts, length, ids=[1, 1, 2, *[3] * 30, None, None, 3])


def test_extends_only_skewed_prefixes(spark):
    texts = [f"all rights reserved {generate_text(seed, 5)}" for seed in range(40)]
    segments_df = documents(spark, texts).select(F.col("text").cast("binary"))
    assert list(
        map(len, plan_prefixes(segments_df, Windows(Words, 8, 3), 40, limit=10).crowded)
    ) == [1, 1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=3, max_size=16), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_deep_nodes_and_maximal_repeats_match_brute_force(strings, window):
    contexts = {}
    for string_id, string in enumerate(strings):
        padded = [string_id, *string, string_id]
        for start in range(len(string)):
            for stop in range(start + window, len(string) + 1):
                contexts.setdefault(string[start:stop], []).append(
                    (padded[start], padded[stop + 1])
                )

    def find_maximal_repeats(*sides):
        maximal = (
            entry
            for entry in contexts.items()
            if all(len({context[side] for context in entry[1]}) > 1 for side in sides)
        )
        return sorted((repeat, len(occurrences)) for repeat, occurrences in maximal)

    def decode_nodes(nodes):
        spans = zip(
            starts[subtrees.leaves[nodes.first]],
            nodes.depth + window - 1,
            nodes.stop - nodes.first,
        )
        return sorted(
            ("".join(strings)[start : start + length], n_leaves)
            for start, length, n_leaves in spans
        )

    words = Words.of(
        Ragged.of(pa.array([" ".join(string).encode() for string in strings]))
    )
    symbols = words.symbols()
    starts = Windows(Words, window, 1).starts(words.offsets)
    n_windows = (
        words.offsets[positions_to_rows(starts, words.offsets) + 1]
        - starts
        - window
        + 1
    )
    subtrees = Subtrees.build(suffix_paths(symbols, starts, n_windows, window))
    assert decode_nodes(subtrees.deep_nodes()) == find_maximal_repeats(1)
    assert decode_nodes(
        subtrees.maximal_repeats(symbols[starts - 1] * ~np.isin(starts, words.offsets))
    ) == find_maximal_repeats(0, 1)


def test_splitting_skewed_anchors_keeps_shards_within_limit(spark):
    texts = [
        f"{generate_text(seed, 12)} all rights are reserved {generate_text(-seed, 12)}"
        for seed in range(1, 150)
    ]
    metadata = {
        "id": F.col("doc_id"),
        "text_hash": F.lit(0),
        "start": F.lit(0),
        "copies": F.lit(1),
    }
    passages_df = documents(spark, texts).withColumns(
        {name: value.cast("long") for name, value in metadata.items()}
    )
    segments_df = deduplicate_segments(
        passages_df.mapInArrow(Windows(Bytes, 40, 10).split, SEGMENTS_SCHEMA)
    )
    balanced_df = split_skewed_anchors(
        segments_df, [Windows(Bytes, 40, size) for size in (30, 40)], limit=1000
    )
    total_bytes = F.sum(F.length("text")).alias("load")
    before, after = (
        df.groupBy("anchor").agg(total_bytes).toArrow()["load"].to_numpy()
        for df in (segments_df, balanced_df)
    )
    assert after.max() <= 1000 < before.max()


@settings(deadline=None, max_examples=200)
@given(small_alphabet_sequences)
def test_strings_are_ranked_in_byte_order(strings):
    texts = Ragged.of(pa.array(strings, pa.binary()))
    ranks = rank_strings(texts.values, texts.offsets[:-1], texts.offsets[1:])
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


@settings(deadline=None, max_examples=200)
@given(small_alphabet_sequences, st.integers(1, 4), st.integers(2, 6))
def test_prefix_free_parse_produces_suffix_array(strings, trigger, spacing):
    texts = Ragged.of(pa.array(strings, pa.binary()))
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    order = PrefixFreeParse.of(texts, trigger, spacing).suffix_order(
        np.arange(len(suffixes)), depth=100
    )
    assert [suffixes[index] for index in order] == sorted(suffixes)


def test_duplicates_do_not_increase_dictionary_size():
    single, repeated = (
        PrefixFreeParse.of(
            Ragged.of(pa.array([generate_text(0, 500).encode()] * n_copies))
        )
        for n_copies in (1, 20)
    )
    assert len(repeated.dictionary.values) == len(single.dictionary.values)
    assert len(repeated.parse.values) == 20 * len(single.parse.values)

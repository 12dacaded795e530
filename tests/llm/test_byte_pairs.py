"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import os
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from lexigrade.llm import byte_pairs
from lexigrade.llm.byte_pairs import WINDOW, Vocabulary, decode, encode
from lexigrade.sources.tables import create_local_table
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_rows,
    generate_text,
)

SINGLE_BYTES = [bytes([value]) for value in range(256)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    fragments = [
        *"  \n\t\r\x1c\x85\u00a0\u2003\u200b'!.-7²٣aAé\u0301東😀",
        "'s",
        "'ll",
        "'S",
        "the",
        "<|endoftext|>",
    ]
    long_word = generate_text(1, 5000).replace(" ", "")
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)),
        *(long_word[:size] for size in (WINDOW, WINDOW + 1, 1024, 1025, None)),
        *(
            "a" * 7,
            "a" * 30_001,
            " " * 3000 + "x",
            "=" * 100,
            generate_text(2, 60_000),
            *EDGE_CASE_TEXTS,
        ),
    ]
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))
    reference = plain.load_tiktoken_encoding(name)
    for row in collect_ordered_rows(
        decode(encode(documents(spark, texts), vocabulary), vocabulary)
    ):
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or ""), row[
            "text"
        ]
        assert row["decoded"] == (row["text"] or "").encode()


@pytest.mark.parametrize("seed", range(3))
def test_windowed_encoding_matches_tiktoken_for_random_ranks(monkeypatch, seed):
    """Use windows shorter than some tokens, and repetitive input that misaligns token boundaries across windows."""
    monkeypatch.setattr(byte_pairs, "WINDOW", 7)
    monkeypatch.setattr(byte_pairs, "STRIDE", 5)
    rng = random.Random(seed)
    merged = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)}
        | {b"aa", b"aaaa", b"a" * 8}
    )
    tokens = [*SINGLE_BYTES, *rng.sample(merged, len(merged))]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "shuffled", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pieces = [
        b"b" + b"a" * 99,
        b"aab" * 33,
        *(bytes(rng.choices(b"aab", k=size)) for size in range(1, 30)),
    ]
    encoded = byte_pairs._encode_pieces(pa.array(pieces), Vocabulary.of(tokens))
    assert encoded.to_pylist() == [
        reference.encode_ordinary(piece.decode()) for piece in pieces
    ]


def test_pretokenization_matches_tiktoken_at_character_class_boundaries(spark):
    all_chars = "".join(
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint <= 0xDFFF
    )
    runs = regex.findall(r"\p{L}+|\p{N}+|\s+|[^\s\p{L}\p{N}]+", all_chars)
    # After a letter or number, 's is one token. Otherwise, the apostrophe is grouped with the preceding character.
    texts = [f"{run[0]}'s {run[-1]}'s" for run in runs]
    rows = collect_ordered_rows(encode(documents(spark, texts), Vocabulary.read()))
    reference = plain.load_tiktoken_encoding()
    assert [
        row["text"]
        for row in rows
        if row["token_ids"] != reference.encode_ordinary(row["text"])
    ] == []


def test_merges_lowest_rank_first_then_leftmost(spark):
    vocabulary = Vocabulary.of([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"])
    rows = collect_ordered_rows(
        encode(documents(spark, ["abc", "aaa", "xyz", "xyzz"]), vocabulary)
    )
    assert [row["token_ids"] for row in rows] == [
        [97, 256],
        [258, 97],
        [259],
        list(b"xyzz"),
    ]


def test_decode_accepts_known_ids_and_rejects_unknown_ids(spark):
    vocabulary = Vocabulary.of(SINGLE_BYTES)
    token_ids_df = create_local_table(
        spark, [([0xC3],), (None,), ([],), ([0, 255],)], "token_ids array<int>"
    )
    assert decode(token_ids_df, vocabulary).toArrow()["decoded"].to_pylist() == [
        b"\xc3",
        b"",
        b"",
        b"\x00\xff",
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode(
            create_local_table(spark, [([256],)], "token_ids array<int>"), vocabulary
        ).collect()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 single bytes"):
        Vocabulary.of(SINGLE_BYTES[1:])

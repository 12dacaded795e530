"""Tests for language identification with hyperdimensional n-gram profiles."""

import numpy as np
import pyarrow as pa
import pytest
import regex

from lexigrade.llm import language
from lexigrade.llm.language import Encoder, fit_languages, identify_language
from lexigrade.runtime.randomness import keyed_uniform
from lexigrade.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_rows,
    generate_text,
)

ALPHABETS = {"aa": "etaoinsh", "bb": "etaouzrk", "cc": "αβγδεζηθ"}


@pytest.mark.parametrize("order", [1, 3, 4])
def test_profile_equals_sum_of_ngram_hypervectors(order):
    texts = [
        generate_text(0, 900, "abcdefghijklmnopqrstuvwxyz"),
        "a",
        "12 + 3",
        *filter(None, EDGE_CASE_TEXTS),
        "",
    ]
    [profiles] = Encoder(64, order).profiles(pa.array(texts).cast(pa.binary()))
    for text, profile in zip(texts, profiles, strict=True):
        words = regex.findall(r"\p{L}+", text.lower())
        chars = f" {' '.join(words)} ".ljust(order) if words else ""
        char_vectors = np.where(
            keyed_uniform(np.array([ord(char) for char in chars], int), 64, 0) < 0.5,
            -1,
            1,
        )
        expected = np.zeros(64)
        for start in range(len(chars) - order + 1):
            expected += np.prod(
                [
                    np.roll(char_vectors[start + offset], offset)
                    for offset in range(order)
                ],
                axis=0,
            )
        assert profile.tolist() == expected.tolist()


def test_identifies_language_of_unseen_texts_regardless_of_pass_count(spark):
    rows = [
        (lang, generate_text(seed, 200, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(10)
    ]
    relabelled_rows = [("dd", text) for lang, text in rows if lang == "cc"]
    model = fit_languages(
        create_local_table(
            spark,
            [*rows, *relabelled_rows, (None, "abc"), ("ee", "123")],
            "lang string, text string",
        )
    )
    long_text = generate_text(98, 60_000, ALPHABETS["bb"])
    texts = [
        *(generate_text(99, 30, alphabet) for alphabet in ALPHABETS.values()),
        long_text,
        None,
        "",
        "4 %",
    ]
    single_pass, multi_pass = (
        collect_ordered_rows(identify_language(documents(spark, texts), model, size))
        for size in (1024, 1)
    )
    assert [row["lang_pred"] for row in single_pass] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert all(0.3 < row["score"] <= 1 for row in single_pass[:4]) and {
        row["score"] for row in single_pass[4:]
    } == {0}
    assert multi_pass == single_pass


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(create_local_table(spark, [], "lang string, text string"))
    assert identify_language(documents(spark, ["some words"]), model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_profile_is_independent_of_slice_size(monkeypatch):
    texts = pa.array([f"{generate_text(0, 50)} ΟΔΟΣ {'1' * 40} é", "a"]).cast(
        pa.binary()
    )
    [expected] = Encoder(64).profiles(texts)
    monkeypatch.setattr(language, "_SLICE", 5)
    assert next(Encoder(64).profiles(texts)).tolist() == expected.tolist()

"""Example-based and property-based tests for column expressions."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexigrade.functions import arrays, labels, text
from lexigrade.sources.tables import create_local_table
from tests import brute_force


@pytest.fixture(scope="module")
def apply(spark):
    def apply(column_fn, values, value_type="string"):
        result_df = create_local_table(
            spark, zip(values), f"value {value_type}"
        ).select(column_fn(F.col("value")))
        return [row[0] for row in result_df.collect()]

    return apply


def test_whitespace_tokens_match_python_split(apply):
    lines = [f"a{chr(code_point)}b" for code_point in range(0x3100)]
    assert apply(text.whitespace_tokens, lines) == [line.split() for line in lines]
    assert apply(text.whitespace_tokens, ["", " \t ", None]) == [[], [], []]


def test_normalized_tokens_strip_only_ascii_punctuation(apply):
    assert apply(text.normalized_tokens, ["Don't re-use it!", "--- “Café” ΟΔΟΣ İ"]) == [
        ["dont", "reuse", "it"],
        ["“café”", "οδος", "i\u0307"],
    ]


def test_word_tokens_require_two_characters_and_preserve_case(apply):
    assert apply(text.word_tokens, ["The X isn't a_b 42 cafe\u0301 𝒜 𝒜𝒜"]) == [
        ["The", "isn", "a_b", "42", "cafe", "𝒜𝒜"]
    ]


@pytest.mark.parametrize(
    "sentence, tokens",
    [
        ("The ship didn't sail.", "The ship did n't sail ."),
        (
            '"Stop," he said: "1,000 at 3:15."',
            "`` Stop , '' he said : `` 1,000 at 3:15 . ''",
        ),
        (
            "Mr. Oak... left--I'M (the boys') 's",
            "Mr. Oak ... left -- I 'M ( the boys ' ) 's",
        ),
    ],
)
def test_treebank_examples(apply, sentence, tokens):
    assert apply(text.treebank_tokens, [sentence]) == [tokens.split()]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*".-,:\"'([<)]} \t a1N“;`", "n't", "'ll", "'S"])).map(
            "".join
        ),
        min_size=40,
    )
)
def test_treebank_tokens_match_reference_tokenizer(apply, sentences):
    assert apply(text.treebank_tokens, sentences) == [
        brute_force.treebank_tokenize(sentence) for sentence in sentences
    ]


def test_first_argmax(apply):
    scores = [
        [0.2, 0.4, 0.4],
        [None, -1.0],
        [1.0, math.nan, math.nan],
        [None],
        [],
        None,
    ]
    assert apply(arrays.first_argmax, scores, "array<double>") == [
        1,
        1,
        1,
        None,
        None,
        None,
    ]


def test_one_hot_and_unit_length(apply):
    assert apply(lambda index: arrays.one_hot(index, 2), [0, 1], "int") == [
        [1, 0],
        [0, 1],
    ]
    assert apply(lambda index: arrays.one_hot(index, 1), [0], "int") == [[1]]
    assert apply(arrays.unit_length, [[3.0, 4.0], []], "array<double>") == [
        [0.6, 0.8],
        [],
    ]


def test_labels(apply):
    assert apply(labels.location_label, ["GPE", "LOC", "gpe"]) == [
        "LOCATION",
        "LOCATION",
        "NON-LOCATION",
    ]
    joint_labels = apply(
        lambda flag: labels.joint_label(labels.flag_label(flag), F.lit("left")),
        [True, False, None],
        "boolean",
    )
    assert joint_labels == ["True left", "False left", None]

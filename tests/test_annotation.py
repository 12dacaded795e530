"""Test saved annotators and sequence-tagged reviews against a pure-Python hidden Markov model."""

import math
import os
import subprocess
import sys
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import pytest

import lexigrade
from lexigrade.jobs import annotation
from lexigrade.plans import linear, text
from lexigrade.sources.tables import SCHEMAS, create_local_table
from tests import brute_force
from tests.support import (
    LARGE_TABLE_CONF,
    accuracy_over_baseline,
    session_settings,
    collect_sorted_tuples,
)

# All of these sentences are synthetic test data.
UNTAGGED_LINES = [
    f"{line_id}\tDr. Fish and they fish for the fish number {line_id} here."
    for line_id in range(30)
]
TAGGED_SENTENCES = [
    ("the fish .", "DT NN ."),
    ("they fish .", "PRP VB ."),
    ("Dr. Fish swims .", "NNP NNP VB ."),
]
INFERENCE_LINES = [
    "1\tThey fish. Dr. Fish swims.",
    "2\tthe fish",
    "2\tthe fish",
    "3\t",
    "no tab",
    "",
]
EXPECTED_ANNOTATIONS = [
    (["They", "fish", "."], ["PRP", "VB", "."]),
    (["Dr.", "Fish", "swims", "."], ["NNP", "NNP", "VB", "."]),
    *[(["the", "fish"], ["DT", "NN"])] * 2,
]


class ReferenceTagger:
    def __init__(self, sentences):
        self.clues = defaultdict(Counter)
        self.steps = defaultdict(Counter)
        for _, tagged_tokens in sentences:
            for pos, token, tag in tagged_tokens:
                for feature in self.clues_of(token, pos > 0):
                    self.clues[feature][tag] += 1
            for prev_tag, tag in pairwise([None, *(tag for *_, tag in tagged_tokens)]):
                self.steps[prev_tag][tag] += 1
        tag_counts = sum(self.steps.values(), Counter())
        self.shares = {tag: n / tag_counts.total() for tag, n in tag_counts.items()}

    @staticmethod
    def clues_of(token, mid_sentence):
        categories = [unicodedata.category(char) for char in token]
        word = token.lower()
        shape_flags = [
            any(cat[0] == "N" for cat in categories),
            mid_sentence and categories[:1] == ["Lu"],
            any(map(str.isalpha, token)),
        ]
        return [
            *(
                (suffix_len, [*shape_flags, True].index(True), word[::-1][:suffix_len])
                for suffix_len in range(4)
            ),
            word,
        ]

    @cache
    def token_score(self, token, mid_sentence, tag):
        probability = self.shares[tag]
        for tag_counts in (
            self.clues[feature] for feature in self.clues_of(token, mid_sentence)
        ):
            probability = (tag_counts[tag] + 2 * probability) / (tag_counts.total() + 2)
        return math.log(probability / self.shares[tag])

    @cache
    def step_score(self, prev_tag, tag):
        return math.log(
            (self.steps[prev_tag][tag] + self.shares[tag])
            / (self.steps[prev_tag].total() + 1)
        )

    def shortfall(self, tokens, tags):
        """Return the score of the optimal (Viterbi) tag sequence minus the score of ``tags``."""
        best, path_score = {None: 0.0}, 0.0
        for pos, (token, transition) in enumerate(
            zip(tokens, pairwise([None, *tags]), strict=True)
        ):
            path_score += self.step_score(*transition) + self.token_score(
                token, pos > 0, transition[1]
            )
            incoming = {
                tag: max(best[prev] + self.step_score(prev, tag) for prev in best)
                for tag in self.shares
            }
            best = {
                tag: score + self.token_score(token, pos > 0, tag)
                for tag, score in incoming.items()
            }
        return max(best.values()) - path_score


def make_lines_df(spark, raw_lines):
    return create_local_table(spark, enumerate(raw_lines), SCHEMAS["sentence_lines"])


def make_sentences_df(spark, pairs):
    rows = (
        (sentence_id, tokens.split(), tags.split())
        for sentence_id, (tokens, tags) in enumerate(pairs)
    )
    return create_local_table(spark, rows, SCHEMAS["tagged_sentences"])


def collect_tagged_sentences(sentences):
    return [row[2:] for row in collect_sorted_tuples(sentences)]


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("annotator"))
    annotation.fit(
        make_lines_df(spark, UNTAGGED_LINES),
        make_sentences_df(spark, TAGGED_SENTENCES * 5),
        model_dir,
    )
    return model_dir


def test_annotates_new_lines_without_broadcast_joins(spark, fitted, tmp_path):
    with session_settings(spark, LARGE_TABLE_CONF):
        tables = annotation.annotate(
            fitted, make_lines_df(spark, [*INFERENCE_LINES * 10, None]), str(tmp_path)
        )
    assert collect_tagged_sentences(tables["sentences"]) == EXPECTED_ANNOTATIONS * 10
    reason_counts = collect_sorted_tuples(
        tables["quarantine"].groupBy("reason").count()
    )
    assert reason_counts == [("blank line", 10), ("no tab", 10), ("null line", 1)]
    assert collect_sorted_tuples(tables["summary"].filter("tag IN ('NN', 'VB')")) == [
        ("NN", 20, 1),
        ("VB", 20, 2),
    ]


def test_empty_model_splits_at_every_period_and_returns_null_tags(spark, tmp_path):
    annotation.fit(
        make_lines_df(spark, []), make_sentences_df(spark, []), f"{tmp_path}/fitted"
    )
    tables = annotation.annotate(
        f"{tmp_path}/fitted",
        make_lines_df(spark, ["1\tDr. Fish"]),
        f"{tmp_path}/output",
    )
    assert collect_tagged_sentences(tables["sentences"]) == [
        (["Dr", "."], [None, None]),
        (["Fish"], [None]),
    ]


@pytest.mark.slow
def test_annotation_job_finds_optimal_tags_for_every_sentence(run, small_dir):
    rows = run(text.text_annotation_job, small_dir)
    tagger = ReferenceTagger(brute_force.load_tagged_sentences(small_dir))
    corpus = (
        row
        for row in run(text.sentence_corpus_job, small_dir)
        if row["source"] == "lines"
    )
    expected = sorted(
        (row["text_id"], row["sentence_no"], row["tokens"]) for row in corpus
    )
    assert (
        sorted(
            (row["line_id"], row["sentence_no"], " ".join(row["tokens"]))
            for row in rows
        )
        == expected
    )
    assert max(tagger.shortfall(row["tokens"], row["tags"]) for row in rows) < 1e-6
    assert max(tagger.shortfall(row["tokens"], row["tags"][::-1]) for row in rows) > 1


@pytest.mark.slow
def test_review_job_finds_optimal_tags_and_predicts_sentiment(run, data_dir):
    rows = run(linear.review_sequence_svm_job, data_dir)
    tagger = ReferenceTagger(brute_force.load_tagged_sentences(data_dir))
    tokens_by_line = {
        row["line_id"]: brute_force.normalize_tokens(row["tokens"])
        for row in brute_force.reviews(data_dir)
    }
    for row in rows:
        pairs = [token.rsplit("_POS-", 1) for token in row["tagged"].split()]
        assert [word for word, _ in pairs] == tokens_by_line[row["line_id"]]
        assert (
            tagger.shortfall(tokens_by_line[row["line_id"]], [tag for _, tag in pairs])
            < 1e-6
        )
    assert (
        accuracy_over_baseline([row for row in rows if row["corpus"] == "test"]) > 0.2
    )

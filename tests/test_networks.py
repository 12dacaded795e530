"""Test gradients, optimiser steps, parameter mixing and resuming training."""

import time

import numpy as np
import pytest

from lexigrade.jobs import entities
from lexigrade.models.word2vec import Word2Vec, allocate_negative_samples
from lexigrade.sources.tables import read_table
from tests.support import make_documents_df

FEATURES = np.random.default_rng(0).normal(size=(1600, 4)).astype(np.float32)
LABELS = FEATURES[:, :3].argmax(axis=1)


def numeric_gradient(loss, weights):
    return np.array(
        [
            (loss(weights + step) - loss(weights - step)) / 2e-6
            for step in np.eye(len(weights)) * 1e-6
        ]
    )


def test_word2vec_embeds_every_token_and_learns_context_similarity(spark):
    texts = [
        f"the {noun} {verb} well"
        for noun in ("cat", "dog")
        for verb in ("runs", "eats")
    ] * 2500 + ["alone", ""]
    rows = {
        row.word: row
        for row in Word2Vec(width=16, window=1)
        .fit(make_documents_df(spark, texts), "id")
        .collect()
    }
    assert (len(rows), rows["the"].n, rows["alone"].n) == (7, 10_000, 1)
    unit_vectors = {
        word: np.array(row.vector) / np.linalg.norm(row.vector)
        for word, row in rows.items()
    }
    for word, neighbour in (("cat", "dog"), ("runs", "eats")):
        assert (
            max(
                set(unit_vectors) - {word},
                key=lambda other: unit_vectors[word] @ unit_vectors[other],
            )
            == neighbour
        )
    assert Word2Vec(passes=1).fit(make_documents_df(spark, [""]), "id").isEmpty()


def test_negative_samples_follow_global_distribution_in_every_block(spark):
    """A rare word is sampled in only a few blocks, so compare totals grouped by word frequency."""
    vocab_df = spark.range(20_101).selectExpr(
        "string(id) AS word", "if(id = 0, 160000, if(id <= 100, 256, 1)) AS n"
    )
    counts_df = vocab_df.selectExpr("xxhash64(word) AS noise", "n")
    samples_df = allocate_negative_samples(vocab_df, 0.5, 4, seed=0).join(
        counts_df, "noise"
    )
    actual = {
        (block, n): total
        for block, n, total in samples_df.groupBy("block", "n").sum("tickets").collect()
    }
    expected = {
        n: 0.5 * n_words * n**0.75 / 4
        for n, n_words in ((160_000, 1), (256, 100), (1, 20_000))
    }
    assert actual == {
        (block, n): pytest.approx(expected[n], rel=0.06)
        for block in range(4)
        for n in expected
    }

"""Test exact and approximate neighbour search against brute force, with tiles small enough to split every bucket."""

import random
from collections import Counter

import numpy as np
import pytest
from lexigrade.operators import similarity
from lexigrade.sources.tables import create_local_table
from tests.support import collect_sorted_tuples

VECTORS_SCHEMA = "id bigint, gold string, term_ids array<bigint>, dfs array<bigint>, weights array<double>"


@pytest.fixture(scope="module")
def words():
    """Return unclustered vectors, the hard case for cell-based search. A third are duplicates and one is zero."""
    vectors = np.random.default_rng(0).normal(size=(600, 8))
    vectors[400:], vectors[1] = vectors[0], 0
    return {f"w{i:03}": vector for i, vector in enumerate(vectors)}


def make_embeddings_df(spark, embeddings):
    return create_local_table(
        spark,
        ((word, vector.tolist()) for word, vector in embeddings.items()),
        "word string, vector array<double>",
    )


def find_exact_neighbours(embeddings, query_word):
    cosines = {
        word: vector
        @ embeddings[query_word]
        / np.linalg.norm(vector)
        / np.linalg.norm(embeddings[query_word])
        for word, vector in embeddings.items()
        if word != query_word and vector.any()
    }
    return sorted(cosines.items(), key=lambda entry: (-round(entry[1], 9), entry[0]))[
        :10
    ]


@pytest.mark.parametrize("scan_limit", [0, 10], ids=["tiled", "scanned"])
def test_most_similar_matches_brute_force(spark, words, monkeypatch, scan_limit):
    monkeypatch.setattr(similarity, "MAX_SCANNED_PROBES", scan_limit)
    scaled = {
        word: vector * 10.0 ** (i % 5 * 80 - 160)
        for i, (word, vector) in enumerate(words.items())
    }
    rows = collect_sorted_tuples(
        similarity.most_similar(
            make_embeddings_df(spark, scaled).repartition(3),
            ["w000", "w001", "w007", "absent"],
        )
    )
    assert rows == [
        (query_word, rank, word, pytest.approx(cosine))
        for query_word in ("w000", "w007")
        for rank, (word, cosine) in enumerate(
            find_exact_neighbours(words, query_word), start=1
        )
    ]
    assert similarity.most_similar(
        make_embeddings_df(spark, words), ["absent"]
    ).isEmpty()


@pytest.mark.parametrize(
    "broadcast_centres", [4_096, 4], ids=["one_level", "two_levels"]
)
def test_approximate_search_meets_target_recall(spark, words, broadcast_centres):
    options = {
        "words_per_cell": 8,
        "tile": (64, 64),
        "broadcast_centres": broadcast_centres,
    }
    rows = collect_sorted_tuples(
        similarity.approximate_neighbours(make_embeddings_df(spark, words), **options)
    )
    top10_cutoffs = {
        word: find_exact_neighbours(words, word)[-1][1]
        for word, vector in words.items()
        if vector.any()
    }
    assert Counter(row[0] for row in rows) == dict.fromkeys(top10_cutoffs, 10)
    assert (
        np.mean([cosine >= top10_cutoffs[word] - 1e-9 for word, _, _, cosine in rows])
        >= 0.9
    )


def test_approximate_search_avoids_replication_when_probing_many_cells(
    spark, monkeypatch
):
    """With unclustered, high-dimensional vectors, a word's neighbours are spread across most cells."""
    embeddings = {
        f"w{i:04}": row
        for i, row in enumerate(np.random.default_rng(1).normal(size=(1_200, 48)))
    }
    monkeypatch.setattr(
        similarity,
        "search_buckets",
        lambda *_: pytest.fail("words were shuffled to their cells"),
    )
    options = {"words_per_cell": 8, "tile": (64, 16), "broadcast_centres": 100}
    rows = collect_sorted_tuples(
        similarity.approximate_neighbours(
            make_embeddings_df(spark, embeddings), **options
        )
    )
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in embeddings.values()]
    )
    top10_cutoffs = dict(
        zip(embeddings, np.sort(unit_vectors @ unit_vectors.T)[:, -11])
    )
    assert Counter(row[0] for row in rows) == dict.fromkeys(embeddings, 10)
    assert (
        np.mean([cosine >= top10_cutoffs[word] - 1e-9 for word, _, _, cosine in rows])
        >= 0.9
    )

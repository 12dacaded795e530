"""Check ranked search against brute-force scoring of every query-document pair."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexigrade.llm import sketch_search
from lexigrade.llm.ragged import Ragged
from lexigrade.llm.sketch_search import Bm25, QueryBatch, TopKCollector, SketchIndex
from lexigrade.sources.tables import create_local_table
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import LARGE_TABLE_CONF, session_settings

USER_COLUMN_NAMES = [
    "score",
    "rank",
    "terms",
    "sketch",
    "query",
    "id",
    "n",
    "_computed0",
    "a.b",
]


def items(spark, rows):
    return create_local_table(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize(
    "coordinates, batch_terms, settings", [(8, 2**14, {}), (0, 150, LARGE_TABLE_CONF)]
)
def test_search_handles_edge_cases_ties_and_column_collisions(
    spark, monkeypatch, coordinates, batch_terms, settings
):
    """A third of the texts are duplicates. The second case uses one-byte sketches, several batches and no broadcast."""
    monkeypatch.setattr(sketch_search, "_MERGE_FAN_IN", 2)
    duplicate = generate_text(0, 30, "abc")
    user_columns = dict.fromkeys(USER_COLUMN_NAMES, F.lit("theirs"))
    texts = [
        *[duplicate] * 60,
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000, "abc"),
        *(generate_text(seed, seed, "abC") for seed in range(110)),
    ]
    ids = [None, None, 7, 7, *range(len(texts) + 6, 10, -1)]
    queries = [
        *enumerate(
            [*EDGE_CASE_TEXTS, duplicate, generate_text(2, 300, "abc"), "unknown"]
        ),
        (None, "AB,ba"),
        (3, "cab"),
        (3, "cab"),
    ]
    with session_settings(spark, settings):
        index = SketchIndex.build(
            documents(spark, texts, ids).withColumns(user_columns),
            coordinates_per_term=coordinates,
        )
        hits = index.search(
            items(spark, queries).withColumns(user_columns),
            k=59,
            batch_terms=batch_terms,
        ).collect()
    assert Counter(map(tuple, hits)) == Counter(
        plain.rank_bm25(zip(ids, texts), queries, 59)
    )


def test_search_handles_empty_tables(spark):
    for texts, queries in (([], [(1, "one")]), (["one"], [])):
        hits_df = SketchIndex.build(documents(spark, texts)).search(
            items(spark, queries)
        )
        assert hits_df.dtypes == [
            ("item_id", "bigint"),
            ("rank", "int"),
            ("doc_id", "bigint"),
            ("score", "bigint"),
        ]
        assert not hits_df.collect()


def test_upper_bounds_hold_and_prune_most_candidates(spark, tmp_path):
    texts = [generate_text(seed, 100, "abcde") for seed in range(3_000)]
    SketchIndex.build(documents(spark, texts), str(tmp_path / "index"))
    (doc_batch,) = (
        SketchIndex.read(spark, str(tmp_path / "index"))
        .documents.toArrow()
        .combine_chunks()
        .to_batches()
    )
    terms = [sorted(set(text.encode().split()[:20])) for text in texts[:10]]
    weights = [[100 * len(term) for term in query_terms] for query_terms in terms]
    query_batch = QueryBatch.of(
        pa.table({"query": range(10), "terms": terms, "weights": weights})
    )
    exact_scores = query_batch.scores(
        *np.divmod(np.arange(30_000), 3_000), query_batch.impacts(doc_batch)
    ).reshape(10, -1)
    assert (query_batch.bounds(doc_batch["sketch"]) >= exact_scores).all()

    collector = TopKCollector(query_batch, 5)
    for start in range(0, 3_000, 1_000):
        collector.add(doc_batch.slice(start, 1_000))
    assert (
        collector.hits()["score"].to_pylist()
        == (-np.sort(-exact_scores)[:, :5]).ravel().tolist()
    )
    assert collector.n_rescored < exact_scores.size / 20


def test_impacts_do_not_overflow_on_large_corpus():
    impacts = Bm25().impacts(
        Ragged(np.array([3, 10**8 - 3]), np.array([0, 2])), 10**11, 10**14
    )
    assert impacts[0] == 3 * 10**9 // (3_000 + 20 * (50 + 50 * 10**5))

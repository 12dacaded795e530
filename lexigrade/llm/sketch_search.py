"""Exact BM25 ranking using hashed max-sketches (Bruch, Nardini, Ingber and Liberty, 2023).

A term's *impact* is its saturated, length-normalised frequency in a document. Each term hashes to a few coordinates of
the document's *sketch*, and each coordinate stores the maximum impact hashed to it. The minimum over a term's
coordinates is therefore at least its impact, so lookups alone give an upper bound on any query's score. Each task
rescores its documents in descending order of upper bound, until no bound reaches its current ``k``-th best score.

The index is written without shuffling the documents, and queries are broadcast in batches of bounded size. Only
each task's top hits are shuffled, so neither frequent terms nor duplicate documents create hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.llm.columns import utf8_bytes, with_computed_columns
from lexigrade.llm.ragged import (
    Ragged,
    Words,
    byte_class,
    chunks,
    expand_ranges,
    lengths_to_offsets,
    row_numbers,
    row_sizes,
)
from lexigrade.operators.joins import lookup_join
from lexigrade.operators.ordering import top_k, with_offset
from lexigrade.runtime.storage import materialize, scratch_folder

_TERM_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Impacts are in millionths. Sketches round them up to a whole number of steps, which fits in one byte.
_QUANTIZATION_STEP = math.ceil(10**6 / 255)
_N_HASHES = 3

# Document blocks are sized so that their lookups for a whole query batch stay within this limit.
_LOOKUPS_PER_BATCH = 2**22

# Approximate maximum number of upstream tasks whose hits a single task merges for one query.
_MERGE_FAN_IN = 1_024

# Bytes of terms over which a task pre-aggregates document frequencies before emitting them.
_COUNT_BATCH_SIZE = 2**23

_SEPARATOR, _IMPACT = b" ", "<i4"
_INDEX_SCHEMA = "doc_id bigint, sketch binary, terms binary, impacts binary"
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so ranks do not depend on summation order. ``k1`` is in tenths and ``b`` in hundredths."""

    k1: int = 20
    b: int = 50

    def impacts(self, counts: Ragged, n_documents: int, n_terms: int) -> np.ndarray:
        """Compute impacts from each document's term counts. ``n_terms`` is the total token count of the corpus."""
        doc_lengths = np.diff(
            lengths_to_offsets(counts.values)[counts.offsets]
        ).tolist()
        # Use Python integers because document length times corpus size can overflow 64 bits.
        norms = np.array(
            [
                100 - self.b + self.b * n * n_documents // max(n_terms, 1)
                for n in doc_lengths
            ],
            np.int64,
        )
        return (
            10**9
            * counts.values
            // (1000 * counts.values + self.k1 * np.repeat(norms, counts.lengths))
        )


@dataclass(frozen=True)
class SketchIndex:
    """A stored table of each document's ``sketch``, distinct ``terms`` and their ``impacts``.

    Terms are space-delimited and impacts are packed as little-endian 32-bit integers, so Spark writes, reads and
    transfers three values per document instead of two per term.
    """

    documents: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        scoring: Bm25 = Bm25(),
        coordinates_per_term: int = 8,
        key: str = "doc_id",
        text: str = "text",
    ) -> "SketchIndex":
        """Build a full-text index at ``path``, which must not exist and defaults to a folder on shared storage.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Texts that are
        null or have no terms are skipped. Ids are integers; duplicate rows are counted and returned separately. Sketch
        size scales with the text, so bounds are as tight for very long texts as for short ones. Lowering
        ``coordinates_per_term`` saves space at the cost of more rescoring, without changing the results.
        """

        def count_terms(chunk: pa.Array) -> dict:
            return {"n": np.diff(_tokenize(chunk).offsets)}

        def index_texts(chunk: pa.Array) -> dict:
            terms, counts = _term_counts(chunk)
            impacts = Ragged(
                scoring.impacts(counts, n_documents, n_terms), counts.offsets
            )
            hashes = _hash_terms(terms.dictionary)[:, terms.indices.to_numpy()]
            term_lists = pa.ListArray.from_arrays(
                counts.offsets, terms.dictionary_decode()
            )
            return {
                "sketch": fold(hashes, impacts, coordinates_per_term).to_binary(),
                "terms": pc.binary_join(term_lists, _SEPARATOR),
                "impacts": Ragged(
                    impacts.values.astype(_IMPACT), impacts.offsets
                ).to_binary(),
            }

        spark = documents.sparkSession
        texts = documents.select(
            F.col(key).cast("long").alias("doc_id"), utf8_bytes(text).alias("text")
        )
        doc_lengths = with_computed_columns(
            texts, count_terms, "n bigint", F.col("text")
        )
        n_documents, n_terms = doc_lengths.agg(
            F.count_if(F.col("n") > 0), F.zeroifnull(F.sum("n"))
        ).first()
        indexed = with_computed_columns(
            texts, index_texts, _INDEX_SCHEMA.partition(", ")[2], F.col("text")
        ).drop("text")
        path = path or scratch_folder(spark, "sketch-index")
        indexed.filter(F.length("terms") > 0).write.parquet(path, compression="zstd")
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SketchIndex":
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int = 50,
        batch_terms: int = 2**14,
        key: str = "item_id",
        text: str = "text",
    ) -> DataFrame:
        """Return each query's top ``k`` positive-scoring documents as query id, 1-based ``rank``, ``doc_id`` and ``score``.

        Query terms are deduplicated, and rows with the same id (including null) form one query. A query with no
        indexed terms returns no rows. Ties are broken by ascending ``doc_id``, nulls last. The index is scanned once
        per ``batch_terms`` query terms; a longer query is not split across batches.
        """
        weighted = self._weighted(
            queries.select(F.col(key).alias("id"), utf8_bytes(text).alias("text"))
        )
        numbered = materialize(with_offset(weighted, ["id"], "n_terms", "query"))
        max_offset = numbered.agg(F.max("query")).first()[0] or 0
        hits_path = scratch_folder(queries.sparkSession, "hits")
        for start in range(0, max_offset + 1, batch_terms):
            batch = numbered.filter(
                F.col("query").between(start, start + batch_terms - 1)
            ).drop("id")
            self._best(QueryBatch.of(batch.toArrow()), k).write.mode("append").parquet(
                hits_path
            )
        hits = lookup_join(
            queries.sparkSession.read.parquet(hits_path),
            numbered.select("query", "id"),
            "query",
            "inner",
        )
        return hits.select(F.col("id").alias(key), "rank", "doc_id", "score")

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return, per query ``id``, the ``terms`` that can contribute to a score and their IDF ``weights``."""

        def extract_terms(chunk: pa.Array) -> dict:
            terms, counts = _term_counts(chunk)
            return {
                "terms": pa.ListArray.from_arrays(
                    counts.offsets, terms.dictionary_decode()
                )
            }

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in chunks(batch["terms"], _COUNT_BATCH_SIZE):
                    terms = pc.split_pattern(
                        batch["terms"][row_slice], _SEPARATOR
                    ).flatten()
                    yield pa.record_batch(terms.value_counts().flatten(), ["term", "n"])

        tokenized = with_computed_columns(
            queries, extract_terms, "terms array<binary>", F.col("text")
        )
        query_terms = materialize(
            tokenized.select("id", F.explode("terms").alias("term")).distinct()
        )
        query_term_counts = materialize(
            query_terms.groupBy("term").agg(F.count("*").alias("uses"))
        )
        partial_counts = self.documents.select("terms").mapInArrow(
            count_doc_frequencies, "term binary, n bigint"
        )
        counts_by_term = lookup_join(
            partial_counts, query_term_counts, "term", "inner"
        ).groupBy("term", "uses")
        idf = F.floor(
            1000 * F.log((2.0 * self.documents.count() + 2) / (2 * F.sum("n") + 1))
        )
        weights = materialize(
            counts_by_term.agg(idf.alias("weight")).filter(F.col("weight") > 0)
        )
        entries = F.collect_list(F.struct("term", "weight"))
        aggregations = (
            entries["term"].alias("terms"),
            entries["weight"].alias("weights"),
            F.count("*").alias("n_terms"),
        )
        return (
            lookup_join(query_terms, weights, "term", "inner", demand="uses")
            .groupBy("id")
            .agg(*aggregations)
        )

    def _best(self, batch: "QueryBatch", k: int) -> DataFrame:
        broadcast_batch = self.documents.sparkSession.sparkContext.broadcast(
            vars(batch)
        )

        def search_partition(
            document_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            collector = TopKCollector(QueryBatch(**broadcast_batch.value), k)
            block_size = max(
                1, _LOOKUPS_PER_BATCH // max(len(collector.batch.weights), 1)
            )
            for documents in document_batches:
                for start in range(0, len(documents), block_size):
                    collector.add(documents.slice(start, block_size))
            yield from collector.hits().to_batches()

        hits = self.documents.mapInArrow(search_partition, _HITS_SCHEMA)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        n_buckets = len(self.documents.inputFiles())
        while (n_buckets := math.ceil(n_buckets / _MERGE_FAN_IN)) > 1:
            salted_key = F.struct(
                "query", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets))
            )
            hits = top_k(hits.withColumn("lane", salted_key), "lane", order, k).drop(
                "lane", "place"
            )
        return top_k(hits, "query", order, k, "rank")


@dataclass(frozen=True)
class QueryBatch:
    """Queries in CSR layout: query ``i`` starts at ``offsets[i]`` in ``places`` (indices into ``terms``) and ``weights``."""

    numbers: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    terms: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table) -> "QueryBatch":
        terms, weights = (
            queries[name].combine_chunks() for name in ("terms", "weights")
        )
        encoded = terms.flatten().dictionary_encode()
        entries = (
            lengths_to_offsets(row_sizes(terms)),
            encoded.indices.to_numpy(),
            weights.flatten().to_numpy(),
        )
        return cls(
            queries["query"].to_numpy(),
            *entries,
            encoded.dictionary,
            _hash_terms(encoded.dictionary),
        )

    def bounds(self, sketches: pa.Array) -> np.ndarray:
        """Compute an upper bound on the score of every query-document pair."""
        widths = row_sizes(sketches)
        quantized = np.empty((len(sketches), len(self.terms)), np.uint8)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            maxima = Ragged.of(sketches.take(rows)).values.reshape(-1, width)
            quantized[rows] = maxima.take(self.hashes & (width - 1), axis=1).min(axis=1)
        return (
            _QUANTIZATION_STEP
            * np.add.reduceat(
                quantized.take(self.places, axis=1) * self.weights,
                self.offsets[:-1],
                axis=1,
            ).T
        )

    def impacts(self, documents: pa.RecordBatch) -> np.ndarray:
        """Return the exact impact of every distinct query term in each document."""
        terms = pc.split_pattern(documents["terms"], _SEPARATOR)
        term_indices = pc.index_in(terms.flatten(), self.terms).fill_null(-1).to_numpy()
        stored_impacts = Ragged.of(documents["impacts"]).values.view(_IMPACT)
        is_query_term = term_indices >= 0
        impacts = np.zeros((len(documents), len(self.terms)), np.int32)
        impacts[
            terms.value_parent_indices().to_numpy()[is_query_term],
            term_indices[is_query_term],
        ] = stored_impacts[is_query_term]
        return impacts

    def scores(
        self, queries: np.ndarray, rows: np.ndarray, impacts: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each given pair of a query and a row of ``impacts``."""
        query_lengths = np.diff(self.offsets)[queries]
        entries = expand_ranges(self.offsets[queries], self.offsets[queries + 1])
        term_scores = (
            impacts[np.repeat(rows, query_lengths), self.places[entries]]
            * self.weights[entries]
        )
        return np.add.reduceat(term_scores, lengths_to_offsets(query_lengths)[:-1])


class TopKCollector:
    """Tracks one task's top ``k`` hits per query. A query's threshold is the minimum score that can still qualify."""

    def __init__(self, batch: QueryBatch, k: int) -> None:
        self.batch, self.k, self.n_rescored = batch, k, 0
        self.thresholds = np.ones(len(batch.numbers), np.int64)
        self._kept = pa.table(
            dict.fromkeys(("query", "doc_id", "score"), np.empty(0, np.int64))
        )

    def add(self, documents: pa.RecordBatch) -> None:
        """Rescore for all queries by descending upper bound, in rounds of doubling size, until no bound meets its threshold."""
        bounds = self.batch.bounds(documents["sketch"])
        candidates = np.flatnonzero((bounds >= self.thresholds[:, None]).any(axis=0))
        documents = documents.drop_columns("sketch").take(candidates)
        bounds = bounds[:, candidates]
        impacts = self.batch.impacts(documents)
        order = np.argsort(-bounds, axis=1)
        sorted_bounds = np.take_along_axis(bounds, order, axis=1)
        start = 0
        stop = self.k
        while (
            meets_threshold := sorted_bounds[:, start:stop] >= self.thresholds[:, None]
        ).any():
            queries, positions = np.nonzero(meets_threshold)
            rows = order[queries, start + positions]
            self._offer(
                queries,
                documents["doc_id"].take(rows),
                self.batch.scores(queries, rows, impacts),
            )
            start, stop = stop, 2 * stop

    def hits(self) -> pa.Table:
        return self._kept.set_column(
            0, "query", [self.batch.numbers[self._kept["query"].to_numpy()]]
        )

    def _offer(self, queries: np.ndarray, ids: pa.Array, scores: np.ndarray) -> None:
        self.n_rescored += len(scores)
        candidates = pa.table([queries, ids, scores], schema=self._kept.schema).filter(
            scores >= self.thresholds[queries]
        )
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        merged = (
            pa.concat_tables([self._kept, candidates])
            .combine_chunks()
            .sort_by(sort_keys)
        )
        query_indices = merged["query"].to_numpy()
        ranks = np.arange(1, len(query_indices) + 1) - np.searchsorted(
            query_indices, query_indices
        )
        self.thresholds[query_indices[ranks == self.k]] = merged["score"].to_numpy()[
            ranks == self.k
        ]
        self._kept = merged.filter(ranks <= self.k)


def fold(hashes: np.ndarray, impacts: Ragged, coordinates_per_term: int) -> Ragged:
    """Build each document's max-sketch, rounding its width up to a power of two."""
    widths = 2 ** np.ceil(
        np.log2(np.maximum(coordinates_per_term * impacts.lengths, 1))
    ).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    rows = row_numbers(impacts.offsets)
    maxima = np.zeros(offsets[-1], np.uint8)
    quantized = (-(-impacts.values // _QUANTIZATION_STEP)).astype(np.uint8)
    for term_hashes in hashes:
        np.maximum.at(
            maxima, offsets[rows] + (term_hashes & (widths[rows] - 1)), quantized
        )
    return Ragged(maxima, offsets)


def _tokenize(chunk: pa.Array) -> Words:
    texts = Ragged.of(chunk)
    return Words.of(Ragged(_LOWER_CASE[texts.values], texts.offsets), _TERM_BYTES)


def _term_counts(chunk: pa.Array) -> tuple[pa.DictionaryArray, Ragged]:
    """Return each text's distinct terms, concatenated in row order, and their term frequencies."""
    words = _tokenize(chunk)
    encoded = words.strings().dictionary_encode()
    pairs, counts = np.unique(
        row_numbers(words.offsets) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(chunk) + 1))
    return pa.DictionaryArray.from_arrays(
        pairs.astype(np.int32), encoded.dictionary
    ), Ragged(counts, offsets)


def _hash_terms(terms: pa.Array) -> np.ndarray:
    """Return one row per hash function by double hashing on the halves of a 64-bit hash (Kirsch and Mitzenmacher, 2006)."""
    base_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(terms),
    )
    low, high = base_hashes.view(np.uint32).reshape(-1, 2).T.astype(np.int64)
    return low + np.arange(_N_HASHES)[:, None] * (high | 1)

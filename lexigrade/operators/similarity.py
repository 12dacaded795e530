"""Nearest-neighbour search over word vectors by cosine similarity. Zero vectors have no direction and are excluded."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.arrays import literal_array, seeded_uniform
from lexigrade.operators.block_scan import contenders, scan_blocks
from lexigrade.operators.bucket_search import (
    DECIMALS,
    TILE,
    least_per_row,
    search_buckets,
)
from lexigrade.operators.ordering import top_k
from lexigrade.runtime.blocks import Block, Blocks, as_matrix
from lexigrade.runtime.partitioning import run_concurrently
from lexigrade.runtime.storage import materialize

# Up to this many query words are shipped in the task closure for a full scan; larger sets use a tiled search.
MAX_SCANNED_PROBES = 1_000

# At most BROADCAST_CENTRES centroids are shipped to tasks. Beyond that, cells are subdivided using a centroid table.
WORDS_PER_CELL, BROADCAST_CENTRES = 256, 4_096
SAMPLE_PER_CELL = 32
CALIBRATION_WORDS = 300

# The second index level shuffles a copy of each query to every cell it searches, so it is only used up to this limit.
MAX_SHUFFLED_CELLS_PER_QUERY = 24

# Approximate number of vector elements per query block and per cell block.
_QUERY_VALUES, _CELL_VALUES = 2**19, 2**21

_PAIRS_SCHEMA = "id string, neighbour string, similarity double"


def most_similar(
    dictionary: DataFrame, probes: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each probe word in the dictionary, excluding the word itself."""
    words = _nonzero_vectors(dictionary)
    queries = words.filter(F.col("id").isin(list(probes)))
    if len(probes) <= MAX_SCANNED_PROBES:
        pairs = _brute_force_search(words, queries.toArrow(), k)
    else:
        single_bucket = {"bucket": F.lit(0)}
        pairs = _search_neighbours(
            queries.withColumns(single_bucket),
            words.withColumns(single_bucket),
            k,
            TILE,
        )
    return _rank_neighbours(pairs, k).select(
        F.col("id").alias("probe"),
        "place",
        F.col("neighbour").alias("word"),
        "similarity",
    )


def approximate_neighbours(
    dictionary: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    words_per_cell: int = WORDS_PER_CELL,
    tile: tuple[int, int] = TILE,
    seed: int = 0,
    broadcast_centres: int = BROADCAST_CENTRES,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours for every word, at roughly the target ``recall``.

    Uses an inverted file (IVF) index: each word is assigned to the cell of its nearest k-means centroid, and each
    query searches only its nearest cells. The number of cells to search is calibrated against brute-force results
    for a sample of words. The cell count grows with the dictionary. Beyond ``broadcast_centres`` cells a second
    level is added, provided the words cluster well enough that each query needs to search only a few cells.
    """
    words = _nonzero_vectors(dictionary)
    # Among words with identical vectors, only the first k + 1 can ever be returned as neighbours.
    candidates = materialize(top_k(words, "vector", ["id"], k + 1).drop("place"))
    n_candidates = candidates.count()
    n_cells = min(n_candidates // words_per_cell, broadcast_centres)
    if n_cells < 2:
        pairs = _search_neighbours(
            *(df.withColumn("bucket", F.lit(0)) for df in (words, candidates)), k, tile
        )
    else:
        needs_second_level = n_candidates // words_per_cell > n_cells
        sample = candidates.filter(
            seeded_uniform(seed, "id") < SAMPLE_PER_CELL * n_cells / n_candidates
        )
        centres = _fit_centroids(sample, n_cells, seed)
        indexed = materialize(
            candidates.withColumn("bucket", _nearest_cell_udf(centres)("vector"))
        )
        probes = (
            indexed.orderBy(F.xxhash64(F.lit(seed + 1), "id"))
            .limit(CALIBRATION_WORDS)
            .toArrow()
        )
        ground_truth = materialize(
            _rank_neighbours(_brute_force_search(indexed, probes, k), k).select(
                "id", "neighbour"
            )
        )
        n_search_cells = _cells_needed_for_recall(
            indexed,
            centres,
            probes,
            ground_truth,
            math.sqrt(recall) if needs_second_level else recall,
        )
        sizes = _cell_sizes(indexed, centres)
        subdivided = None
        cutoff_fn = partial(
            _similarity_cutoff, count=n_search_cells, sizes=sizes, min_words=k + 1
        )
        if needs_second_level and n_search_cells <= MAX_SHUFFLED_CELLS_PER_QUERY:
            query_cells = materialize(
                words.withColumn(
                    "cells", _candidate_cells_udf(centres, cutoff_fn)("vector")
                )
            )
            queries = query_cells.select(
                "id", "vector", F.explode("cells").alias("bucket")
            )
            is_centre = seeded_uniform(seed + 2, "id") < 1 / words_per_cell
            subdivided = _subdivide_cells(
                words, queries, indexed, is_centre, ground_truth, k, recall, tile
            )
        pairs = (
            _search_neighbours(*subdivided, k, tile)
            if subdivided
            else _scan_cells(words, indexed, centres, sizes, cutoff_fn, k, tile)
        )
    nearest = _rank_neighbours(pairs, k)
    return nearest.select(F.col("id").alias("word"), "neighbour", "place", "similarity")


def _nonzero_vectors(dictionary: DataFrame) -> DataFrame:
    is_nonzero = (F.array_max("vector") != 0) | (F.array_min("vector") != 0)
    return dictionary.filter(is_nonzero).select(F.col("word").alias("id"), "vector")


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return _best(pairs.filter(F.col("id") != F.col("neighbour")), k)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(
        pairs,
        "id",
        [F.desc(F.rint(F.col("similarity") * 10**DECIMALS)), "neighbour"],
        k,
    )


def _search_neighbours(
    queries: DataFrame, words: DataFrame, k: int, tile: tuple[int, int]
) -> DataFrame:
    return search_buckets(
        queries,
        words,
        lambda query_tile, word_tile: _nearest_candidates(query_tile, word_tile, k),
        _PAIRS_SCHEMA,
        tile,
    )


def _brute_force_search(words: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest_candidates(
                probes, pa.Table.from_batches([batch]), k
            ).to_batches()

    return words.select("id", "vector").mapInArrow(search_batches, _PAIRS_SCHEMA)


def _nearest_candidates(queries: pa.Table, words: pa.Table, k: int) -> pa.Table:
    """Return the ``k + 1`` nearest words per query, since one of them may be the query itself."""
    words = words.sort_by("id")
    similarities = np.zeros((len(queries), len(words)))
    if similarities.size:
        similarities = np.clip(
            _l2_normalize(queries["vector"]) @ _l2_normalize(words["vector"]).T, -1, 1
        )
    rows, columns = least_per_row(-similarities, k + 1)
    pairs = {
        "id": queries["id"].take(rows),
        "neighbour": words["id"].take(columns),
        "similarity": similarities[rows, columns],
    }
    return pa.table(pairs)


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors, len(vectors[0]))
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_centroids(sample: DataFrame, count: int, seed: int) -> np.ndarray:
    kmeans = KMeans(
        k=count, distanceMeasure="cosine", initMode="random", maxIter=4, seed=seed
    )
    return np.array(
        kmeans.fit(
            sample.select(array_to_vector("vector").alias("features"))
        ).clusterCenters()
    )


def _cell_sizes(indexed: DataFrame, centres: np.ndarray) -> np.ndarray:
    sizes = dict(indexed.groupBy("bucket").count().collect())
    return np.array([sizes.get(cell, 0) for cell in range(len(centres))])


def _nearest_cell_udf(centres: np.ndarray) -> Callable[[str], Column]:
    return _centroid_similarity_udf(
        centres, "int", lambda closeness: pa.array(closeness.argmax(axis=1), pa.int32())
    )


def _similarity_cutoff(
    closeness: np.ndarray, count: int, sizes: np.ndarray, min_words: int
) -> np.ndarray:
    """Return each vector's similarity cutoff for its ``count`` nearest cells, lowered as needed to cover ``min_words``."""
    cutoffs = np.partition(closeness, -count, axis=1)[:, -count]
    for row in np.flatnonzero((closeness >= cutoffs[:, None]) @ sizes < min_words):
        order = np.argsort(-closeness[row])
        cutoffs[row] = closeness[
            row, order[np.cumsum(sizes[order]) - sizes[order] < min_words][-1]
        ]
    # Allow for floating-point differences when the similarities are recomputed during the cell scan.
    return cutoffs - 1e-12


def _candidate_cells_udf(
    centres: np.ndarray, reach: Callable[[np.ndarray], np.ndarray]
) -> Callable[[str], Column]:
    def select_cells(closeness: np.ndarray) -> pa.Array:
        is_selected = closeness >= reach(closeness)[:, None]
        offsets = np.append(0, np.cumsum(is_selected.sum(axis=1)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.nonzero(is_selected)[1].astype(np.int32)
        )

    return _centroid_similarity_udf(centres, "array<int>", select_cells)


def _scan_cells(
    words: DataFrame,
    indexed: DataFrame,
    centres: np.ndarray,
    sizes: np.ndarray,
    reach: Callable[[np.ndarray], np.ndarray],
    k: int,
    tile: tuple[int, int],
) -> DataFrame:
    """Search the cells that meet each word's similarity cutoff (``reach``), without replicating the word per cell."""

    def build_query_block(table: pa.Table) -> Block:
        vectors = _l2_normalize(table["vector"])
        cutoffs = [
            reach(batch @ centres.T)
            for batch in np.split(vectors, range(256, len(vectors), 256))
        ]
        return {
            "ids": table["id"].combine_chunks(),
            "vectors": vectors,
            "reach": np.concatenate(cutoffs),
        }

    def build_cell_block(table: pa.Table) -> Block:
        cell_ids, starts = np.unique(table["bucket"].to_numpy(), return_index=True)
        cell_metadata = {
            "centres": centres[cell_ids],
            "bounds": np.append(starts, len(table)),
        }
        return cell_metadata | {
            "ids": table["id"].combine_chunks(),
            "vectors": _l2_normalize(table["vector"]),
        }

    def search_block(
        query_block: Block, cell_block: Block, thresholds: np.ndarray
    ) -> pa.Table:
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        search_mask = (
            cell_block["centres"] @ query_block["vectors"].T >= query_block["reach"]
        )
        for query_rows, (start, stop) in zip(
            map(np.flatnonzero, search_mask), pairwise(cell_block["bounds"])
        ):
            batch_size = max(1, tile[0] * tile[1] // (stop - start))
            for batch_rows in (
                query_rows[offset : offset + batch_size]
                for offset in range(0, len(query_rows), batch_size)
            ):
                similarities = (
                    query_block["vectors"][batch_rows]
                    @ cell_block["vectors"][start:stop].T
                )
                batch_thresholds = thresholds[batch_rows]
                rows, columns = contenders(
                    similarities, batch_thresholds, k + 1, 2 * 10.0**-DECIMALS
                )
                # A threshold cannot prune tied candidates, so fall back to an exact top-k selection.
                if len(rows) > 4 * (k + 1) * len(batch_rows):
                    rows, columns = least_per_row(-np.clip(similarities, -1, 1), k + 1)
                thresholds[batch_rows] = batch_thresholds
                matches.append(
                    (
                        batch_rows[rows],
                        start + columns,
                        np.clip(similarities[rows, columns], -1, 1),
                    )
                )
        rows, columns, similarities = map(np.concatenate, zip(*matches))
        meets_threshold = similarities >= thresholds[rows]
        return pa.table(
            {
                "row": rows[meets_threshold],
                "neighbour": cell_block["ids"].take(columns[meets_threshold]),
                "similarity": similarities[meets_threshold],
            }
        )

    # Keep each cell in one block, except for oversized cells, which are salted across several.
    n_salts = F.get(
        literal_array(np.ceil(sizes / tile[1]).astype(int).tolist(), "int"), "bucket"
    )
    salted = indexed.withColumn(
        "piece", F.col("bucket") + F.pmod(F.xxhash64("id"), n_salts)
    )
    n_dims = centres.shape[1]
    n_cores = words.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(math.ceil(words.count() * n_dims / _QUERY_VALUES), n_cores)
    n_cell_blocks = math.ceil(sizes.sum() * n_dims / _CELL_VALUES)
    query_blocks, cell_blocks = run_concurrently(
        words.sparkSession,
        lambda: Blocks.pack(words, ["id"], n_query_blocks, build_query_block),
        lambda: Blocks.pack(
            salted, ["bucket", "id"], n_cell_blocks, build_cell_block, by="piece"
        ),
    )
    return scan_blocks(
        query_blocks, cell_blocks, search_block, np.negative, k + 1, _PAIRS_SCHEMA
    )


def _centroid_similarity_udf(
    centres: np.ndarray,
    result_type: str,
    select_cells: Callable[[np.ndarray], pa.Array],
) -> Callable[[str], Column]:
    """Build a UDF that applies ``select_cells`` to the vector-to-centroid cosine similarities, in small batches."""

    @F.arrow_udf(result_type)
    def assign_cells(vectors: pa.Array) -> pa.Array:
        batches = (vectors.slice(start, 256) for start in range(0, len(vectors), 256))
        return pa.concat_arrays(
            [select_cells(_l2_normalize(batch) @ centres.T) for batch in batches]
        )

    return assign_cells


def _cells_needed_for_recall(
    indexed: DataFrame,
    centres: np.ndarray,
    probes: pa.Table,
    ground_truth: DataFrame,
    recall: float,
) -> int:
    """Return the number of cells the calibration queries must search to reach the target ``recall``."""
    neighbour_buckets = _true_neighbour_buckets(indexed, ground_truth).toArrow()
    similarities = _l2_normalize(probes["vector"]) @ centres.T
    cell_ranks = np.argsort(np.argsort(-similarities, axis=1), axis=1) + 1
    neighbour_cell_ranks = cell_ranks[
        pc.index_in(neighbour_buckets["id"], probes["id"]).to_numpy(),
        neighbour_buckets["bucket"].to_numpy(),
    ]
    return int(np.quantile(neighbour_cell_ranks, recall, method="higher"))


def _true_neighbour_buckets(indexed: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Look up the ``bucket`` of each true neighbour. The calibration set is small enough to broadcast."""
    return indexed.select(F.col("id").alias("neighbour"), "bucket").join(
        F.broadcast(ground_truth), "neighbour"
    )


def _subdivide_cells(
    words: DataFrame,
    queries: DataFrame,
    indexed: DataFrame,
    is_centre: Column,
    ground_truth: DataFrame,
    k: int,
    recall: float,
    tile: tuple[int, int],
) -> tuple[DataFrame, DataFrame] | None:
    """Reassign the queries and indexed words to subcells, centred on sampled words plus each cell's first word.

    Return ``None`` if a query would have to search too many subcells to reach the target ``recall``.
    """
    centres = materialize(
        indexed.filter(is_centre)
        .union(top_k(indexed, "bucket", ["id"], 1).drop("place"))
        .distinct()
    )

    def find_nearest_cells(df: DataFrame, count: int) -> DataFrame:
        return _best(_search_neighbours(df, centres, count, tile), count).select(
            "id", F.xxhash64("neighbour").alias("bucket")
        )

    reindexed = materialize(
        indexed.drop("bucket").join(find_nearest_cells(indexed, 1), "id")
    )
    probes = materialize(queries.join(F.broadcast(ground_truth), "id", "left_semi"))
    neighbour_buckets = materialize(_true_neighbour_buckets(reindexed, ground_truth))
    n_centres = centres.count()
    target_hits = recall * ground_truth.count()
    n_search_cells = k + 1
    while (
        n_search_cells < n_centres
        and find_nearest_cells(probes, n_search_cells)
        .join(neighbour_buckets, ["id", "bucket"])
        .count()
        < target_hits
    ):
        if (n_search_cells := 2 * n_search_cells) > MAX_SHUFFLED_CELLS_PER_QUERY:
            return None
    return (
        words.join(materialize(find_nearest_cells(queries, n_search_cells)), "id"),
        reindexed,
    )

"""Near-duplicate detection using SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of ``radius + 1`` bits, and each non-zero vector ``v`` defines a mask of
the positions whose vector has an odd dot product with ``v``. For any ``radius`` vectors, some ``v`` is orthogonal to
all of them, so two fingerprints within the radius match under at least one mask and there are no false negatives.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.arrays import literal_array
from lexigrade.llm.columns import unique_column_name, utf8_bytes, with_computed_columns
from lexigrade.llm.components import connected_components, find_local_roots
from lexigrade.llm.joins import skewed_join
from lexigrade.llm.ragged import Ragged, row_numbers
from lexigrade.runtime.partitioning import repartition_by_document
from lexigrade.runtime.storage import Checkpoint, materialize

SHINGLE_SEED = 42

_SLICE_BYTES = 2**20
_SPACE_OR_END_PATTERN = re.compile(rb"\s|\Z")
_BUCKET_KEY = ["mask", "masked"]
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprint(
    documents: DataFrame, shingle: int = 3, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` column: the bitwise majority of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle`` words is
    a single shingle, and a text that is null or has no words gets fingerprint 0. Tied bits are 0. Very long texts are
    hashed in overlapping slices, which does not change the result.
    """

    def compute_fingerprints(chunk: pa.Array) -> dict:
        packed = b"".join(
            _fingerprint(text_bytes, shingle) for text_bytes in chunk.to_pylist()
        )
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return with_computed_columns(
        documents, compute_fingerprints, "fingerprint bigint", utf8_bytes(text)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    bucket_size: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with only its id, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the minimum id in the connected
    component. Texts with no words are grouped normally. Null ids are too, but label a component only if all its ids are null.
    """
    fingerprinted = with_fingerprint(documents.select(key, text), shingle, text)
    fingerprints = Checkpoint(
        fingerprinted.select(F.col(key).alias("id"), "fingerprint")
    ).rows
    distinct = Checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    ).rows
    roots = connected_components(
        find_spanning_edges(distinct, radius, bucket_size)
    ).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = skewed_join(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return skewed_join(fingerprints, labelled, "fingerprint").select(
        F.col("id").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id per near-duplicate group, breaking ties arbitrarily. Columns are unchanged."""
    # Ids may be duplicated or null, so identify each row by its id and a hash of its text.
    row_key = unique_column_name(documents, "row")
    key_struct = F.struct(
        F.isnull(key).alias("nameless"),
        F.col(key).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )
    keyed = documents.withColumn(row_key, key_struct)
    groups = find_near_duplicate_groups(keyed, shingle, radius, key=row_key, text=text)
    count_col = unique_column_name(keyed, "copies")
    canonical = materialize(
        groups.filter(F.col(row_key) == F.col("component_id"))
        .groupBy(row_key)
        .count()
        .toDF(row_key, count_col)
    )
    deduped = skewed_join(keyed, canonical, row_key, "inner")
    if not canonical.filter(F.col(count_col) > 1).isEmpty():
        deduped = deduped.filter(F.col(count_col) == 1).unionByName(
            deduped.filter(F.col(count_col) > 1).dropDuplicates([row_key])
        )
    return deduped.drop(row_key, count_col)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``radius`` of its unset bits are all excluded by some mask."""
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    # Put the unit vectors first so that every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    assigned = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        base_mask
        | sum(
            1 << bit for bit, bit_vec in assigned if (bit_vec & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints that give the same components as all pairs within ``radius``.

    A bucket with more than ``bucket_size`` fingerprints is split repeatedly using covering masks over its unmasked bits,
    until it fits or so few unmasked bits remain that it cannot be large.
    """
    pending, masks, buckets = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        mask_families = (
            [_to_signed_int64(child) for child in covering_masks(radius, mask % 2**64)]
            for mask in masks
        )
        child_masks = F.map_from_arrays(
            literal_array(masks, "bigint"),
            literal_array(mask_families, "array<bigint>"),
        )
        bucketed = repartition_by_document(pending, "fingerprint").select(
            "fingerprint", F.explode(child_masks[F.col("mask")])
        )
        bucketed = bucketed.toDF("fingerprint", "mask").withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        can_split = 64 - F.bit_count("mask") > radius
        bucket_counts = bucketed.groupBy(*_BUCKET_KEY).count()
        oversized = Checkpoint(
            bucket_counts.filter((F.col("count") > bucket_size) & can_split)
        ).rows
        if masks := [row.mask for row in oversized.select("mask").distinct().collect()]:
            flagged = Checkpoint(skewed_join(bucketed, oversized, _BUCKET_KEY)).rows
            bucketed = flagged.filter(F.isnull("count"))
            pending = flagged.filter(F.isnotnull("count"))
        buckets.append(
            bucketed.groupBy(*_BUCKET_KEY).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )
    candidate_buckets = (
        reduce(DataFrame.unionByName, buckets)
        .filter(F.size("members") > 1)
        .select("members")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _spanning_forest(Ragged.of(batch["members"]), radius)

    return candidate_buckets.mapInArrow(build_edges, "a bigint, b bigint")


def _spanning_forest(buckets: Ragged, radius: int) -> pa.RecordBatch:
    """Compare fingerprints within each bucket and return one edge per non-root fingerprint instead of all matching pairs."""
    fingerprints, nodes = np.unique(buckets.values, return_inverse=True)
    bits = buckets.values.view(np.uint64)
    bucket_ends = buckets.offsets[row_numbers(buckets.offsets) + 1]
    roots = np.arange(len(fingerprints))
    positions = np.arange(len(bits))
    shift = 1
    while len(positions := positions[positions + shift < bucket_ends[positions]]):
        matches = positions[
            np.bitwise_count(bits[positions] ^ bits[positions + shift]) <= radius
        ]
        left = roots[nodes[matches]]
        right = roots[nodes[matches + shift]]
        if (left != right).any():
            roots = find_local_roots(len(fingerprints), left, right)[roots]
        shift += 1
    is_non_root = fingerprints[roots] != fingerprints
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def _fingerprint(text_bytes: bytes, shingle: int) -> bytes:
    byte_counts, words, n_words, stop = np.zeros((8, 256)), [], 0, 0
    while stop < len(text_bytes):
        start = stop
        stop = _SPACE_OR_END_PATTERN.search(text_bytes, stop + _SLICE_BYTES).end()
        new_words = text_bytes[start:stop].lower().split()
        words, n_words = words[
            max(len(words) - shingle + 1, 0) :
        ] + new_words, n_words + len(new_words)
        size = shingle if stop < len(text_bytes) else min(shingle, n_words)
        shingles = map(b" ".join, zip(*(words[shift:] for shift in range(size))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        byte_counts += [
            np.bincount(column, minlength=256)
            for column in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    return np.packbits(
        2 * (byte_counts @ _BYTE_BITS) > byte_counts[0].sum(), bitorder="little"
    ).tobytes()


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)

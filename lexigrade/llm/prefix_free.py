"""Exact substring deduplication using suffix arrays built by prefix-free parsing (Boucher et al., 2019).

Text is split into phrases at *triggers*, short strings selected by a rolling hash threshold; adjacent phrases overlap
by one trigger. As a result, no phrase suffix longer than a trigger is a proper prefix of another, except at the end of
a text. Text suffixes can therefore be ordered by the rank of their leading phrase suffix in the dictionary's suffix
array, with ties broken by the rank of the remaining phrases in the parse's suffix array. Repetitive text has a small
dictionary and a short parse, so this sorts far less data than the full text.

The corpus is sorted in shards. Identical windows share an anchor and are assigned to the same shard, where sorting
makes them adjacent and they are compared byte by byte.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.llm.ragged import (
    Bytes,
    Ragged,
    positions_to_rows,
    rolling_hashes,
    row_numbers,
    run_starts,
)
from lexigrade.llm.windows import (
    SEGMENTS_SCHEMA,
    Windows,
    windows_to_runs,
    deduplicate_segments,
    index_groups,
    places,
)
from lexigrade.operators.joins import lookup_join
from lexigrade.runtime.storage import Checkpoint, materialize

# Trigger length and average distance between triggers.
TRIGGER_BYTES = 8
PHRASE_BYTES = 32

# Anchor length as a fraction of the window: the initial value, then fallbacks for anchors that exceed the shard size.
ANCHOR_SHARES = (0.25, 0.75, 0.95, 1.0)

_KEY_BYTES = 7
_COMPARISON_BATCH_SIZE = 2**13


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 200,
    shard_bytes: int = 2**21,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once.

    Matches may overlap or occur within one document, but never span documents. All occurrences are removed, so
    duplicate texts and duplicate rows of at least ``length`` bytes become empty; nothing is removed from shorter, empty
    or null texts. Each task sorts about ``shard_bytes`` of text at a time; this setting does not affect the result.

    Adds ``n_bytes``, ``removed_spans`` (maximal removed ranges, as byte offsets), ``n_removed`` and ``kept_bytes``.
    ``kept_bytes`` is binary because a span boundary may fall inside a multibyte character.
    """
    initial_length, *fallback_lengths = sorted(
        {math.ceil(length * fraction) for fraction in ANCHOR_SHARES}
    )
    windows = Windows(Bytes, length, initial_length)

    def find_unique_in_shard(segments: pa.RecordBatch) -> pa.Table:
        texts = Ragged.of(segments["text"])
        starts = windows.starts(texts.offsets)
        sorted_starts = starts[PrefixFreeParse.of(texts).suffix_order(starts, length)]
        equals_previous = _equals_previous(texts.values, sorted_starts, length)
        unmatched = np.sort(
            sorted_starts[~equals_previous & ~np.roll(equals_previous, -1)]
        )
        is_unique = (
            segments["copies"].to_numpy()[positions_to_rows(unmatched, texts.offsets)]
            == 1
        )
        return windows_to_runs(places(segments, texts.offsets, unmatched[is_unique]))

    def find_unique_windows(segments: DataFrame) -> DataFrame:
        balanced = split_skewed_anchors(
            segments,
            [replace(windows, anchor_length=size) for size in fallback_lengths],
            shard_bytes,
        )
        n_shards = math.ceil(
            (balanced.agg(F.sum(F.length("text"))).first()[0] or 1) / shard_bytes
        )
        sharded = balanced.withColumn(
            "group", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).cast("int")
        )
        return index_groups(
            sharded.drop("anchor", "n_windows"), n_shards, find_unique_in_shard
        )

    return windows.remove_repeated(
        documents, find_unique_windows, "n_bytes bigint, kept_bytes binary", key, text
    )


def split_skewed_anchors(
    segments: DataFrame, fallback_windows: list[Windows], limit: int
) -> DataFrame:
    """Assign longer anchors to the windows of any anchor whose distinct segments exceed ``limit`` bytes.

    Boilerplate causes skew because the same anchor appears in many different contexts. Longer anchors include more of
    that context, and an anchor as long as the window maps to a single distinct window.
    """
    balanced_parts = []
    for windows in fallback_windows:
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("text")).alias("bytes"), F.count("*").alias("n")
        )
        skewed_anchors = materialize(
            anchor_sizes.filter(F.col("bytes") > limit).drop("bytes")
        )
        if skewed_anchors.isEmpty():
            break
        joined = lookup_join(segments, skewed_anchors, "anchor", demand="n")
        balanced_parts.append(joined.filter(F.col("n").isNull()).drop("n"))
        split_segments = joined.filter(F.col("n").isNotNull()).mapInArrow(
            windows.split, SEGMENTS_SCHEMA
        )
        segments = Checkpoint(deduplicate_segments(split_segments)).rows
    return reduce(DataFrame.unionByName, balanced_parts, segments)


@dataclass(frozen=True)
class PrefixFreeParse:
    """A sorted phrase dictionary, one row of phrase IDs per text, and the start offset of each phrase occurrence."""

    dictionary: Ragged
    parse: Ragged
    phrase_starts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Ragged,
        trigger_length: int = TRIGGER_BYTES,
        spacing: int = PHRASE_BYTES,
    ) -> "PrefixFreeParse":
        triggers = np.flatnonzero(
            ~rolling_hashes(texts.values, trigger_length) < np.uint64(2**64 // spacing)
        )
        triggers = triggers[
            triggers + trigger_length
            <= texts.offsets[positions_to_rows(triggers, texts.offsets) + 1]
        ]
        starts = np.union1d(triggers, texts.offsets[:-1][texts.lengths > 0])
        text_ends = texts.offsets[positions_to_rows(starts, texts.offsets) + 1]
        stops = np.minimum(
            np.append(starts, len(texts.values))[1:] + trigger_length, text_ends
        )
        ranks = rank_strings(texts.values, starts, stops)
        _, first_indices, phrase_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        dictionary = Ragged.of(
            texts.slices(starts[first_indices], stops[first_indices])
        )
        return cls(
            dictionary,
            Ragged(phrase_ids, np.searchsorted(starts, texts.offsets)),
            starts,
        )

    def suffix_order(self, positions: np.ndarray, depth: int) -> np.ndarray:
        """Return the indices that sort the suffixes at ``positions`` by at least their first ``depth`` bytes."""
        occurrences = positions_to_rows(positions, self.phrase_starts)
        dictionary_shifts = (
            self.dictionary.offsets[self.parse.values] - self.phrase_starts
        )
        dictionary_ranks = self._dictionary_ranks(
            positions + dictionary_shifts[occurrences], depth
        )
        return np.argsort(
            dictionary_ranks << 32 | self._following_parse_ranks()[occurrences]
        )

    def _dictionary_ranks(self, positions: np.ndarray, depth: int) -> np.ndarray:
        """Rank the dictionary suffixes at ``positions``, sorting each only once even if it is referenced repeatedly."""
        is_used = np.zeros(len(self.dictionary.values), bool)
        is_used[positions] = True
        starts = np.flatnonzero(is_used)
        phrase_ends = self.dictionary.offsets[
            positions_to_rows(starts, self.dictionary.offsets) + 1
        ]
        ranks = np.zeros(len(is_used), np.int32)
        ranks[starts] = rank_strings(
            self.dictionary.values, starts, np.minimum(phrase_ends, starts + depth)
        )
        return ranks[positions].astype(np.int64)

    def _following_parse_ranks(self) -> np.ndarray:
        """Return the rank of the parse suffix that follows each phrase occurrence, up to the end of its text."""
        symbols = self.parse.values.astype(">u4")
        starts = np.arange(1, len(symbols) + 1)
        stops = self.parse.offsets[row_numbers(self.parse.offsets) + 1]
        return rank_strings(
            symbols.view(np.uint8), starts * symbols.itemsize, stops * symbols.itemsize
        )


def rank_strings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Rank each range of ``data`` by the number of ranges that sort before it, reading more bytes only to break ties."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, ">u8", padded, strides=1)
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        # Each sort key packs up to seven bytes followed by the byte count, so a prefix sorts before longer strings.
        size = np.minimum(stops[tied] - starts[tied] - depth, _KEY_BYTES).astype(
            np.uint64
        )
        keys = (
            uint64_view[starts[tied] + depth]
            & ~(np.uint64(2**64 - 1) >> size * np.uint64(8))
            | size
        )
        old_ranks = ranks[tied]
        order = np.lexsort((keys, old_ranks)) if depth else np.argsort(keys)
        tied, keys = tied[order], keys[order]
        old_starts = run_starts(old_ranks)
        new_starts = run_starts(old_ranks, keys)
        old_sizes = np.diff(old_starts, append=len(tied))
        new_sizes = np.diff(new_starts, append=len(tied))
        ranks[tied] = (
            old_ranks
            + np.repeat(new_starts, new_sizes)
            - np.repeat(old_starts, old_sizes)
        )
        tied = tied[np.repeat(new_sizes > 1, new_sizes) & (size[order] == _KEY_BYTES)]
        depth = depth + _KEY_BYTES
    return ranks


def _equals_previous(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    is_equal = np.zeros(len(starts), bool)
    candidates = np.flatnonzero(np.diff(data[starts + length - 1]) == 0) + 1
    for batch in np.split(
        candidates,
        range(_COMPARISON_BATCH_SIZE, len(candidates), _COMPARISON_BATCH_SIZE),
    ):
        is_equal[batch] = (windows[starts[batch]] == windows[starts[batch - 1]]).all(
            axis=1
        )
    return is_equal

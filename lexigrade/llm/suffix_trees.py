"""Word-level passage deduplication using a prefix-partitioned suffix tree (Mansour et al., 2011).

The tree indexes the words of the segments that ``windows`` leaves unresolved. It is never built in full: frequent prefixes
are extended until each one's subtree is small, subtrees are packed into groups that fit in a task, and each group is
built independently. An internal node at least one window deep represents a right-maximal repeat. If its leaves are
not all preceded by the same word, it is also left-maximal, and this *maximal repeat* is removed.

Words are compared by hash: 128 bits for the first window of a suffix (shallower nodes are irrelevant) and 48 bits for
each subsequent word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.llm.ragged import (
    Ragged,
    Words,
    chunks,
    expand_ranges,
    lengths_to_offsets,
    positions_to_rows,
    powers,
    rolling_hashes,
    row_numbers,
    run_starts,
)
from lexigrade.llm.windows import (
    KEY_COLUMNS,
    LOW_32_BITS_MASK,
    RUNS_SCHEMA,
    Windows,
    windows_to_runs,
    index_groups,
    places,
    iter_text_chunks,
)

# Maximum number of prefixes extended at each length. This bounds the size of the plan sent to every task.
MAX_SKEWED_PREFIXES = 2**20

# Segments with more windows than this (periodic text only) are split into several strings to bound suffix length.
MAX_STRING_LENGTH = 24

_LEAVES_SCHEMA = "id bigint, text_hash bigint, start bigint, single boolean, group int, before bigint, path binary"
_WINDOW_BYTES, _WORD_BYTES = 16, 6
_RUNS_PER_BATCH = 2**16
_LAST_EDGE = 8
_SUBTREES_PER_GROUP = 4


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    group_size: int = 400_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs elsewhere, within or across documents.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, so duplicate
    texts and rows of at least ``window`` words become empty. Shorter, empty and null texts are unchanged, and very long
    ones are searched in full. Each task holds about ``group_size`` suffixes at a time, which does not affect the result.

    Adds ``n_words``, ``removed_spans`` (the maximal repeats as 0-based word offsets, merged if adjacent or overlapping),
    ``n_removed`` and ``kept_text``, which preserves the original whitespace of the remaining words.
    """
    windows = Windows(Words, window, math.ceil(window / 3))

    def find_unique_windows(segments: DataFrame) -> DataFrame:
        n_suffixes = segments.agg(F.sum("n_windows")).first()[0] or 0
        n_groups = max(math.ceil(n_suffixes / group_size), 1)
        limit = max(
            group_size / _SUBTREES_PER_GROUP, n_suffixes / MAX_SKEWED_PREFIXES, 1
        )
        plan = (
            plan_prefixes(segments, windows, n_suffixes, limit)
            if n_groups > 1
            else PrefixPlan(window)
        )
        return _windows_outside_repeats(
            index_groups(
                _build_leaves(segments, windows, plan, n_groups),
                n_groups,
                _report_subtrees,
            )
        )

    return windows.remove_repeated(
        documents, find_unique_windows, "n_words bigint, kept_text string", key, text
    )


@dataclass(frozen=True)
class PrefixPlan:
    """The tree's top levels. ``crowded[i]`` holds the hashes of the skewed prefixes of length ``lengths[i]`` to extend."""

    window: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def lengths(self) -> list[int]:
        """The prefix length at each level: 1, 2, 4, ... words, then the full path."""
        return [
            *(2**power for power in range(self.window.bit_length())),
            self.window + _LAST_EDGE,
        ]

    def prefixes(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each path, the hash of its shortest non-skewed prefix and its number of skewed prefixes."""
        hashes = np.zeros(len(paths), np.uint64)
        levels = np.zeros(len(paths), np.int64)
        rows = np.arange(len(paths))
        for length, skewed in zip(
            self.lengths, (*self.crowded, np.empty(0, np.uint64))
        ):
            hashes[rows] = (paths[rows, :length] + np.uint64(1)) @ powers(length)
            rows = rows[np.isin(hashes[rows], skewed)]
            levels[rows] += 1
        return hashes, levels


class InternalNodes(NamedTuple):
    """Internal nodes, each with a ``depth`` and a leaf range from ``first`` (inclusive) to ``stop`` (exclusive)."""

    first: np.ndarray
    stop: np.ndarray
    depth: np.ndarray


@dataclass(frozen=True)
class Subtrees:
    """Subtrees stored as a suffix array (``leaves``) and a longest common prefix (LCP) array (``branch_depths``).

    Depth is measured in windows, so a node of depth d represents one window plus d - 1 subsequent words.
    """

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def build(cls, paths: Ragged) -> "Subtrees":
        """Build one group's subtrees by sorting its :func:`suffix_paths`."""
        columns = np.arange(paths.lengths.max(initial=0) + 1)
        lengths = paths.lengths[:, None]
        padded = np.zeros((len(paths), len(columns)), np.uint8)
        padded[columns < lengths] = paths.values
        leaves = np.argsort(padded.view(f"S{len(columns)}").ravel())
        padded, lengths = padded[leaves], lengths[leaves]
        lcp_bytes = (
            (padded[1:] != padded[:-1])
            | (columns >= np.minimum(lengths[1:], lengths[:-1]))
        ).argmax(axis=1)
        return cls(
            leaves,
            np.append(0, np.maximum((lcp_bytes - _WINDOW_BYTES) // _WORD_BYTES + 1, 0)),
        )

    def deep_nodes(self) -> InternalNodes:
        """Return the internal nodes at least one window deep, as LCP intervals whose minimum branch depth is the node's."""
        nodes = [np.empty((3, 0), np.int64)]
        for depth in np.unique(self.branch_depths)[1:]:
            first, last = (
                np.flatnonzero(np.diff(self.branch_depths >= depth, append=False))
                .reshape(-1, 2)
                .T
            )
            branches = np.cumsum(self.branch_depths == depth)
            nodes.append(
                np.stack([first, last + 1, np.full_like(first, depth)])[
                    :, branches[last] > branches[first]
                ]
            )
        return InternalNodes(*np.hstack(nodes))

    def maximal_repeats(self, prev_words: np.ndarray) -> InternalNodes:
        """Return the left-diverse deep nodes, whose leaves differ in ``prev_words``. A 0 marks the start of a string."""
        nodes = self.deep_nodes()
        prev_words = prev_words[self.leaves]
        changes = np.cumsum(prev_words != np.roll(prev_words, 1))
        is_left_diverse = (changes[nodes.stop - 1] > changes[nodes.first]) | (
            prev_words[nodes.first] == 0
        )
        return InternalNodes(*(field[is_left_diverse] for field in nodes))


def suffix_paths(
    symbols: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, window: int
) -> Ragged:
    """Encode the edge labels of the suffixes that begin at ``starts`` and span ``n_windows`` windows."""
    heads = np.column_stack(
        [
            rolling_hashes(variant, window)[starts]
            for variant in (symbols, symbols.byteswap())
        ]
    )
    tails = symbols[expand_ranges(starts + window, starts + window + n_windows - 1)]
    offsets = lengths_to_offsets(_WINDOW_BYTES + _WORD_BYTES * (n_windows - 1))
    values = np.empty(offsets[-1], np.uint8)
    in_head = np.zeros(offsets[-1], bool)
    in_head[offsets[:-1, None] + np.arange(_WINDOW_BYTES)] = True
    values[in_head] = heads.view(np.uint8).ravel()
    values[~in_head] = tails.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES].ravel()
    return Ragged(values, offsets)


def plan_prefixes(
    segments: DataFrame, windows: Windows, n_suffixes: int, limit: float
) -> PrefixPlan:
    """Extend skewed prefixes, with one counting pass per length, until none is shared by more than ``2 * limit`` suffixes.

    Each chunk emits only the prefixes that exceed its proportional share of the limit. Any prefix is therefore
    undercounted by at most ``limit``, and every extended prefix is guaranteed to have more than ``limit`` suffixes.
    """

    def find_skewed_prefixes(plan: PrefixPlan) -> np.ndarray:
        def count_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                words = Words.of(Ragged.of(chunk["text"]))
                hashes, levels = plan.prefixes(
                    _prefix_paths(
                        words.symbols(), windows.starts(words.offsets), windows.length
                    )
                )
                prefixes, counts = np.unique(
                    hashes[levels == len(plan.crowded)], return_counts=True
                )
                is_frequent = counts > limit * len(hashes) / n_suffixes
                yield pa.record_batch(
                    {
                        "prefix": prefixes[is_frequent].view(np.int64),
                        "n": counts[is_frequent],
                    }
                )

        counts = segments.select("text").mapInArrow(
            count_prefixes, "prefix bigint, n bigint"
        )
        skewed = (
            counts.groupBy("prefix")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") > limit)
        )
        return skewed.toArrow()["prefix"].to_numpy().view(np.uint64)

    plan = PrefixPlan(windows.length)
    while len(plan.crowded) < len(plan.lengths) and len(
        skewed := find_skewed_prefixes(plan)
    ):
        plan = PrefixPlan(plan.window, (*plan.crowded, skewed))
    return plan


def _prefix_paths(symbols: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Build the top-level tree paths used to partition suffixes: one byte per word, followed by the window's hash."""
    edges = np.lib.stride_tricks.sliding_window_view(symbols.astype(np.uint8), window)[
        starts
    ]
    return np.hstack(
        [edges, rolling_hashes(symbols, window)[starts, None].view(np.uint8)]
    )


def _build_leaves(
    segments: DataFrame, windows: Windows, plan: PrefixPlan, n_groups: int
) -> DataFrame:
    def generate_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(Ragged.of(chunk["text"]))
            symbols, starts = words.symbols(), windows.starts(words.offsets)
            prefixes, levels = plan.prefixes(
                _prefix_paths(symbols, starts, windows.length)
            )
            # A window still skewed at full length is a deep node in the tree's top levels and ends the preceding string.
            in_subtree = levels < len(plan.lengths)
            starts, rows = starts[in_subtree], positions_to_rows(
                starts[in_subtree], words.offsets
            )
            string_keys = (
                rows,
                starts - np.arange(len(starts)),
                (starts - words.offsets[rows]) // MAX_STRING_LENGTH,
            )
            bounds = np.append(run_starts(*string_keys), len(starts))
            n_windows = bounds[row_numbers(bounds) + 1] - np.arange(len(starts))
            prev_words = symbols[starts - 1]
            prev_words[bounds[:-1]] = 0
            is_single_copy = chunk["copies"].to_numpy()[rows] == 1
            yield pa.record_batch(
                {
                    **{
                        name: column * is_single_copy
                        for name, column in places(chunk, words.offsets, starts).items()
                    },
                    "single": is_single_copy,
                    "group": (
                        (prefixes[in_subtree] >> np.uint64(32)) % np.uint64(n_groups)
                    ).astype(np.int32),
                    "before": (prev_words >> np.uint64(64 - 8 * _WORD_BYTES)).view(
                        np.int64
                    ),
                    "path": suffix_paths(
                        symbols, starts, n_windows, windows.length
                    ).to_binary(),
                }
            )

    return segments.mapInArrow(generate_leaves, _LEAVES_SCHEMA)


def _report_subtrees(leaves: pa.RecordBatch) -> pa.Table:
    """Return ``RUNS_SCHEMA`` rows for the strings starting in this group and, negated, each leaf's longest maximal repeat.

    A segment with multiple copies is repeated in full, so it needs no output rows. A subtree is therefore expanded
    only for windows that have multiple leaves, at least one of them from a single-copy segment.
    """
    paths = Ragged.of(leaves["path"])
    prev_words = leaves["before"].to_numpy()
    start = leaves["start"].to_numpy() << 32
    is_single_copy = leaves["single"].to_numpy(zero_copy_only=False)
    max_depths = np.zeros(len(leaves), np.int64)
    heads = (
        pc.binary_slice(leaves["path"], 0, _WINDOW_BYTES)
        .dictionary_encode()
        .indices.to_numpy()
    )
    candidates = np.flatnonzero(
        ((np.bincount(heads) > 1) & (np.bincount(heads, is_single_copy) > 0))[heads]
    )
    subtrees = Subtrees.build(Ragged.of(leaves["path"].take(candidates)))
    first, stop, depth = subtrees.maximal_repeats(prev_words[candidates])
    np.maximum.at(
        max_depths,
        candidates[subtrees.leaves[expand_ranges(first, stop)]],
        np.repeat(depth, stop - first),
    )

    strings = np.flatnonzero(is_single_copy & (prev_words == 0))
    repeats = np.flatnonzero(is_single_copy & (max_depths > 0))
    n_windows = (paths.lengths - _WINDOW_BYTES) // _WORD_BYTES + 1
    runs = np.append((start | n_windows)[strings], -(start | max_depths)[repeats])
    return pa.table(
        {
            **{
                name: leaves[name].take(np.append(strings, repeats))
                for name in KEY_COLUMNS
            },
            "run": runs,
        }
    )


def _windows_outside_repeats(subtree_runs: DataFrame) -> DataFrame:
    """Return the windows of each text's strings that are not contained in any of its maximal repeats."""

    def subtract_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunks(batch["runs"], _RUNS_PER_BATCH)
        ):
            runs = Ragged.of(texts["runs"])
            first = row_numbers(runs.offsets) << 32 | np.abs(runs.values) >> 32
            stop, is_repeat = (
                first + (np.abs(runs.values) & LOW_32_BITS_MASK),
                runs.values < 0,
            )
            unique_windows = np.setdiff1d(
                *(
                    expand_ranges(first[mask], stop[mask])
                    for mask in (~is_repeat, is_repeat)
                )
            )
            keys = {
                name: texts[name].to_numpy()[unique_windows >> 32]
                for name in KEY_COLUMNS
            }
            yield from windows_to_runs(
                {**keys, "start": unique_windows & LOW_32_BITS_MASK}
            ).to_batches()

    return (
        subtree_runs.groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("run").alias("runs"))
        .mapInArrow(subtract_repeats, RUNS_SCHEMA)
    )

"""Shared logic for word- and byte-level substring deduplication: select windows to index and remove repeated spans.

A *window* is a fixed number of consecutive words or bytes of one text. It is *unique* if the same sequence occurs
nowhere else. Most windows can be proven unique without a suffix index. The *anchor* (minimizer) of a window is its
k-gram with the smallest hash, as in winnowing (Schleimer, Wilkerson and Aiken, 2003). Identical windows share an
anchor, so if an anchor occurs only once, all its windows are unique. Hash collisions only add candidates to index.

The remaining candidates are indexed as *segments*, runs of windows with the same anchor. Identical segments are
deduplicated across documents into one row with a count. The index returns the unique windows rather than the
repeated ones: a unique window has exactly one location, so results never fan out to multiple copies.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigrade.llm.columns import (
    SPANS_TYPE,
    total_span_length,
    unique_column_name,
    utf8_bytes,
    with_computed_columns,
)
from lexigrade.llm.joins import skewed_join
from lexigrade.llm.ragged import (
    Bytes,
    Ragged,
    Words,
    chunks,
    expand_ranges,
    merge_ranges,
    positions_to_rows,
    rolling_hashes,
    row_numbers,
    run_starts,
    span_lists,
)
from lexigrade.runtime.partitioning import task_count
from lexigrade.runtime.storage import Checkpoint

# Texts are keyed by both id and content hash, so ids may be duplicated or null.
KEY_COLUMNS = ("id", "text_hash")

# A run of windows is packed into one bigint: its start position in the high 32 bits and its length in the low 32 bits.
RUNS_SCHEMA = "id bigint, text_hash bigint, run bigint"

# A segment's location (id, text_hash, start) is valid only when it has a single copy.
SEGMENTS_SCHEMA = "id bigint, text_hash bigint, start bigint, copies bigint, anchor bigint, n_windows bigint, text binary"

LOW_32_BITS_MASK = 2**32 - 1

_GROUPS_PER_TASK = 4
_BLOCK_SIZE = 2**15
_PERIODIC_RUN = 2**10


class _AnchorRuns(NamedTuple):
    owner: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units, where ``unit`` is :class:`Words` or :class:`Bytes`."""

    unit: type[Words] | type[Bytes]
    length: int
    anchor_length: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(
                "a window needs at least one unit, and its anchor must fit into it"
            )

    def remove_repeated(
        self,
        documents: DataFrame,
        find_unique: Callable[[DataFrame], DataFrame],
        schema: str,
        id_col: str,
        text_col: str,
    ) -> DataFrame:
        """Remove every unit covered by a repeated window. ``find_unique`` maps ``SEGMENTS_SCHEMA`` rows to ``RUNS_SCHEMA``.

        ``schema`` is a DDL string for two output columns: the unit count and the remaining text. ``removed_spans`` and
        ``n_removed`` are added as well.
        """
        key_exprs = [
            F.coalesce(F.col(id_col).try_cast("long"), F.xxhash64(id_col)),
            F.xxhash64(utf8_bytes(text_col)),
        ]
        texts = documents.select(
            *map(Column.alias, key_exprs, KEY_COLUMNS),
            utf8_bytes(text_col).alias("text"),
        )
        known_unique = Checkpoint(_by_text(self._runs_with_single_anchor(texts)))
        candidates = _with_runs(
            texts, [*map(F.col, KEY_COLUMNS)], known_unique.rows, "runs"
        ).mapInArrow(self._open, SEGMENTS_SCHEMA)
        segments = Checkpoint(deduplicate_segments(candidates))
        combined_runs = known_unique.rows.unionByName(
            _by_text(find_unique(segments.rows))
        )
        all_unique = Checkpoint(
            combined_runs.groupBy(*KEY_COLUMNS).agg(
                F.flatten(F.collect_list("runs")).alias("runs")
            )
        )
        known_unique.delete()
        segments.delete()

        count_col, output_col = (field.split()[0] for field in schema.split(","))

        def remove_repeated_spans(chunk: pa.Array, unique_runs: pa.Array) -> dict:
            units = self.unit.of(Ragged.of(chunk))
            starts, stops = merge_ranges(
                *self._under_other_windows(units.offsets, unique_runs), units.offsets
            )
            return {
                count_col: np.diff(units.offsets),
                output_col: units.without(starts, stops).to_binary(),
                "removed_spans": span_lists(starts, stops, units.offsets),
            }

        runs_col = unique_column_name(documents, "runs")
        joined = _with_runs(documents, key_exprs, all_unique.rows, runs_col)
        result = with_computed_columns(
            joined,
            remove_repeated_spans,
            f"{schema}, removed_spans {SPANS_TYPE}",
            utf8_bytes(text_col),
            F.col(runs_col),
        )
        return result.drop(runs_col).withColumn(
            "n_removed", total_span_length("removed_spans")
        )

    def starts(self, offsets: np.ndarray) -> np.ndarray:
        """Return the start position of every full-length window."""
        return expand_ranges(*self._window_ranges(offsets))

    def split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split passages, each with its key columns, ``start`` and ``copies``, into ``SEGMENTS_SCHEMA`` rows."""
        for passages in iter_text_chunks(batches):
            units = self.unit.of(Ragged.of(passages["text"]))
            runs = self._anchor_runs(units)
            yield pa.record_batch(
                {
                    **places(passages, units.offsets, runs.first),
                    "copies": passages["copies"].take(runs.owner),
                    "anchor": runs.anchor,
                    "n_windows": runs.stop - runs.first,
                    "text": units.texts.slices(
                        *units.byte_ranges(runs.first, runs.stop + self.length - 1)
                    ),
                }
            )

    def _runs_with_single_anchor(self, texts: DataFrame) -> DataFrame:
        def extract_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                units = self.unit.of(Ragged.of(chunk["text"]))
                runs = self._anchor_runs(units)
                keys = {name: chunk[name].take(runs.owner) for name in KEY_COLUMNS}
                packed_runs = (runs.first - units.offsets[runs.owner]) << 32 | (
                    runs.stop - runs.first
                )
                yield pa.record_batch(
                    {
                        **keys,
                        "run": packed_runs,
                        "anchor": runs.anchor,
                        "n": runs.occurrences,
                    }
                )

        by_anchor = texts.mapInArrow(
            extract_anchors, f"{RUNS_SCHEMA}, anchor bigint, n bigint"
        ).groupBy("anchor")
        anchor_counts = by_anchor.agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in (*KEY_COLUMNS, "run")),
        )
        return anchor_counts.filter(F.col("n") == 1)

    def _open(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate segments for the windows that were not proven unique by their anchors."""
        for chunk in iter_text_chunks(batches):
            units = self.unit.of(Ragged.of(chunk["text"]))
            starts, stops = self._under_other_windows(units.offsets, chunk["runs"])
            row_indices = positions_to_rows(starts, units.offsets)
            passages = {
                **{name: chunk[name].take(row_indices) for name in KEY_COLUMNS},
                "start": starts - units.offsets[row_indices],
                "copies": np.ones(len(starts), np.int64),
                "text": units.texts.slices(*units.byte_ranges(starts, stops)),
            }
            yield from self.split([pa.record_batch(passages)])

    def _window_ranges(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return offsets[:-1], np.maximum(offsets[1:] - self.length + 1, offsets[:-1])

    def _under_other_windows(
        self, offsets: np.ndarray, excluded_runs: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit ranges covered by windows outside ``excluded_runs``, which must be disjoint."""
        runs = Ragged.of(excluded_runs)
        excluded_starts = offsets[row_numbers(runs.offsets)] + (runs.values >> 32)
        lower_bounds, upper_bounds = self._window_ranges(offsets)
        starts = np.sort(
            np.concatenate(
                [lower_bounds, excluded_starts + (runs.values & LOW_32_BITS_MASK)]
            )
        )
        stops = np.sort(np.concatenate([upper_bounds, excluded_starts]))
        return starts[stops > starts], stops[stops > starts] + self.length - 1

    def _anchor_runs(self, units: Words | Bytes) -> _AnchorRuns:
        """Group the consecutive windows of each text into runs with the same anchor."""
        change_points, anchors = self._anchor_changes(units.symbols())
        lower_bounds, upper_bounds = self._window_ranges(units.offsets)
        starts = np.union1d(change_points, lower_bounds[upper_bounds > lower_bounds])
        starts = starts[starts < upper_bounds[positions_to_rows(starts, units.offsets)]]
        row_indices = positions_to_rows(starts, units.offsets)
        run_anchors = anchors[positions_to_rows(starts, change_points)]
        # In periodic text the same anchor recurs every few units. Merge those runs, up to a bounded length.
        boundaries = run_starts(
            row_indices,
            run_anchors,
            (starts - lower_bounds[row_indices]) // _PERIODIC_RUN,
        )
        stops = np.minimum(
            np.append(starts[boundaries], units.offsets[-1])[1:],
            upper_bounds[row_indices[boundaries]],
        )
        return _AnchorRuns(
            row_indices[boundaries],
            starts[boundaries],
            stops,
            run_anchors[boundaries],
            np.diff(boundaries, append=len(starts)),
        )

    def _anchor_changes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices at which the anchor position changes, and the hashes of the new anchors."""
        kgrams_per_window = self.length - self.anchor_length + 1
        n_windows = len(symbols) - self.length + 1
        change_points = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        prev_anchor_pos = -1
        for start in range(0, n_windows, _BLOCK_SIZE):
            block = symbols[start : start + _BLOCK_SIZE + self.length - 1]
            hashes = rolling_hashes(block, self.anchor_length).view(np.int64)
            rolling_min = hashes & ~LOW_32_BITS_MASK | np.arange(len(hashes))
            width = 1
            while width < kgrams_per_window:
                step = min(width, kgrams_per_window - width)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                width = width + step
            block_changes = run_starts(rolling_min)
            block_changes = block_changes[
                (rolling_min[block_changes] & LOW_32_BITS_MASK) + start
                != prev_anchor_pos
            ]
            change_points.append(block_changes + start)
            anchors.append(hashes[rolling_min[block_changes] & LOW_32_BITS_MASK])
            prev_anchor_pos = (rolling_min[-1] & LOW_32_BITS_MASK) + start
        return np.concatenate(change_points), np.concatenate(anchors)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
    )


def deduplicate_segments(segments: DataFrame) -> DataFrame:
    location_aggs = (F.max(name).alias(name) for name in (*KEY_COLUMNS, "start"))
    return segments.groupBy("anchor", "n_windows", "text").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def places(
    passages: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Map each position in a batch of passages to its source text's key and a ``start`` offset within that text."""
    row_indices = positions_to_rows(positions, offsets)
    keys = {name: passages[name].to_numpy()[row_indices] for name in KEY_COLUMNS}
    return {
        **keys,
        "start": passages["start"].to_numpy()[row_indices]
        + positions
        - offsets[row_indices],
    }


def windows_to_runs(windows: dict[str, np.ndarray]) -> pa.Table:
    """Run-length encode window locations from :func:`places`, in input order, as ``RUNS_SCHEMA`` rows."""
    starts = windows["start"]
    boundaries = run_starts(
        *(windows[name] for name in KEY_COLUMNS), starts - np.arange(len(starts))
    )
    keys = {name: windows[name][boundaries] for name in KEY_COLUMNS}
    return pa.table(
        {
            **keys,
            "run": starts[boundaries] << 32 | np.diff(boundaries, append=len(starts)),
        }
    )


def index_groups(
    df: DataFrame, n_groups: int, find_unique: Callable[[pa.RecordBatch], pa.Table]
) -> DataFrame:
    """Apply ``find_unique`` to the rows of each ``group``, distributing the groups evenly across tasks."""

    def index_group(group: pa.Table) -> pa.Table:
        return find_unique(group.combine_chunks().to_batches()[0])

    n_tasks = min(
        n_groups, max(task_count(df.sparkSession), n_groups // _GROUPS_PER_TASK)
    )
    repartitioned = df.repartitionById(n_tasks, "group")
    return repartitioned.groupBy("group").applyInArrow(index_group, RUNS_SCHEMA)


def _by_text(runs: DataFrame) -> DataFrame:
    """Collect the runs into one array per text. The array size is bounded by the text length."""
    return runs.groupBy(*KEY_COLUMNS).agg(F.collect_list("run").alias("runs"))


def _with_runs(
    df: DataFrame, key_exprs: list[Column], runs: DataFrame, runs_col: str
) -> DataFrame:
    join_keys = [unique_column_name(df, name) for name in KEY_COLUMNS]
    runs_lookup = runs.select(*KEY_COLUMNS, "runs").toDF(*join_keys, runs_col)
    joined = skewed_join(
        df.withColumns(dict(zip(join_keys, key_exprs))), runs_lookup, join_keys
    ).drop(*join_keys)
    return joined.withColumn(
        runs_col, F.coalesce(runs_col, F.array().cast("array<bigint>"))
    )

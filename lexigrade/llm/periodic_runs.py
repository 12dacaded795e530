"""Detect periodic runs of words, such as repetition loops in generated text, using Lyndon roots.

Under one of two opposite word orderings, every full period of a run that is a Lyndon word is also the longest Lyndon
word at its position (Bannai et al., 2017). The first phase of Baier's suffix sorting algorithm (2016) computes exactly
those words without sorting any suffixes. Each root is then expanded to its run with longest common extension (LCE)
queries in both directions.

Every unigram and bigram in a run occurs repeatedly, so texts are first split wherever their frequency is too low. This
prefilter discards most ordinary prose without missing any runs. Texts are processed independently, with no shuffle.
"""

from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexigrade.llm.columns import (
    SPANS_TYPE,
    total_span_length,
    utf8_bytes,
    with_computed_columns,
)
from lexigrade.llm.ragged import (
    Ragged,
    Words,
    expand_ranges,
    merge_ranges,
    lengths_to_offsets,
    positions_to_rows,
    row_numbers,
    run_starts,
    span_lists,
)

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"

_COMPARISONS_PER_BATCH = 2**20


def collapse_runs(
    documents: DataFrame, min_length: int = 6, min_exponent: int = 4, text: str = "text"
) -> DataFrame:
    """Collapse each run of at least ``min_length`` words and ``min_exponent`` periods to its first period.

    A run is a periodic sequence of words that cannot be extended in either direction with the same smallest period.
    Words are split on ASCII whitespace and compared without normalization. Runs may overlap and nest; a word is
    removed if it lies in any run beyond that run's first period.

    Adds ``n_words``, ``runs`` (sorted by start and period, using zero-based word offsets), ``removed_spans``,
    ``n_removed`` and ``collapsed_text``, which preserves the whitespace of the remaining words. Null and empty texts
    have no runs. Long texts are not chunked, so memory usage is proportional to text length.
    """
    if min_exponent < 2:
        raise ValueError("a run has at least two periods")

    def collapse_texts(chunk: pa.Array) -> dict:
        words = Words.of(Ragged.of(chunk))
        sequences = Ragged(
            words.strings().dictionary_encode().indices.to_numpy(), words.offsets
        )
        start, period, length = find_runs(sequences, min_length, min_exponent).T
        span_starts, span_stops = merge_ranges(
            start + period, start + length, words.offsets
        )
        fields = {
            "start": start - words.offsets[positions_to_rows(start, words.offsets)],
            "length": length,
            "period": period,
        }
        runs = pa.StructArray.from_arrays(fields.values(), list(fields))
        return {
            "n_words": sequences.lengths,
            "runs": pa.ListArray.from_arrays(
                np.searchsorted(start, words.offsets), runs
            ),
            "removed_spans": span_lists(span_starts, span_stops, words.offsets),
            "collapsed_text": words.without(span_starts, span_stops).to_binary(),
        }

    schema = f"n_words bigint, runs {RUNS_TYPE}, removed_spans {SPANS_TYPE}, collapsed_text string"
    collapsed = with_computed_columns(
        documents, collapse_texts, schema, utf8_bytes(text)
    )
    return collapsed.withColumn("n_removed", total_span_length("removed_spans"))


def find_runs(sequences: Ragged, min_length: int, min_exponent: int) -> np.ndarray:
    """Return all runs as sorted ``(start, period, length)`` rows, where ``start`` indexes ``sequences.values``."""
    word_ids = _dictionary_encode(
        row_numbers(sequences.offsets) << 32 | sequences.values
    )
    starts, stops = _find_candidate_ranges(
        Ragged(word_ids, sequences.offsets), min_length, min_exponent
    )
    # Terminate each range with a unique negative sentinel, which never matches and sorts first in both orderings.
    source_positions = expand_ranges(starts, stops + 1)
    symbols = word_ids.take(source_positions, mode="clip")
    symbols[lengths_to_offsets(stops + 1 - starts)[1:] - 1] = ~np.arange(len(starts))
    inverted = np.where(symbols < 0, symbols, symbols.max(initial=0) - symbols)

    root, period = np.hstack(
        [
            _find_first_lyndon_roots(sequence, min_exponent - 1)
            for sequence in (symbols, inverted)
        ]
    )
    left_lce = longest_common_extensions(symbols, root - 1, root + period - 1, -1)
    length = (
        left_lce + period + longest_common_extensions(symbols, root, root + period, 1)
    )
    runs = np.column_stack([source_positions[root - left_lce], period, length])
    return np.unique(
        runs[length >= np.maximum(min_length, min_exponent * period)], axis=0
    )


def lyndon_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and ID of the longest Lyndon word at each position.

    The ID is the first position with the same longest Lyndon word. Positions are grouped by *context*, initially a
    single symbol, and groups are processed in descending order. Each processed context is appended to that of its
    *parent*, the nearest unprocessed position to its left. Parents then move to new groups ranked directly above their
    old ones, so every context ends up as the longest Lyndon word at its position.
    """
    size = len(symbols)
    lengths = np.empty(size, np.int32)
    lyndon_ids = np.empty(size, np.int32)
    prev_links = np.arange(-1, size, dtype=np.int32)
    next_links = np.arange(1, size + 2, dtype=np.int32)
    length_view, id_view, prev_links, next_links = map(
        memoryview, (lengths, lyndon_ids, prev_links, next_links)
    )

    # Each group holds its positions (possibly stale) and the subgroups split from it, in descending order.
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    stack = [
        (memoryview(bucket), [])
        for bucket in np.split(order, run_starts(symbols[order])[1:])
    ]
    group_by_position = [
        stack[rank] for rank in memoryview(np.unique(symbols, return_inverse=True)[1])
    ]
    while stack:
        positions, subgroups = group = stack[-1]
        if subgroups:
            stack.extend(reversed(subgroups))
            subgroups.clear()
            continue
        stack.pop()
        lyndon_id, child_counts = None, {}
        for position in positions:
            if group_by_position[position] is group:
                lyndon_id = position if lyndon_id is None else lyndon_id
                parent = prev_links[position]
                successor = next_links[position]
                length_view[position], id_view[position] = (
                    successor - position,
                    lyndon_id,
                )
                next_links[parent], prev_links[successor] = successor, parent
                child_counts[parent] = child_counts.get(parent, 0) + 1
        child_counts.pop(-1, None)
        splits = {}
        for parent, n_children in sorted(
            child_counts.items(), key=itemgetter(1), reverse=True
        ):
            old_group = group_by_position[parent]
            if (new_group := splits.get((id(old_group), n_children))) is None:
                new_group = splits[id(old_group), n_children] = ([], [])
                old_group[1].append(new_group)
            new_group[0].append(parent)
            group_by_position[parent] = new_group
    return lengths, lyndon_ids


def longest_common_extensions(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive matching symbols from each pair of positions, scanning forward (1) or backward (-1).

    Uses a galloping search vectorized over all pairs. The last symbol must be a unique sentinel so that the scan
    terminates in both directions.
    """
    match_lengths, active, width = (
        np.zeros(len(left), np.int64),
        np.arange(len(left)),
        1,
    )
    while len(active):
        width = max(1, min(2 * width, _COMPARISONS_PER_BATCH // len(active)))
        shifts = direction * (match_lengths[active, None] + np.arange(width))
        left_block, right_block = (
            symbols.take(side[active, None] + shifts, mode="wrap")
            for side in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_block == right_block, axis=1).sum(
            axis=1
        )
        match_lengths[active] += n_matched
        active = active[n_matched == width]
    return match_lengths


def _find_first_lyndon_roots(symbols: np.ndarray, min_repeats: int) -> np.ndarray:
    """Return stacked positions and lengths of longest Lyndon words that start ``min_repeats`` or more adjacent copies."""
    lengths, lyndon_ids = lyndon_array(symbols)
    next_starts = np.arange(len(symbols), dtype=np.int32) + lengths
    is_repeated = np.append(lyndon_ids, np.int32(-1))[next_starts] == lyndon_ids
    is_first = symbols >= 0
    is_first[next_starts[is_repeated]] = False
    roots = last_starts = np.flatnonzero(is_first)
    for _ in range(min_repeats - 1):
        roots = roots[is_repeated[last_starts]]
        last_starts = next_starts[last_starts[is_repeated[last_starts]]]
    return np.stack([roots, lengths[roots]])


def _find_candidate_ranges(
    texts: Ragged, min_length: int, min_exponent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges whose unigrams and bigrams are frequent enough to contain a run.

    Within a run, each word occurs at least ``min_exponent`` times and each bigram at least ``min_exponent - 1`` times.
    Symbols must not be shared across texts.
    """
    is_frequent = (np.bincount(texts.values) >= min_exponent)[texts.values]
    bigram_mask = np.zeros(len(is_frequent) + 1, bool)
    bigram_mask[1:-1] = is_frequent[1:] & is_frequent[:-1]
    bigram_mask[texts.offsets] = False
    bigram_ends = np.flatnonzero(bigram_mask)
    bigram_ids = _dictionary_encode(
        texts.values[bigram_ends - 1].astype(np.int64) << 32 | texts.values[bigram_ends]
    )
    bigram_mask[bigram_ends] = (np.bincount(bigram_ids) >= min_exponent - 1)[bigram_ids]
    first, last = np.flatnonzero(np.diff(bigram_mask)).reshape(-1, 2).T
    meets_min_length = last + 1 - first >= min_length
    return first[meets_min_length], last[meets_min_length] + 1


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy()

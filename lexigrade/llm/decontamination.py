"""Benchmark decontamination of training text using a generalised suffix automaton (Blumer et al., 1987)."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.llm.bloom import BloomFilter
from lexigrade.llm.columns import (
    SPANS_TYPE,
    total_span_length,
    unique_column_name,
    utf8_bytes,
    with_computed_columns,
    flatten_struct,
)
from lexigrade.llm.joins import skewed_join
from lexigrade.llm.ragged import (
    Ragged,
    Words,
    byte_class,
    expand_ranges,
    merge_ranges,
    lengths_to_offsets,
    positions_to_rows,
    rolling_hashes,
    span_lists,
)
from lexigrade.operators.joins import Lookup
from lexigrade.runtime.storage import Checkpoint

# A word is a run of ASCII alphanumeric or non-ASCII bytes, after A to Z have been lowercased.
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_MATCH_COLUMNS = ("hit_spans", "item_ids", "longest_match")


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of the given sequences. State 0 is the initial state."""

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and the length of the longest match ending at each token."""
        transitions, state, length = self.moves, 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._solid_target(last, token)
        new_state = self._add({}, 0, self.longest[last] + 1)
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token], state = new_state, self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning if necessary."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self.link[target] = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token], state = clone, self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1


class BenchmarkIndex:
    """A word-level suffix automaton over benchmark items, marking the states where their n-gram windows end."""

    def __init__(
        self, item_ids: Sequence[Hashable], texts: pa.Array, window: int
    ) -> None:
        words = _normalized_words(Ragged.of(texts))
        encoded = words.strings().dictionary_encode()
        item_tokens = [
            tokens.tolist()
            for tokens in np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        ]
        self.window = window
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(item_tokens)
        self.shortest_window = min(
            [window, *(len(tokens) for tokens in item_tokens if tokens)]
        )

        suffix_links = self.automaton.link
        max_lengths = self.automaton.longest
        topological_order = sorted(
            range(1, len(suffix_links)), key=max_lengths.__getitem__
        )
        # Map each state to the state on its suffix link path that represents its last `window` words.
        window_states = list(range(len(suffix_links)))
        for state in topological_order:
            if max_lengths[suffix_links[state]] >= window:
                window_states[state] = window_states[suffix_links[state]]
        self.owners: dict[int, dict[int, set]] = defaultdict(dict)
        for item_id, tokens in zip(item_ids, item_tokens):
            size = min(window, len(tokens))
            for state, length in self.automaton.stream(tokens):
                if length >= size:
                    self.owners[window_states[state]].setdefault(size, set()).add(
                        item_id
                    )
        self.nearest_marked = [0] * len(suffix_links)
        for state in topological_order:
            self.nearest_marked[state] = (
                state
                if state in self.owners
                else self.nearest_marked[suffix_links[state]]
            )

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, set]]:
        """Yield the start and end word offsets, full match length and item ids for each matching window."""
        tokens = pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        # An out-of-vocabulary word resets the automaton, so skip runs of known words too short to hold a window.
        known_runs = Words.of(
            Ragged((tokens >= 0).view(np.uint8), words.offsets), np.array([False, True])
        )
        is_long_enough = known_runs.stops - known_runs.starts >= self.shortest_window
        for start, stop in zip(
            known_runs.starts[is_long_enough].tolist(),
            known_runs.stops[is_long_enough].tolist(),
        ):
            for end, (state, length) in enumerate(
                self.automaton.stream(tokens[start:stop].tolist()), start + 1
            ):
                while state := self.nearest_marked[state]:
                    for size, item_ids in self.owners[state].items():
                        if size <= length:
                            yield end - size, end, (
                                length if size == self.window else size
                            ), item_ids
                    state = self.automaton.link[state]


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    index_bytes: int = 2**21,
    text_col: str = "text",
) -> DataFrame:
    """Detect and remove passages that overlap with ``benchmark``, which has columns ``item_id`` and ``text``.

    A word is a hit if it is part of a match of at least ``window`` words, or of a full match of a shorter item. Adds
    ``n_words``, ``hit_spans`` (zero-based word offsets), ``n_hit``, the sorted matching ``item_ids``, the
    ``longest_match`` among the hits, ``clean_text`` with the hits removed, and ``contaminated``, which is true if there
    are hits and they cover at least ``max_percent`` of the words.

    Documents that are null or have no words are clean, and such items match nothing. Item ids are deduplicated; null
    ids are omitted, but their matches still count. Each automaton indexes about ``index_bytes`` of items, which does
    not affect the result. The documents are scanned at most twice regardless of the number of automata: all but the
    first read only the distinct candidate texts that pass a Bloom filter of the items' windows.
    """
    items = benchmark.select("item_id", utf8_bytes("text").alias("text")).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.length("text") + 8)).first()[0] or 1) / index_bytes
    )
    item_ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    empty_matches = dict(
        zip(
            _MATCH_COLUMNS,
            (F.array().cast(SPANS_TYPE), F.array().cast(item_ids_type), F.lit(0)),
        )
    )

    def scan_with_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        index = BenchmarkIndex(
            shard_items["item_id"].to_pylist(),
            shard_items["text"].combine_chunks(),
            window,
        )
        return _add_hits(df, index, item_ids_type, text_col)

    with_hits = documents.withColumns(empty_matches)
    if n_shards > 1:
        candidates = Checkpoint(
            find_candidate_texts(documents, items, window, text_col)
        )
        unscanned = candidates.rows.withColumns(empty_matches)
        with_hits = _join_scan_hits(
            with_hits,
            (scan_with_shard(unscanned, shard) for shard in range(1, n_shards)),
            text_col,
        )
        candidates.delete()
    scanned = scan_with_shard(with_hits, 0)
    n_hit = F.col("n_hit")
    contaminated = (n_hit > 0) & (100 * n_hit >= max_percent * F.col("n_words"))
    return scanned.withColumn("n_hit", total_span_length("hit_spans")).withColumn(
        "contaminated", contaminated
    )


def find_candidate_texts(
    documents: DataFrame, benchmark: DataFrame, window: int, text_col: str = "text"
) -> DataFrame:
    """Return, as bytes, all distinct texts containing a benchmark window, plus a few Bloom filter false positives."""

    def hash_windows(chunk: pa.Array) -> dict:
        words = _normalized_words(Ragged.of(chunk))
        symbols = words.symbols()
        n_words = np.diff(words.offsets)
        sizes = np.clip(n_words, 1, window)
        counts = n_words - sizes + 1
        starts = expand_ranges(words.offsets[:-1], words.offsets[:-1] + counts)
        widths = np.repeat(sizes, counts)
        hashes = np.empty(len(starts), np.uint64)
        for width in np.unique(widths):
            hashes[widths == width] = rolling_hashes(symbols, width)[
                starts[widths == width]
            ]
        return {
            "size": sizes,
            "hashes": pa.ListArray.from_arrays(
                lengths_to_offsets(counts), hashes.view(np.int64)
            ),
        }

    windows = with_computed_columns(
        benchmark.select("text"),
        hash_windows,
        "size int, hashes array<bigint>",
        utf8_bytes("text"),
    )
    bloom = BloomFilter.of(windows, "hashes")
    window_sizes = [row[0] for row in windows.groupBy("size").count().collect()]

    def flag_candidates(chunk: pa.Array) -> dict:
        words = _normalized_words(Ragged.of(chunk))
        symbols = words.symbols()
        is_candidate = np.zeros(len(chunk), bool)
        for size in window_sizes:
            is_candidate[
                positions_to_rows(
                    bloom.passing(rolling_hashes(symbols, size)), words.offsets
                )
            ] = True
        return {"suspect": is_candidate}

    flagged = with_computed_columns(
        documents.select(utf8_bytes(text_col).alias("text")),
        flag_candidates,
        "suspect boolean",
        F.col("text"),
    )
    return flagged.filter("suspect").select(F.col("text").alias(text_col)).distinct()


def _join_scan_hits(
    documents: DataFrame, scans: Iterable[DataFrame], text_col: str
) -> DataFrame:
    """Aggregate the hits from scans of distinct texts and join them back to the documents on a text digest."""
    join_key = unique_column_name(documents, "digest")
    hits_col = unique_column_name(documents, "earlier")
    digest = F.sha2(utf8_bytes(text_col), 256)
    hits = (
        scan.filter(F.size("hit_spans") > 0).select(
            digest.alias(join_key), *_MATCH_COLUMNS
        )
        for scan in scans
    )
    checkpoints = [Checkpoint(df) for df in hits]
    all_hits = reduce(DataFrame.union, (checkpoint.rows for checkpoint in checkpoints))
    array_aggs = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("hit_spans", "item_ids")
    )
    aggregated = all_hits.groupBy(join_key).agg(
        F.struct(*array_aggs, F.max("longest_match").alias("longest_match")).alias(
            hits_col
        )
    )
    lookup = Lookup(Checkpoint(aggregated).rows, join_key)
    keyed = documents.withColumn(join_key, digest)
    for checkpoint in checkpoints:
        checkpoint.delete()
    joined = (
        lookup.join(keyed)
        if lookup.is_small
        else skewed_join(keyed, lookup.table, join_key)
    )
    return flatten_struct(
        joined.drop(join_key).withColumn(
            hits_col, F.coalesce(hits_col, F.struct(*_MATCH_COLUMNS))
        ),
        hits_col,
    )


def _add_hits(
    documents: DataFrame, index: BenchmarkIndex, item_ids_type: str, text_col: str
) -> DataFrame:
    def match_texts(
        chunk: pa.Array, spans: pa.Array, item_ids: pa.Array, longest_match: pa.Array
    ) -> dict:
        texts = Ragged.of(chunk)
        words = _normalized_words(texts)
        matched_ids = [set(ids) for ids in item_ids.to_pylist()]
        max_lengths = longest_match.to_pylist()
        row_offsets = np.repeat(words.offsets[:-1], pc.list_value_length(spans))
        starts, stops = (
            (row_offsets + bound.to_numpy()).tolist()
            for bound in spans.flatten().flatten()
        )
        for start, stop, length, window_item_ids in index.occurrences(words):
            row = positions_to_rows(start, words.offsets)
            starts.append(start)
            stops.append(stop)
            matched_ids[row] |= window_item_ids
            max_lengths[row] = max(max_lengths[row], length)
        hit_ranges = merge_ranges(
            np.array(starts, np.int64), np.array(stops, np.int64), words.offsets
        )
        return {
            "n_words": np.diff(words.offsets),
            "hit_spans": span_lists(*hit_ranges, words.offsets),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in matched_ids], item_ids.type
            ),
            "longest_match": max_lengths,
            "clean_text": Words(texts, words.starts, words.stops, words.offsets)
            .without(*hit_ranges)
            .to_binary(),
        }

    schema = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids {item_ids_type}, longest_match bigint, clean_text string"
    return with_computed_columns(
        documents,
        match_texts,
        schema,
        utf8_bytes(text_col),
        *map(F.col, _MATCH_COLUMNS),
    )


def _normalized_words(texts: Ragged) -> Words:
    return Words.of(Ragged(_LOWER_CASE[texts.values], texts.offsets), WORD_BYTES)

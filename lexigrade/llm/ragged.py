"""Ragged arrays that store variable-length sequences in one flat NumPy array for vectorized batch processing."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process texts in chunks of about this many bytes to limit each task's working memory.
CHUNK_SIZE = 2**20

_HASH_BASE = 0x9E3779B97F4A7C15


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow binary or numeric list array, which must not contain nulls."""
        offsets = lengths_to_offsets(row_sizes(array))
        if pa.types.is_list(array.type):
            return cls(array.flatten().to_numpy(), offsets)
        binary = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        start = (
            np.frombuffer(offsets_buffer, np.int64)[binary.offset] if offsets[-1] else 0
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[start : start + offsets[-1]],
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def without(self, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Return a copy with the given sorted, disjoint ranges of ``values`` removed."""
        bounds = np.column_stack([starts, stops]).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(self.values)),
        )
        removed_before = lengths_to_offsets(stops - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Ragged(self.values[keep_mask], self.offsets - removed_before)

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract byte ranges, which may overlap, into an Arrow binary array."""
        raw = self.values.tobytes()
        return pa.array(
            [raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
            pa.binary(),
        )

    def to_binary(self) -> pa.Array:
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, pa.py_buffer(self.values)]
        )


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``j`` is ``texts.values[starts[j]:stops[j]]``; text ``i`` starts at word ``offsets[i]``."""

    texts: Ragged
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_bytes: np.ndarray = NON_SPACE) -> "Words":
        """Tokenize each text into maximal runs of ``word_bytes``."""
        is_word_byte = word_bytes[texts.values]
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(texts, starts, stops, np.searchsorted(starts, texts.offsets))

    def strings(self) -> pa.Array:
        bounds = np.append(
            np.column_stack([self.starts, self.stops]), len(self.texts.values)
        )
        words_and_separators = Ragged(self.texts.values, bounds).to_binary()
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.strings().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[encoded.indices.to_numpy()]

    def byte_ranges(
        self, span_starts: np.ndarray, span_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[span_starts], self.stops[span_stops - 1]

    def without(self, span_starts: np.ndarray, span_stops: np.ndarray) -> Ragged:
        """Return the texts with the given sorted, disjoint word ranges and their trailing separators removed."""
        text_ends = self.texts.offsets[positions_to_rows(span_starts, self.offsets) + 1]
        next_word_starts = np.append(self.starts, len(self.texts.values))[span_stops]
        return self.texts.without(
            self.starts[span_starts], np.minimum(next_word_starts, text_ends)
        )


@dataclass(frozen=True)
class Bytes:
    """Texts tokenized into single bytes, with the same interface as :class:`Words`."""

    texts: Ragged
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Bytes":
        return cls(texts, texts.offsets)

    def symbols(self) -> np.ndarray:
        return self.texts.values

    def byte_ranges(
        self, span_starts: np.ndarray, span_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return span_starts, span_stops

    def without(self, span_starts: np.ndarray, span_stops: np.ndarray) -> Ragged:
        return self.texts.without(span_starts, span_stops)


def row_sizes(array: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return length_fn(array).to_numpy()


def chunks(array: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``size`` elements per slice. Rows are never split."""
    chunk_starts = run_starts(lengths_to_offsets(row_sizes(array))[:-1] // size)
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(array)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map positions in the flat array to row indices."""
    return np.searchsorted(offsets, positions, "right") - 1


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_by_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integers in each ``[start, stop)`` range into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = (starts[1:] > stops[:-1]) | (
        np.diff(positions_to_rows(starts, offsets)) > 0
    )
    return starts[is_range_start], stops[np.roll(is_range_start, -1)]


def span_lists(starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Group sorted ranges into one list per row, with ``start`` and ``stop`` relative to the start of the row."""
    row_starts = offsets[positions_to_rows(starts, offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, stops - row_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the 64-bit Karp-Rabin hash of each window of ``width`` symbols. Only the high bits are well mixed."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols)), out=prefix_sums[1:])
    hashes = prefix_sums[width:] - prefix_sums[:-width]
    return (
        hashes * powers(len(hashes), pow(_HASH_BASE, -1, 2**64)) * np.uint64(_HASH_BASE)
    )


def powers(count: int, base: int = _HASH_BASE) -> np.ndarray:
    """Return ``base**1`` through ``base**count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))

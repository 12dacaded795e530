"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries inside each Spark task.

Each task pre-tokenizes its texts into pieces with the split pattern and encodes each distinct piece once. A piece's
bytes are exploded into token-position rows, and a recursive query merges the leftmost lowest-rank pair until no pair
matches the merge table. No shuffle is needed, and the database is held in task memory.

The query's cost is quadratic in input length, so it runs on overlapping windows of a piece; most pieces fit in one.
A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). Two windows can therefore be spliced at any shared token.
"""

import base64
import os
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.llm.columns import utf8_bytes, with_computed_columns
from lexigrade.llm.ragged import (
    Ragged,
    byte_class,
    chunks,
    lengths_to_offsets,
    row_numbers,
    row_sizes,
)

# The pre-tokenization pattern used with the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Letters and numbers added after Unicode 16.0. tiktoken uses that version, so they must not match either class.
NEWER_UNICODE_CODE_POINTS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Sliding window size and stride, in bytes.
WINDOW, STRIDE = 256, 224

# Each row stores the next token, so a merge drops the pair's left row and updates the two adjacent rows.
MERGE_TOKENS_SQL = """
WITH RECURSIVE contraction(piece, position, token, following, done) AS (
    SELECT piece, position, token, following, false FROM byte_tokens
    UNION ALL (
        WITH best AS (
            SELECT piece, min(rank::BIGINT << 32 | position) AS pair
            FROM contraction JOIN merges USING (token, following)
            WHERE NOT done
            GROUP BY piece
        ), choice AS (
            SELECT piece, (pair >> 32)::INT AS merged, (pair & 4294967295)::INT AS place FROM best
        )
        SELECT
            piece,
            CASE WHEN position > place THEN position - 1 ELSE position END,
            CASE WHEN position = place + 1 THEN merged ELSE token END,
            CASE WHEN position = place - 1 THEN merged ELSE following END,
            place IS NULL
        FROM contraction LEFT JOIN choice USING (piece)
        WHERE NOT done AND position IS DISTINCT FROM place
    )
)
SELECT piece, position, token FROM contraction WHERE done
"""

DECODE_SEQUENCES_SQL = """
SELECT piece, list(bytes ORDER BY position) AS spelled
FROM sequence_tokens JOIN spellings USING (token)
GROUP BY piece
"""

_VISIBLE_ASCII = byte_class(rb"[!-~]")
_TEXT_BYTES_PER_BATCH = 2**24
_IDS_PER_BATCH = 2**23
_ROWS_PER_QUERY = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` ordered by rank (the token ID), and all ``merges`` of two tokens into a third."""

    tokens: pa.Array
    merges: pa.Table

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Vocabulary":
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(ranks) < len(tokens) or any(
            bytes([value]) not in ranks for value in range(256)
        ):
            raise ValueError(
                "a byte-level vocabulary needs distinct tokens, with all 256 single bytes among them"
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return cls(
            pa.array(tokens, pa.binary()),
            pa.table(list(columns), ["token", "following", "rank"]),
        )

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read lines of a base64 token and its rank; by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        if by_rank.keys() != set(range(len(by_rank))):
            raise ValueError("ranks must count from 0 without gaps")
        return cls.of([by_rank[rank] for rank in range(len(by_rank))])


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full text without special tokens.

    When pairs tie on rank, the leftmost is merged first. Null and empty texts produce no IDs. Very long texts, even
    those with no spaces, are encoded in full by the same query.
    """

    def encode_texts(chunk: pa.Array) -> dict:
        segments, segment_ids = _split_distinct_segments(Ragged.of(chunk))
        pieces, piece_ids = _split_distinct_pieces(segments)
        return {
            "token_ids": _gather_and_concat(
                _gather_and_concat(_encode_pieces(pieces, vocabulary), piece_ids),
                segment_ids,
            )
        }

    return with_computed_columns(
        documents,
        encode_texts,
        "token_ids array<int>",
        utf8_bytes(text),
        chunk_size=_TEXT_BYTES_PER_BATCH,
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes for each list of token IDs (empty for a null list). Raise on null or unknown IDs."""

    def decode_ids(chunk: pa.Array) -> dict:
        bounds = pc.min_max(chunk.flatten().fill_null(-1)).as_py()
        if (bounds["min"] or 0) < 0 or (bounds["max"] or 0) >= len(vocabulary.tokens):
            raise ValueError("a token id is null or not in the vocabulary")
        token_bytes = pa.table(
            {
                "token": np.arange(len(vocabulary.tokens), dtype=np.int32),
                "bytes": vocabulary.tokens,
            }
        )
        with _connect_duckdb(spellings=token_bytes) as conn:
            decoded = [
                _decode_to_bytes(conn, Ragged.of(chunk[batch]))
                for batch in chunks(chunk, _ROWS_PER_QUERY)
            ]
        return {"decoded": pa.concat_arrays(decoded)}

    token_ids = F.coalesce(F.col(ids), F.array()).cast("array<int>")
    return with_computed_columns(
        df, decode_ids, "decoded binary", token_ids, chunk_size=_IDS_PER_BATCH
    )


def _split_distinct_segments(texts: Ragged) -> tuple[pa.Array, Ragged]:
    """Split texts before spaces, and return the distinct segments and each text's segment indices.

    The pattern always splits before a space adjacent to a visible character, so it only needs to run on these segments.
    """
    spaces = np.flatnonzero(texts.values[1:-1] == ord(" ")) + 1
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[spaces] = (
        _VISIBLE_ASCII[texts.values[spaces - 1]]
        | _VISIBLE_ASCII[texts.values[spaces + 1]]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_array = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
    return dict_array.dictionary, Ragged(
        dict_array.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
    )


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Compile ``SPLIT_PATTERN`` without ``NEWER_UNICODE_CODE_POINTS`` in its classes, trying ASCII first for speed."""
    excluded = regex.sub(
        r"\s*([0-9A-F]+)\s*",
        lambda match: chr(int(match[1], 16)),
        NEWER_UNICODE_CODE_POINTS,
    )
    letter = rf"[a-zA-Z[\p{{L}}--[{excluded}]]]"
    number = rf"[0-9[\p{{N}}--[{excluded}]]]"
    return regex.compile(
        SPLIT_PATTERN.replace(r"\p{L}", letter).replace(r"\p{N}", number),
        regex.VERSION1,
    ).findall


def _split_distinct_pieces(segments: pa.Array) -> tuple[pa.Array, Ragged]:
    pretokenize = _build_pretokenizer()
    list_type = pa.list_(pa.string())
    piece_batches = [
        pa.array(
            [
                pretokenize(raw.decode(errors="replace"))
                for raw in segments[batch].to_numpy(False)
            ],
            list_type,
        )
        for batch in chunks(segments, _ROWS_PER_QUERY)
    ]
    piece_lists = pa.chunked_array(piece_batches, list_type).combine_chunks()
    dict_array = piece_lists.flatten().cast(pa.binary()).dictionary_encode()
    return dict_array.dictionary, Ragged(
        dict_array.indices.to_numpy(), lengths_to_offsets(row_sizes(piece_lists))
    )


def _gather_and_concat(lists: pa.ListArray, indices: Ragged) -> pa.ListArray:
    """For each row of ``indices``, concatenate the lists at those indices."""
    gathered = lists.take(indices.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token IDs for each piece. A piece already in the vocabulary maps directly to a single token."""
    vocab_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    known = np.flatnonzero(vocab_ids >= 0)
    unknown = np.flatnonzero(vocab_ids < 0)
    byte_ranks = pc.index_in(
        pa.array([bytes([value]) for value in range(256)]), vocabulary.tokens
    ).to_numpy()
    oov_bytes = Ragged.of(pieces.take(unknown))
    sizes = row_sizes(vocabulary.tokens).tolist()
    window_offsets = lengths_to_offsets(
        1 + np.maximum(oov_bytes.lengths - WINDOW + STRIDE - 1, 0) // STRIDE
    )
    oov_rows = row_numbers(window_offsets)
    multi_window = np.flatnonzero(np.diff(window_offsets) > 1)
    starts = oov_bytes.offsets[oov_rows] + STRIDE * (
        np.arange(len(oov_rows)) - window_offsets[oov_rows]
    )

    def encode_windows(windows: pa.Array) -> pa.ChunkedArray:
        batches = (
            Ragged.of(windows[batch]) for batch in chunks(windows, _ROWS_PER_QUERY)
        )
        token_lists = [
            _apply_bpe_merges(conn, Ragged(byte_ranks[batch.values], batch.offsets))
            for batch in batches
        ]
        return pa.chunked_array(token_lists, pa.list_(pa.int32()))

    @lru_cache(maxsize=4_096)
    def encode_window(window: bytes) -> list[int]:
        return encode_windows(pa.array([window]))[0].as_py()

    with _connect_duckdb(merges=vocabulary.merges) as conn:
        encoded = encode_windows(
            oov_bytes.slices(
                starts, np.minimum(starts + WINDOW, oov_bytes.offsets[oov_rows + 1])
            )
        )
        spliced = [
            _merge_window_encodings(
                pieces[unknown[row]].as_py(),
                encoded[window_offsets[row] : window_offsets[row + 1]],
                sizes,
                encode_window,
            )
            for row in multi_window
        ]
    indices = np.empty(len(pieces), np.int64)
    indices[unknown] = window_offsets[:-1]
    indices[np.append(unknown[multi_window], known)] = len(encoded) + np.arange(
        len(multi_window) + len(known)
    )
    single_tokens = pa.ListArray.from_arrays(
        np.arange(len(known) + 1), vocab_ids[known]
    )
    return pa.concat_arrays(
        [*encoded.chunks, pa.array(spliced, encoded.type), single_tokens]
    ).take(indices)


def _merge_window_encodings(
    piece: bytes, windows: pa.ChunkedArray, sizes: list[int], encode_window: Callable
) -> list[int]:
    """Merge the encodings of a piece's overlapping windows into one token sequence.

    In long repetitive runs, a window can be misaligned with the preceding tokens and share none of them. It is then
    re-encoded from progressively earlier token boundaries, in the worst case from the start of the piece.
    """
    tokens, starts = [], []
    for window_idx, encoded in enumerate(windows):
        window_tokens, start, lookback = encoded.as_py(), window_idx * STRIDE, 2
        while True:
            new_starts = list(
                accumulate(
                    (sizes[token] for token in window_tokens[:-1]), initial=start
                )
            )
            positions = {
                pair: position
                for position, pair in enumerate(zip(new_starts, window_tokens))
            }
            overlap = (
                (idx, (starts[idx], tokens[idx]))
                for idx in range(bisect_left(starts, start), len(starts))
            )
            if matches := (
                [(idx, positions[pair]) for idx, pair in overlap if pair in positions]
                if start
                else [(0, 0)]
            ):
                break
            start, lookback = starts[max(len(starts) - lookback, 0)], 2 * lookback
            window_tokens = encode_window(piece[start : window_idx * STRIDE + WINDOW])
        splice_idx, position = matches[0]
        tokens[splice_idx:], starts[splice_idx:] = (
            window_tokens[position:],
            new_starts[position:],
        )
    return tokens


def _apply_bpe_merges(conn: duckdb.DuckDBPyConnection, pieces: Ragged) -> pa.ListArray:
    next_tokens = np.roll(pieces.values, -1)
    next_tokens[pieces.offsets[1:] - 1] = -1
    _load(
        conn,
        "byte_tokens",
        _explode_tokens(pieces).append_column("following", [next_tokens]),
    )
    piece, position, token = (
        column.to_numpy() for column in pa.table(conn.sql(MERGE_TOKENS_SQL)).columns
    )
    offsets = lengths_to_offsets(np.bincount(piece, minlength=len(pieces)))
    ordered_tokens = np.empty_like(token)
    ordered_tokens[offsets[piece] + position] = token
    return pa.ListArray.from_arrays(offsets, ordered_tokens)


def _decode_to_bytes(conn: duckdb.DuckDBPyConnection, sequences: Ragged) -> pa.Array:
    _load(conn, "sequence_tokens", _explode_tokens(sequences))
    piece, token_bytes = (
        column.combine_chunks()
        for column in pa.table(conn.sql(DECODE_SEQUENCES_SQL)).columns
    )
    decoded = pc.binary_join(token_bytes.cast(pa.list_(pa.binary())), b"")
    return decoded.take(
        pc.index_in(np.arange(len(sequences), dtype=np.int32), piece)
    ).fill_null(b"")


def _explode_tokens(pieces: Ragged) -> pa.Table:
    piece = row_numbers(pieces.offsets)
    position = np.arange(len(piece)) - pieces.offsets[piece]
    return pa.table(
        {
            "piece": piece.astype(np.int32),
            "position": position.astype(np.int32),
            "token": pieces.values,
        }
    )


def _connect_duckdb(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """Load ``tables`` into an in-memory database that uses only the task's core and never spills to executor disk."""
    conn = duckdb.connect(config={"threads": "1", "temp_directory": ""})
    for name, table in tables.items():
        _load(conn, name, table)
    return conn


def _load(conn: duckdb.DuckDBPyConnection, name: str, table: pa.Table) -> None:
    conn.register("arriving", table)
    conn.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM arriving")
    conn.unregister("arriving")

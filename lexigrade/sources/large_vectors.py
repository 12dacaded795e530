"""A parallel reader for word-vector dictionaries stored as a single JSON object of any size.

The parser state at a byte (nesting depth and whether it is inside a string) depends on all preceding bytes. The first
pass therefore counts the quotes and brackets in each byte range, and a prefix sum gives each range its initial state.
In the second pass, each task splits its range at top-level commas into small objects for Spark's JSON parser. The
file is valid JSON if and only if all of these chunks are valid and non-empty.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from lexigrade.runtime.partitioning import repartition_by_document
from lexigrade.sources.large_files import list_files, exclude_failed_files, open_file
from lexigrade.sources.tables import ParseResult, create_local_table
from lexigrade.sources.word_vectors import explode_json_entries, deduplicate_entries

RANGE_BYTES, BLOCK_BYTES = 2**26, 2**18

# A file is treated as malformed if no entry boundary is found within this many bytes.
MAX_ENTRY_BYTES = 2**26

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_DEPTH_DELTAS = np.array(
    [(value in b"[{") - (value in b"]}") for value in range(256)], np.int8
)
_RANGE_SCHEMA = "file_name string, start bigint"
_CHUNK_SCHEMA = f"{_RANGE_SCHEMA}, payload binary, whole boolean"


def read_large_vectors(
    spark: SparkSession,
    location: str,
    vector_size: int | None = None,
    range_bytes: int = RANGE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> ParseResult:
    """Return the last ``vector`` per ``file_name`` and ``word``. ``n_entries`` counts valid and invalid entries.

    A word is rejected if its last entry is not a list of ``vector_size`` finite numbers. A file that is not exactly
    one JSON object is rejected entirely, with a null ``word``.
    """
    if range_bytes % block_bytes:
        raise ValueError("a range must be a whole number of blocks")

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, row in _open_files(batches):
            starts = range(0, max(file.size(), 1), range_bytes)
            yield pa.RecordBatch.from_pylist(
                [{**row, "start": start} for start in starts]
            )

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, row in _open_files(batches):
            yield pa.RecordBatch.from_pylist(
                [row | summarize_range(file, row["start"], range_bytes, block_bytes)]
            )

    def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, row in _open_files(batches):
            for chunk in split_range(
                file,
                row["start"],
                range_bytes,
                block_bytes,
                row["quoted"],
                row["depth"],
            ):
                yield pa.RecordBatch.from_pylist(
                    [{"file_name": row["file_name"], **chunk}]
                )

    files = create_local_table(
        spark, zip(list_files(spark, location)), "file_name string"
    )
    ranges = repartition_by_document(
        repartition_by_document(files, "file_name").mapInArrow(
            list_ranges, _RANGE_SCHEMA
        ),
        "file_name",
        "start",
    )
    summaries = ranges.mapInArrow(
        summarize_ranges,
        f"{_RANGE_SCHEMA}, quotes bigint, if_plain bigint, if_quoted bigint",
    )
    preceding_ranges = (
        Window.partitionBy("file_name")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    states = summaries.withColumn(
        "quoted", F.zeroifnull(F.sum("quotes").over(preceding_ranges)) % 2 == 1
    )
    states = states.withColumn(
        "depth",
        F.zeroifnull(
            F.sum(F.expr("if(quoted, if_quoted, if_plain)")).over(preceding_ranges)
        ),
    )
    chunks = repartition_by_document(states, "file_name", "start").mapInArrow(
        split_ranges, _CHUNK_SCHEMA
    )

    text = F.col("payload").cast("string")
    entries = explode_json_entries(
        chunks.withColumn("payload", F.try_validate_utf8(text)),
        ["file_name", "start", "whole"],
    )
    entries = entries.withColumn(
        "readable", F.expr("readable AND (whole OR word IS NOT NULL)")
    )
    deduplicated = deduplicate_entries(
        entries, ["file_name"], F.struct("start", "entry_no"), vector_size
    )
    failed_files = deduplicated.filter("NOT readable")
    readable_entries = exclude_failed_files(
        deduplicated.filter(F.isnotnull("word")), failed_files
    )
    return ParseResult(
        readable_entries.filter(F.isnull("reason")).select(
            "file_name", "word", "vector", "n_entries"
        ),
        readable_entries.filter(F.isnotnull("reason"))
        .unionByName(failed_files)
        .select("file_name", "word", "reason"),
    )


def summarize_range(
    file: pa.NativeFile, start: int, range_bytes: int, block_bytes: int
) -> dict[str, int]:
    """Return a range's quote count and its net depth change for both initial states: outside and inside a string."""
    n_quotes = delta_if_plain = delta_if_quoted = 0
    for offset, _, masked_bytes in _read_blocks(file, start, block_bytes):
        if offset >= start + range_bytes:
            break
        in_string = _in_string_mask(masked_bytes, n_quotes % 2 == 1)
        deltas = _DEPTH_DELTAS[masked_bytes]
        n_quotes += int(np.count_nonzero(masked_bytes == ord('"')))
        delta_if_plain = delta_if_plain + int(deltas[~in_string].sum())
        delta_if_quoted = delta_if_quoted + int(deltas[in_string].sum())
    return {
        "quotes": n_quotes,
        "if_plain": delta_if_plain,
        "if_quoted": delta_if_quoted,
    }


def split_range(
    file: pa.NativeFile,
    start: int,
    range_bytes: int,
    block_bytes: int,
    starts_in_string: bool,
    depth: int,
) -> Iterator[dict]:
    """Yield the JSON chunks that start in a byte range, splitting each block at its first top-level comma."""
    chunk_start, parts = 0 if start == 0 else None, []
    for offset, raw, masked_bytes in _read_blocks(file, start, block_bytes):
        in_string = _in_string_mask(masked_bytes, starts_in_string)
        depths = depth + np.cumsum(_DEPTH_DELTAS[masked_bytes] * ~in_string)
        starts_in_string = in_string[-1]
        depth = depths[-1]
        if len(
            commas := np.flatnonzero(
                (masked_bytes == ord(",")) & (depths == 1) & ~in_string
            )
        ):
            if chunk_start is not None:
                yield {
                    "start": chunk_start,
                    "payload": b"".join([*parts, raw[: commas[0]], b"}"]),
                    "whole": False,
                }
            chunk_start = offset + 1 if offset < start + range_bytes else None
            parts = [b"{"]
            raw = raw[commas[0] + 1 :]
        if chunk_start is None and offset + len(raw) >= start + range_bytes:
            return
        if chunk_start is not None:
            parts.append(raw)
            if offset - chunk_start > MAX_ENTRY_BYTES:
                parts = []
                break
    if chunk_start is not None:
        yield {
            "start": chunk_start,
            "payload": b"".join(parts),
            "whole": chunk_start == 0,
        }


def _open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.NativeFile, dict]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(row["file_name"]) as file:
            yield file, row


def _read_blocks(
    file: pa.NativeFile, start: int, block_bytes: int
) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Yield the offset, raw bytes and escape-masked bytes of each block from ``start`` to the end of the file."""
    is_escaped = _backslashes_before(file, start, block_bytes) % 2 == 1
    for offset in range(start, file.size(), block_bytes):
        raw = file.read_at(block_bytes, offset)
        masked_bytes = _ESCAPE.sub(b"__", b"_" + raw[1:] if is_escaped else raw)
        yield offset, raw, np.frombuffer(masked_bytes, np.uint8)
        is_escaped = masked_bytes.endswith(b"\\")


def _backslashes_before(file: pa.NativeFile, position: int, block_bytes: int) -> int:
    for start in range(position - block_bytes, -1, -block_bytes):
        if stripped_length := len(file.read_at(block_bytes, start).rstrip(b"\\")):
            return position - start - stripped_length
    return position


def _in_string_mask(masked_bytes: np.ndarray, starts_in_string: bool) -> np.ndarray:
    return np.logical_xor.accumulate(masked_bytes == ord('"')) ^ starts_in_string

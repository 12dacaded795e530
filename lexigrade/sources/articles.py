"""Reader for news articles delivered as xz-compressed, tab-separated files with a header and CSV quoting.

Hadoop has no xz codec and the format is not splittable, so the file is the unit of work. Files are distributed
across tasks and decompressed as a stream; a task never holds a whole decompressed file.
"""

import csv
import io
import lzma
from collections.abc import Iterator
from itertools import batched, chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexigrade.sources.tables import ParseResult

REQUIRED_COLUMNS = ("id", "hyperp", "bias", "text")
OPTIONAL_COLUMNS = ("publisher", "title")

# Field values that are parsed as null.
NULL_VALUES = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}

# A field with more characters is treated as an unclosed quote, so it cannot consume the rest of a large file.
MAX_FIELD_SIZE = 2**26

RECORD_COLUMNS = (
    "file_id",
    "record_no",
    "corpus",
    "article_id",
    "hyperp",
    "bias",
    "text",
    "complete",
)

_DECODED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "corpus": pa.string(),
        "file_name": pa.string(),
        "reason": pa.string(),
        "record_no": pa.int64(),
        "article_id": pa.string(),
        "hyperp": pa.bool_(),
        "bias": pa.string(),
        "text": pa.string(),
        "complete": pa.bool_(),
    }
)
_MAX_BUFFERED_RECORDS = 2_000
_READ_BYTES = 2**16
_BOOLEAN_VALUES = {"true": True, "false": False}

# Valid UTF-8 never decodes to lone surrogates, so they are safe sentinels for a bare CR and for EOF.
_BARE_RETURN, _END = "\ud800", "\ud801"


class UnreadableFileError(Exception):
    """Raised when an entire file is rejected. The message gives the reason."""


def decode_article_files(files_df: DataFrame) -> DataFrame:
    """Decode files into one row per record, plus one status row per file.

    A status row has a null ``record_no``, and a ``reason`` if the file is unreadable. Materialize the result before
    passing it to :func:`extract_article_records` or :func:`build_file_ledger` to avoid decompressing the files again.
    """
    return files_df.select("file_id", "corpus", "file_name", "payload").mapInArrow(
        _decode_batches, from_arrow_schema(_DECODED_SCHEMA)
    )


def extract_article_records(decoded_df: DataFrame) -> ParseResult:
    """Split decoded rows into records and unreadable files. A record is ``complete`` if no named field is null."""
    return ParseResult(
        decoded_df.where(F.col("record_no").isNotNull()).select(*RECORD_COLUMNS),
        decoded_df.where(F.col("reason").isNotNull()).select(
            "file_id", "corpus", "file_name", "reason"
        ),
    )


def build_file_ledger(decoded_df: DataFrame) -> DataFrame:
    """Return each file's read status and its counts of total and complete records."""
    return decoded_df.groupBy("file_id", "corpus").agg(
        (F.count("reason") == 0).alias("readable"),
        F.count("record_no").alias("n_records"),
        F.count_if("complete").alias("n_complete"),
    )


def read_records(compressed: BinaryIO) -> Iterator[dict]:
    """Stream the records of one file. :class:`UnreadableFileError` may be raised at any point during iteration."""
    rows = _read_delimited_rows(compressed)
    header = next(rows, [])[1:]
    if missing_columns := [name for name in REQUIRED_COLUMNS if name not in header]:
        raise UnreadableFileError(f"header lacks {', '.join(missing_columns)}")
    column_indices = {
        name: header.index(name)
        for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
        if name in header
    }
    for _, *fields in rows:
        if len(fields) > len(header):
            raise UnreadableFileError("record longer than the header")
        values = [None if field in NULL_VALUES else field for field in fields] + [
            None
        ] * (len(header) - len(fields))
        record = {name: values[index] for name, index in column_indices.items()}
        article_id = record.pop("id")
        hyperp = _BOOLEAN_VALUES.get((record["hyperp"] or "").lower())
        is_complete = hyperp is not None and None not in values
        yield record | {
            "article_id": article_id,
            "hyperp": hyperp,
            "complete": is_complete,
        }


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for rows in batched(
        chain.from_iterable(map(_file_rows, files)), _MAX_BUFFERED_RECORDS
    ):
        yield pa.RecordBatch.from_pylist(list(rows), _DECODED_SCHEMA)


def _file_rows(file: dict) -> Iterator[dict]:
    """Yield a file's status row, followed by its records.

    Any error rejects the whole file, so a file too large to buffer is fully validated and then read again.
    """
    payload = file.pop("payload")
    try:
        if payload is None:
            raise UnreadableFileError("no content")
        records = read_records(io.BytesIO(payload))
        buffered_records = list(islice(records, _MAX_BUFFERED_RECORDS))
        n_remaining = sum(1 for _ in records)
    except UnreadableFileError as error:
        yield {**file, "reason": str(error)}
        return
    yield file
    for record_no, record in enumerate(
        read_records(io.BytesIO(payload)) if n_remaining else buffered_records
    ):
        yield {**file, "record_no": record_no, **record}


class _XzStreamReader(io.RawIOBase):
    """Reads concatenated xz streams. ``lzma.open`` would stop silently at padding or at a corrupt stream."""

    def __init__(self, compressed: BinaryIO) -> None:
        self._compressed = compressed
        self._stream = lzma.LZMADecompressor(lzma.FORMAT_XZ)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            if self._stream.eof:
                remaining_chunks = chain(
                    [self._stream.unused_data],
                    iter(lambda: self._compressed.read(_READ_BYTES), b""),
                )
                if not (
                    data := next(
                        filter(
                            None, (chunk.lstrip(b"\0") for chunk in remaining_chunks)
                        ),
                        None,
                    )
                ):
                    return 0
                self._stream = lzma.LZMADecompressor(lzma.FORMAT_XZ)
            elif not self._stream.needs_input:
                data = b""
            elif not (data := self._compressed.read(_READ_BYTES)):
                raise EOFError
            if decompressed := self._stream.decompress(data, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)


def _read_delimited_rows(compressed: BinaryIO) -> Iterator[list[str]]:
    """Yield the fields of each non-empty record. An unclosed quote is detected when it consumes the EOF sentinel."""
    csv.field_size_limit(MAX_FIELD_SIZE)
    try:
        with io.TextIOWrapper(
            io.BufferedReader(_XzStreamReader(compressed)), "utf-8", newline="\n"
        ) as text:
            lines = (
                line.replace("\r", _BARE_RETURN).replace(_BARE_RETURN + "\n", "\r\n")
                for line in text
            )
            for fields in csv.reader(chain(lines, [f"\t{_END}"]), delimiter="\t"):
                if fields == ["", _END]:
                    return
                if fields and not fields[-1].endswith(_END):
                    yield [field.replace(_BARE_RETURN, "\r") for field in fields]
    except (lzma.LZMAError, EOFError) as error:
        raise UnreadableFileError("damaged xz data") from error
    except UnicodeDecodeError as error:
        raise UnreadableFileError("not UTF-8") from error
    except csv.Error as error:
        raise UnreadableFileError("unclosed quote") from error
    raise UnreadableFileError("unclosed quote")

"""Read and write deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

A *captures* DataFrame has a numeric ``capture_id``, a ``url`` and a ``payload``, and optionally a ``captured_at``
timestamp and raw ``http_headers``. Deduplication groups only the headers by payload digest. Payloads are not shuffled:
each is materialized once by the task that reads it, and the revisit flags are joined back as bitmaps.
"""

import base64
import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexigrade.llm import warc_format
from lexigrade.llm.columns import utf8_bytes, with_computed_columns
from lexigrade.llm.joins import skewed_join
from lexigrade.operators.joins import lookup_join
from lexigrade.runtime.partitioning import run_concurrently, task_count
from lexigrade.runtime.storage import (
    Checkpoint,
    escape_glob,
    glob_paths,
    rename,
    scratch_folder,
)

RECORDS_SCHEMA = (
    "capture_id bigint, record_id string, record_type string, url string, captured_at string, payload_digest string,"
    " refers_to_record string, http_headers binary, payload binary, archive string, fault string"
)

# WARC extension field that preserves the capture id in the archive.
CAPTURE_ID_FIELD = "WARC-Capture-ID"

DEFAULT_HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)

_HEADER_COLUMNS = ("capture_id", "url", "captured_at", "http_headers")
_RECORDS_PER_BATCH = 256
_BITMAP_BITS = 2**15
_MAX_BUCKETS = 100_000
# Payloads are read back only once, so use light compression. Small row groups keep memory usage low.
_LOW_MEMORY_PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**21),
}
_RENAMES_PER_THREAD = 32
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)


def plan_records(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Deduplicate payloads and return one row per capture. Revisits have an ``original`` and an empty ``payload``.

    Among captures with identical payloads of at least ``min_bytes``, the one with the highest id is the response. Null
    ids sort lowest, and ties yield exactly one response. Null payloads are treated as empty, and missing timestamps
    default to the current time. Large payloads are not truncated, and extra input columns are dropped.
    """
    defaults = {
        "captured_at": F.lit(datetime.now(UTC)),
        "http_headers": F.lit(DEFAULT_HTTP_HEADERS),
    }
    filled_cols = {
        name: F.coalesce(name, value) if name in captures.columns else value
        for name, value in defaults.items()
    }
    normalized = captures.withColumns(
        {**filled_cols, "payload": utf8_bytes("payload")}
    ).select(*_HEADER_COLUMNS, "payload")
    with_digests = normalized.withColumns(
        {"digest": F.sha1("payload"), "shared": F.length("payload") >= min_bytes}
    )
    n_buckets = min(
        max(task_count(captures.sparkSession), len(captures.inputFiles())), _MAX_BUCKETS
    )
    bucketed = _materialize_bucketed(with_digests, n_buckets)

    headers = bucketed.where("shared").drop("payload")
    groups = headers.groupBy("digest").agg(
        F.max(F.struct(*_HEADER_COLUMNS[:3], "serial")).alias("o"),
        F.count("*").alias("n"),
    )
    original_cols = (
        F.col("o")[name].alias(f"original_{name}")
        for name in (*_HEADER_COLUMNS[:3], "serial")
    )
    originals = Checkpoint(
        groups.where(F.col("n") > 1).select("digest", "n", *original_cols)
    ).rows

    original = F.struct(
        F.col("original_url").alias("url"),
        F.col("original_captured_at").alias("captured_at"),
    )
    duplicates = lookup_join(headers, originals, "digest", "inner", demand="n").where(
        "serial != original_serial"
    )
    revisits = duplicates.select(
        *_HEADER_COLUMNS,
        "digest",
        F.lit(b"").alias("payload"),
        original.alias("original"),
    )

    bitmap = F.bitmap_construct_agg(F.col("serial") % _BITMAP_BITS).alias("revisits")
    revisit_bitmaps = (
        duplicates.select("home", "serial")
        .repartition(n_buckets, "home")
        .groupBy("home")
        .agg(bitmap)
    )
    bitmap_byte_sql = f"int(conv(hex(substring(revisits, int(serial % {_BITMAP_BITS} DIV 8) + 1, 1)), 16, 10))"
    with_bitmaps = bucketed.join(revisit_bitmaps.hint("shuffle_hash"), "home", "left")
    responses = with_bitmaps.where(
        f"NOT getbit({bitmap_byte_sql}, int(serial % 8)) <=> 1"
    ).select(*with_digests.columns)
    return responses.unionByName(revisits, allowMissingColumns=True)


def write_archives(
    captures: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write the records of :func:`plan_records` as ``*.warc.gz`` files to ``output_dir``, which must not exist yet.

    WARC headers are regenerated for every record. Whitespace, control and non-ASCII characters in URLs are percent-encoded,
    and a null URL becomes ``about:blank``. Spark's writer commits the files, so a failed task leaves no partial output.
    """
    run = uuid.uuid4()

    def format_records(payloads: pa.Array, headers: pa.Array) -> dict:
        records = map(
            _format_record,
            headers.to_pylist(),
            payloads.to_pylist(),
            [run] * len(headers),
        )
        # The text writer appends a NUL separator to each row, so drop each record's trailing zero byte. A gzip member
        # ends with the high byte of its size, which is nonzero from 16 MB up; an extra empty member then supplies the zero.
        return {
            "record": [
                (record + _EMPTY_GZIP_MEMBER if record[-1] else record)[:-1]
                for record in records
            ]
        }

    planned = plan_records(captures, min_bytes)
    header = F.struct(*planned.drop("payload").columns)
    records = with_computed_columns(
        planned, format_records, "record binary", F.col("payload"), header
    )
    writer = records.select(F.col("record").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    _add_archive_extensions(captures.sparkSession, output_dir)


def read_archives(spark: SparkSession, input_path: str) -> DataFrame:
    """Read plain or gzipped WARC files as ``RECORDS_SCHEMA`` rows. Each file is read by one task and limited to 2 GB.

    ``payload_digest`` is the unprefixed base32 SHA-1, computed from the payload or, for a revisit, taken from its header.
    A corrupt file yields the records before the error, then one row with only ``archive`` and ``fault`` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        for rows in batched(
            (row for archive in archives for row in _parse_archive_rows(**archive)),
            _RECORDS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    files = spark.read.format("binaryFile").load(input_path).select("path", "content")
    return files.mapInArrow(parse_archives, RECORDS_SCHEMA).withColumn(
        "captured_at", F.try_to_timestamp("captured_at")
    )


def find_corrupt_archives(records: DataFrame) -> DataFrame:
    """Return each ``archive`` that could not be fully parsed, with the failure ``reason``."""
    return records.where(F.isnotnull("fault")).select(
        "archive", F.col("fault").alias("reason")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of all responses and revisits, adding ``payload_bytes`` (full payload size) and ``refers_to``.

    For a revisit, ``refers_to`` is the highest capture id among the responses with the same digest.
    If no response matches, both columns are null.
    """
    is_response = F.col("record_type") == "response"
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    with_sizes = captures.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload", "http_headers")
    headers = Checkpoint(with_sizes).rows
    latest = F.max(F.struct("capture_id", "payload_bytes")).alias("original")
    originals = headers.where(is_response).groupBy("payload_digest").agg(latest)
    revisits = skewed_join(
        headers.where(~is_response), originals, "payload_digest"
    ).withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "refers_to": F.col("original.capture_id"),
        }
    )
    return headers.where(is_response).unionByName(
        revisits.drop("original"), allowMissingColumns=True
    )


def restore_captures(records: DataFrame) -> DataFrame:
    """Rebuild captures from archive records so they can be rewritten. A revisit with no matching response is an error."""
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop("payload")
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    missing_error = F.raise_error(
        F.concat(F.lit("no response for revisit "), "record_id")
    )
    restored = skewed_join(revisits, payloads, "payload_digest").withColumn(
        "payload", F.coalesce("payload", missing_error)
    )
    return responses.unionByName(restored).select(*_HEADER_COLUMNS, "payload")


def _materialize_bucketed(df: DataFrame, n_buckets: int) -> DataFrame:
    """Materialize ``df`` with a ``serial`` row id, bucketed by ``home``, the id of a bitmap-sized block of one task's rows.

    Each task writes its own rows, and a join on ``home`` reuses the bucketing, so neither step shuffles them.
    """
    spark = df.sparkSession
    table_name = f"captures_{uuid.uuid4().hex}"
    with_row_ids = df.withColumn("serial", F.monotonically_increasing_id())
    writer = with_row_ids.withColumn(
        "home", F.expr(f"serial DIV {_BITMAP_BITS}")
    ).write.bucketBy(n_buckets, "home")
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=scratch_folder(spark, "captures"),
        **_LOW_MEMORY_PARQUET_OPTIONS,
    )
    bucketed = spark.table(table_name)
    # The table is external, so dropping it removes only the catalog entry and keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def _add_archive_extensions(spark: SparkSession, output_dir: str) -> None:
    """Rename the part files to ``*.warc.gz``, concurrently because renames are slow on object stores."""

    def rename_files(paths: tuple[str, ...]) -> None:
        for path in paths:
            rename(spark, path, f"{path.removesuffix('.txt')}.warc.gz")

    part_files = glob_paths(spark, f"{escape_glob(output_dir)}/part-*.txt")
    run_concurrently(
        spark,
        *(
            partial(rename_files, paths)
            for paths in batched(part_files, _RENAMES_PER_THREAD)
        ),
    )


def _format_record(header: dict, payload: bytes, run: uuid.UUID) -> bytes:
    # A response eligible for deduplication derives its record id from its digest, so revisits can refer to it without a lookup.
    shared_id = uuid.uuid5(run, header["digest"])
    original = header["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{(shared_id if header['shared'] else uuid.uuid4()).urn}>",
        "WARC-Date": _format_warc_date(header),
        "WARC-Target-URI": _format_target_uri(header),
        CAPTURE_ID_FIELD: header["capture_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(header['digest'])).decode()}",
        "Content-Type": warc_format.HTTP_RESPONSE,
    }
    if original:
        fields |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{shared_id.urn}>",
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": _format_warc_date(original),
        }
    return warc_format.compress_record(fields, header["http_headers"] + payload)


def _format_warc_date(capture: dict) -> str:
    return capture["captured_at"].astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _format_target_uri(capture: dict) -> str:
    return warc_format.escape_uri(capture["url"] or "about:blank")


def _parse_archive_rows(path: str, content: bytes) -> Iterator[dict]:
    try:
        for record in warc_format.parse_records(content):
            yield _record_to_row(record) | {"archive": path}
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"archive": path, "fault": f"{type(error).__name__}: {error}"}


def _record_to_row(record: warc_format.Record) -> dict:
    fields = record.fields
    capture_id = fields.get(CAPTURE_ID_FIELD.lower())
    record_type = fields.get("warc-type")
    declared_digest = (
        fields.get("warc-payload-digest", "").partition(":")[2].upper() or None
    )
    return {
        "capture_id": int(capture_id) if capture_id else None,
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "payload_digest": (
            declared_digest
            if record_type == "revisit"
            else warc_format.sha1_base32(record.payload)
        ),
        "refers_to_record": fields.get("warc-refers-to"),
        "http_headers": record.http_headers,
        "payload": record.payload,
    }

"""Serialize and parse WARC 1.1 (ISO 28500) records. Each record is compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE = "application/http; msgtype=response"

_BLANK_LINE = b"\r\n\r\n"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_COMPRESSION_LEVEL = 3


class Record(NamedTuple):
    """A parsed record with header ``fields`` keyed by lower-case name. An HTTP block is split into headers and payload."""

    fields: dict[str, str]
    http_headers: bytes
    payload: bytes


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def escape_uri(uri: str) -> str:
    """Percent-encode characters that could break a header line."""
    return quote(uri, safe=_VISIBLE_ASCII)


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding the block digest and content length and omitting fields that are None."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive. Raise on a truncated record or a SHA-1 block digest mismatch."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode().rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        block = stream.read(length := int(fields["content-length"]))
        algorithm, _, digest = fields.get("warc-block-digest", "").partition(":")
        if len(block) < length or (
            algorithm == "sha1" and len(digest) == 32 and digest != sha1_base32(block)
        ):
            raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
        if fields.get("content-type", "").startswith("application/http"):
            headers, separator, payload = block.partition(_BLANK_LINE)
            yield Record(fields, headers + separator, payload)
        else:
            yield Record(fields, b"", block)

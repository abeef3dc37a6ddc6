"""Read and write web archive records (WARC, ISO 28500).

DataFrames store each record in the binary column ``record``: its header and block without the trailing blank lines.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22

Headers = list[tuple[str, str]]


class ParsedMessage(NamedTuple):
    """The first line, header fields (as written) and body of a WARC record or HTTP response."""

    first_line: str
    headers: Headers
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header with this name (case-insensitive)."""
        name = name.lower()
        return next(
            (value for field, value in self.headers if field.lower() == name), None
        )


def parse_message(data: bytes) -> ParsedMessage:
    """Parse a WARC record or HTTP response, unfolding multi-line headers and accepting bare LF line endings."""
    head, _, body = data.partition(_BLANK_LINE)
    if b"\n\n" in head:
        head, _, body = data.partition(b"\n\n")
    first_line, *lines = head.decode(errors="replace").split("\n")
    headers: Headers = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return ParsedMessage(first_line.strip(), headers, body)


def format_record(headers: Headers, block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def has_digest_mismatch(declared_digest: str | None, data: bytes) -> bool:
    """Return whether the declared base32 or hex digest differs from the data's. Unknown algorithms return False."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def write_archives(
    records_df: DataFrame, location: str, compression: str = "none"
) -> None:
    """Write non-null ``record`` values to a new directory, one archive per partition, uncompressed or as ``gzip``."""
    lines_df = records_df.select(F.col("record").cast("string")).dropna()
    lines_df.write.text(location, compression=compression, lineSep=_BLANK_LINE.decode())


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the files under ``location``, returning each ``record`` with its ``archive`` path.

    Each task streams one file at a time, so files can be of any size. They may be gzipped per file or per record.
    Bytes between records are skipped, and truncated records are returned as is.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
            with io.BufferedReader(
                filesystem.open_input_stream(path, compression=None), _READ_BYTES
            ) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw)
                    if raw.peek(2).startswith(_GZIP_MAGIC)
                    else raw
                )
                for records in _batch_records(split_records(stream)):
                    yield pa.record_batch(
                        {"archive": [uri] * len(records), "record": records}
                    )

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return files_df.select(F.col("_metadata.file_path").alias("path")).mapInArrow(
        read_partition, "archive string, record binary"
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by Content-Length, so a block can safely contain a nested archive."""
    record = bytearray()
    try:
        while line := stream.readline(_READ_BYTES):
            if not line.startswith(_VERSION_PREFIX):
                continue
            record += line
            while line.strip():
                record += (line := stream.readline(_READ_BYTES))
            remaining = parse_content_length(parse_message(bytes(record))) or 0
            while remaining and (data := stream.read1(min(remaining, _READ_BYTES))):
                record += data
                remaining -= len(data)
            yield bytes(record)
            record.clear()
    except (EOFError, zlib.error, gzip.BadGzipFile):
        yield bytes(record)


def parse_content_length(record: ParsedMessage) -> int | None:
    value = record.get("Content-Length") or ""
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 20 else None
    )


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

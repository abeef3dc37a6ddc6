"""Derive metadata and plain-text records from WARC response records.

Each derivative is a separate WARC record that references its source in ``WARC-Refers-To``. Its id is deterministic
and its date is copied from the source, so reruns and task retries write identical bytes. No shuffle is required.
"""

from __future__ import annotations

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellstrata.llm.batches import split_batches
from cellstrata.llm.html_blocks import parse_page
from cellstrata.llm.warc import (
    ParsedMessage,
    has_digest_mismatch,
    digest,
    format_record,
    parse_message,
    parse_content_length,
)

_DERIVATIVE_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, date string, source_digest string, "
    "block_digest string, content_length bigint, record binary, problem string"
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})(?:[ \t;][^\n]*)?\r?\n")
# As in browsers, only this many leading bytes are scanned for a charset declaration.
_CHARSET_PRESCAN_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Maps declared encodings to the supersets used to decode them (WHATWG Encoding Standard).
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


class Derivative(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    source_digest: str | None = None
    block_digest: str | None = None
    content_length: int | None = None
    record: bytes | None = None
    problem: str | None = None


def build_derivatives(
    records: DataFrame, max_decompressed_bytes: int = 1 << 28
) -> DataFrame:
    """Build a ``metadata`` record per response in ``record``, plus a ``conversion`` record for HTML or plain text.

    Each output row contains the new ``record`` and its main fields. The metadata is JSON with all the source's
    WARC and HTTP headers, its digests, and the title and links of HTML pages. The conversion contains all
    visible text, one block per line.

    ``problem`` lists errors in the source: truncation, a digest mismatch, or content that cannot be decompressed
    within ``max_decompressed_bytes``. In the last case, no conversion is emitted. A null, empty or unparseable
    value yields one row with only ``problem`` set. Other record types are skipped. Duplicate responses yield
    duplicate rows, and other columns are ignored.
    """
    schema = StructType.fromDDL(_DERIVATIVE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ["record"]):
            if rows := [
                row
                for data in batch["record"].to_pylist()
                for row in derive_records(data or b"", max_decompressed_bytes)
            ]:
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=arrow_schema
                )

    return records.select("record").mapInArrow(process_batches, schema)


def derive_records(data: bytes, max_decompressed_bytes: int) -> list[Derivative]:
    source = parse_message(data)
    if not source.first_line.startswith("WARC/") or not source.get("WARC-Record-ID"):
        return [Derivative(problem="unreadable record")]
    if source.get("WARC-Type") != "response":
        return []
    is_http = source.body.startswith(b"HTTP/")
    response = parse_message(source.body) if is_http else source
    body = _decompress_body(response, max_decompressed_bytes)
    text, html_metadata = (
        (None, None)
        if body is None
        else _extract_body_text(body, response.get("Content-Type") or "")
    )
    error_flags = {
        "cut off": parse_content_length(source) != len(source.body),
        "wrong block digest": has_digest_mismatch(
            source.get("WARC-Block-Digest"), source.body
        ),
        "wrong payload digest": all(
            has_digest_mismatch(source.get("WARC-Payload-Digest"), payload)
            for payload in (response.body, _dechunk_body(response))
        ),
        "undecodable content": body is None,
    }
    template = Derivative(
        refers_to=source.get("WARC-Record-ID"),
        target_uri=source.get("WARC-Target-URI"),
        date=source.get("WARC-Date"),
        source_digest=source.get("WARC-Payload-Digest")
        or digest(_dechunk_body(response)),
        problem=", ".join(error for error, detected in error_flags.items() if detected)
        or None,
    )
    metadata = {
        "warc_headers": source.headers,
        "http": (
            {"status_line": response.first_line, "headers": response.headers}
            if is_http
            else None
        ),
        "block_digest": source.get("WARC-Block-Digest") or digest(source.body),
        "payload_digest": template.source_digest,
        "payload_length": len(response.body),
        "html": html_metadata,
        "problem": template.problem,
    }
    metadata_record = _build_linked_record(
        template,
        "metadata",
        "application/json",
        json.dumps(metadata, ensure_ascii=False),
    )
    if text is None:
        return [metadata_record]
    return [
        metadata_record,
        _build_linked_record(template, "conversion", "text/plain; charset=utf-8", text),
    ]


def _build_linked_record(
    template: Derivative, warc_type: str, content_type: str, content: str
) -> Derivative:
    block = content.encode(errors="replace")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {template.refers_to} {template.source_digest}')}>"
    block_digest = digest(block)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": template.date,
        "WARC-Target-URI": template.target_uri,
        "WARC-Refers-To": template.refers_to,
        "WARC-Refers-To-Payload-Digest": template.source_digest,
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
    }
    record = format_record(
        [(name, value) for name, value in headers.items() if value], block
    )
    return template._replace(
        warc_type=warc_type,
        record_id=record_id,
        block_digest=block_digest,
        content_length=len(block),
        record=record,
    )


def _dechunk_body(response: ParsedMessage) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the decoded body but keep the header, so a body without a chunk size is returned unchanged.
    """
    body = response.body
    if "chunked" not in (
        response.get("Transfer-Encoding") or ""
    ).lower() or not _CHUNK_SIZE_PATTERN.match(body):
        return body
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks)


def _decompress_body(response: ParsedMessage, max_bytes: int) -> bytes | None:
    body = _dechunk_body(response)
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if content_encoding == "identity":
        return body
    # Servers may send gzip, zlib or raw deflate data under any of these Content-Encoding values.
    for wbits in (
        (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS)
        if content_encoding in ("gzip", "x-gzip", "deflate")
        else ()
    ):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        return decompressed if len(decompressed) <= max_bytes else None
    return None


def _extract_body_text(
    body: bytes, content_type: str
) -> tuple[str | None, dict | None]:
    """Return the body's plain text and HTML metadata (title and links), each ``None`` if not applicable."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type == "text/plain":
        return _decode_body(body, content_type), None
    if media_type not in _HTML_TYPES and (
        media_type or not body.lstrip().startswith(b"<")
    ):
        return None, None
    page = parse_page(_decode_body(body, content_type))
    links = [
        el.attributes["href"]
        for el in page.elements
        if el.tag == "a" and "href" in el.attributes
    ]
    return "\n".join(block.text for block in page.blocks), {
        "title": page.title,
        "links": links,
    }


def _decode_body(body: bytes, content_type: str) -> str:
    try:
        return body.decode(_detect_encoding(body, content_type), errors="replace")
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _detect_encoding(body: bytes, content_type: str) -> str:
    """Detect the encoding using browser precedence: byte order mark, HTTP header, then in-page declaration."""
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return encoding
    header_match = _CHARSET_PATTERN.search(content_type.encode())
    charset_match = header_match or _CHARSET_PATTERN.search(
        body, 0, _CHARSET_PRESCAN_BYTES
    )
    charset = (
        codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
    )
    # If the in-page declaration is readable as ASCII, the page cannot be UTF-16 or UTF-32.
    return (
        "utf-8"
        if not header_match and charset.startswith("utf-")
        else _ENCODING_SUPERSETS.get(charset, charset)
    )

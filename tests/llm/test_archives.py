"""Tests for WARC archives and their derivative records, using synthetic valid and corrupt responses."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json

import pytest

from cellstrata.llm.derivatives import build_derivatives, derive_records
from cellstrata.llm.warc import (
    digest,
    format_record,
    parse_message,
    read_archives,
    split_records,
    write_archives,
)
from cellstrata.operators.staging import create_small_dataframe
from tests.builders import records
from tests.llm.corpora import generate_text

PAGE = '<title>T &amp; t</title><nav><a href="/a?b&amp;c">Menu</a></nav><p>Café\n  au lait<script>x</script>'
LIMIT = 10_000


def response(
    body: bytes, *http_headers: str, name: str = "1", kind: str = "response"
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:example:{name}>",
        "WARC-Date": "2026-03-01T10:00:00Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-Payload-Digest": digest(body),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    return format_record(list(fields.items()), block)


def test_derivatives_are_valid_records_that_reference_their_source():
    data = response(
        PAGE.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,",
        "\tc",
    )
    source = parse_message(data)
    rows = derive_records(data, LIMIT)
    metadata, conversion = (parse_message(row.record) for row in rows)
    for row, record in zip(rows, (metadata, conversion), strict=True):
        assert (
            record.get("WARC-Refers-To")
            == row.refers_to
            == source.get("WARC-Record-ID")
        )
        assert all(
            record.get(name) == source.get(name)
            for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert record.get("WARC-Refers-To-Payload-Digest") == source.get(
            "WARC-Payload-Digest"
        )
        assert (
            base64.b32decode(record.get("WARC-Block-Digest")[5:])
            == hashlib.sha1(record.body).digest()
        )
        assert (
            int(record.get("Content-Length")) == len(record.body)
            and row.problem is None
        )
    assert (
        rows == derive_records(data, LIMIT) and rows[0].record_id != rows[1].record_id
    )

    parsed_metadata = json.loads(metadata.body)
    assert [tuple(field) for field in parsed_metadata["warc_headers"]] == source.headers
    assert parsed_metadata["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert parsed_metadata["html"] == {"title": "T & t", "links": ["/a?b&c"]}
    assert conversion.body.decode() == "Menu\nCafé au lait"


GZIPPED_BODY = gzip.compress(b"<p>zipped", mtime=0)
CHUNKED_BODY = (
    b"5;note\r\n"
    + GZIPPED_BODY[:5]
    + b"\r\n%x\r\n" % len(GZIPPED_BODY[5:])
    + GZIPPED_BODY[5:]
    + b"\r\n0\r\n\r\n"
)
CASES = {
    "charset in the header": (
        response(b"caf\xe9", "Content-Type: text/plain; charset=ISO-8859-1"),
        "café",
        None,
    ),
    "charset in the page": (response(b'<meta charset="cp1252">\x80'), "€", None),
    "unknown charset": (
        response(b"a\xff", "Content-Type: text/html; charset=hex"),
        "a�",
        None,
    ),
    "chunked and zipped": (
        response(CHUNKED_BODY, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
        "zipped",
        None,
    ),
    "already joined": (
        response(b"<p>joined", "Transfer-Encoding: chunked"),
        "joined",
        None,
    ),
    "empty page": (response(b"", "Content-Type: text/html"), "", None),
    "image": (response(b"\x89PNG", "Content-Type: image/png"), None, None),
    "unknown coding": (
        response(b"<p>a", "Content-Encoding: br"),
        None,
        "undecodable content",
    ),
    "zip bomb": (
        response(gzip.compress(b"<" * 20_000), "Content-Encoding: gzip"),
        None,
        "undecodable content",
    ),
    "altered": (
        response(b"<p>a")[:-1] + b"b",
        "b",
        "wrong block digest, wrong payload digest",
    ),
    "cut": (
        response(b"<p>ab")[:-1],
        "a",
        "cut off, wrong block digest, wrong payload digest",
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_text_and_reports_problems(case):
    data, text, problem = CASES[case]
    metadata, *conversions = derive_records(data, LIMIT)
    assert [parse_message(row.record).body.decode() for row in conversions] == (
        [] if text is None else [text]
    )
    assert metadata.problem == problem


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_through_archive_files(spark, tmp_path, compression):
    bodies = [
        b"",
        bytes(range(256)),
        response(b"an archive inside") + b"\r\n\r\n",
        b"long " * 1_500_000,
    ]
    expected = sorted((response(body),) for body in [*bodies, b""])
    write_archives(
        create_small_dataframe(spark, [*expected, (None,)], "record binary"),
        str(tmp_path / "a b%"),
        compression,
    )
    assert records(read_archives(spark, str(tmp_path / "a b%")), "record") == expected


def test_recovers_records_from_corrupt_archive():
    first = response(b"first")
    second = response(generate_text(1, 5_000).encode())
    gzip_members = (
        gzip.compress(b"litter\n" + first + b"\r\n\r\n")
        + gzip.compress(second)[:-2_000]
    )
    intact, truncated = split_records(gzip.GzipFile(fileobj=io.BytesIO(gzip_members)))
    assert (
        intact == first
        and second.startswith(truncated)
        and "cut off" in derive_records(truncated, LIMIT)[0].problem
    )


def test_handles_edge_case_rows(spark):
    long_response = response(f"<p>{generate_text(1, 300_000)}".encode(), name="long")
    sources = [
        None,
        b"",
        b"no record",
        response(b"", kind="request"),
        response(b"<p>a"),
        response(b"<p>a"),
        long_response,
    ]
    input_df = create_small_dataframe(
        spark,
        [(source, "theirs") for source in sources],
        "record binary, problem string",
    )
    assert records(
        build_derivatives(input_df), "refers_to", "warc_type", "problem"
    ) == [
        *[("<urn:example:1>", "conversion", None)] * 2,
        *[("<urn:example:1>", "metadata", None)] * 2,
        ("<urn:example:long>", "conversion", None),
        ("<urn:example:long>", "metadata", None),
        *[(None, None, "unreadable record")] * 3,
    ]
    assert build_derivatives(input_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("header", "declaration", "encoding"),
    [
        ("; charset=ISO-8859-1", "", "cp1252"),
        ("; charset=ISO-8859-1", "", "utf-8-sig"),
        ("; charset=utf-16le", "", "utf-16-le"),
        ("", "", "utf-16"),
        ("", '<meta charset="utf-16">', "utf-8"),
    ],
)
def test_charset_detection_matches_browser_behaviour(header, declaration, encoding):
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html{header}\r\n\r\n".encode()
    fields = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:test:1>")]
    _, conversion = derive_records(
        format_record(
            fields, http_head + f"{declaration}<p>“café” 5 €".encode(encoding)
        ),
        1_000,
    )
    assert parse_message(conversion.record).body.decode() == "“café” 5 €"

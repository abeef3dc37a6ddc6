"""Tests for content-defined chunking against a byte-by-byte rolling hash reference."""

from __future__ import annotations

from statistics import mean, pstdev

import pytest
from pyspark.sql import functions as F

from cellstrata.llm.fingerprints import (
    _GEAR_TABLE,
    ChunkingConfig,
    containment,
    split_into_chunks,
    with_fingerprints,
)
from cellstrata.operators.staging import create_small_dataframe
from tests.builders import records
from tests.llm.corpora import documents, generate_text


def chunk_bytewise(data: bytes, config: ChunkingConfig) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (rolling_hash * 2 + int(_GEAR_TABLE[byte])) % 2**16
        threshold_shift = config.normalisation * (
            1 if end - start <= config.usual else -1
        )
        is_boundary = (
            end - start >= config.shortest
            and rolling_hash < 2**16 / config.usual / 2**threshold_shift
        )
        if is_boundary or end - start == config.longest or end == len(data):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(32, 128, 160, 2)], ids=str
)
def test_chunks_match_bytewise_rolling_hash(chunking):
    texts = [
        b"",
        b"a",
        b"a" * 1_000,
        *(generate_text(n, 7 * n).encode() for n in range(40)),
    ]
    assert list(split_into_chunks(texts, chunking)) == [
        chunk_bytewise(text, chunking) for text in texts
    ]


def test_normalisation_reduces_chunk_size_variance():
    text = generate_text(1, 50_000).encode()
    baseline_sizes, normalised_sizes = (
        [*map(len, next(split_into_chunks([text], ChunkingConfig(normalisation=n))))]
        for n in (0, 2)
    )
    assert (
        pstdev(normalised_sizes) < 0.5 * pstdev(baseline_sizes)
        and 60 < mean(normalised_sizes) < 85
    )


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_text(1, 2_000)
    other = generate_text(2, 2_000)
    cases = [
        (text, text, 1),
        (text, f"x{text}", 1),
        (text, other + text + other, 1),
        (text + other, text, 0.5),
        (text, other, 0),
        ("", None, 1),
        (None, text, 0),
        (text, "", 0),
    ]
    pairs_df = with_fingerprints(
        create_small_dataframe(spark, cases, "a string, b string, share double"),
        {"a": "a", "b": "b"},
    )
    actual, expected = zip(
        *pairs_df.select(containment(F.col("a"), F.col("b")), "share").collect(),
        strict=True,
    )
    assert actual == pytest.approx(expected, abs=0.025)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    docs = documents(
        spark,
        [(1, None), (2, ""), (3, "😀"), (3, "😀"), (4, long_text), (None, long_text)],
    )
    fingerprints = [
        key
        for _, key in records(with_fingerprints(docs, {"text": "key"}), "doc_id", "key")
    ]
    assert (
        fingerprints[:2] == ["", ""]
        and fingerprints[2] == fingerprints[3]
        and fingerprints[2].endswith(":4")
        and fingerprints[4] == fingerprints[5]
    )
    assert sum(
        int(chunk.partition(":")[2]) for chunk in fingerprints[4].split()
    ) == len(long_text.encode())
    assert with_fingerprints(documents(spark, []), {"text": "key"}).isEmpty()

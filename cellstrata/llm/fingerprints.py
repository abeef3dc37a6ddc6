"""Document fingerprinting with content-defined chunking.

A rolling gear hash places a chunk boundary wherever its top bits are zero. Boundaries therefore depend on the
content, and an insertion changes only nearby chunks. Chunk sizes are normalised by using a stricter boundary
test before the target size and a looser one after it (Xia et al., "FastCDC", 2016). A fingerprint is the set
of chunk digests and lengths. Fingerprints are compared by the number of bytes in their shared chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.llm.batches import map_sub_batches
from cellstrata.llm.hashing import GOLDEN_GAMMA, mix64
from cellstrata.operators.evaluation import evaluate_once

# Each step shifts the hash by one bit, so a 16-bit hash depends only on the last 16 bytes.
_HASH_WINDOW_BYTES = 16
_GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64) + GOLDEN_GAMMA).astype(np.uint16)


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, target and maximum chunk sizes in UTF-8 bytes.

    The strict and loose boundary tests each differ from the baseline by ``normalisation`` bits.
    """

    shortest: int = 16
    usual: int = 64
    longest: int = 256
    normalisation: int = 1

    def __post_init__(self) -> None:
        if not _HASH_WINDOW_BYTES <= self.shortest <= self.usual <= self.longest:
            raise ValueError(f"Chunk sizes must ascend from {_HASH_WINDOW_BYTES} bytes")


def with_fingerprints(
    df: DataFrame,
    column_mapping: Mapping[str, str],
    config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Replace each text column in ``column_mapping`` with a fingerprint column under the mapped name.

    A fingerprint is a sorted, space-separated list of distinct ``digest:length`` entries, and is empty for null or
    empty text. Rows are processed independently. Other columns are preserved unless an output has the same name.
    """

    def fingerprint_batch(*text_arrays: pa.Array) -> list:
        return [
            fingerprint_texts(
                texts.cast(pa.binary()).fill_null(b"").to_pylist(), config
            )
            for texts in text_arrays
        ]

    output_schema = ", ".join(f"`{name}` string" for name in column_mapping.values())
    return map_sub_batches(df, list(column_mapping), fingerprint_batch, output_schema)


def containment(query: Column, reference: Column) -> Column:
    """Return the length-weighted fraction of chunks in the ``query`` fingerprint that also occur in ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """

    def sum_lengths(chunks: Column) -> Column:
        return F.aggregate(
            chunks,
            F.lit(0),
            lambda total, chunk: total + F.substring_index(chunk, ":", -1).cast("int"),
        )

    overlap_ratio = evaluate_once(
        F.split(query, " "),
        lambda query_chunks: sum_lengths(
            F.array_intersect(query_chunks, F.split(reference, " "))
        )
        / sum_lengths(query_chunks),
    )
    return F.when(query == "", (reference == "").cast("double")).otherwise(
        overlap_ratio
    )


def fingerprint_texts(
    texts: list[bytes], config: ChunkingConfig = ChunkingConfig()
) -> list[str]:
    digest = xxhash.xxh3_64_hexdigest
    return [
        " ".join(sorted({f"{digest(chunk)}:{len(chunk)}" for chunk in chunks}))
        for chunks in split_into_chunks(texts, config)
    ]


def split_into_chunks(
    texts: list[bytes], config: ChunkingConfig = ChunkingConfig()
) -> Iterator[list[bytes]]:
    """Yield the chunks of each text. The rolling hash is vectorised over all positions by doubling its window."""
    data = b"".join(texts)
    rolling_hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1 << power for power in range(_HASH_WINDOW_BYTES.bit_length() - 1)):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    base_threshold = (1 << _HASH_WINDOW_BYTES) // config.usual
    find_strict_boundary = (
        (rolling_hashes < base_threshold >> config.normalisation).tobytes().find
    )
    find_loose_boundary = (
        (rolling_hashes < base_threshold << config.normalisation).tobytes().find
    )
    min_size = config.shortest
    target_size = config.usual
    max_size = config.longest

    for start, stop in pairwise(accumulate(map(len, texts), initial=0)):
        chunks = []
        while start < stop:
            end = (
                find_strict_boundary(1, start + min_size - 1, start + target_size) + 1
                or find_loose_boundary(1, start + target_size, start + max_size) + 1
                or start + max_size
            )
            chunks.append(data[start : min(end, stop)])
            start = end
        yield chunks

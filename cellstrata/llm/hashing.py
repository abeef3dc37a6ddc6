"""Vectorised 64-bit hashing of tokens and n-grams. Hashes are deterministic across machines."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The SplitMix64 increment. It is odd, so it also serves as an invertible multiplier modulo 2**64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_SPACE, _PUNCTUATION, _WORD = range(3)


class Hashes(NamedTuple):
    """Hash ``values`` in input order, with the index of each hash's source text in ``owners``."""

    values: np.ndarray
    owners: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _classify_byte(byte: bytes) -> int:
    if byte.isalnum() or not byte.isascii():
        return _WORD
    return _SPACE if byte <= b" " else _PUNCTUATION


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.uint8
)
_BYTE_HASHES = mix64(
    np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + GOLDEN_GAMMA
)


def hash_tokens(texts: pa.Array, punctuation: bool = False) -> Hashes:
    """Hash the words in each text, plus punctuation runs if ``punctuation`` is set. Null texts have no tokens.

    A word is a run of ASCII letters, digits and non-ASCII characters. ASCII case is ignored.
    """
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    end_offsets = np.cumsum(pc.binary_length(terminated_texts).to_numpy())
    if not len(end_offsets):
        return Hashes(np.empty(0, np.uint64), np.empty(0, np.intp))
    data = np.frombuffer(
        terminated_texts.buffers()[2], np.uint8, end_offsets[-1]
    ).astype(np.intp)
    byte_classes = _BYTE_CLASSES.take(data)
    run_starts = np.concatenate(
        [[0], np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1]
    )
    is_token = byte_classes[run_starts] >= (_PUNCTUATION if punctuation else _WORD)
    token_starts = run_starts[is_token]

    # Compute one polynomial hash over the whole buffer. Dividing each token's sum by the power at its first byte
    # makes the token hash independent of its position.
    terms = _BYTE_HASHES.take(data)
    terms *= np.full(len(data), GOLDEN_GAMMA).cumprod()
    token_hashes = (
        np.add.reduceat(terms, run_starts)[is_token]
        * np.full(len(data), _GOLDEN_GAMMA_INVERSE).cumprod()[token_starts]
    )
    return Hashes(
        mix64(token_hashes),
        np.arange(len(end_offsets)).repeat(
            np.diff(token_starts.searchsorted(end_offsets), prepend=0)
        ),
    )


def hash_ngrams(tokens: Hashes, ngram_size: int, keep_short: bool = False) -> Hashes:
    """Hash each text's n-grams. With ``keep_short``, a text shorter than ``ngram_size`` counts as one n-gram."""
    num_tokens = len(tokens.values)
    padded_hashes = np.pad(tokens.values, (0, ngram_size))
    padded_text_indices = np.pad(tokens.owners, (0, ngram_size), constant_values=-1)
    ngram_hashes = tokens.values
    is_valid = np.ones(num_tokens, bool)
    for offset in range(1, ngram_size):
        is_valid = padded_text_indices[offset : offset + num_tokens] == tokens.owners
        ngram_hashes = (
            ngram_hashes * GOLDEN_GAMMA
            + padded_hashes[offset : offset + num_tokens] * is_valid
        )
    if keep_short:
        is_valid |= np.diff(tokens.owners, prepend=-1) != 0
    return Hashes(mix64(ngram_hashes[is_valid]), tokens.owners[is_valid])


def segmented_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each segment size."""
    return np.arange(sizes.sum()) - (np.cumsum(sizes) - sizes).repeat(sizes)

"""Text normalisation, pre-tokenization and encoding of words as a tokenizer's base symbols.

These steps depend on Unicode tables, so they are delegated to the ``tokenizers`` library, using the tokenizer
without its merge rules. Most chunks contain only common letters. Those are encoded from a lookup table, which is
built by calling the library once per letter.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cellstrata.llm.batches import to_list_array

_SEPARATOR = "\n"
_CHUNKS_PER_CALL = 500
# Below the Hangul Jamo block, normalisation never combines a letter with the preceding letter.
_INDEPENDENT_LETTERS_END = 0x1100


class ChunkEncoder:
    """Encodes text chunks as base symbol ids.

    ``separator`` is an id outside the tokenizer's original vocabulary that marks the end of a chunk.
    """

    def __init__(self, description: dict) -> None:
        model = description["model"]
        suffix = description["model"]["end_of_word_suffix"]
        self._tokenizer = Tokenizer.from_str(
            json.dumps(description | {"model": model | {"merges": []}})
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = model["vocab"]
        if self._ask(" a\t\n. ! b ") != [vocab[word + suffix] for word in "a.!b"]:
            raise ValueError("The tokenizer must cut words at white space and drop it")
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self.separator = self._tokenizer.token_to_id(_SEPARATOR)

        end_of_word_ids = {
            vocab[token]: vocab[token + suffix]
            for token in vocab
            if len(token) == 1 and token + suffix in vocab
        }
        self._as_final = np.array(
            [
                end_of_word_ids.get(token_id, token_id)
                for token_id in range(self.separator + 1)
            ]
        )

        def encode_letter(char: str) -> list[int] | None:
            first, *char_ids, last = self._ask(f"a{char}a")
            is_letter = (
                (first, last) == (vocab["a"], vocab["a" + suffix])
                and char_ids
                and end_of_word_ids.keys() >= set(char_ids)
            )
            return char_ids if is_letter else None

        letter_ids = [
            encode_letter(chr(code)) if chr(code).isalpha() else None
            for code in range(_INDEPENDENT_LETTERS_END)
        ]
        letter_ids[ord(_SEPARATOR)] = [self.separator]
        self._letters = pa.array([*letter_ids, None], pa.list_(pa.int64()))

    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def spell(self, chunks: pa.Array) -> np.ndarray:
        """Encode whitespace-free chunks as base symbol ids, appending the separator to each."""
        code_points = np.frombuffer(_join_chunks(chunks).encode("utf-32-le"), np.uint32)
        char_symbols = self._letters.take(
            np.minimum(code_points, _INDEPENDENT_LETTERS_END)
        )
        symbols = char_symbols.flatten().to_numpy(writable=True, zero_copy_only=False)
        last_indices = np.flatnonzero(symbols == self.separator) - 1
        symbols[last_indices] = self._as_final[symbols[last_indices]]

        # Re-encode chunks with lookup misses using the tokenizer, and use those results in place of the originals.
        fallback_indices = np.unique(
            np.cumsum(code_points == ord(_SEPARATOR))[
                char_symbols.is_null().to_numpy(zero_copy_only=False)
            ]
        )
        batches = (
            fallback_indices[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(fallback_indices), _CHUNKS_PER_CALL)
        )
        symbols = np.concatenate(
            [
                symbols,
                *(
                    np.array(self._ask(_join_chunks(chunks.take(batch))))
                    for batch in batches
                ),
            ]
        )
        result_indices = np.arange(len(chunks))
        result_indices[fallback_indices] = len(chunks) + np.arange(
            len(fallback_indices)
        )
        encodings = to_list_array(
            symbols, np.diff(np.flatnonzero(symbols == self.separator), prepend=-1)
        )
        return encodings.take(result_indices).flatten().to_numpy()

    def _ask(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _join_chunks(chunks: pa.Array) -> str:
    text = pc.binary_join(
        to_list_array(chunks, np.array([len(chunks)])), _SEPARATOR
    ).cast(pa.binary())[0]
    return text.as_py().decode(errors="replace") + _SEPARATOR

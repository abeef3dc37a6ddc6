"""Encode text to token ids and decode it, matching the ``tokenizers`` library for the same tokenizer file.

The file must define a BPE model that uses an end-of-word suffix and discards whitespace. Each task splits a batch
of texts on whitespace, converts each distinct chunk to base symbols (:mod:`.spelling`), and merges the symbols into
tokens (:mod:`.bpe`). No shuffle is required.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellstrata.llm.batches import to_list_array, map_sub_batches
from cellstrata.llm.bpe import NO_TOKEN, MergeRules
from cellstrata.llm.spelling import ChunkEncoder


def encode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without adding special tokens, truncating or padding.

    Null and blank texts produce no tokens. Rows are encoded independently and other columns are preserved, except
    that an existing ``token_ids`` column is overwritten.
    """
    codec = TokenizerCodec(tokenizer_file)
    return map_sub_batches(
        df, ["text"], lambda texts: [codec.encode(texts)], "token_ids array<int>"
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``token_ids`` with ``decoded``, the space-separated tokens, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Other columns are preserved as in
    :func:`encode`.
    """
    codec = TokenizerCodec(tokenizer_file)
    return map_sub_batches(
        df, ["token_ids"], lambda token_ids: [codec.decode(token_ids)], "decoded string"
    )


def encode_and_decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (see :func:`encode`) and their ``decoded`` text in a single pass."""
    codec = TokenizerCodec(tokenizer_file)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return map_sub_batches(
        df, ["text"], round_trip, "token_ids array<int>, decoded string"
    )


class TokenizerCodec:
    """Encoder and decoder loaded once from a tokenizer file and then serialized with the tasks."""

    def __init__(self, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_bpe(config):
            raise ValueError(
                f"{tokenizer_file} is no plain byte-pair tokenizer with word ends"
            )
        model = config["model"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._speller = ChunkEncoder(config)
        self._merges = MergeRules(
            self._speller.vocabulary(), rules, model["end_of_word_suffix"]
        )
        id_to_token = {
            token_id: token
            for token, token_id in self._speller.vocabulary().items()
            if token_id != self._speller.separator
        }
        # Out-of-range ids map to the trailing null.
        self._texts = pa.array(
            [*map(id_to_token.get, range(max(id_to_token) + 1)), None], pa.string()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
        chunks = split_texts.flatten().dictionary_encode()
        tokens = self._merges.encode(self._speller.spell(chunks.dictionary))
        tokens = tokens[tokens != NO_TOKEN].astype(np.int32)
        is_separator = tokens == self._speller.separator
        encoded = to_list_array(
            tokens[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        ).take(chunks.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(split_texts.offsets), encoded.values
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        null_index = len(self._texts) - 1
        tokens = self._texts.take(
            np.where((ids >= 0) & (ids < null_index), ids, null_index)
        )
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        if tokens.null_count:
            row_indices = np.arange(len(token_ids)).repeat(lengths)[
                tokens.is_valid().to_numpy(zero_copy_only=False)
            ]
            tokens = tokens.drop_null()
            lengths = np.bincount(row_indices, minlength=len(token_ids))
        return pc.binary_join(to_list_array(tokens, lengths), " ")


def _is_plain_bpe(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    return bool(
        model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "ignore_merges",
                    "byte_fallback",
                ),
            )
        )
        and not any(
            token["normalized"]
            or token["single_word"]
            or len(token["content"].split()) > 1
            for token in added_tokens
        )
        and config["decoder"] is None
    )

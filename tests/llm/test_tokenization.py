"""Test encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
from itertools import chain
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cellstrata.llm.bpe import NO_TOKEN, MergeRules
from cellstrata.llm.queries import bpe_round_trip
from cellstrata.llm.tokenization import decode, encode
from cellstrata.operators.staging import create_small_dataframe
from tests.builders import records
from tests.llm.corpora import documents, sort_nulls_last, generate_text


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_with_reference(
    tokenizer_file: str, texts: list[str | None]
) -> list[tuple[list[int], str]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [(ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded]


def to_token_list(tokens: np.ndarray) -> list[int]:
    return tokens[tokens != NO_TOKEN].tolist()


@pytest.mark.parametrize("seed", range(10))
def test_falls_back_to_merge_only_for_incorrect_proposals(monkeypatch, seed):
    rng, rules = Random(seed), []
    vocab = {
        token: token_id for token_id, token in enumerate(["a", "b", "a</w>", "b</w>"])
    }
    while len(rules) < 25:
        left, right = rng.choices(list(vocab), k=2)
        if (
            not left.endswith(">")
            and left + right not in vocab
            and len(left + right.removesuffix("</w>")) < 7
        ):
            rules.append((left, right))
            vocab[left + right] = len(vocab)
    words = sorted(
        {
            "".join(rng.choices("ab", k=rng.randint(1, 14 if n % 50 else 200)))
            for n in range(400)
        }
    )
    char_ids, expected = (
        [[token.id for token in model.tokenize(word)] for word in words]
        for model in (
            BPE(vocab, merge_pairs, end_of_word_suffix="</w>")
            for merge_pairs in ([], rules)
        )
    )

    merges = MergeRules(vocab, rules, "</w>")
    merge_inputs = []
    monkeypatch.setattr(
        merges,
        "merge",
        lambda symbols: merge_inputs.extend(symbols)
        or MergeRules.merge(merges, symbols),
    )
    assert to_token_list(merges.encode(np.concatenate(char_ids))) == list(
        chain(*expected)
    )
    proposals = [to_token_list(merges.propose(np.array(word))) for word in char_ids]
    mismatched = (
        word
        for word, proposal, reference in zip(char_ids, proposals, expected, strict=True)
        if proposal != reference
    )
    assert merge_inputs == list(chain(*mismatched))


def test_encode_and_decode_match_reference_on_edge_cases(spark, tokenizer_file):
    rng = Random(1)
    fragments = [
        *" \n\x0b\x1c\x85\xa0\u2003\u200b\x00\u0301",
        "It'S",
        "'ll",
        "'",
        "e\u0301",
        "ΟΔΟΣ",
        "İ",
        "ǅ",
        "ẞ",
        "½",
        "٣",
        "2026",
        "漢字",
        "😀",
        "!?",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "</w>",
        "word",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1_000)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800) + 0x10000 * (n % 2)) for _ in range(20))
        for n in range(400)
    ]
    texts += [
        " ".join(
            f"{chr(n)} {chr(n)}{chr(rng.randrange(n, n + 80))}x" for n in range(0x1200)
        )
    ]
    texts += [None, "", "ab" * 50_000, generate_text(1, 150_000), generate_text(2, 100)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]

    encoded_df = encode(documents(spark, rows), tokenizer_file)
    decoded_df = decode(
        encoded_df.withColumn("ids", encoded_df.token_ids), tokenizer_file
    )
    expected = tokenize_with_reference(tokenizer_file, [text for _, text in rows])
    assert records(decoded_df, "doc_id", "ids", "decoded", "key") == sort_nulls_last(
        (doc_id, *result, "theirs")
        for (doc_id, _), result in zip(rows, expected, strict=True)
    )


def test_unknown_ids_are_skipped(spark, tokenizer_file):
    rows = [(1, None), (2, []), (3, [-1, 256, None, 49_407, 49_408])]
    token_ids_df = create_small_dataframe(spark, rows, "n int, token_ids array<int>")
    assert records(decode(token_ids_df, tokenizer_file)) == [
        (1, ""),
        (2, ""),
        (3, "!</w> <|endoftext|>"),
    ]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, tokenizer_file):
    assert decode(
        encode(documents(spark, []), tokenizer_file), tokenizer_file
    ).isEmpty()
    with pytest.raises(ValueError, match="word ends"):
        encode(
            documents(spark, []), tokenizer_file.replace("word_bpe_49k", "byte_bpe_50k")
        )


def test_round_trip_query_hashes_match_reference(spark, sample_dir, tokenizer_file):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = (
        pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    assert records(bpe_round_trip(spark, sample_dir("sf0.001"))) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        for doc_id, (ids, decoded) in zip(
            docs["doc_id"],
            tokenize_with_reference(tokenizer_file, docs["text"]),
            strict=True,
        )
    ]

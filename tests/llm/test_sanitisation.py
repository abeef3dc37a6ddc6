"""Test sanitisation against a plain Python reference. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from cellstrata.llm.personal_data import PII_DETECTORS, build_keyword_detector
from cellstrata.llm.queries import personal_data_spans
from cellstrata.llm.sanitisation import SanitisationPolicy, sanitise
from tests.builders import records
from tests.llm.corpora import documents, generate_text

WORD = re.compile(r"[^\W\d_]+")
NO_TERMS = SanitisationPolicy(max_disclosure=1.1)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    weighted = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0
    )


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in KINDS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if KINDS[kind][1](match[0])
    ]


def find_term_spans(
    texts: list[str], policy: SanitisationPolicy
) -> list[list[tuple[str, int, int]]]:
    """Find term spans to redact by scoring every entity-term pair in each text. Assumes entities contain no letters."""
    term_doc_freq = Counter(
        term for text in texts for term in set(WORD.findall(text.lower()))
    )
    entity_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for entity in {text[start:end] for _, start, end in find_base_spans(text)}:
            entity_doc_freq[entity] += 1
            for term in set(WORD.findall(text.lower())):
                cooccurrences[entity, term].append(doc_id)
    redacted_terms = defaultdict(set)
    for (entity, term), doc_ids in cooccurrences.items():
        information_content = math.log(len(texts) / entity_doc_freq[entity])
        pmi = information_content + math.log(len(doc_ids) / term_doc_freq[term])
        if (
            len({texts[n] for n in doc_ids}) >= policy.min_texts
            and pmi > policy.max_disclosure * information_content
        ):
            for doc_id in doc_ids:
                redacted_terms[doc_id].add(term)
    return [
        [
            ("term", *match.span())
            for match in WORD.finditer(text)
            if match[0].lower() in redacted_terms[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def collect_spans(result_df) -> list[list[tuple]]:
    return [[tuple(span) for span in row.spans] for row in sorted(result_df.collect())]


def test_base_spans_match_reference_patterns(spark, without_python):
    rng = Random(1)
    fragments = [
        "a@b.c",
        "x_y@z-1.org",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "10.0.0.1",
        "é😀",
        "\n",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-9999",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1_500)
    ]
    assert collect_spans(sanitise(documents(spark, enumerate(texts)), NO_TERMS)) == [
        find_base_spans(text) for text in texts
    ]


@pytest.mark.parametrize(
    "policy",
    [SanitisationPolicy(), SanitisationPolicy(max_disclosure=0.4, min_texts=2)],
)
def test_redacted_terms_match_reference(spark, request, policy):
    if policy.min_texts > 1:
        request.getfixturevalue("as_if_large")
    rng = Random(2)
    entities = [
        "",
        "",
        "Orchid 10.0.0.1",
        "10.0.0.2 lantern",
        "+1 555 010 9999",
        "ORCHID",
    ]
    texts = [
        f"{generate_text(n, 25)} {rng.choice(entities)} {generate_text(-n, 25)}"
        for n in range(1, 120)
    ]
    texts += texts[:10]
    term_spans = find_term_spans(texts, policy)
    assert sum(map(bool, term_spans)) > 20
    expected = [
        find_base_spans(text) + spans
        for text, spans in zip(texts, term_spans, strict=True)
    ]
    assert (
        collect_spans(sanitise(documents(spark, enumerate(texts)), policy)) == expected
    )


def test_redacts_name_regardless_of_distance_from_address(spark):
    # The names and addresses are synthetic.
    body = "the lantern is by the door " * 40
    messages = [
        ("Quill", body, "aq@example.org"),
        ("Quill", body * 2, "aq@example.org"),
        ("Zyx", "", "bz@example.org"),
        ("Zyx", body, "bz@example.org"),
        ("Zyx", body * 2, "bz@example.org"),
    ]
    non_pii_texts = [f"{body}example org"] * 50
    texts = [f"{name}: {filler}{address}" for name, filler, address in messages] + [
        "Wren 999.0.0.1 10.0.0.1"
    ]
    expected = [f": {filler}[EMAIL]" for _, filler, _ in messages] + [" 999.0.0.1 [IP]"]
    actual = records(
        sanitise(documents(spark, enumerate(texts + non_pii_texts))), "doc_id", "text"
    )
    assert actual == list(enumerate(expected + non_pii_texts))


def test_finds_all_terms_when_cooccurring_entities_differ_in_frequency(spark):
    # The addresses are synthetic. Two of them always co-occur.
    rng = Random(3)
    policy = SanitisationPolicy(max_disclosure=0.7)
    phrase_probs = {
        "orchid 10.0.0.1": 0.4,
        "10.0.0.2 lantern": 0.1,
        "moss 10.0.0.3 or 10.0.0.4": 0.2,
        "orchid moss": 0.05,
    }
    doc_phrases = [
        [phrase for phrase, prob in phrase_probs.items() if rng.random() < prob]
        for _ in range(150)
    ]
    texts = [
        ", ".join([generate_text(n, 40), *phrases, f"10.0.1.{n % 90}"])
        for n, phrases in enumerate(doc_phrases)
    ]
    expected = [
        find_base_spans(text) + spans
        for text, spans in zip(texts, find_term_spans(texts, policy), strict=True)
    ]
    assert (
        collect_spans(sanitise(documents(spark, enumerate(texts)), policy)) == expected
    )


def test_term_is_generalised_if_safe_and_removed_otherwise(spark):
    non_pii_rows = [(n, "the lantern is by the door of a ward") for n in range(3, 60)]
    rows = [
        (1, "Zyx is by the lanyard of Ada Quill, the Zyx"),
        (2, "the ward of ada@example.org"),
        *non_pii_rows,
    ]
    policy = SanitisationPolicy(
        detectors=(*PII_DETECTORS, build_keyword_detector("name", ["ada quill"]))
    )
    assert records(sanitise(documents(spark, rows), policy), "doc_id", "text") == [
        (1, " is by the lan* of [NAME], the "),
        (2, "the ward of [EMAIL]"),
        *non_pii_rows,
    ]


def test_handles_edge_case_rows(spark):
    long_runs = f"{'7' * 200_000} {'a' * 200_000} @ {'1 ' * 50_000}"
    rows = [
        (1, None),
        (2, ""),
        *[(3, "😀\ufeff10.0.0.1\ufeff.")] * 2,
        (4, "1.2.3.4@example.org"),
        (5, f"{long_runs}x@a{'.b' * 50_000}"),
        (6, "é a@b.c " * 20_000),
        (None, "+1 555 010 9999"),
    ]
    assert records(
        sanitise(documents(spark, rows), NO_TERMS), "doc_id", "size(spans)", "text"
    ) == [
        (1, 0, ""),
        (2, 0, ""),
        *[(3, 1, "😀\ufeff[IP]\ufeff.")] * 2,
        (4, 2, "[EMAIL]"),
        (5, 1, f"{long_runs}[EMAIL]"),
        (6, 20_000, "é [EMAIL] " * 20_000),
        (None, 1, "[PHONE]"),
    ]


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).isEmpty()


def test_query_counts_and_hashes_base_spans(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in personal_data_spans(spark, sample_dir("sf0.01")).collect()
    }
    for doc in pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pylist():
        row, spans = rows_by_id.pop(doc["doc_id"]), find_base_spans(doc["text"])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            serialised.count(kind) for kind in KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)
        assert spans or (row.spans, row.sanitised_text) == ("", doc["text"])
    assert not rows_by_id

"""Tests for line deduplication and edit distance against full-matrix Levenshtein distance over all pairs."""

from __future__ import annotations

import re
import time
from functools import cache
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from cellstrata.llm import line_dedup, long_lines
from cellstrata.llm.edit_distance import banded_distance, is_within_edit_distance
from cellstrata.llm.line_dedup import (
    LineMatchConfig,
    dedupe_lines,
    remove_duplicate_lines,
)
from cellstrata.operators import staging
from cellstrata.operators.staging import create_small_dataframe
from tests.builders import records
from tests.llm.corpora import documents, sort_nulls_last, generate_text


@cache
def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def mutate_text(
    rng: Random, text: str, num_edits: int, alphabet: str = "ab é😀"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def deduplicate_lines_brute_force(
    rows: list[tuple[int, str]], config: LineMatchConfig
) -> list[tuple]:
    def is_near_duplicate(a: str, b: str) -> bool:
        shorter_length = min(len(a), len(b))
        max_edits = max(
            config.max_edits,
            shorter_length // config.length_per_edit if config.length_per_edit else 0,
        )
        return (
            shorter_length >= config.min_length
            and abs(len(a) - len(b)) <= max_edits
            and levenshtein(a, b) <= max_edits
        )

    seen, results = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, exact_count, near_count = [], 0, 0
        for line in text.split("\n"):
            if not line.strip():
                retained_lines.append(line)
                continue
            if line in seen:
                exact_count += 1
            elif any(is_near_duplicate(line, other) for other in seen):
                near_count += 1
            else:
                retained_lines.append(line)
            seen.add(line)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1,
                exact_count,
                near_count,
            )
        )
    return results


def generate_line_variant_docs(seed: int) -> list[tuple[int, str]]:
    """Generate documents mixing variants of a few base lines (up to five edits each) with short and blank lines."""
    rng = Random(seed)
    originals = [generate_text(n, 3 + n) for n in range(6)] + [
        "a" * 24,
        "ab" * 11,
        "Page 100 of 200 in the archive",
    ]
    lines = [
        mutate_text(rng, rng.choice(originals), rng.randint(0, 5)) for _ in range(380)
    ]
    lines += ["", " \t", "yes", "yet", "yes"] * 4
    rng.shuffle(lines)
    return [
        (doc_id, "\n".join(lines[n::40]))
        for n, doc_id in enumerate(rng.sample(range(-50, 50), 40))
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_distance_matches_full_matrix(spark, max_edits):
    rng = Random(max_edits)
    left_texts = [
        "".join(rng.choices("ab é😀"[: rng.randint(2, 5)], k=rng.randint(0, 90)))
        for _ in range(600)
    ]
    pairs = {
        (left, mutate_text(rng, left, rng.randint(0, max_edits + 3)))
        for left in left_texts
    }
    df = create_small_dataframe(spark, [*pairs, ("a", None)], "a string, b string")
    actual = records(
        df.withColumn("distance", banded_distance(F.col("a"), F.col("b"), max_edits))
    )
    expected = [
        (a, b, distance if (distance := levenshtein(a, b)) <= max_edits else None)
        for a, b in pairs
    ]
    assert actual == sort_nulls_last([*expected, ("a", None, None)])


def test_wide_band_matches_full_matrix(spark):
    rng, cases = Random(7), set()
    for _ in range(150):
        left = "".join(
            rng.choices("ab é😀"[: rng.randint(1, 5)], k=rng.choice([0, 5, 40, 200]))
        )
        right = mutate_text(rng, left, rng.choice([0, 1, 4, 12, 60]))
        distance = levenshtein(left, right)
        cases |= {
            (left, right, max_edits, distance <= max_edits)
            for max_edits in (0, max(distance - 1, 0), distance, 35)
        }
    df = create_small_dataframe(
        spark, [case[:3] for case in cases], "a string, b string, edits int"
    )
    assert records(
        df.withColumn(
            "within", is_within_edit_distance(F.col("a"), F.col("b"), F.col("edits"))
        )
    ) == sort_nulls_last(cases)


def test_verifies_long_line_with_scattered_edits_within_time_limit(spark):
    line = generate_text(2, 100_000)
    df = create_small_dataframe(
        spark, [(line, f"x{mutate_text(Random(8), line, 500)}y")], "a string, b string"
    )
    start_time = time.monotonic()
    assert df.select(
        is_within_edit_distance(F.col("a"), F.col("b"), F.lit(len(line) // 20))
    ).first()[0]
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(
    "matching",
    [LineMatchConfig(), LineMatchConfig(max_edits=1, min_length=2, crowd=1_000)],
    ids=str,
)
def test_line_dedup_matches_brute_force(spark, without_python, matching):
    rows = generate_line_variant_docs(1)
    assert records(
        dedupe_lines(documents(spark, rows), matching)
    ) == deduplicate_lines_brute_force(rows, matching)


def test_finds_all_matches_with_skewed_segments_and_shuffle_joins(spark, as_if_large):
    rows = generate_line_variant_docs(2)
    config = LineMatchConfig(max_edits=3, crowd=1)
    assert records(
        dedupe_lines(documents(spark, rows), config)
    ) == deduplicate_lines_brute_force(rows, config)


def test_paragraph_dedup_allows_one_edit_per_twenty_code_points(spark):
    rows, expected = [], []
    for n, (length, extra_edits, replaced_chars, step) in enumerate(
        product([59, 60, 79, 486, 3_000], [0, 1], [0, 1], [1, -1])
    ):
        line = edited = generate_text(n, length)[:length]
        # Edit every segment except the last once. Insertions shift the last one by the maximum allowed offset.
        for segment in reversed(range(length // 20 + extra_edits)):
            edited = f"{edited[: segment * 15 + 7]}😀{edited[segment * 15 + 7 + replaced_chars :]}"
        rows.append((n, "\n".join([line, edited][::step])))
        expected.append((n, 1 - extra_edits))
    docs = documents(spark, rows)
    assert records(dedupe_lines(docs), "doc_id", "n_similar") == expected
    fixed_threshold_df = dedupe_lines(docs, LineMatchConfig(length_per_edit=None))
    assert records(fixed_threshold_df.where("n_similar > 0"), "doc_id") == [
        (n,) for n in range(4)
    ]


@pytest.mark.parametrize(
    "matching",
    [LineMatchConfig(crowd=1_000), LineMatchConfig(crowd=1, length_per_edit=12)],
    ids=str,
)
def test_paragraph_dedup_matches_brute_force(spark, request, without_python, matching):
    if matching.crowd == 1:
        request.getfixturevalue("as_if_large")
    rng = Random(4)
    originals = [
        generate_text(n, 60)[:length] for n, length in enumerate([61, 80, 100, 140])
    ] + ["a" * 120, "ab" * 35]
    lines = [
        mutate_text(rng, rng.choice(originals), rng.randint(0, 9)) for _ in range(120)
    ]
    rows = [
        (doc_id, "\n".join(lines[n::20]))
        for n, doc_id in enumerate(rng.sample(range(-50, 50), 20))
    ]
    expected = deduplicate_lines_brute_force(rows, matching)
    assert expected != deduplicate_lines_brute_force(
        rows, LineMatchConfig(length_per_edit=None)
    )
    assert records(dedupe_lines(documents(spark, rows), matching)) == expected


def test_finds_all_matches_with_small_tasks_and_multiple_passes(
    spark, monkeypatch, writes
):
    monkeypatch.setattr(long_lines, "_SEGMENTS_PER_TASK", 20)
    monkeypatch.setattr(line_dedup, "_FEWEST_PAIRS_PER_PASS", 400)
    rng = Random(5)
    originals = [generate_text(n, 60)[:length] for n, length in enumerate([110, 160])]
    rows = [
        (n, mutate_text(rng, originals[n % 2], rng.randint(1, 7))) for n in range(50)
    ]
    assert records(
        dedupe_lines(documents(spark, rows))
    ) == deduplicate_lines_brute_force(rows, LineMatchConfig())
    assert sum("levenshtein" in plan for _, plan in writes) > 1


def test_paragraph_pairs_are_not_shuffled_with_their_texts(spark, as_if_large, writes):
    rng = Random(6)
    rows = [
        (n, mutate_text(rng, generate_text(1, 60)[:120], rng.randint(2, 8)))
        for n in range(30)
    ]
    assert records(
        dedupe_lines(documents(spark, rows))
    ) == deduplicate_lines_brute_force(rows, LineMatchConfig())
    subplans = [
        plan.partition("levenshtein")[2] for _, plan in writes if "levenshtein" in plan
    ]
    assert subplans and {
        re.search("Exchange|Sort |Join", subplan)[0] for subplan in subplans
    } == {"Join"}


def test_paragraph_variants_are_not_materialised_as_pairs(spark, monkeypatch):
    observations = []
    original_measured = staging.measured

    def capture_observation(df, **metrics):
        observed_df, observation = original_measured(df, **metrics)
        observations.append(observation)
        return observed_df, observation

    monkeypatch.setattr(staging, "measured", capture_observation)
    rows = [(n, generate_text(1, 60)[:90] + chr(0x4E00 + n) * 10) for n in range(400)]
    assert records(dedupe_lines(documents(spark, rows))) == [
        (n, text, 1, 0, 0) for n, text in rows
    ]
    assert max(observation.get["size"] for observation in observations) <= 10 * len(
        rows
    )


def test_paragraph_in_duplicate_row_still_matches(spark):
    line = generate_text(3, 60)
    docs = documents(spark, [(1, line), (1, line), (2, f"some {line}")])
    assert records(dedupe_lines(docs), "doc_id", "n_similar") == [
        (1, 0),
        (1, 0),
        (2, 1),
    ]


def test_shared_segment_links_lines_only_when_context_matches(spark):
    rows, expected = [], []
    # Lines of 60 code points have four segments of 15. Only the third is unchanged, following one edit in the second.
    for n, (pos, (replacement, replaced_chars)) in enumerate(
        product(range(16, 29), [("😀", 0), ("😀", 1), ("", 1)])
    ):
        line = "".join(chr(0x4E00 + 60 * n + offset) for offset in range(60))
        edited = f"{line[:7]}😀{line[7:pos]}{replacement}{line[pos + replaced_chars : 50]}😀{line[51:]}"
        unrelated = chr(0x400 + n) * 30 + line[30:45] + chr(0x400 + n) * 15
        rows += [(3 * n, line), (3 * n + 1, edited), (3 * n + 2, unrelated)]
        expected.append((3 * n + 1, 3 * n))
    lines = create_small_dataframe(spark, rows, "id bigint, line string").withColumn(
        "length", F.length("line")
    )
    links = long_lines.link_shared_segments(lines, {3: len(rows)}, 20).select(
        "id", "leader"
    )
    assert sorted({(max(link), min(link)) for link in links.collect()}) == expected


def test_millions_of_lines_per_length_are_probed_without_a_shuffle():
    cells = list(
        long_lines._plan_search_cells(
            dict.fromkeys(range(3, 60), 1_500_000), 20, cores=12
        )
    )
    assert all(cell.fits_task for cell in cells)
    for edits in range(3, 60):
        covering_cells = [cell for cell in cells if cell.fewest <= edits <= cell.most]
        assert [
            n for cell in covering_cells for n in range(cell.low, cell.high + 1)
        ] == list(range(edits + 1))


def test_deduplicates_thousands_of_templated_lines(spark):
    rows = [(n, f"You are our visitor number {n:04d}") for n in range(4_000)]
    assert records(remove_duplicate_lines(documents(spark, rows)), "doc_id") == [(0,)]


def test_handles_edge_case_rows(spark):
    notice = "All of this was said before."
    long_text = generate_text(1, 100_000)
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, f"own\n{notice}\n\n"),
        (3, f"own\n{notice}\n\n"),
        (4, f"{notice}!\n "),
        (5, long_text),
        (6, f"x{long_text}y\nend"),
        (7, "one id"),
        (7, "two texts\ntwo texts"),
    ]
    docs = documents(spark, rows)
    assert records(dedupe_lines(docs)) == [
        (1, None, 0, 0, 0),
        (2, "", 1, 0, 0),
        (3, "own\n\n", 4, 1, 0),
        (3, "own\n\n", 4, 1, 0),
        (4, " ", 2, 0, 1),
        (5, long_text, 1, 0, 0),
        (6, "end", 2, 0, 1),
        (7, "one id", 1, 0, 0),
        (7, "two texts", 2, 1, 0),
        (None, notice, 1, 0, 0),
    ]
    deduped_df = remove_duplicate_lines(docs.where("doc_id IS NULL OR doc_id < 5"))
    assert deduped_df.columns == docs.columns
    assert records(deduped_df, "doc_id", "numbers") == [
        (doc_id, "theirs") for doc_id in (1, 2, 3, 3, None)
    ]


def test_handles_empty_table(spark):
    assert dedupe_lines(documents(spark, [])).isEmpty()

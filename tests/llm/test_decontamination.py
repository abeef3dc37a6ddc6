"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

from random import Random

import pytest

from cellstrata.llm.decontamination import (
    OverlapConfig,
    find_contamination,
    drop_contaminated,
)
from cellstrata.llm.queries import benchmark_contamination
from cellstrata.operators.staging import create_small_dataframe
from cellstrata.plain_sql import build_plain_sql
from tests.builders import records
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import documents, sort_nulls_last, split_words, generate_text

ITEM_COLUMNS = "item_id bigint, text string"


def decontaminate_brute_force(
    rows: list[tuple], items: list[tuple], config: OverlapConfig
) -> list[tuple]:
    def meets_containment_threshold(
        doc_window: list[str], item_window: list[str]
    ) -> bool:
        width = min(config.shingle_words, len(item_window))
        matches = [
            doc_window[i : i + width] == item_window[i : i + width]
            for i in range(len(item_window) - width + 1)
        ]
        return sum(matches) >= config.containment * len(matches)

    windows = [
        (item_id, words[start : start + config.window_words])
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(len(words) - config.window_words + 1, 1))
    ]
    results = []
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = split_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if meets_containment_threshold(
                    words[start : start + len(window)], window
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return sort_nulls_last(results)


def generate_small_vocab_corpus(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and overlapping benchmark items, using a small vocabulary to produce many near misses."""
    rng = Random(seed)

    def sample_words(count: int) -> list[str]:
        return rng.choices(["a", "A", "b", "É", "é", "7", "x\u00a0y"], k=count)

    items = [sample_words(count) for count in (2, 3, 4, 9, 10, 11, 25)] + [
        ["solo"],
        ["a"] * 12,
    ]
    texts = [
        [
            *sample_words(n % 9),
            *rng.choice(items)[rng.randint(0, 1) :],
            *sample_words(n % 4),
        ]
        for n in range(60)
    ]
    rows = [
        (n, "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in text))
        for n, text in enumerate(texts)
    ]
    return rows, [(n * 7, " ".join(item)) for n, item in enumerate(items)]


def test_contamination_matches_brute_force(spark, without_python):
    rows, items = generate_small_vocab_corpus(1)
    rows += [
        (None, "SOLO"),
        (70, None),
        (71, ""),
        (72, "solo"),
        (72, "solo"),
        (72, "clean"),
    ]
    items += [(None, "solo"), (90, None), (91, "..."), items[0]]
    docs = documents(spark, rows)
    benchmark = create_small_dataframe(spark, items, ITEM_COLUMNS)
    expected = decontaminate_brute_force(rows, items, OverlapConfig())
    assert records(find_contamination(docs, benchmark)) == expected

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert records(clean_df, "doc_id", "doc") == [
        (doc_id, "theirs") for doc_id, _, hits, _ in expected if not hits
    ]


def test_partial_containment_with_shuffle_joins(spark, as_if_large):
    (rows, items), config = generate_small_vocab_corpus(2), OverlapConfig(
        window_words=8, shingle_words=2, containment=0.7
    )
    result_df = find_contamination(
        documents(spark, rows),
        create_small_dataframe(spark, items, ITEM_COLUMNS),
        config,
    )
    assert records(result_df) == decontaminate_brute_force(rows, items, config)


def test_detects_contamination_at_end_of_long_document(spark):
    docs = documents(
        spark, [(1, f"{generate_text(1, 300_000)} {generate_text(2, 10)}")]
    )
    result_df = find_contamination(
        docs, create_small_dataframe(spark, [(5, generate_text(2, 30))], ITEM_COLUMNS)
    )
    assert records(result_df) == [(1, 300_010, list(range(300_000, 300_010)), [5])]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_tables(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), create_small_dataframe(spark, items, ITEM_COLUMNS)
    )
    assert records(result_df) == decontaminate_brute_force(rows, items, OverlapConfig())


def test_query_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        benchmark_contamination(spark, data_dir),
        run_sql(build_plain_sql("benchmark_contamination"), data_dir),
    )

"""Tests for BagMinHash and near-duplicate clustering against exact pairwise similarities."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cellstrata.llm.bag_minhash import (
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from cellstrata.llm.linking import label_components
from cellstrata.llm.near_duplicates import (
    cluster_near_duplicates,
    remove_near_duplicates,
)
from cellstrata.operators.staging import create_small_dataframe
from tests.builders import records
from tests.llm.corpora import documents, split_words, generate_text


def count_shingles(text: str, size: int = 5) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def cluster_brute_force(rows: list[tuple[int, str]]) -> list[tuple]:
    bags, cluster_ids = {doc_id: count_shingles(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for a, b in combinations(bags, 2):
        if cluster_ids[a] != cluster_ids[b] and similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return sorted(
        (doc_id, label, doc_id == label) for doc_id, label in cluster_ids.items()
    )


def generate_edge_case_docs(seed: int) -> list[tuple[int, str]]:
    """Generate near-threshold variants, an edit chain, boilerplate with variable-length suffixes, and repeated text."""
    rng = Random(seed)

    def replace_words(text: str, count: int) -> str:
        words = text.split()
        for pos in rng.sample(range(len(words)), count):
            words[pos] = f"new{rng.getrandbits(30)}"
        return " ".join(words)

    variants = [
        replace_words(generate_text(1, 120), rng.randint(1, 4)) for _ in range(50)
    ]
    chain = [generate_text(2, 100)]
    for _ in range(25):
        chain.append(replace_words(chain[-1], 2))
    boilerplate_texts = [
        f"{generate_text(3, 80)} {generate_text(100 + n, rng.randint(6, 40))}"
        for n in range(60)
    ]
    near_duplicates = [
        replace_words(text, 1) for text in (*variants[:15], *boilerplate_texts[:15])
    ]
    repeated_texts = [
        f"{generate_text(4, 12)} " * repeats for repeats in (1, 2, 5, 6, 9, 20, 24, 40)
    ]
    texts = [
        *variants,
        *chain,
        *boilerplate_texts,
        *near_duplicates,
        *repeated_texts,
        *[generate_text(5, 30)] * 40,
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("most", [1, 3, 200])
def test_signature_match_rate_estimates_weighted_jaccard(most):
    rng = Random(most)
    texts = [
        " ".join(
            f"w{text_index // 2}x{n} " * rng.randint(n == 0, most) for n in range(12)
        )
        for text_index in range(120)
    ]
    exact = np.array(
        [
            similarity(count_shingles(a, 1), count_shingles(b, 1))
            for a, b in zip(texts[::2], texts[1::2], strict=True)
        ]
    )
    left, right = (
        build_shingle_bags(pa.array(side), 1) for side in (texts[::2], texts[1::2])
    )
    assert weighted_jaccard(left, right) == pytest.approx(exact)

    match_rates = (
        compute_signatures(left, 512) == compute_signatures(right, 512)
    ).mean(axis=1)
    z_scores = (match_rates - exact) / np.sqrt(exact * (1 - exact) / 512 + 1e-12)
    assert abs(z_scores.mean()) < 0.45 and 0.7 < z_scores.std() < 1.3


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(n, n) * (n % 3 + 1) for n in range(60)])
    unbatched_signatures = [
        compute_signatures(build_shingle_bags(texts[n : n + 1], 5), 64)
        for n in range(len(texts))
    ]
    assert (
        compute_signatures(build_shingle_bags(texts, 5), 64)
        == np.concatenate(unbatched_signatures)
    ).all()


def test_labels_connected_components_spanning_multiple_tasks(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1_000, n) for n in range(1_001, 1_200)]
    labels = dict(
        records(
            label_components(
                create_small_dataframe(spark, chain + star, "a int, b int"),
                edges_per_task=150,
            ).rows
        )
    )
    assert labels == {
        node: labels[0 if node <= 300 else 1_000]
        for edge in chain + star
        for node in edge
    }
    assert labels[0] <= 300 < labels[1_000]


def test_clusters_match_brute_force(spark):
    rows = generate_edge_case_docs(1)
    assert records(
        cluster_near_duplicates(documents(spark, rows))
    ) == cluster_brute_force(rows)


def test_clusters_match_brute_force_with_shuffle_joins(spark, as_if_large):
    rows = generate_edge_case_docs(2)[60:170]
    assert records(
        cluster_near_duplicates(documents(spark, rows))
    ) == cluster_brute_force(rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    words = generate_text(2, 14).split()
    rows_at_threshold = [(9, " ".join(words)), (10, " ".join(words[:12]))]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (5, "two, WORDS."),
        (6, long_text),
        (7, f"{long_text} end"),
        (8, "twice"),
        (8, "twice"),
        *rows_at_threshold,
        (11, "twice"),
        (11, "and another"),
        (None, "twice"),
    ]
    docs = documents(spark, rows)
    assert records(cluster_near_duplicates(docs), "doc_id", "class_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 6),
        (8, 8),
        (8, 8),
        (9, 9),
        (10, 9),
        (11, 8),
        (11, 8),
        (None, None),
    ]
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert records(deduped_df, "doc_id", "row") == [
        (doc_id, "theirs") for doc_id in (1, 3, 4, 6, 8, 9, None)
    ]


def test_handles_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()

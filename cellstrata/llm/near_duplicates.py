"""Near-duplicate document clustering using BagMinHash LSH bands and verified multiset overlap.

Two documents are linked if the weighted Jaccard similarity of their word shingles meets a threshold.
A cluster is a connected component of those links. No step enumerates all pairs in a group:

1. Deduplicate documents with identical multisets.
2. Split the signatures into bands, and verify each member of a band's bucket against its first member.
3. If the remaining members still span several clusters, some may be similar to each other. Regroup them by
   their rarest shingles, at least one of which any two similar documents must share (prefix filtering). This
   excludes documents that share only boilerplate. Verify each new group against its most promising member,
   the pivot, then verify the members outside the pivot's cluster against the rest of the group.

As a result, every similar pair that shares a band ends up in one cluster, and clusters use only verified links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellstrata.llm.bag_minhash import (
    hash_occurrences,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from cellstrata.llm.batches import to_list_array, map_sub_batches
from cellstrata.llm.hashing import mix64
from cellstrata.llm.linking import label_components
from cellstrata.operators.components import relabel
from cellstrata.operators.joins import broadcast_if_small, lookup_join, salted_join
from cellstrata.operators.staging import StagedFrame, stage

_MULTISET_DIGEST_COLUMNS = ["bag_high", "bag_low"]
# Prevents floating-point rounding from rejecting a value that is exactly at a bound.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The default false negative rate is 6e-5 at the threshold and 3e-11 at 0.9."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's smallest id as ``class_id``, and a ``keep`` flag set for that id.

    ASCII case and punctuation are ignored. A text shorter than a shingle counts as one shingle. Texts without
    words match only if equal, with null treated as empty. Rows that share an id form one document, linked through
    any of its texts. Rows with a null id have no cluster and are kept. Other columns are ignored.
    """
    duplicates = _duplicates(docs, config)
    clustered = lookup_join(
        docs.select("doc_id"), duplicates.rows, ["doc_id"], duplicates.size, "left"
    )
    return clustered.selectExpr(
        "doc_id", "coalesce(first_id, doc_id) AS class_id", "first_id IS NULL AS keep"
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, with all columns and one row per non-null id."""
    duplicate_ids = _duplicates(docs, config).rows.select("doc_id")
    repeated_ids = stage(
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    excluded_ids = broadcast_if_small(stage(duplicate_ids.union(repeated_ids.rows)))
    unique_docs = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    if not repeated_ids.size:
        return unique_docs
    retained_ids = broadcast_if_small(
        stage(repeated_ids.rows.join(duplicate_ids, "doc_id", "left_anti"))
    )
    repeated_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        retained_ids, "doc_id", "left_semi"
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _duplicates(docs: DataFrame, config: SimilarityConfig) -> StagedFrame:
    """Return each ``doc_id`` that is not the smallest in its cluster, with the smallest id as ``first_id``."""
    texts = docs.select("doc_id", "text").dropna(subset="doc_id")
    signatures = stage(_compute_signatures(texts, config)).rows
    exact_duplicates = _find_duplicates_by_key(signatures, _MULTISET_DIGEST_COLUMNS)
    unique_signatures = signatures.join(
        broadcast_if_small(exact_duplicates),
        ["doc_id", *_MULTISET_DIGEST_COLUMNS],
        "left_anti",
    )
    band_matches = _find_duplicates_by_key(
        unique_signatures.select("doc_id", F.explode("bands").alias("band")), ["band"]
    ).rows

    pairs = stage(band_matches.selectExpr("doc_id AS a", "leader AS b").distinct())
    texts = stage(
        _filter_by_doc_ids(
            texts, pairs.rows.selectExpr("explode(array(a, b)) AS doc_id")
        )
    ).rows
    links = _verify_pairs(pairs.rows, texts, config).rows
    labels = label_components(
        links.union(exact_duplicates.rows.select("doc_id", "leader"))
    )

    members = _with_cluster_label(band_matches, labels)
    multi_cluster_bands = stage(_find_multi_cluster_groups(members, "band"))
    if multi_cluster_bands.size:
        unresolved = _filter_by_doc_ids(
            texts,
            lookup_join(
                members, multi_cluster_bands.rows, ["band"], multi_cluster_bands.size
            ),
        )
        labels = _merge_similar_clusters(stage(unresolved).rows, labels, config)

    duplicates = _find_duplicates_by_key(
        labels.rows.withColumnRenamed("node", "doc_id"), ["label"]
    )
    return duplicates._replace(
        rows=duplicates.rows.selectExpr("doc_id", "leader AS first_id")
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute a 128-bit digest of each text's multiset and the hashes of its signature's ``bands``."""

    def sketch_batch(batch: pa.Array) -> list:
        bags = build_shingle_bags(batch, config.shingle_words)
        hashes = hash_occurrences(bags)
        offsets = np.cumsum(bags.totals) - bags.totals
        digest = [
            np.add.reduceat(mix64(half), offsets).view(np.int64)
            for half in (hashes, ~hashes)
        ]
        signature = compute_signatures(bags, config.bands * config.band_size)
        band_hashes = np.arange(config.bands, dtype=np.uint64)
        for components in np.split(signature, config.band_size, axis=1):
            band_hashes = mix64(band_hashes) + components
        return [
            *digest,
            to_list_array(
                band_hashes.view(np.int64).ravel(), np.full(len(batch), config.bands)
            ),
        ]

    return map_sub_batches(
        texts,
        ["text"],
        sketch_batch,
        "bag_high bigint, bag_low bigint, bands array<bigint>",
    )


def _find_duplicates_by_key(df: DataFrame, keys: list[str]) -> StagedFrame:
    """Return each ``doc_id`` that shares ``keys`` with a smaller id, with the smallest id as ``leader``."""
    id_ranges = df.groupBy(*keys).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = stage(id_ranges.where("leader != last").drop("last"))
    return stage(
        lookup_join(df.select(*keys, "doc_id"), leaders.rows, keys, leaders.size).where(
            "doc_id != leader"
        )
    )


def _filter_by_doc_ids(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(stage(doc_ids.select("doc_id").distinct())),
        "doc_id",
        "left_semi",
    )


def _with_cluster_label(df: DataFrame, labels: StagedFrame) -> DataFrame:
    return stage(relabel(df.withColumn("class", F.col("doc_id")), "class", labels)).rows


def _find_multi_cluster_groups(
    members: DataFrame, key: str, *aggregates: str
) -> DataFrame:
    """Return the groups whose members span more than one cluster."""
    groups = members.groupBy(key).agg(
        F.expr("min(class) != max(class) AS mixed"), *map(F.expr, aggregates)
    )
    return groups.where("mixed").drop("mixed")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> StagedFrame:
    """Return the pairs ``a``, ``b`` that meet the similarity threshold. The input may be heavily skewed on ``b``."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> list:
        return [
            weighted_jaccard(
                *(
                    build_shingle_bags(side, config.shingle_words)
                    for side in (left, right)
                )
            )
        ]

    text_pairs = salted_join(pairs, texts.toDF("b", "right"), ["b"]).join(
        texts.toDF("a", "left"), "a"
    )
    scored_pairs = map_sub_batches(
        text_pairs, ["left", "right"], compute_similarity, "similarity double"
    )
    return stage(
        scored_pairs.where(F.col("similarity") >= config.threshold).select("a", "b")
    )


def _merge_similar_clusters(
    texts: DataFrame, labels: StagedFrame, config: SimilarityConfig
) -> StagedFrame:
    """Merge clusters that are connected by any pair of similar texts."""
    members = _select_prefix_shingles(texts, config)
    for generate_candidates in (_pair_with_pivots, _pair_across_clusters):
        members = _contenders(_with_cluster_label(members, labels))
        pairs = stage(generate_candidates(members).distinct())
        if pairs.size and (links := _verify_pairs(pairs.rows, texts, config)).size:
            merged_labels = label_components(
                relabel(relabel(links.rows, "a", labels), "b", labels)
            )
            labels = stage(
                relabel(labels.rows, "label", merged_labels)
                .unionByName(merged_labels.rows)
                .distinct()
            )
    return labels


def _select_prefix_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Select the shingles of each text that could be the rarest one it shares with a similar text.

    All rarer shingles would then be unshared, which gives an upper bound on the overlap. ``reach`` is the
    maximum ``weight`` the other text can have and still meet the threshold under that bound.
    """
    threshold = config.threshold

    def extract_shingles(batch: pa.Array) -> list:
        bags = build_shingle_bags(batch, config.shingle_words)
        return [
            bags.totals,
            to_list_array(hash_occurrences(bags).view(np.int64), bags.totals),
        ]

    shingle_sets = map_sub_batches(
        texts, ["text"], extract_shingles, "weight bigint, shingles array<bigint>"
    )
    shingles = shingle_sets.select(
        "doc_id", "weight", F.explode("shingles").alias("shingle")
    )
    shared_shingles = stage(shingles.groupBy("shingle").count().where("count > 1"))
    max_overlap = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    )
    ranked = lookup_join(
        shingles, shared_shingles.rows, ["shingle"], shared_shingles.size
    ).withColumn("overlap", max_overlap + _TOLERANCE)
    max_other_weight = F.col("overlap") * (1 + threshold) / threshold - F.col("weight")
    prefix_shingles = ranked.where(F.col("overlap") >= F.col("weight") * threshold)
    return stage(
        prefix_shingles.select(
            "shingle", "doc_id", "weight", max_other_weight.alias("reach")
        )
    ).rows


def _contenders(members: DataFrame) -> DataFrame:
    """Return the members that could still link to another cluster in their group, with the group's ``pivot``."""
    members = members.select("shingle", "doc_id", "class", "weight", "reach")
    aggregates = (
        "min(weight) AS lightest",
        "max(struct(reach, doc_id, class, weight)) AS pivot",
    )
    groups = stage(_find_multi_cluster_groups(members, "shingle", *aggregates))
    joined = lookup_join(members, groups.rows, ["shingle"], groups.size)
    return stage(
        joined.where("reach >= lightest AND weight <= pivot.reach").drop("lightest")
    ).rows


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    candidates = members.where("class != pivot.class AND reach >= pivot.weight")
    return candidates.selectExpr("doc_id AS a", "pivot.doc_id AS b")


def _pair_across_clusters(members: DataFrame) -> DataFrame:
    outside_pivot_cluster = members.where("class != pivot.class").selectExpr(
        "shingle", "(doc_id, class, weight, reach) AS it"
    )
    pairs = salted_join(members, outside_pivot_cluster, ["shingle"]).where(
        "class = pivot.class OR class < it.class"
    )
    return pairs.where("weight <= it.reach AND it.weight <= reach").selectExpr(
        "doc_id AS a", "it.doc_id AS b"
    )

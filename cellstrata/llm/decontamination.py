"""Detect benchmark contamination in a corpus using a prefix-filtered set containment join.

Each benchmark item is split into sliding word windows, each represented as a set of positional word shingles
ordered by corpus frequency. A document span that contains enough of a window's shingles must contain one of
the rarest few (the prefix), so only those are joined; full containment needs a single shingle. The matched
shingle's position determines the candidate span. Spans that exceed the document bounds are pruned, and the
rest are verified word by word.

Only native Spark expressions are used. The corpus is scanned twice, and document text is involved in a single
join, which fetches the candidates.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstrata.llm.columns import doc_key, null_to_empty
from cellstrata.llm.frequencies import count_key_frequencies
from cellstrata.operators.joins import broadcast_if_small, lookup_join
from cellstrata.operators.staging import StagedFrame, stage

# Digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark windows against documents.

    A window is ``window_words`` consecutive words of an item, or all the words of a shorter item. It matches a
    span of equal length if at least the fraction ``containment`` of its shingles appear at the same offsets.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, lowercasing only ASCII letters. Null text yields an empty array."""
    lowercased = F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def find_contamination(
    docs: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, and the sorted ``hit_words`` and ``item_ids`` for each row of ``docs``.

    ``hit_words`` contains the zero-based positions of words covered by any matching window of ``items``
    (``item_id``, ``text``). Null and empty texts have no words in either input. Rows with a null or duplicate
    ``doc_id`` are each evaluated on their own text. Duplicate items count once. Items with a null id
    contribute to ``hit_words`` but not to ``item_ids``. Other columns are ignored.
    """
    word_counts, matches, item_windows = _find_window_matches(docs, items, config)
    matched_words = matches.select(
        "doc", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word")
    )
    matched_items = lookup_join(
        matches.select("doc", "window").distinct(),
        item_windows.rows,
        ["window"],
        item_windows.size,
    )
    array_columns = {"hit_words": "word", "item_ids": "item_id"}
    matches_by_doc = (
        matched_words.unionByName(matched_items, allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            *(
                F.sort_array(F.collect_set(source_column)).alias(name)
                for name, source_column in array_columns.items()
            )
        )
    )
    return word_counts.join(stage(matches_by_doc).rows, "doc", "left").select(
        "doc.doc_id",
        F.col("n_words").cast("bigint"),
        *(F.coalesce(name, F.array()).alias(name) for name in array_columns),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, preserving all columns."""
    _, matches, _ = _find_window_matches(docs, items, config)
    contaminated = broadcast_if_small(stage(matches.select("doc").distinct()))
    return docs.join(contaminated, doc_key(docs) == contaminated["doc"], "left_anti")


def _find_window_matches(
    docs: DataFrame, items: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame, StagedFrame]:
    """Return the per-row word counts, the window matches and the window-to-item mapping."""
    raw_windows = _split_into_windows(items, config.window_words)
    item_windows = stage(raw_windows.select("window", "item_id").distinct())
    windows = stage(
        _with_shingle_metadata(
            raw_windows.select("window", "words").distinct(), config
        ),
        widths=F.collect_set("width"),
    )
    windows = windows._replace(size=windows.size * config.window_words)

    texts = docs.select(doc_key(docs).alias("doc"), "text")
    shingles = _explode_corpus_shingles(
        texts, sorted(windows.totals["widths"]) or [1], config
    )
    prefixes = _select_prefix_shingles(windows.rows, shingles, config)
    joined = lookup_join(shingles, prefixes.rows, ["shingle"], prefixes.size, "left")
    joined = joined.withColumn("start", F.col("position") - F.col("offset"))
    in_bounds = joined.where("is_head OR start >= 0 AND start + length <= n_words")
    probe_results = stage(in_bounds.select("doc", "n_words", "window", "start")).rows
    candidates = probe_results.where("window IS NOT NULL").drop("n_words").distinct()
    word_counts = probe_results.where("window IS NULL").select("doc", "n_words")
    return word_counts, _verify_candidates(candidates, texts, windows), item_windows


def _split_into_windows(items: DataFrame, window_words: int) -> DataFrame:
    tokenized = items.select("item_id", tokenize_words("text").alias("words")).where(
        "size(words) > 0"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    slices = F.transform(starts, lambda start: F.slice("words", start, window_words))
    windows = tokenized.select("item_id", F.explode(slices).alias("words"))
    return windows.withColumn("window", F.unhex(F.md5(F.array_join("words", " "))))


def _with_shingle_metadata(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Add the window ``length`` in words, the shingle ``width`` and ``offsets``, and the match count ``needed``."""
    return windows.selectExpr(
        "*",
        "size(words) AS length",
        f"least(length, {config.shingle_words}) AS width",
        "sequence(0, length - width) AS offsets",
        f"int(ceil(size(offsets) * {config.containment:.9f})) AS needed",
    )


def _hash_shingle(position_column: str, config: OverlapConfig) -> Column:
    """Hash the ``width`` words starting at the index in ``position_column``."""
    offsets = range(config.shingle_words)
    return F.xxhash64(
        *(
            F.when(F.col("width") > i, F.get("words", F.col(position_column) + i))
            for i in offsets
        )
    )


def _explode_corpus_shingles(
    texts: DataFrame, widths: list[int], config: OverlapConfig
) -> DataFrame:
    """Emit each shingle with its position, plus a null-shingle ``is_head`` row per text to carry the word count."""
    tokenized = texts.select("doc", tokenize_words("text").alias("words"))
    exploded = tokenized.withColumn(
        "position", F.explode(F.sequence(F.lit(-1), F.size("words") - 1))
    )
    exploded = exploded.withColumn("width", F.explode(F.lit(widths)))
    return exploded.select(
        "doc",
        F.size("words").alias("n_words"),
        "position",
        F.expr(f"position < 0 AND width = {widths[0]}").alias("is_head"),
        F.when(
            F.expr("position BETWEEN 0 AND size(words) - width"),
            _hash_shingle("position", config),
        ).alias("shingle"),
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus_shingles: DataFrame, config: OverlapConfig
) -> StagedFrame:
    """Select each window's k + 1 rarest shingles by corpus frequency, where k is the number of allowed mismatches."""
    window_shingles = windows.withColumn("offset", F.explode("offsets")).withColumn(
        "shingle", _hash_shingle("offset", config)
    )
    counts = count_key_frequencies(corpus_shingles, window_shingles, "shingle")
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("count"), "offset")
    )
    ranked = lookup_join(
        window_shingles, counts.rows, ["shingle"], counts.size, "left"
    ).withColumn("rarity", rarity_rank)
    prefixes = ranked.where("rarity <= size(offsets) - needed + 1 AND count > 0")
    return stage(prefixes.select("shingle", "window", "offset", "length"))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, windows: StagedFrame
) -> DataFrame:
    """Return the candidates whose span matches the window. Each text is tokenized once for all its candidates."""
    enriched = lookup_join(candidates, windows.rows, ["window"], windows.size)
    candidate_list = F.collect_list(
        F.struct(*(column for column in enriched.columns if column != "doc"))
    )
    grouped = stage(enriched.groupBy("doc").agg(candidate_list.alias("claims")))
    candidate_texts = texts.join(
        broadcast_if_small(grouped._replace(rows=grouped.rows.select("doc"))),
        "doc",
        "left_semi",
    )
    tokenized = candidate_texts.join(grouped.rows, "doc").select(
        "doc", "claims", tokenize_words("text").alias("words")
    )
    shingle_match_sql = "at -> slice(words, it.start + at + 1, it.width) = slice(it.words, at + 1, it.width)"
    verified_sql = f"filter(claims, it -> size(filter(it.offsets, {shingle_match_sql})) >= it.needed)"
    return stage(
        tokenized.selectExpr("doc", f"inline({verified_sql})").select(
            "doc", "window", "start", "length"
        )
    ).rows

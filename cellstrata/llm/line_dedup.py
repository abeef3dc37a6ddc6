"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are collapsed first. Each distinct line is then split into ``max_edits + 1`` segments, one of
which must appear unchanged, at a nearby offset, in any near duplicate. Each line therefore probes the segment
index with a few substrings per candidate length (Li et al., "Pass-Join", 2011), and the candidates are
verified by banded bit-parallel edit distance.

Hot segments, which are shared by many distinct lines (e.g. templated text), are not joined directly. Their lines
get a second blocking key, again based on the pigeonhole principle: an edit affects at most two of
``2 * max_edits + 1`` alphabet buckets, so near duplicates have the same character subsequence in at least one
bucket. Since one earlier match is enough to remove a line, very hot segments are searched in progressively larger
samples, each probed only by the lines that are still unmatched.

Long lines allow more than ``max_edits`` and use a separate index (see ``long_lines``). They are compared in
groups (see ``line_groups``). Their band can exceed a machine word, so they are verified with Spark's banded
``levenshtein``.

Everything runs as native Spark expressions, and each search frees its disk space before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.llm.columns import doc_key
from cellstrata.llm.edit_distance import banded_distance, is_within_edit_distance
from cellstrata.llm.line_groups import (
    NGRAMS_PER_EDIT,
    min_ngram_difference,
    build_candidate_groups,
    later_in_groups,
    compute_sketches,
)
from cellstrata.llm.long_lines import link_shared_segments
from cellstrata.operators.evaluation import evaluate_once
from cellstrata.operators.grouping import union_all
from cellstrata.operators.joins import broadcast_if_small, lookup_join, salted_join
from cellstrata.operators.staging import StagedFrame, stage, stage_result

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# When estimating broadcast size, this many line numbers count as one narrow row.
_LINE_NUMBERS_PER_ROW = 8
_SAMPLE_GROWTH_FACTOR = 16
# Counted in (line, group) membership pairs.
_FEWEST_PAIRS_PER_PASS = 1_000_000
# Edits tend to be contiguous, so matching lines rarely differ by more n-grams than this per allowed edit.
_TYPICAL_NGRAMS_PER_EDIT = 2


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for matching duplicate lines.

    Lines match if they are equal, or have at least ``min_length`` code points and are within the edit limit. The
    limit is the greater of ``max_edits`` and one edit per ``length_per_edit`` code points of the shorter line. With
    ``length_per_edit=None``, ``max_edits`` applies at every length, which is far cheaper but misses most edited
    paragraphs.

    Lines below ``min_length`` must match exactly, because a few edits could turn them into unrelated text. A segment
    shared by more than ``crowd`` lines is treated as hot and subdivided; this affects performance, never the result.
    """

    max_edits: int = 2
    min_length: int = 20
    crowd: int = 8
    length_per_edit: int | None = 20

    def __post_init__(self) -> None:
        if self.min_length <= self.max_edits:
            raise ValueError(
                "min_length must exceed max_edits, so that no segment is empty"
            )
        if self.length_per_edit is not None and self.length_per_edit < 2:
            raise ValueError(
                "length_per_edit must be at least 2, so that no segment is empty"
            )

    def is_long(self, length: Column) -> Column:
        """Return whether a line of this length allows more than ``max_edits`` edits."""
        if self.length_per_edit is None:
            return F.lit(False)
        return length >= max(
            self.min_length, (self.max_edits + 1) * self.length_per_edit
        )


def dedupe_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines across documents and report how many were removed.

    Each input row yields ``doc_id``, the remaining ``text``, the original line count ``n_lines``, and the number of
    exact (``n_equal``) and near (``n_similar``) duplicates removed.

    Lines are split on line feeds. A line is removed if it matches an earlier one, ordered by ``doc_id`` (nulls first)
    and then by position, even if that line is also removed. Blank lines and null or empty texts are kept. Rows with
    the same id and text count as one document and get the same result. Other columns are ignored.
    """
    return _with_deduplicated_text(docs, matching).select(
        "row.doc_id",
        "text",
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce(F.array_size("numbers") - F.col("n_similar"), F.lit(0)).alias(
            "n_equal"
        ),
        F.coalesce("n_similar", F.lit(0)).alias("n_similar"),
    )


def remove_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedupe_lines`, keeping all columns and dropping rows that become blank."""
    retained_docs = _with_deduplicated_text(docs, matching).where(
        F.isnull("numbers") | F.col("text").rlike(r"\S")
    )
    return retained_docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    removals = _find_removals_by_doc(
        docs.select(doc_key(docs).alias("doc"), "text"), matching
    )
    docs_with_removals = docs.select(
        doc_key(docs).alias("doc"), F.struct("*").alias("row")
    ).join(removals, "doc", "left")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "numbers"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    text = F.when(F.isnull("numbers"), F.col("row.text")).otherwise(
        evaluate_once(F.split("row.text", "\n"), rebuild_text)
    )
    return docs_with_removals.withColumn("text", text)


def _find_removals_by_doc(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the line ``numbers`` to remove from each affected ``doc``, and how many are only near duplicates."""
    duplicate_positions = stage_result(
        texts.sparkSession, lambda: _find_duplicate_positions(texts, matching)
    ).rows
    return _aggregate_by_doc(
        duplicate_positions,
        F.collect_list("number").alias("numbers"),
        F.count_if("is_first").alias("n_similar"),
    )


def _find_duplicate_positions(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the ``doc`` and ``number`` of each line to remove, and whether it ``is_first`` among its exact copies."""
    spark = texts.sparkSession
    exploded_lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    occurrences = exploded_lines.where(
        F.ltrim("line", F.lit(" \t\r\f\v")) != ""
    ).select(
        *(
            F.xxhash64(F.lit(digest_col), "line").alias(digest_col)
            for digest_col in _DIGEST_COLUMNS
        ),
        F.struct("doc", "number").alias("place"),
        "line",
        F.length("line").alias("length"),
    )
    distinct_lines = (
        occurrences.withColumn("keys", _build_probe_keys(matching))
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("length").alias("length"),
            F.first("keys").alias("keys"),
        )
    )
    lines = stage(distinct_lines.withColumn("id", F.monotonically_increasing_id())).rows

    near_duplicate_ids = stage_result(
        spark, lambda: _find_near_duplicate_ids(lines, texts, matching)
    )
    if matching.length_per_edit is not None:
        near_duplicate_ids = stage_result(
            spark,
            partial(
                _add_long_near_duplicate_ids, near_duplicate_ids, lines, texts, matching
            ),
        )
    near_duplicate_flags = broadcast_if_small(near_duplicate_ids).withColumn(
        "similar", F.lit(True)
    )
    duplicates = lines.join(near_duplicate_flags, "id", "left").where(
        "copies > 1 OR similar"
    )
    duplicates = stage(duplicates.select(*_DIGEST_COLUMNS, "first", "similar"))
    duplicate_occurrences = lookup_join(
        occurrences.select(*_DIGEST_COLUMNS, "place"),
        duplicates.rows,
        _DIGEST_COLUMNS,
        duplicates.size,
    )
    return (
        duplicate_occurrences.where("similar OR place != first")
        .selectExpr("place.*", "place = first AS is_first")
        .distinct()
    )


def _build_probe_keys(matching: LineMatchConfig) -> Column:
    """Build the join keys that match ``line`` to lines of equal or shorter length. Its own segment keys come first."""
    max_edits = matching.max_edits
    length = F.col("length")

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        indexed_length = (length - length_diff).cast("bigint")
        start, end = (
            (indexed_length * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        return F.xxhash64(
            indexed_length,
            F.lit(segment),
            F.substring("line", start + shift + 1, end - start),
        )

    # At least one unchanged segment has, on each side, no more edits than there are segments on that side.
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs)
        for segment in range(max_edits + 1)
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    can_match_short_lines = (length >= matching.min_length) & ~matching.is_long(
        length - max_edits
    )
    return F.when(
        can_match_short_lines, F.array(*(build_key(*probe) for probe in probes))
    )


def _find_near_duplicate_ids(
    lines: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the ``id`` of each distinct line with ``keys`` that is within ``max_edits`` of an earlier line."""
    num_segments = matching.max_edits + 1
    segment_index = lines.select(
        F.col("id").alias("other"),
        F.explode(F.slice("keys", 1, num_segments)).alias("key"),
    )
    probes = lines.select("id", F.explode("keys").alias("key"))
    hot_keys = stage(
        segment_index.groupBy("key").count().where(F.col("count") > matching.crowd),
        largest=F.max("count"),
    )

    # Collapse each hot key to one index entry with a null line id, to bound the join fan-out per probe.
    cold_entries = lookup_join(
        segment_index, hot_keys.rows, ["key"], hot_keys.size, "left"
    ).where("count IS NULL")
    index_entries = cold_entries.unionByName(
        hot_keys.rows, allowMissingColumns=True
    ).drop("count")
    index_hits = stage(
        probes.join(index_entries, "key").where("other IS NULL OR other != id")
    ).rows

    candidate_ids = stage(
        index_hits.select(F.explode(F.array("id", "other")).alias("id"))
        .dropna()
        .distinct()
    )
    line_texts = _fetch_lines(
        lines.join(broadcast_if_small(candidate_ids), "id", "left_semi"), texts
    )
    hot_lines = _divided(
        index_hits.where("other IS NULL"), line_texts, matching.max_edits
    )

    matches_by_pass, unmatched_lines = [], hot_lines
    for interval in _iter_sampling_intervals(hot_keys, matching):
        candidates = _find_hot_segment_candidates(
            unmatched_lines,
            hot_lines.where(F.xxhash64("id") % interval == 0),
            matching.max_edits,
        )
        if interval == 1:
            candidates = candidates.union(index_hits.select("id", "other").dropna())
        matches_by_pass.append(
            _verify_candidates(candidates, line_texts, matching.max_edits)
        )
        unmatched_lines = unmatched_lines.join(
            broadcast_if_small(matches_by_pass[-1]), "id", "left_anti"
        )
    return union_all(matches.rows for matches in matches_by_pass).distinct()


def _add_long_near_duplicate_ids(
    later: StagedFrame, lines: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Extend the near-duplicate ids in ``later`` with long lines within their edit limit of an earlier line."""
    length_per_edit = matching.length_per_edit
    long_lines = lines.where(matching.is_long(F.col("length")))
    counts_by_edit_limit = dict(
        long_lines.groupBy(F.expr(f"length div {length_per_edit}")).count().collect()
    )
    if not counts_by_edit_limit:
        return later.rows
    spark = lines.sparkSession
    line_texts = _fetch_lines(long_lines, texts)
    memberships = stage_result(
        spark,
        lambda: build_candidate_groups(
            link_shared_segments(line_texts, counts_by_edit_limit, length_per_edit)
        ),
    )
    candidate_lines = stage(
        line_texts.join(
            broadcast_if_small(stage(memberships.rows.select("id").distinct())),
            "id",
            "left_semi",
        )
    ).rows
    lines_with_sketches = candidate_lines.join(
        stage(compute_sketches(candidate_lines)).rows, "id"
    )
    members = stage(
        memberships.rows.join(candidate_lines.select("id", "length"), "id")
    ).rows

    edit_limit = F.expr(f"int(least(length, other_length) div {length_per_edit})")
    length_filter = F.abs(F.col("length") - F.col("other_length")) <= edit_limit
    is_similar = is_within_edit_distance(F.col("line"), F.col("other_line"), edit_limit)
    typical_diff = edit_limit * _TYPICAL_NGRAMS_PER_EDIT
    max_diff = edit_limit * NGRAMS_PER_EDIT
    ngram_diff = min_ngram_difference()
    # One match is enough, so large groups check likely candidates first and the rest only for unmatched lines.
    search_phases = [
        (
            1,
            ngram_diff
            <= F.when(F.col("size") > matching.crowd, typical_diff).otherwise(max_diff),
        ),
        (
            matching.crowd,
            F.width_bucket(ngram_diff, typical_diff + 1, max_diff + 1, 1) == 1,
        ),
    ]
    # Each line is replicated to all of its groups. Limiting a pass to about as many memberships as there are lines
    # keeps disk usage proportional to the text size.
    num_passes = (
        memberships.size
        // max(_FEWEST_PAIRS_PER_PASS, sum(counts_by_edit_limit.values()))
        + 1
    )
    for (size_threshold, ngram_filter), pass_index in product(
        search_phases, range(num_passes)
    ):
        already_matched = broadcast_if_small(later).withColumn("asks", F.lit(False))
        pass_members = (
            members.where(F.pmod(F.hash("group"), num_passes) == pass_index)
            .join(already_matched, "id", "left")
            .fillna(True)
        )
        search = partial(
            later_in_groups,
            pass_members,
            lines_with_sketches,
            length_filter & ngram_filter & is_similar,
            size_threshold,
        )
        later = stage(later.rows.union(stage_result(spark, search).rows).distinct())
    return later.rows


def _iter_sampling_intervals(
    hot_keys: StagedFrame, matching: LineMatchConfig
) -> Iterator[int]:
    """Yield decreasing intervals for 1-in-N sampling of hot-key lines, ending with 1 (all lines)."""
    interval = 1
    while (
        hot_keys.totals["largest"] or 0
    ) > interval * matching.crowd * _SAMPLE_GROWTH_FACTOR:
        interval *= _SAMPLE_GROWTH_FACTOR
    while interval:
        yield interval
        interval //= _SAMPLE_GROWTH_FACTOR


def _verify_candidates(
    candidates: DataFrame, line_texts: DataFrame, max_edits: int
) -> StagedFrame:
    """Return the ``id`` of the later line in each candidate pair that is within ``max_edits``."""
    distance = banded_distance(F.col("line"), F.col("other_line"), max_edits)
    return stage(
        _select_later_duplicate_ids(
            distance.isNotNull(), candidates, line_texts
        ).distinct()
    )


def _select_later_duplicate_ids(
    is_similar: Column, candidates: DataFrame, line_texts: DataFrame
) -> DataFrame:
    """Return the later line's ``id`` for each ``(id, other)`` pair whose ``line`` and ``other_line`` are similar."""
    other_lines = line_texts.selectExpr(
        "id AS other", "first AS other_first", "line AS other_line"
    )
    verified_pairs = (
        _deduplicate_pairs(candidates)
        .join(line_texts, "id")
        .join(other_lines, "other")
        .where(is_similar)
    )
    return verified_pairs.selectExpr("if(first > other_first, id, other) AS id")


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    return stage(
        candidates.selectExpr(
            "least(id, other) AS id", "greatest(id, other) AS other"
        ).distinct()
    ).rows


def _find_hot_segment_candidates(
    probe_lines: DataFrame, indexed_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Pair each probe ``id`` with earlier ``other`` lines that share a hot segment and a ``spelling`` hash.

    Pairs must also agree on the parity of nearly all character counts, since one edit changes at most two counts.
    """
    other_lines = indexed_lines.selectExpr(
        "key", "spelling", "(id, first, parity, keys, spellings) AS it"
    )
    pairs = salted_join(probe_lines, other_lines, ["key", "spelling"]).where(
        f"bit_count(parity ^ it.parity) <= {2 * max_edits}"
    )
    # Two lines can share several join keys. Emit the pair only for the smallest one to avoid duplicates.
    dedup_conditions = (
        f"{name} = array_min(array_intersect({name}s, it.{name}s))"
        for name in ("key", "spelling")
    )
    return pairs.where(
        " AND ".join(["it.first < first", *dedup_conditions])
    ).selectExpr("id", "it.id AS other")


def _divided(
    hot_key_hits: DataFrame, line_texts: DataFrame, max_edits: int
) -> DataFrame:
    """Subdivide hot-key lines by ``spelling``, the hash of a line's character subsequence in one alphabet bucket.

    Return one row per line, hot ``key`` and ``spelling``, keeping only hashes shared with another line.
    """
    num_buckets = 2 * max_edits + 1
    code_points = F.transform(F.split("line", ""), lambda char: F.ascii(char))
    bucket_hashes_sql = ", ".join(
        f"xxhash64({bucket}, filter(codes, code -> code % {num_buckets} = {bucket}))"
        for bucket in range(num_buckets)
    )
    keys_by_line = hot_key_hits.groupBy("id").agg(F.collect_set("key").alias("keys"))
    signatures = (
        line_texts.join(keys_by_line, "id")
        .withColumn("codes", code_points)
        .selectExpr(
            "id",
            "first",
            "keys",
            f"array({bucket_hashes_sql}) AS spellings",
            "aggregate(codes, 0L, (bits, code) -> bits ^ shiftleft(1L, code % 64)) AS parity",
        )
    )
    exploded_signatures = stage(
        signatures.withColumn("spelling", F.explode_outer("spellings"))
    ).rows
    shared_hashes = stage(
        exploded_signatures.groupBy("spelling").count().where("count > 1").drop("count")
    )
    return stage(
        lookup_join(
            exploded_signatures, shared_hashes.rows, ["spelling"], shared_hashes.size
        ).withColumn("key", F.explode("keys"))
    ).rows


def _fetch_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Read each distinct line from its first occurrence, returning ``id``, ``first``, ``length`` and ``line``."""
    positions_by_doc = _aggregate_by_doc(
        lines.select("id", "first.*"),
        F.collect_list(F.struct("id", "number")).alias("numbers"),
    )
    split_docs = texts.join(positions_by_doc, "doc").select(
        "doc", "numbers", F.split("text", "\n").alias("lines")
    )
    selected_lines = split_docs.selectExpr(
        "doc",
        "inline(transform(numbers, it -> (it.id, it.number, lines[it.number] AS line)))",
    )
    return stage(
        selected_lines.selectExpr(
            "id", "struct(doc, number) AS first", "length(line) AS length", "line"
        )
    ).rows


def _aggregate_by_doc(positions: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``doc`` and broadcast the result if it is small. ``aggregates`` must include a ``numbers`` array."""
    aggregated = stage(
        positions.groupBy("doc").agg(*aggregates), numbers=F.sum(F.size("numbers"))
    )
    return broadcast_if_small(
        aggregated._replace(
            size=aggregated.size
            + (aggregated.totals["numbers"] or 0) // _LINE_NUMBERS_PER_ROW
        )
    )

"""Redaction of personal data and of the terms that could disclose it.

Masking an address is of little use if the document contains a word that only ever occurs with that address. The
information a term t reveals about a protected entity c is their pointwise mutual information (PMI),
log p(c, t) / (p(c) p(t)), with probabilities estimated over all documents. Dividing by the entity's information
content, -log p(c), gives the term's disclosure score: 0 if they are independent and 1 if the term implies the entity
(Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).

Each document is sanitised for the entities it mentions. A term above the disclosure threshold is replaced with
its generalisation if that is safe, and removed otherwise. All steps use native Spark expressions,
and texts without a match are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstrata.llm.columns import null_to_empty
from cellstrata.llm.frequencies import count_key_frequencies
from cellstrata.llm.personal_data import (
    LETTER_PATTERN,
    PII_DETECTORS,
    Detector,
    find_mentions,
    has_match,
)
from cellstrata.operators.evaluation import evaluate_once
from cellstrata.operators.joins import lookup_join
from cellstrata.operators.staging import StagedFrame, stage

_TERM_DETECTOR = Detector("term", f"{LETTER_PATTERN}+")
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def initial_letters(term: Column) -> Column:
    """Generalise a term to its first three letters plus a wildcard, which requires no taxonomy."""
    return F.concat(F.left(term, F.lit(3)), F.lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which entities to protect and when to redact a term that discloses them.

    A term is a lowercased run of letters. It co-occurs with an entity in every document that contains both,
    at any distance. It is redacted if its disclosure score exceeds ``max_disclosure`` and the two co-occur in at
    least ``min_texts`` distinct texts. The default is one, because searching the corpus for a word that occurs
    only once also finds the entity. Higher values redact only recurring associations.
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    max_disclosure: float = 0.9
    min_texts: int = 1
    generalise: Callable[[Column], Column] = initial_letters


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, redacted ``spans`` (``kind``, ``start``, exclusive ``end``) and sanitised ``text``.

    Spans are ordered by detector and then by start, with those of kind ``term`` last. A mention is replaced with its
    kind in brackets; mentions of different kinds may overlap. Null text is treated as empty. Rows with a null or
    duplicate ``doc_id`` each count as a document and get their own result. Other columns are ignored.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    is_candidate = has_match(F.col("text"), policy.detectors)
    row_key = F.struct(
        F.monotonically_increasing_id().alias("number"),
        F.xxhash64("text").alias("text"),
    )
    candidates = stage(texts.where(is_candidate).withColumn("row", row_key)).rows
    mentions = stage(find_mentions(candidates, policy.detectors)).rows

    mention_spans = mentions.withColumn(
        "replacement", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    )
    term_spans = _find_term_spans(
        candidates, _find_disclosing_terms(mentions, candidates, texts, policy)
    )
    redactions = mention_spans.unionByName(
        term_spans.withColumn("rank", F.lit(len(policy.detectors)))
    )
    with_edits = candidates.join(_build_edits(redactions), "row", "left")
    spans = F.expr(
        "transform(sort_array(edits.span), it -> (it.kind, it.start, it.end))"
    )
    sanitised = with_edits.select(
        "doc_id", spans.alias("spans"), F.coalesce(_apply_edits(), "text").alias("text")
    )
    all_docs = sanitised.unionByName(
        texts.where(~is_candidate), allowMissingColumns=True
    )
    return all_docs.withColumn("spans", F.coalesce("spans", F.array()))


def _extract_terms(text_column: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_column), F.lit(_TERM_DETECTOR.pattern), 0)
    )


def _find_disclosing_terms(
    mentions: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return each ``term`` that discloses an entity in its ``row``, with its ``replacement``."""
    entities = _compute_entity_frequencies(mentions, policy).withColumn(
        "information", F.log(texts.count() / F.col("with_entity"))
    )
    pairs = _find_rare_forms(entities, candidates, texts, policy).join(entities, "row")

    risky_pairs = _filter_risky_pairs(pairs, policy)
    risky_terms = lookup_join(
        pairs, risky_pairs.rows, ["entity", "form"], risky_pairs.size
    ).groupBy("row", "term")
    term_levels = risky_terms.agg(
        F.min("level").alias("lowest"), F.max("level").alias("highest")
    ).where("lowest = 0")
    replacement = null_to_empty(
        F.when(F.col("highest") == 0, policy.generalise(F.col("term")))
    )
    return stage(
        term_levels.select("row", "term", replacement.alias("replacement"))
    ).rows


def _compute_entity_frequencies(
    mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each ``entity`` in a ``row``, with its document frequency as ``with_entity``.

    Entities that occur in exactly the same documents have identical scores for every term, so only one
    representative is kept. This avoids a Cartesian product of names and addresses in a long contact list.
    """
    row_entities = stage(
        mentions.select(
            "row", F.xxhash64("kind", F.lower("value")).alias("entity")
        ).distinct()
    ).rows
    doc_set_digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(half), "row")) for half in ("high", "low"))
    )
    frequencies = row_entities.groupBy("entity").agg(
        F.count("*").alias("with_entity"), doc_set_digest.alias("documents")
    )
    entity_groups = frequencies.where(F.col("with_entity") >= policy.min_texts).groupBy(
        "with_entity", "documents"
    )
    representatives = stage(
        entity_groups.agg(F.min("entity").alias("entity")).drop("documents")
    )
    return stage(
        lookup_join(
            row_entities, representatives.rows, ["entity"], representatives.size
        )
    ).rows


def _find_rare_forms(
    entities: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return each ``form`` in a ``row`` that is rare enough that it could exceed the disclosure threshold.

    A form is a ``term`` (``level`` 0) or its generalisation (1). Its co-occurrence count with an entity cannot exceed
    the entity's document frequency. It is therefore safe wherever it occurs if its own document frequency,
    ``with_form``, exceeds an upper bound derived from the entity's frequency alone.
    """

    def hash_forms(terms: Column) -> Column:
        generalised_hashes = F.transform(
            terms, lambda term: F.xxhash64(policy.generalise(term))
        )
        return F.array_union(
            F.transform(terms, lambda term: F.xxhash64(term)), generalised_hashes
        )

    max_frequency = F.ceil(
        F.col("with_entity") * F.exp((1 - policy.max_disclosure) * F.col("information"))
    )
    frequency_limits = entities.groupBy("row").agg(
        F.max(max_frequency).alias("ceiling")
    )
    terms = candidates.join(frequency_limits, "row").select(
        "row", "ceiling", F.explode(_extract_terms("text")).alias("term")
    )
    form_hashes = F.array(
        F.xxhash64("term"), F.xxhash64(policy.generalise(F.col("term")))
    )
    forms = stage(
        terms.select("*", F.posexplode(form_hashes).alias("level", "form"))
    ).rows

    counts = count_key_frequencies(
        texts.select(
            F.explode(evaluate_once(_extract_terms("text"), hash_forms)).alias("form")
        ),
        forms,
        "form",
    )
    with_counts = lookup_join(
        forms,
        counts.rows.withColumnRenamed("count", "with_form"),
        ["form"],
        counts.size,
    )
    return stage(
        with_counts.where(
            F.col("with_form").between(policy.min_texts, F.col("ceiling"))
        ).drop("ceiling")
    ).rows


def _filter_risky_pairs(pairs: DataFrame, policy: SanitisationPolicy) -> StagedFrame:
    """Return the ``entity`` and ``form`` pairs that exceed the disclosure threshold."""
    group_columns = ["entity", "form", "information", "with_form"]
    grouped = pairs.select(*group_columns, "row").distinct().groupBy(*group_columns)
    cooccurrences = grouped.agg(
        F.count("*").alias("both"), F.count_distinct("row.text").alias("texts")
    )
    pmi = F.col("information") + F.log(F.col("both") / F.col("with_form"))
    is_risky = (F.col("texts") >= policy.min_texts) & (
        pmi > policy.max_disclosure * F.col("information")
    )
    return stage(cooccurrences.where(is_risky).select("entity", "form"))


def _find_term_spans(candidates: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Return every occurrence of the disclosing terms in their documents.

    Word offsets are computed within each text's partition. Only words that pass a 64-bit Bloom filter of the
    document's disclosing terms are shuffled for the join.
    """

    def hash_to_bitmask(term: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(term), 64)
        )

    bloom_filters = disclosing_terms.groupBy("row").agg(
        F.bit_or(hash_to_bitmask(F.col("term"))).alias("sieve")
    )
    detector = replace(
        _TERM_DETECTOR,
        is_valid=lambda word: F.col("sieve").bitwiseAND(hash_to_bitmask(F.lower(word)))
        != 0,
    )
    words = find_mentions(
        candidates.repartition("row").join(bloom_filters, "row"), [detector]
    )
    return (
        words.withColumn("term", F.lower("value"))
        .join(disclosing_terms, ["row", "term"])
        .drop("term")
    )


def _build_edits(spans: DataFrame) -> DataFrame:
    """Collect the edits for each ``row`` in text order.

    Each edit holds a span, its replacement and the start offset of the unchanged text before it.
    """
    window = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank")
    previous_end = F.coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ordered_spans = spans.withColumn("resumes", previous_end).withColumn(
        "place", F.row_number().over(window)
    )
    edit_sql = "(place, resumes, if(end > resumes, replacement, '') AS replacement, (rank, start, end, kind) AS span)"
    retained_spans = ordered_spans.where(
        (F.col("kind") != _TERM_DETECTOR.kind) | (F.col("end") > F.col("resumes"))
    )
    return retained_spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.expr(edit_sql))).alias("edits")
    )


def _apply_edits() -> Column:
    """Apply ``edits`` to ``text``, using UTF-32 so that slicing cost depends only on the slice length."""

    def rewrite(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(
                utf32_text, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        parts = F.transform(
            "edits",
            lambda edit: F.concat(
                slice_text(edit.resumes, edit.span.start), edit.replacement
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            slice_text(F.array_max("edits.span.end"), F.length("text")),
        )

    return evaluate_once(F.encode("text", "UTF-32"), rewrite)

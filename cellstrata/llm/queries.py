"""Named queries that apply the text operators to the tables in a source directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.errors import MissingInputError
from cellstrata.llm.decontamination import find_contamination
from cellstrata.llm.importance import sample_target_examples, resample
from cellstrata.llm.licenses import scan_licenses
from cellstrata.llm.line_dedup import dedupe_lines
from cellstrata.llm.main_text import extract_main_text
from cellstrata.llm.near_duplicates import cluster_near_duplicates
from cellstrata.llm.personal_data import PII_DETECTORS
from cellstrata.llm.sanitisation import sanitise
from cellstrata.llm.tokenization import encode_and_decode
from cellstrata.sources.inputs import read_table


def quality_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled as good, and whether it is sampled."""
    docs = read_table(spark, source_dir, "documents")
    return resample(
        docs, sample_target_examples(docs, read_table(spark, source_dir, "labels"))
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, redacted spans as ``kind:start:end``, and sanitised text."""
    pii_kinds = [detector.kind for detector in PII_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        F.sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("bigint").alias("n_term"),
        F.col("text").alias("sanitised_text"),
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return cluster_near_duplicates(read_table(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove document lines that match an earlier line within two edits or 5% of the length, whichever is greater."""
    return dedupe_lines(read_table(spark, source_dir, "documents"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licence families named in each document, and its notices with their evidence as JSON."""
    return scan_licenses(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct("findings.family")), ",").alias(
            "licenses"
        ),
        F.size("findings").cast("bigint").alias("n_notices"),
        F.to_json("findings").alias("findings"),
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, source_dir, "documents")).drop(
        "token_ids"
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark passages and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, digests of the token ids and decoded text, and ``token_ids``.

    The default tokenizer is ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    return encode_and_decode(
        docs.select("doc_id", "text"), tokenizer_file or _get_default_tokenizer_path()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _get_default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

"""Quality-based data selection with importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on examples of the target
text and one on the raw corpus. A document's importance weight is its likelihood ratio under the two.
Taking the top k documents by log weight plus Gumbel noise samples without replacement in
proportion to those weights (Xie et al., "Data selection for language models via importance
resampling", 2023).

Text is never shuffled. Shuffles contain only bucket counts and one score per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.llm.batches import limit_arrow_batch_size, split_batches
from cellstrata.llm.hashing import hash_ngrams, hash_tokens
from cellstrata.operators.ordering import number_rows
from cellstrata.operators.staging import stage

# Log ratios are quantised to integers before summing, so that scores do not depend on batching.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class ResamplingConfig:
    """Sample size and n-gram model parameters.

    If ``size`` is unset, the sample size is the number of documents whose perplexity under the target
    model is at most ``perplexity_ratio`` times that under the raw model. Weights are only comparable at
    equal lengths, so each document's log weight is normalised to a length of ``passage_ngrams``.
    ``pseudo_count`` is added to every bucket of both models at the target's scale. This smoothing avoids
    over-penalising n-grams that are missing from a small target set.
    """

    size: int | None = None
    perplexity_ratio: float = 1.25
    passage_ngrams: int = 256
    buckets: int = 10_000
    pseudo_count: float = 5.0
    seed: int = 0


def sample_target_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 100_000
) -> DataFrame:
    """Return documents labelled ``quality = 1``, limited to ``max_examples`` ids sampled by hash."""
    positive_ids_df = labels_df.where("quality = 1").select("doc_id").distinct()
    sampled_ids_df = positive_ids_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs_df.join(F.broadcast(sampled_ids_df), "doc_id", "left_semi")


def resample(
    docs_df: DataFrame,
    target_df: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``gumbel_key`` and a ``keep`` flag for each row of ``docs_df``.

    Both inputs require ``text``; extra columns are ignored. Null or blank texts get a null weight and are not
    kept. The noise is derived from the nullable id and the text, so results are deterministic and duplicate
    rows tie and are kept or dropped together. If ``target_df`` is empty, all weights are 1.
    """
    scores_df, key_threshold = _gumbel_top_k(
        docs_df, _build_log_weight_expr(docs_df, target_df, config), config
    )
    return scores_df.withColumn(
        "keep", F.coalesce(F.col("gumbel_key") >= key_threshold, F.lit(False))
    )


def filter_resampled(
    docs_df: DataFrame,
    target_df: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows that :func:`resample` keeps, with all columns. Scores are recomputed to avoid a join."""
    log_weight = _build_log_weight_expr(docs_df, target_df, config)
    _, key_threshold = _gumbel_top_k(docs_df, log_weight, config)
    return docs_df.where(log_weight + _gumbel_noise(config.seed) >= key_threshold)


def _gumbel_top_k(
    docs_df: DataFrame, log_weight: Column, config: ResamplingConfig
) -> tuple[DataFrame, float]:
    """Return all document scores and the exact k-th largest Gumbel key."""
    weighted_df = docs_df.select(
        "doc_id",
        log_weight.alias("log_weight"),
        _gumbel_noise(config.seed).alias("noise"),
    )
    min_log_weight = -config.passage_ngrams * math.log(config.perplexity_ratio)
    scores = stage(
        weighted_df.selectExpr(
            "doc_id", "log_weight", "log_weight + noise AS gumbel_key"
        ),
        weighed=F.count("log_weight"),
        plausible=F.count_if(F.col("log_weight") >= min_log_weight),
    )
    sample_size = (
        scores.totals["plausible"]
        if config.size is None
        else min(config.size, scores.totals["weighed"])
    )
    if sample_size <= 0:
        return scores.rows, math.inf
    ranked_df = number_rows(
        scores.rows.select("gumbel_key", "doc_id"), ["gumbel_key", "doc_id"], "place"
    )
    return (
        scores.rows,
        ranked_df.where(F.col("place") == scores.totals["weighed"] - sample_size + 1)
        .first()
        .gumbel_key,
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def _build_log_weight_expr(
    docs_df: DataFrame, target_df: DataFrame, config: ResamplingConfig
) -> Column:
    """Fit both n-gram models and return their log-likelihood ratio as an expression over ``text``."""
    limit_arrow_batch_size(docs_df.sparkSession)
    num_buckets = config.buckets
    raw_counts = _count_buckets(docs_df, num_buckets)
    target_counts = _count_buckets(target_df, num_buckets)
    raw_counts *= target_counts.sum() / max(raw_counts.sum(), 1)
    log_ratios = np.rint(
        np.log(
            (target_counts + config.pseudo_count) / (raw_counts + config.pseudo_count)
        )
        / _QUANTIZATION_STEP
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        features, text_indices = _extract_hashed_features(texts, num_buckets)
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        mean_log_ratios = (
            np.bincount(text_indices, log_ratios[features], len(texts))
            * _QUANTIZATION_STEP
            / np.maximum(ngram_counts, 1)
        )
        return pa.array(mean_log_ratios * config.passage_ngrams, mask=ngram_counts == 0)

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        sub_batches = split_batches([pa.record_batch({"text": texts})], ["text"])
        return pa.chunked_array(
            [score_texts(sub_batch["text"]) for sub_batch in sub_batches], pa.float64()
        ).combine_chunks()

    return log_weight("text")


def _count_buckets(docs_df: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for sub_batch in split_batches(batches, ["text"]):
            counts += np.bincount(
                _extract_hashed_features(sub_batch["text"], num_buckets)[0],
                minlength=num_buckets,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    counts_table = (
        docs_df.select("text")
        .mapInArrow(count_partition, "bucket bigint, n bigint")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(num_buckets)
    totals[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
    return totals


def _extract_hashed_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of each unigram and bigram.

    All bigrams of a repeated token share one bucket, so that the models detect repetition even of rare words.
    """
    tokens = hash_tokens(texts, punctuation=True)
    bigrams = hash_ngrams(tokens, 2)
    tokens_differ = (tokens.values[1:] != tokens.values[:-1])[
        tokens.owners[1:] == tokens.owners[:-1]
    ]
    hashes = np.concatenate([tokens.values, bigrams.values * tokens_differ])
    return (hashes % np.uint64(num_buckets)).astype(np.intp), np.concatenate(
        [tokens.owners, bigrams.owners]
    )

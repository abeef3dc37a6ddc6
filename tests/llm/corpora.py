"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.operators.staging import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "doc row id key keys count words numbers line first keep class_id first_id log_weight noise spans edits start end "
    "term entity window shingle n_words item_ids findings token_ids decoded n_tokens odd.name".split()
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    docs_df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    return docs_df.select(
        "*", *(F.lit("theirs").alias(name) for name in CLASHING_NAMES)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text. Texts from different seeds share almost no word n-grams."""
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiouéß"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order that ``records`` returns."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])

"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def doc_key(docs: DataFrame) -> Column:
    """Build a join key that handles null or duplicate ``doc_id`` values. Rows with equal id and text share a key."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.hash(docs["text"]).alias("version")
    )

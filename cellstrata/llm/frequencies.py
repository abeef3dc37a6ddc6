"""Corpus frequency counts for a given set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.operators.joins import fits_broadcast
from cellstrata.operators.staging import StagedFrame, stage


def count_key_frequencies(
    occurrences_df: DataFrame, keys_df: DataFrame, key_column: str
) -> StagedFrame:
    """Return the occurrence ``count`` of each key in ``keys_df``, omitting keys that never occur.

    If the key set is small enough to broadcast, it filters the occurrences during the scan. Otherwise all keys
    are counted before the join, so that frequent keys are partially aggregated before any shuffle.
    """
    staged_keys = stage(keys_df.select(key_column).distinct())
    if fits_broadcast(staged_keys.rows, staged_keys.size):
        return stage(
            occurrences_df.join(F.broadcast(staged_keys.rows), key_column, "left_semi")
            .groupBy(key_column)
            .count()
        )
    return stage(
        occurrences_df.groupBy(key_column).count().join(staged_keys.rows, key_column)
    )

"""Joins that choose their strategy from measured row counts and salt hot keys when they shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.operators.staging import StagedFrame, stage

BROADCAST_ROWS_SETTING = "spark.cellstrata.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# A key is hot if it exceeds this fraction of an average task's rows, and gets one salt per multiple of that threshold.
# This limits hot keys and their salts to a few per shuffle partition, regardless of data size.
_HOT_KEY_TASK_FRACTION = 0.5


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast threshold, assuming narrow rows."""
    return row_count <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(staged: StagedFrame) -> DataFrame:
    """Return the staged DataFrame, with a broadcast hint if its row count is within the threshold. Assumes narrow rows."""
    return (
        F.broadcast(staged.rows)
        if fits_broadcast(staged.rows, staged.size)
        else staged.rows
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    lookup_count: int,
    how: str = "inner",
) -> DataFrame:
    """Join a large fact table (``inner`` or ``left``) to a lookup table with few rows per key.

    Broadcasts the lookup table if its row count is within the threshold, otherwise uses :func:`salted_join`.
    The join keys must have the same types on both sides.
    """
    if fits_broadcast(lookup_df, lookup_count):
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(fact_df, lookup_df, join_keys, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting hot keys in the fact table and replicating their lookup rows for each salt."""
    hot_keys_df = _find_hot_keys(fact_df, join_keys)
    is_hot_key = F.xxhash64(*join_keys) == F.col("_hash")
    salt = F.coalesce(F.pmod(F.spark_partition_id(), "_salts"), F.lit(0))
    salts_df = hot_keys_df.select(
        "_hash", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt")
    )
    salted_df = fact_df.join(F.broadcast(hot_keys_df), is_hot_key, "left").select(
        *fact_df.columns, salt.alias("_salt")
    )
    replicated_df = (
        lookup_df.join(F.broadcast(salts_df), is_hot_key, "left")
        .drop("_hash")
        .fillna({"_salt": 0})
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def filter_new_rows(
    df: DataFrame, row_count: int, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``.

    If ``row_count``, the size of ``df``, is small enough, its keys are broadcast to filter the existing keys
    during the scan. This avoids shuffling a large table on every run.
    """
    existing_keys_df = existing_df.select(*join_keys)
    if fits_broadcast(df, row_count):
        existing_keys_df = existing_keys_df.join(
            F.broadcast(df.select(*join_keys)), list(join_keys), "left_semi"
        )
    return df.join(existing_keys_df.distinct(), list(join_keys), "left_anti")


def with_totals(df: DataFrame, *aggregate_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row aggregates to every row, using scalar subqueries."""
    for aggregate_df in aggregate_dfs:
        df = df.withColumn(
            "_totals", aggregate_df.select(F.struct(*aggregate_df.columns)).scalar()
        )
        df = df.select("*", "_totals.*").drop("_totals")
    return df


def _find_hot_keys(fact_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the ``_hash`` and required number of ``_salts`` for each hot key. Null keys can also be hot."""
    counts_df = fact_df.groupBy(F.xxhash64(*join_keys).alias("_hash")).count()
    partition_count = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = counts_df.select(
        F.ceil(F.sum("count") / partition_count * _HOT_KEY_TASK_FRACTION)
    ).scalar()
    salt_counts_df = counts_df.select(
        "_hash", F.ceil(F.col("count") / rows_per_salt).cast("int").alias("_salts")
    )
    return stage(salt_counts_df.where("_salts > 1")).rows

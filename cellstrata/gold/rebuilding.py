"""Helpers that keep row ids unique and preserve added columns when a mart is rebuilt."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.operators.grouping import deduplicate_by_rank
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import Table, backquoted


def get_next_row_id(
    warehouse: Warehouse, mart: Table, rebuilt_days: Sequence[date]
) -> int:
    """Return the highest id outside ``rebuilt_days`` plus one, so repeated rebuilds assign the same ids."""
    retained_df = warehouse.read(mart).where(
        ~F.coalesce(mart.day().isin(*rebuilt_days), F.lit(False))
    )
    return (retained_df.agg(F.max("gold_row_id")).first()[0] or 0) + 1


def preserve_extra_columns(
    warehouse: Warehouse, mart: Table, df: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Join stored columns that the build does not compute onto ``df`` by key, optionally reading only ``days``."""
    extra_columns = [backquoted(name) for name, _ in warehouse.as_stored(mart).added]
    if not extra_columns:
        return df
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = F.struct(*mart.key).alias("key")
    existing_df = warehouse.read(mart, days).select(
        join_key, "gold_row_id", F.struct(*extra_columns).alias("added")
    )
    rebuilt_df = mart.conform(df).select(join_key, F.struct("*").alias("rebuilt"))
    return rebuilt_df.join(
        deduplicate_by_rank(existing_df, ["key"], "gold_row_id"), "key", "left"
    ).select("rebuilt.*", "added.*")

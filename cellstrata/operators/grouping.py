"""Per-key row selection. Each operator reduces hot keys on the map side, before any shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TOP_N_SALT_BUCKETS = 64


def deduplicate_by_rank(
    rows: DataFrame, key: Sequence[str], *rank_by: Column | str, **aggregations: Column
) -> DataFrame:
    """Keep the full row with the highest ``rank_by`` for each key, adding any per-key ``aggregations``.

    Null keys are grouped together, and nulls in ``rank_by`` rank lowest.
    """
    value_columns = [column for column in rows.columns if column not in key]
    top_row = F.max_by(F.struct(*value_columns), F.struct(*rank_by)).alias("_winner")
    grouped_df = rows.groupBy(*key).agg(
        top_row, *(expr.alias(name) for name, expr in aggregations.items())
    )
    return grouped_df.select(*key, "_winner.*", *aggregations).select(
        *rows.columns, *aggregations
    )


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    output_column: str,
) -> DataFrame:
    """Keep the first ``limit`` rows per key, with their row number in ``output_column``.

    Rows are first ranked within salt buckets, which bounds the rows per key in the final ranking.
    """
    salt = F.pmod(F.xxhash64(*rows.columns), _TOP_N_SALT_BUCKETS)
    for partition_by in ([*key, salt], key):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        rows = rows.withColumn(output_column, row_number).where(
            F.col(output_column) <= limit
        )
    return rows


def collect_distinct_days(rows: DataFrame, date_column: Column) -> list[date]:
    """Collect the sorted distinct non-null dates. The result size is bounded by the date range, not the row count."""
    return sorted(
        day
        for (day,) in rows.select(date_column).distinct().collect()
        if day is not None
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

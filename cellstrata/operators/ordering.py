"""Global row numbers, running totals and forward fills without a single-partition window.

Rows are range-partitioned, sorted and staged, which freezes the sampled range bounds. Each range then
needs only one summary value from the preceding ranges, so just one row per range is collected. The sort
order should end with a unique column, so that hot keys can be split across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellstrata.operators.joins import with_totals
from cellstrata.operators.staging import stage

# monotonically_increasing_id holds the position within the partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
_SAMPLES_PER_RANGE = 50
_MIN_ROWS_PER_RANGE = 10_000


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_column``, ascending by ``order_by`` with nulls last."""
    partitioned_df, range_count = _sort_into_ranges(df, order_by)
    row_number = (
        _compute_range_offsets(partitioned_df, range_count, F.lit(1))
        + F.col("_position")
        + start
    )
    return partitioned_df.withColumn(output_column, row_number).drop(
        "_range", "_position"
    )


def number_staged_rows(
    df: DataFrame,
    row_count: int,
    order_by: Sequence[str],
    output_column: str,
    start: int = 1,
) -> DataFrame:
    """Like :func:`number_rows`, but skips staging for input that is cheap to rescan. ``row_count`` may be approximate.

    Range bounds and per-range counts are computed from the ``order_by`` columns alone, which must form a unique
    key. The full rows are then sorted and numbered lazily, when the result is read.
    """
    spark = df.sparkSession
    range_count = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // _MIN_ROWS_PER_RANGE + 1,
    )
    sort_key = F.struct(
        *(
            field
            for column in order_by
            for field in (F.isnull(column).alias(f"_no_{column}"), column)
        )
    )
    keyed_df = df.withColumns({"_key": sort_key, "_range": F.lit(0)})
    if range_count > 1:
        sample_df = keyed_df.where(
            F.pmod(F.xxhash64("_key"), row_count // (range_count * _SAMPLES_PER_RANGE))
            == 0
        )
        sorted_keys_df = sample_df.agg(
            F.sort_array(F.collect_list("_key")).alias("keys")
        )
        bounds_expr = f"transform(sequence(0, {range_count - 1}), n -> get(keys, int(size(keys) / {range_count} * n)))"
        keyed_df = with_totals(
            keyed_df,
            spark.createDataFrame(
                sorted_keys_df.selectExpr(f"{bounds_expr} AS _starts").toArrow()
            ),
        )
        for step in (
            1 << power for power in reversed(range((range_count - 1).bit_length()))
        ):
            keyed_df = keyed_df.withColumn(
                "_range",
                F.expr(
                    f"_range + if(get(_starts, _range + {step}) <= _key, {step}, 0)"
                ),
            )
    range_offset = _compute_range_offsets(keyed_df, range_count, F.lit(1))
    partitioned_df = keyed_df.select(*df.columns, "_range").repartitionById(
        range_count, "_range"
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*map(F.asc_nulls_last, order_by))
    )
    return partitioned_df.withColumn(
        output_column, range_offset + local_row_number + (start - 1)
    ).drop("_range")


def with_preceding_sum(
    df: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column``, the sum of the integer ``value_column`` over all preceding rows (exclusive prefix sum)."""
    partitioned_df, range_count = _sort_into_ranges(df, order_by)
    local_sum = F.coalesce(F.sum(value_column).over(_preceding_rows_window()), F.lit(0))
    prefix_sum = (
        _compute_range_offsets(partitioned_df, range_count, F.col(value_column))
        + local_sum
    )
    return (
        partitioned_df.repartitionById(range_count, "_range")
        .withColumn(output_column, prefix_sum)
        .drop("_range", "_position")
    )


def with_global_rank(
    subset_df: DataFrame,
    full_df: DataFrame,
    id_column: str,
    output_column: str,
    start: int = 1,
) -> DataFrame:
    """Add ``output_column`` to a small subset: the rank of each unique integer id in ``full_df``, from ``start``.

    The ids are first packed into a bitmap of 64-bit words, so only the words need sorting.
    """
    word_index = F.shiftright(id_column, 6)
    bit_mask = F.expr(f"shiftleft(1L, int({id_column} & 63))")
    bitmap_df = full_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits"), F.count("*").alias("_ids")
    )
    joined_df = subset_df.withColumn("_word", word_index).join(
        with_preceding_sum(bitmap_df, ["_word"], "_ids", "_earlier"), "_word"
    )
    rank_in_word = F.expr(f"bit_count(_bits & ~shiftleft(-1L, int({id_column} & 63)))")
    return joined_df.select(
        *subset_df.columns,
        (F.col("_earlier") + rank_in_word + start).alias(output_column),
    )


def with_last_preceding_value(
    df: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column``, the last non-null value of ``value_column`` among all preceding rows.

    This acts as ``lag`` when every row has a value, and as an as-of join when only some do. To apply it per
    key, put the key first in ``order_by``, include it in ``value_column``, and discard values from other keys.
    """
    partitioned_df, range_count = _sort_into_ranges(df, order_by)
    seeded_df = partitioned_df.unionByName(
        _build_carry_forward_rows(partitioned_df, range_count, value_column),
        allowMissingColumns=True,
    )
    last_value = F.last(value_column, ignorenulls=True).over(_preceding_rows_window())
    return (
        seeded_df.repartitionById(range_count, "_range")
        .withColumn(output_column, last_value)
        .where(F.col("_position") >= 0)
        .drop("_range", "_position")
    )


def _sort_into_ranges(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    sort_keys = [F.asc_nulls_last(column) for column in order_by]
    position_columns = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    staged = stage(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(position_columns),
        last=F.max("_range"),
    )
    return staged.rows, (staged.totals["last"] or 0) + 1


def _preceding_rows_window() -> WindowSpec:
    return (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, range_count: int, weight: Column
) -> Column:
    if range_count == 1:
        return F.lit(0).cast("bigint")
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(range_id) or 0 for range_id in range(range_count - 1)), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")


def _build_carry_forward_rows(
    partitioned_df: DataFrame, range_count: int, value_column: str
) -> DataFrame:
    """Build a seed row to prepend to each range, holding the last non-null value from the preceding ranges."""
    last_values_df = (
        partitioned_df.where(F.isnotnull(value_column))
        .groupBy("_range")
        .agg(F.max_by(value_column, "_position").alias(value_column))
    )
    last_values = last_values_df.toArrow()
    row_by_range = {
        range_id: row for row, range_id in enumerate(last_values["_range"].to_pylist())
    }
    source_rows = list(
        accumulate(
            range(range_count - 1),
            lambda acc, range_id: row_by_range.get(range_id, acc),
            initial=-1,
        )
    )
    target_ranges = [
        range_id for range_id, source_row in enumerate(source_rows) if source_row >= 0
    ]
    values = last_values[value_column].take(
        pa.array([source_rows[range_id] for range_id in target_ranges], pa.int32())
    )
    seed_table = pa.table(
        {"_range": pa.array(target_ranges, pa.int32()), value_column: values}
    )
    return partitioned_df.sparkSession.createDataFrame(
        seed_table, last_values_df.schema
    ).withColumn("_position", F.lit(-1))

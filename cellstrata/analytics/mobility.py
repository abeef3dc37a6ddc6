"""Mobility analytics: handovers between towers and attribution of test calls to towers.

Both need each phone's rows in time order. Logs can be heavily skewed towards one phone, so ordering
uses range partitions of the whole table instead of a window partitioned by phone.

``tiebreak`` names the unique column that orders logs with equal timestamps. ``line_id`` gives the same
order as ``silver_row_id`` and avoids the cost of assigning row IDs to the logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.numbers import decimal_sums, rounded_mean
from cellstrata.functions.times import local_day
from cellstrata.gold.coverage import get_serving_towers, with_nearest_tower
from cellstrata.operators.grouping import union_all
from cellstrata.operators.ordering import with_last_preceding_value
from cellstrata.operators.staging import stage


def with_previous_log(
    logs: DataFrame, order_by: Sequence[str], columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a struct with ``columns`` from the previous log of the same phone and day, ordered by ``order_by``."""
    readings = logs.dropna(subset="phone_number").withColumn(
        "_reading", _reading("timestamp_log", columns)
    )
    lagged = with_last_preceding_value(
        readings, ["phone_number", *order_by], "_reading", output_column
    )
    return lagged.withColumn(
        output_column, _values_if_same_phone_day(output_column, "timestamp_log")
    ).drop("_reading")


def compute_handovers(
    logs: DataFrame, towers: DataFrame, tiebreak: str = "silver_row_id"
) -> DataFrame:
    """Aggregate handovers, distinct phones and pre-handover distance and RSRP per day and ordered tower pair."""
    handover_columns = ["tower_row_id", "distance_m", "rsrp"]
    tower_logs = with_nearest_tower(logs, get_serving_towers(towers))
    tower_logs = stage(
        tower_logs.select("phone_number", "timestamp_log", tiebreak, *handover_columns)
    ).rows
    lagged = with_previous_log(
        tower_logs, ["timestamp_log", tiebreak], handover_columns, "previous"
    )
    return (
        lagged.where("previous.tower_row_id != tower_row_id")
        .groupBy(
            local_day("timestamp_log").alias("log_day"),
            F.col("previous.tower_row_id").alias("from_tower_row_id"),
            F.col("tower_row_id").alias("to_tower_row_id"),
        )
        .agg(
            F.count("*").alias("handover_count"),
            F.count_distinct("phone_number").alias("phone_count"),
            F.avg("previous.distance_m").alias("mean_leaving_distance_m"),
            F.avg("previous.rsrp").alias("mean_leaving_rsrp"),
        )
    )


def compute_call_drop_rates(
    logs: DataFrame,
    call_tests: DataFrame,
    towers: DataFrame,
    tiebreak: str = "silver_row_id",
) -> DataFrame:
    """Compute the test call drop rate and the mean site distance of dropped calls per tower and day.

    Each test takes its phone's most recent logged position on the same day. The nearest-tower lookup
    runs only on those positions.
    """
    positions = logs.select(
        "phone_number",
        F.col("timestamp_log").alias("time"),
        tiebreak,
        _reading("timestamp_log", ["latitude", "longitude"]).alias("position"),
    )
    calls = call_tests.selectExpr(
        "phone_number",
        "date_of_test AS time",
        "NOT result AS dropped",
        "distance_from_site_m",
    )
    # Tests have a null tiebreak and nulls sort last, so they follow logs with the same timestamp.
    timeline = union_all([positions, calls]).dropna(subset="phone_number")
    located_calls = with_last_preceding_value(
        timeline, ["phone_number", "time", tiebreak], "position", "last"
    ).where(F.isnull(tiebreak))
    located_calls = located_calls.withColumn(
        "last", _values_if_same_phone_day("last", "time")
    ).dropna(subset="last")
    located_calls = stage(
        located_calls.select(
            local_day("time").alias("test_day"),
            "dropped",
            "distance_from_site_m",
            "last.*",
        )
    ).rows

    drop_count = F.count_if("dropped")
    test_count = F.count("*")
    drop_distance_sums = decimal_sums(
        F.when(F.col("dropped"), F.col("distance_from_site_m"))
    )
    return (
        with_nearest_tower(located_calls, get_serving_towers(towers))
        .groupBy("tower_row_id", "test_day")
        .agg(
            test_count.alias("test_count"),
            drop_count.alias("drop_count"),
            F.round(100 * drop_count / test_count, 2).alias("drop_rate_pct"),
            rounded_mean(drop_distance_sums).alias("avg_critical_handover_dist_m"),
        )
    )


def _phone_day_key(time_column: str) -> Column:
    return F.struct("phone_number", local_day(time_column).alias("day"))


def _reading(time_column: str, columns: Sequence[str]) -> Column:
    return F.struct(
        _phone_day_key(time_column).alias("owner"), F.struct(*columns).alias("values")
    )


def _values_if_same_phone_day(reading_column: str, time_column: str) -> Column:
    return F.when(
        F.col(f"{reading_column}.owner") == _phone_day_key(time_column),
        F.col(f"{reading_column}.values"),
    )

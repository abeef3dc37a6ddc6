"""Prepare measurement campaign data: relocate logs, replicate them over time and simulate storm effects."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.district import STORM, BoundingBox, Period
from cellstrata.functions.geo import is_east
from cellstrata.functions.numbers import parse_number
from cellstrata.functions.times import (
    local_day,
    timestamp_ntz_literal,
    parse_local_time,
)
from cellstrata.operators.joins import with_totals

# Simulated storm effects: signal loss and stationary phones in the east, congestion in the west.
RSRP_LOSS_DB = 35
RSRQ_LOSS_DB = 15
STATIONARY_SPEED = "0.0 km/h"
CONGESTED_DOWNLINK = "1.5 Mbps"
CONGESTED_UPLINK = "0.2 Mbps"


def relocate(
    logs: DataFrame, area: BoundingBox, offset: tuple[float, float], start: datetime
) -> DataFrame:
    """Add coordinates min-max scaled to ``area``, coordinates translated by ``offset`` degrees north and
    east, and timestamps shifted so that the earliest log is at ``start``."""
    bounds = logs.agg(
        F.struct(F.min("latitude").alias("low"), F.max("latitude").alias("high")).alias(
            "latitudes"
        ),
        F.struct(
            F.min("longitude").alias("low"), F.max("longitude").alias("high")
        ).alias("longitudes"),
        F.min("timestamp_log").alias("earliest"),
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return with_totals(logs, bounds).select(
        *logs.columns,
        _min_max_scale(latitude, F.col("latitudes"), area.south, area.north).alias(
            "scaled_latitude"
        ),
        _min_max_scale(longitude, F.col("longitudes"), area.west, area.east).alias(
            "scaled_longitude"
        ),
        (latitude + offset[0]).alias("moved_latitude"),
        (longitude + offset[1]).alias("moved_longitude"),
        (
            timestamp_ntz_literal(start) + (F.col("timestamp_log") - F.col("earliest"))
        ).alias("shifted_time"),
    )


def repeat(
    logs: DataFrame, interval: timedelta, num_copies: int, end: datetime
) -> DataFrame:
    """Replicate each log at a fixed ``interval`` through ``end``, with a zero-based index in ``copy``."""
    repeated = logs.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
    )
    shifted = repeated.withColumn(
        "timestamp_log", F.col("timestamp_log") + F.lit(interval) * F.col("copy")
    )
    return shifted.where(F.col("timestamp_log") <= timestamp_ntz_literal(end))


def apply_storm(lines: DataFrame, storm: Period = STORM) -> DataFrame:
    """Apply storm effects to raw logs within the storm period and label their ``side`` as east or west."""
    in_storm = storm.contains(parse_local_time("timestamp_log").cast("date"))
    in_east, in_west = F.col("_east"), ~F.col("_east")
    updates = {
        "rsrp": F.when(in_east, _attenuate_reading("rsrp", RSRP_LOSS_DB, " dBm")),
        "rsrq": F.when(in_east, _attenuate_reading("rsrq", RSRQ_LOSS_DB, " dB")),
        "velocity_kmh": F.when(in_east, STATIONARY_SPEED),
        "downlink_mbps": F.when(in_west, CONGESTED_DOWNLINK),
        "uplink_mbps": F.when(in_west, CONGESTED_UPLINK),
    }
    return (
        lines.withColumn("_east", F.when(in_storm, is_east(parse_number("longitude"))))
        .withColumns(
            {name: F.coalesce(update, name) for name, update in updates.items()}
        )
        .withColumn("side", F.when(in_east, "east").when(in_west, "west"))
        .drop("_east")
    )


def flag_affected_customers(
    customers: DataFrame, logs: DataFrame, storm: Period = STORM
) -> DataFrame:
    """Add an ``affected`` flag for customers whose phone was logged in the east during the storm."""
    affected_logs = logs.where(
        storm.contains(local_day("timestamp_log")) & is_east(F.col("longitude"))
    )
    affected_phones = (
        affected_logs.select("phone_number")
        .distinct()
        .withColumn("affected", F.lit(True))
    )
    return customers.join(affected_phones, "phone_number", "left").fillna(
        {"affected": False}
    )


def add_support_calls(
    customers: DataFrame, logs: DataFrame, extra_calls: int, storm: Period = STORM
) -> DataFrame:
    """Flag customers logged in the east during the storm as ``affected`` and increase their support call count."""
    flagged = flag_affected_customers(customers, logs, storm)
    increment = F.when(F.col("affected"), extra_calls).otherwise(0)
    return flagged.withColumn(
        "custserv_calls", F.col("custserv_calls").cast("bigint") + increment
    )


def _min_max_scale(
    value: Column, bounds: Column, target_min: float, target_max: float
) -> Column:
    return target_min + F.try_divide(
        value - bounds["low"], bounds["high"] - bounds["low"]
    ) * (target_max - target_min)


def _attenuate_reading(column: str, loss_db: int, unit: str) -> Column:
    """Subtract ``loss_db`` from an integer suffixed with exactly ``unit``, keeping the unit. Other text becomes null."""
    level = F.regexp_extract(column, rf"^([+-]?\d{{1,9}}){unit}\z", 1).try_cast(
        "bigint"
    )
    return F.concat((level - loss_db).cast("string"), F.lit(unit))

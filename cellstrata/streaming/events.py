"""Decode, validate and aggregate network events. Shared by streaming and batch jobs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.numbers import clip
from cellstrata.functions.technology import EVENT_TECHNOLOGY
from cellstrata.functions.text import trim_whitespace
from cellstrata.functions.times import parse_instant, utc_hour
from cellstrata.operators.evaluation import with_column_once
from cellstrata.operators.grouping import deduplicate_by_rank

# The payload fields and their numeric subset.
FIELDS = (
    "event_id",
    "phone_number",
    "device_id",
    "network_type",
    "rsrp",
    "sinr",
    "latitude",
    "longitude",
    "event_time",
)
MEASUREMENT_FIELDS = ("rsrp", "sinr", "latitude", "longitude")

VALID_PHONE_PATTERN = r"^9[0-9]{8}\z"
CLIP_BOUNDS = {"rsrp": (-140, -60), "sinr": (-20, 40)}
POOR_SIGNAL_BELOW_DBM = -110

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``readable`` and the nine fields, which are null unless it is a single JSON object.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect that, the
    payload is wrapped in an array with a sentinel holding its hash, and is accepted only if the sentinel
    is parsed as the second element. Measurements are parsed as variants, so a string in a numeric
    field does not affect the other fields.
    """
    schema = ", ".join(
        f"{name}: {'variant' if name in MEASUREMENT_FIELDS else 'string'}"
        for name in FIELDS
    )
    wrapped = F.expr(
        """concat('[', payload, ',{"event_id":"', xxhash64(payload), '"}]')"""
    )
    pair = F.from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON)
    field_exprs = [
        (
            f"try_cast(to_json(pair[0].{name}) AS double) AS {name}"
            if name in MEASUREMENT_FIELDS
            else f"pair[0].{name} AS {name}"
        )
        for name in FIELDS
    ]
    is_readable = (
        "get(pair, 0) IS NOT NULL AND get(pair, 1).event_id = string(xxhash64(payload))"
    )
    event = F.expr(f"if({is_readable}, struct({', '.join(field_exprs)}), NULL)")
    passthrough_columns = [column for column in messages.columns if column != "payload"]
    parsed = with_column_once(messages.withColumn("pair", pair), "event", event)
    return parsed.selectExpr(
        *passthrough_columns, "event IS NOT NULL AS readable", "event.*"
    )


def filter_messages_with_id(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with an event id, leaving the timestamp unparsed in ``event_time_raw``."""
    return (
        decode(messages)
        .dropna(subset="event_id")
        .withColumnRenamed("event_time", "event_time_raw")
    )


def deduplicate_events(raw_events: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the most recently ingested record for each event id."""
    return deduplicate_by_rank(
        raw_events, ["event_id"], "ingestion_timestamp", "ingest_batch_id", **aggregates
    )


def normalise(events: DataFrame) -> DataFrame:
    """Trim, classify and clip the fields, and parse ``event_time_raw`` into ``event_time``."""
    measurements = {name: F.nanvl(name, F.lit(None)) for name in MEASUREMENT_FIELDS}
    clipped = {
        name: clip(measurements[name], *bounds) for name, bounds in CLIP_BOUNDS.items()
    }
    string_columns = {
        "phone_number": trim_whitespace("phone_number"),
        "device_id": trim_whitespace("device_id"),
        "network_type": EVENT_TECHNOLOGY.classify("network_type"),
    }
    parsed = with_column_once(events, "event_time", parse_instant("event_time_raw"))
    return parsed.withColumns(measurements | clipped | string_columns).drop(
        "event_time_raw"
    )


def get_rejection_conditions() -> dict[str, Column]:
    """Return the conditions that reject a normalised event, keyed by reason. They never evaluate to null."""
    return {
        "bad_phone": ~F.coalesce(
            F.col("phone_number").rlike(VALID_PHONE_PATTERN), F.lit(False)
        ),
        "bad_time": F.isnull("event_time"),
        "no_position": F.isnull("latitude") | F.isnull("longitude"),
        "no_rsrp": F.isnull("rsrp"),
    }


def is_rejected() -> Column:
    return reduce(or_, get_rejection_conditions().values())


def accepted(events: DataFrame) -> DataFrame:
    """Normalise events and keep those that pass validation."""
    return normalise(events).where(~is_rejected())


def clean(raw_events: DataFrame) -> DataFrame:
    """Deduplicate, then validate. An event is dropped if its latest record is invalid, even if an older one is valid."""
    return accepted(deduplicate_events(raw_events)).selectExpr(
        *FIELDS, "ingestion_timestamp AS ingested_at"
    )


def poor_signal_count() -> Column:
    """Return an aggregate expression that counts events with a poor signal."""
    return F.count_if(F.col("rsrp") < POOR_SIGNAL_BELOW_DBM).alias("poor_signal_count")


def hourly(events: DataFrame) -> DataFrame:
    """Aggregate event counts and mean signal by UTC hour and network type."""
    return events.groupBy(
        utc_hour("event_time").alias("bucket_hour"), "network_type"
    ).agg(
        F.count("*").alias("event_count"),
        F.avg("rsrp").alias("avg_rsrp"),
        F.avg("sinr").alias("avg_sinr"),
        poor_signal_count(),
    )

"""Live aggregates of the topic for the operations centre, updated with each micro-batch.

In this module, a duplicate is a message that matches an earlier one in all nine fields. Each ``update``
function processes the available data and stops; the next call resumes from the checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.times import to_micros, utc_hour
from cellstrata.operators.joins import filter_new_rows
from cellstrata.operators.nearest import SiteFinder
from cellstrata.operators.staging import stage
from cellstrata.sources.streams import process_available_batches, state_on_disk
from cellstrata.streaming import events
from cellstrata.warehouse.store import Warehouse, stage_by_period
from cellstrata.warehouse.tables import Table

ALLOWED_LATENESS = timedelta(days=7)

# Partial aggregates per batch and hour. The hourly table is recomputed from them, so replays are idempotent.
HOURLY_INCREMENTS = Table(
    "silver",
    "live_hourly_increments",
    """bucket_hour timestamp, network_type string, batch_id bigint, event_count bigint, rsrp_sum double,
    sinr_sum double, sinr_count bigint, poor_signal_count bigint, newest_event timestamp""",
    key=("bucket_hour", "network_type", "batch_id"),
    by_day_of="bucket_hour",
)
HOURLY = Table(
    "gold",
    "live_hourly",
    """bucket_hour timestamp, network_type string, event_count bigint, avg_rsrp double, avg_sinr double,
    poor_signal_count bigint, newest_event timestamp""",
    by_day_of="bucket_hour",
)
TOWER_MATCHED_EVENTS = Table(
    "silver",
    "live_served_events",
    "fingerprint binary, event_time timestamp, batch_id bigint",
    key=("fingerprint",),
    by_day_of="event_time",
)
TOWER_INCREMENTS = Table(
    "silver",
    "live_tower_increments",
    """bucket_hour timestamp, tower_row_id bigint, batch_id bigint, cell int, event_count bigint, rsrp_sum double,
    poor_signal_count bigint""",
    key=("bucket_hour", "tower_row_id", "batch_id"),
    by_day_of="bucket_hour",
)
TOWER_HOURLY = Table(
    "gold",
    "live_tower_hourly",
    """bucket_hour timestamp, tower_row_id bigint, cell int, event_count bigint, avg_rsrp double,
    poor_signal_count bigint""",
    by_day_of="bucket_hour",
)


def update_hourly(warehouse: Warehouse, messages: DataFrame) -> None:
    """Update the hourly table with new events. Deduplication state is kept for seven days of event time."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        aggregated = _aggregate_hourly_increments(
            batch.where("first_batch = last_batch")
        ).withColumn("batch_id", F.lit(batch_id))
        increments, days = stage_by_period(HOURLY_INCREMENTS, aggregated)
        if days:
            warehouse.insert_new(HOURLY_INCREMENTS, increments, days)
            warehouse.replace_days(
                HOURLY, _totals(warehouse.read(HOURLY_INCREMENTS, days))
            )

    # Deduplicate with an aggregation, because dropDuplicates would shuffle all copies of a message to
    # one task. The extra hour of watermark delay keeps the oldest reported bucket complete.
    deduplicated = (
        _fingerprint_valid_events(messages)
        .withWatermark("event_time", f"{ALLOWED_LATENESS.days} days 1 hour")
        .withColumn("batch", F.current_timestamp())
        .groupBy("fingerprint", "event_time", "network_type", "rsrp", "sinr")
        .agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
    )
    for table in (HOURLY_INCREMENTS, HOURLY):
        warehouse.create(table)
    with state_on_disk(warehouse.spark):
        process_available_batches(
            deduplicated,
            warehouse.progress_folder(HOURLY_INCREMENTS),
            process_batch,
            mode="update",
        )


def read_recent_hours(warehouse: Warehouse) -> DataFrame:
    """Return hourly metrics for the seven days up to the latest event. No late events are dropped in this range."""
    hourly = warehouse.read(HOURLY)
    age_micros = hourly.select(
        F.unix_micros(F.max("newest_event"))
    ).scalar() - F.unix_micros("bucket_hour")
    return hourly.where(age_micros <= to_micros(ALLOWED_LATENESS)).drop("newest_event")


def update_tower_hourly(
    warehouse: Warehouse, messages: DataFrame, tower_finder: SiteFinder
) -> None:
    """Update hourly tower metrics, matching new events to towers with a finder from ``build_tower_finder``.

    Late events must always be counted, so deduplication uses a table partitioned by day, which unlike
    streaming state can grow without limit. A replayed batch ignores its own rows in that table.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        measurements = _fingerprint_valid_events(batch).select(
            "fingerprint", "event_time", "rsrp", "latitude", "longitude"
        )
        deduplicated, days = stage_by_period(
            TOWER_MATCHED_EVENTS,
            measurements.distinct().withColumn("batch_id", F.lit(batch_id)),
        )
        if not days:
            return
        existing = warehouse.read(TOWER_MATCHED_EVENTS, days).where(
            F.col("batch_id") != batch_id
        )
        new_events = stage(
            filter_new_rows(
                deduplicated.rows, deduplicated.size, existing, TOWER_MATCHED_EVENTS.key
            )
        )
        increments, days = stage_by_period(
            TOWER_INCREMENTS, _aggregate_tower_increments(tower_finder(new_events.rows))
        )
        if days:
            warehouse.insert_new(TOWER_INCREMENTS, increments, days)
            warehouse.append(TOWER_MATCHED_EVENTS, new_events.rows)
            warehouse.replace_days(
                TOWER_HOURLY,
                _aggregate_tower_totals(warehouse.read(TOWER_INCREMENTS, days)),
            )

    for table in (TOWER_MATCHED_EVENTS, TOWER_INCREMENTS, TOWER_HOURLY):
        warehouse.create(table)
    process_available_batches(
        messages, warehouse.progress_folder(TOWER_HOURLY), process_batch
    )


def _fingerprint_valid_events(messages: DataFrame) -> DataFrame:
    """Return the valid events, each with a hash of its nine fields before normalisation."""
    raw_fields = F.struct(*events.FIELDS[:-1], "event_time_raw")
    return events.accepted(
        events.filter_messages_with_id(messages).withColumn(
            "fingerprint", F.unhex(F.sha2(F.to_json(raw_fields), 256))
        )
    )


def _aggregate_hourly_increments(new_events: DataFrame) -> DataFrame:
    return new_events.groupBy(
        utc_hour("event_time").alias("bucket_hour"), "network_type"
    ).agg(
        F.count("*").alias("event_count"),
        F.sum("rsrp").alias("rsrp_sum"),
        F.sum("sinr").alias("sinr_sum"),
        F.count("sinr").alias("sinr_count"),
        events.poor_signal_count(),
        F.max("event_time").alias("newest_event"),
    )


def _totals(increments: DataFrame) -> DataFrame:
    return increments.groupBy("bucket_hour", "network_type").agg(
        F.sum("event_count").alias("event_count"),
        F.try_divide(F.sum("rsrp_sum"), F.sum("event_count")).alias("avg_rsrp"),
        F.try_divide(F.sum("sinr_sum"), F.sum("sinr_count")).alias("avg_sinr"),
        F.sum("poor_signal_count").alias("poor_signal_count"),
        F.max("newest_event").alias("newest_event"),
    )


def _aggregate_tower_increments(matched_events: DataFrame) -> DataFrame:
    return matched_events.groupBy(
        utc_hour("event_time").alias("bucket_hour"), "tower_row_id", "cell", "batch_id"
    ).agg(
        F.count("*").alias("event_count"),
        F.sum("rsrp").alias("rsrp_sum"),
        events.poor_signal_count(),
    )


def _aggregate_tower_totals(increments: DataFrame) -> DataFrame:
    return increments.groupBy("bucket_hour", "tower_row_id", "cell").agg(
        F.sum("event_count").alias("event_count"),
        F.try_divide(F.sum("rsrp_sum"), F.sum("event_count")).alias("avg_rsrp"),
        F.sum("poor_signal_count").alias("poor_signal_count"),
    )

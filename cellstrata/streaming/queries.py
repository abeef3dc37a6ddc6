"""Named queries for the event jobs. Each reads a source directory; any writes go to a scratch warehouse."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.functions.times import parse_instant
from cellstrata.gold.coverage import (
    TOWER_COLUMNS,
    get_serving_towers,
    build_tower_finder,
)
from cellstrata.operators.grouping import union_all
from cellstrata.operators.staging import create_small_dataframe, stage
from cellstrata.session import run_concurrently
from cellstrata.silver.load import read_silver
from cellstrata.silver.rules import TOWER_RULES
from cellstrata.sources.inputs import read_table
from cellstrata.sources.streams import replay_as_stream, read_table_stream
from cellstrata.streaming import checks, delivery, events, live, sync
from cellstrata.streaming.sync import Run
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import (
    CHECKPOINTS,
    EVENTS_CLEAN,
    EVENTS_HOURLY,
    EVENTS_RAW,
)

TOPIC = "network_events"
JOB_LOGS = "job_logs"

# Default runs for the named queries: early in the campaign, during the storm, and after the campaign ends.
EARLY_RUN = Run("early-run", datetime(2026, 1, 22, 0, 20, tzinfo=timezone.utc))
STORM_RUN = Run("storm-run", datetime(2026, 1, 28, 12, 20, tzinfo=timezone.utc))
CLOSING_RUN = Run("run-1", datetime(2026, 2, 5, 0, 20, tzinfo=timezone.utc))


def decode_topic_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the topic's JSON messages into nine typed fields, tolerating missing keys and malformed payloads."""
    return events.decode(
        read_table(spark, source_dir, TOPIC).select("message_id", "payload")
    )


def parse_event_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct raw event time with its parsed timestamp and row count."""
    by_raw_time = (
        _read_bronze_events(spark, source_dir)
        .dropna(subset="event_time_raw")
        .groupBy("event_time_raw")
    )
    return by_raw_time.agg(
        parse_instant("event_time_raw").alias("event_time"),
        F.count("*").alias("row_count"),
    )


def clean_network_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate, normalise and validate the bronze events."""
    return events.clean(_read_bronze_events(spark, source_dir))


def stream_topic_to_bronze(
    spark: SparkSession, source_dir: str, run: Run = CLOSING_RUN
) -> DataFrame:
    """Ingest the topic into a copy of the bronze table, inserting each new event once."""
    warehouse = _create_warehouse_with_bronze(spark, source_dir)
    sync.land_topic(warehouse, read_table_stream(spark, source_dir, TOPIC), run)
    return warehouse.read(EVENTS_RAW)


def stream_full_sync(
    spark: SparkSession, source_dir: str, run: Run = CLOSING_RUN
) -> DataFrame:
    """Run the full event pipeline on a copy of the bronze table, and return the hourly table."""
    warehouse = _create_warehouse_with_bronze(spark, source_dir)
    sync.sync(warehouse, read_table_stream(spark, source_dir, TOPIC), run)
    return warehouse.read(EVENTS_HOURLY)


def incremental_bronze_to_silver(
    spark: SparkSession, source_dir: str, run: Run = STORM_RUN
) -> DataFrame:
    """Resume the silver step from the stored watermark, and flag the newly inserted events."""
    warehouse = _create_warehouse_at_watermark(spark, source_dir)
    existing_ids = stage(
        warehouse.read(EVENTS_CLEAN).select("event_id", F.lit(False).alias("inserted"))
    ).rows
    sync.merge_clean_events(warehouse, run)
    sync.store_watermark(warehouse, run)
    return (
        warehouse.read(EVENTS_CLEAN)
        .join(existing_ids, "event_id", "left")
        .fillna({"inserted": True})
    )


def checkpoint_upsert(
    spark: SparkSession, source_dir: str, run: Run = STORM_RUN
) -> DataFrame:
    """Resume the silver step from the stored watermark, and return the updated checkpoint table."""
    warehouse = _create_warehouse_at_watermark(spark, source_dir)
    sync.merge_clean_events(warehouse, run)
    sync.store_watermark(warehouse, run)
    return warehouse.read(CHECKPOINTS)


def hourly_gold_refresh(
    spark: SparkSession,
    source_dir: str,
    first_run: Run = EARLY_RUN,
    second_run: Run = STORM_RUN,
) -> DataFrame:
    """Refresh the hourly table with the events ingested up to the first run, then again with all events."""
    warehouse = Warehouse.scratch(spark)
    cleaned = stage(clean_network_events(spark, source_dir)).rows
    in_first_run = F.col("ingested_at") <= first_run.at
    for run, condition in ((first_run, in_first_run), (second_run, ~in_first_run)):
        warehouse.append(EVENTS_CLEAN, cleaned.where(condition))
        sync.refresh_hourly(warehouse, run)
    return warehouse.read(EVENTS_HOURLY)


def stream_quality_report(
    spark: SparkSession, source_dir: str, checked_at: datetime = STORM_RUN.at
) -> DataFrame:
    """Check the event tables for duplicate ids and for recent events missing from silver."""
    bronze = _read_bronze_events(spark, source_dir)
    return checks.build_quality_report(bronze, events.clean(bronze), checked_at)


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bronze events that never reach silver, with their rejection reasons."""
    return checks.orphans(_read_bronze_events(spark, source_dir))


def event_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile ingestion delay to show whether the late-data thresholds are sufficient."""
    return checks.compute_lateness_profile(clean_network_events(spark, source_dir))


def stream_hourly_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally aggregate the topic by hour and network type, stopping after each replayed chunk."""
    warehouse = Warehouse.scratch(spark)
    for messages in replay_as_stream(
        read_table(spark, source_dir, TOPIC), "received_at"
    ):
        live.update_hourly(warehouse, messages)
    return live.read_recent_hours(warehouse)


def stream_tower_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match the topic's events to their nearest tower as they arrive, and report poor signal by hour."""
    warehouse = Warehouse.scratch(spark)
    tower_finder = build_tower_finder(
        get_serving_towers(read_silver(spark, source_dir, TOWER_RULES, TOWER_COLUMNS))
    )
    for messages in replay_as_stream(
        read_table(spark, source_dir, TOPIC), "received_at"
    ):
        live.update_tower_hourly(warehouse, messages, tower_finder)
    return warehouse.read(live.TOWER_HOURLY)


def stream_publish_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the events published per minute from the producer's log stream."""
    warehouse = Warehouse.scratch(spark)
    for job_logs in replay_as_stream(
        read_table(spark, source_dir, JOB_LOGS), "logged_at"
    ):
        delivery.update_publish_rate(warehouse, job_logs)
    return warehouse.read(delivery.PUBLISH_RATE)


def stream_lost_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the producer's log with the topic to find events that did not arrive within an hour."""
    warehouse = Warehouse.scratch(spark)
    job_logs, messages = (
        read_table_stream(spark, source_dir, name) for name in (JOB_LOGS, TOPIC)
    )
    delivery.update_published_events(warehouse, job_logs, messages)
    return warehouse.read(delivery.PUBLISHED_EVENTS)


def table_insert_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse completed table writes and their row counts from the job logs."""
    return checks.parse_completed_writes(read_table(spark, source_dir, JOB_LOGS))


def sync_audit_log(
    spark: SparkSession, source_dir: str, first_run: Run = CLOSING_RUN
) -> DataFrame:
    """Sync twice, the second time without new messages, and return the completed writes logged by each run."""
    warehouse = _create_warehouse_with_bronze(spark, source_dir)
    audits = []
    for run_number, run in enumerate(
        [first_run, Run("run-2", first_run.at + timedelta(minutes=15))], 1
    ):
        with checks.logged_writes(warehouse) as log_rows:
            sync.sync(warehouse, read_table_stream(spark, source_dir, TOPIC), run)
        writes = checks.parse_completed_writes(
            create_small_dataframe(spark, log_rows, checks.JOB_LOG_COLUMNS)
        )
        audits.append(writes.withColumn("run_no", F.lit(run_number)))
    return union_all(audits).select(
        "run_no",
        "target_table",
        "function_name",
        "operation",
        "ingest_batch_id",
        "new_rows",
        "rows_written",
    )


def quality_alert_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the event quality check's passes and alerts per day."""
    return checks.summarise_alert_history(read_table(spark, source_dir, JOB_LOGS))


def _read_bronze_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EVENTS_RAW.name)


def _create_warehouse_with_bronze(spark: SparkSession, source_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(EVENTS_RAW, _read_bronze_events(spark, source_dir))
    return warehouse


def _create_warehouse_at_watermark(spark: SparkSession, source_dir: str) -> Warehouse:
    """Create a scratch warehouse with copies of bronze and the checkpoints, and silver as of the stored watermark."""
    warehouse = Warehouse.scratch(spark)
    bronze = _read_bronze_events(spark, source_dir)
    checkpoints = read_table(spark, source_dir, CHECKPOINTS.name)
    watermark = (
        checkpoints.where(F.col("job_name") == sync.JOB_NAME)
        .select(F.max("last_silver_watermark"))
        .scalar()
    )
    run_concurrently(
        spark,
        lambda: warehouse.replace(EVENTS_RAW, bronze),
        lambda: warehouse.replace(CHECKPOINTS, checkpoints),
        lambda: warehouse.replace(
            EVENTS_CLEAN,
            events.clean(bronze.where(F.col("ingestion_timestamp") <= watermark)),
        ),
    )
    return warehouse

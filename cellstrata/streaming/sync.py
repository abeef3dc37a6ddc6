"""The scheduled event sync: topic to bronze to silver to hourly gold.

Each step is idempotent and can run on its own. Bronze and silver are insert-only and skip existing event
ids, and gold is recomputed from silver, so a run that was interrupted between two writes is safe to retry.
Each step logs its write as ``key=value`` fields, once on start and once on completion.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.errors import MissingInputError
from cellstrata.functions.times import EPOCH, as_utc, from_epoch_micros
from cellstrata.operators.grouping import deduplicate_by_rank
from cellstrata.operators.staging import create_small_dataframe, stage, staging_scope
from cellstrata.session import run_concurrently
from cellstrata.sources.streams import process_available_batches
from cellstrata.streaming import events
from cellstrata.streaming.ledger import Ledger
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import (
    CHECKPOINTS,
    EVENT_TABLES,
    EVENTS_CLEAN,
    EVENTS_HOURLY,
    EVENTS_RAW,
    Table,
)

# The operations dashboard depends on these lines, so they are logged regardless of other loggers' levels.
write_log = logging.getLogger("cellstrata.sync_writes")
write_log.setLevel(logging.INFO)

LAYERS = ("bronze", "silver", "gold")

# The silver step's key in the checkpoint table.
JOB_NAME = "bronze_to_silver_network_events"
# How far before its watermark the silver step reads, and how far back gold is recomputed.
LOOKBACK = timedelta(hours=1)
REFRESH_WINDOW = timedelta(days=7)

SYNC_AUDIT = Table(
    "audit",
    "sync_runs",
    """run_name string, run_at timestamp, stage string, rows_read bigint, rows_offered bigint,
    rows_before bigint, rows_deleted bigint, rows_inserted bigint, rows_after bigint""",
)


class Run(NamedTuple):
    """The name and timestamp of a sync run. A retry reuses both."""

    name: str
    at: datetime


class StageCounts(NamedTuple):
    """Row counts for one step: source rows, insert candidates, and changes to the target table."""

    read: int
    offered: int
    before: int
    deleted: int
    inserted: int

    @property
    def after(self) -> int:
        return self.before - self.deleted + self.inserted


def sync(
    warehouse: Warehouse,
    messages: DataFrame | None,
    run: Run,
    layers: Collection[str] = LAYERS,
    before_write: Callable[[Table], None] | None = None,
) -> None:
    """Update the given layers in order. Only bronze requires the ``messages`` stream.

    ``before_write`` is called with the target table before each step. If the callback or a step
    raises, the remaining steps do not run.
    """
    if messages is None and "bronze" in layers:
        raise MissingInputError("Landing events needs a stream of messages")
    for table in EVENT_TABLES:
        warehouse.create(table)
    steps = (
        ("bronze", EVENTS_RAW, lambda: land_topic(warehouse, messages, run)),
        ("silver", EVENTS_CLEAN, lambda: merge_clean_events(warehouse, run)),
        ("silver", CHECKPOINTS, lambda: store_watermark(warehouse, run)),
        ("gold", EVENTS_HOURLY, lambda: refresh_hourly(warehouse, run)),
    )
    for layer, table, step in steps:
        if layer in layers:
            if before_write:
                before_write(table)
            step()


def land_topic(warehouse: Warehouse, messages: DataFrame, run: Run) -> StageCounts:
    """Deduplicate the raw events received since the last run, and insert those not yet in bronze.

    Keeps the record with the greatest ``event_time_raw`` string, breaking ties by highest ``message_id``.
    Do not rate-limit the stream: all duplicates in a run must be in the same micro-batch.
    """
    _log_write(warehouse, run, EVENTS_RAW, "start")
    bronze_ledger = Ledger(warehouse, EVENTS_RAW, "ingestion_timestamp")
    initial_count = bronze_ledger.rows
    read_count = candidate_count = inserted_count = 0

    def process_batch(batch: DataFrame, _: int) -> None:
        nonlocal read_count, candidate_count, inserted_count
        decoded = events.filter_messages_with_id(batch)
        deduplicated = deduplicate_by_rank(
            decoded, ["event_id"], "event_time_raw", "message_id", copies=F.count("*")
        )
        ingestion_columns = {
            "ingestion_timestamp": F.lit(as_utc(run.at)),
            "ingest_batch_id": F.lit(run.name),
        }
        staged = stage(
            deduplicated.withColumns(ingestion_columns), messages=F.sum("copies")
        )
        inserted_count += bronze_ledger.insert_new(staged)
        candidate_count += staged.size
        read_count += staged.totals["messages"] or 0

    process_available_batches(
        messages, warehouse.progress_folder(EVENTS_RAW), process_batch
    )
    return _record_stage_counts(
        warehouse,
        run,
        EVENTS_RAW,
        StageCounts(read_count, candidate_count, initial_count, 0, inserted_count),
    )


def merge_clean_events(warehouse: Warehouse, run: Run) -> StageCounts:
    """Clean the events ingested since an hour before the watermark, and insert those not yet in silver."""
    _log_write(warehouse, run, EVENTS_CLEAN, "start")
    silver_ledger = _get_silver_ledger(warehouse)
    cutoff = read_watermark(warehouse) - LOOKBACK
    raw_events = warehouse.read_since(EVENTS_RAW, cutoff.date()).where(
        F.col("ingestion_timestamp") > cutoff
    )
    with staging_scope():
        cleaned, read_count = run_concurrently(
            warehouse.spark, lambda: stage(events.clean(raw_events)), raw_events.count
        )
        initial_count = silver_ledger.rows
        # The initial load must be atomic: a watermark derived from a partial load would skip the remaining rows.
        inserted_count = (
            silver_ledger.insert_new(cleaned)
            if initial_count
            else silver_ledger.fill(cleaned.rows)
        )
    return _record_stage_counts(
        warehouse,
        run,
        EVENTS_CLEAN,
        StageCounts(read_count, cleaned.size, initial_count, 0, inserted_count),
    )


def read_watermark(warehouse: Warehouse) -> datetime:
    """Return the stored watermark, falling back to the latest ingestion time in silver, then to the epoch."""
    warehouse.create(CHECKPOINTS)
    job_checkpoint = warehouse.read(CHECKPOINTS).where(F.col("job_name") == JOB_NAME)
    return _latest(job_checkpoint, "last_silver_watermark") or _get_silver_watermark(
        warehouse
    )


def store_watermark(warehouse: Warehouse, run: Run) -> None:
    """Advance the checkpoint to the latest ingestion time in silver. Call this only after a successful merge."""
    row = (JOB_NAME, _get_silver_watermark(warehouse), as_utc(run.at))
    warehouse.upsert(
        CHECKPOINTS, create_small_dataframe(warehouse.spark, [row], CHECKPOINTS.ddl)
    )


def refresh_hourly(warehouse: Warehouse, run: Run) -> StageCounts:
    """Recompute all hourly buckets from seven days before the run's hour onward, to include late events.

    The window starts on an hour boundary, so its oldest bucket is always complete. Earlier hours of that
    day are carried over, because the write overwrites whole daily partitions.
    """
    _log_write(warehouse, run, EVENTS_HOURLY, "start")
    warehouse.create(EVENTS_HOURLY)
    start = as_utc(run.at).replace(minute=0, second=0, microsecond=0) - REFRESH_WINDOW
    in_window = F.col("bucket_hour") >= start
    recent_events = warehouse.read_since(EVENTS_CLEAN, start.date()).where(
        F.col("event_time") >= start
    )
    hourly = events.hourly(recent_events).withColumn(
        "updated_at", F.lit(as_utc(run.at))
    )

    with staging_scope():
        staged, (initial_count, deleted_count) = run_concurrently(
            warehouse.spark,
            lambda: stage(hourly, events=F.sum("event_count")),
            warehouse.read(EVENTS_HOURLY)
            .agg(F.count("*"), F.count_if(in_window))
            .first,
        )
        unchanged = warehouse.read(EVENTS_HOURLY, [start.date()]).where(~in_window)
        days = warehouse.days(EVENTS_HOURLY, since=start.date())
        warehouse.replace_days(EVENTS_HOURLY, staged.rows.unionByName(unchanged), days)
    counts = StageCounts(
        staged.totals["events"] or 0,
        staged.size,
        initial_count,
        deleted_count,
        staged.size,
    )
    return _record_stage_counts(warehouse, run, EVENTS_HOURLY, counts)


def _get_silver_ledger(warehouse: Warehouse) -> Ledger:
    return Ledger(warehouse, EVENTS_CLEAN, "ingested_at")


def _get_silver_watermark(warehouse: Warehouse) -> datetime:
    return _get_silver_ledger(warehouse).latest or EPOCH


def _latest(df: DataFrame, column: str) -> datetime | None:
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else from_epoch_micros(micros)


def _record_stage_counts(
    warehouse: Warehouse, run: Run, table: Table, counts: StageCounts
) -> StageCounts:
    row = (run.name, as_utc(run.at), table.layer, *counts, counts.after)
    warehouse.append(
        SYNC_AUDIT, create_small_dataframe(warehouse.spark, [row], SYNC_AUDIT.ddl)
    )
    metrics = {
        "source_rows": counts.read,
        "new_rows": counts.inserted,
        "rows_inserted": counts.inserted,
    }
    _log_write(
        warehouse,
        run,
        table,
        "complete",
        **metrics,
        rows_deleted=counts.deleted,
        total_rows=counts.after,
    )
    return counts


def _log_write(
    warehouse: Warehouse, run: Run, table: Table, phase: str, **metrics: int
) -> None:
    step = {
        EVENTS_RAW: land_topic,
        EVENTS_CLEAN: merge_clean_events,
        EVENTS_HOURLY: refresh_hourly,
    }[table]
    operation = "INSERT" if table is EVENTS_HOURLY else "MERGE"
    fields = {
        "function": step.__name__,
        "phase": phase,
        "target_table": table,
        "operation": operation,
    }
    batch_fields = {"ingest_batch_id": run.name} if table is EVENTS_RAW else {}
    message = " ".join(
        f"{key}={value}" for key, value in (fields | batch_fields | metrics).items()
    )
    write_log.info("table_insert %s", message, extra={"warehouse": warehouse.root})

"""Health checks for the event pipeline: duplicate ids, orphaned events, lateness and job log analysis."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.times import as_utc, to_micros, utc_day
from cellstrata.operators.grouping import union_all
from cellstrata.streaming import events
from cellstrata.streaming.sync import write_log
from cellstrata.warehouse.store import Warehouse

ORPHAN_WINDOW = timedelta(hours=24)
JOB_LOG_COLUMNS = (
    "logged_at timestamp, module_name string, log_level string, log_text string"
)

# Allowed lateness for the silver step, the churn mart and the hourly table, shortest first.
LATENESS_BUCKETS = {
    "within_hour": timedelta(hours=1),
    "within_3_days": timedelta(days=3),
    "within_7_days": timedelta(days=7),
}

# Module name and message format used in the quality check's logs.
QUALITY_MODULE = "stream_quality"
VERDICT_PREFIX = "Streaming QA: "
ALERT, OK = "ALERTA", "OK"


def build_quality_report(
    bronze_df: DataFrame, silver_df: DataFrame, checked_at: datetime
) -> DataFrame:
    """Return one row with each table's duplicate count, the count of recent ids missing from silver, and a verdict."""
    is_recent = F.col("ingestion_timestamp") >= as_utc(checked_at) - ORPHAN_WINDOW
    combined_df = union_all(
        [
            bronze_df.select(
                "event_id", F.lit("bronze").alias("layer"), is_recent.alias("recent")
            ),
            silver_df.select("event_id", F.lit("silver").alias("layer")),
        ]
    )
    layers = ("bronze", "silver")
    counts_by_id_df = combined_df.groupBy("event_id").agg(
        *(F.count_if(F.col("layer") == layer).alias(layer) for layer in layers),
        F.bool_or("recent").alias("recent"),
    )
    metrics = {}
    for layer in layers:
        row_count = F.coalesce(F.sum(layer), F.lit(0))
        id_count = F.count(F.when(F.col(layer) > 0, F.col("event_id")))
        metrics |= {
            f"{layer}_rows": row_count,
            f"{layer}_ids": id_count,
            f"{layer}_duplicates": row_count - id_count,
        }
    metrics["orphans"] = F.count_if(F.col("recent") & (F.col("silver") == 0))
    report_df = counts_by_id_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return report_df.withColumn(
        "verdict",
        _verdict(F.expr("bronze_duplicates + silver_duplicates + orphans > 0")),
    )


def log_quality_report(
    bronze_df: DataFrame, silver_df: DataFrame, checked_at: datetime
) -> str:
    """Log the report in the format that :func:`summarise_alert_history` parses, and return its verdict."""
    metrics = build_quality_report(bronze_df, silver_df, checked_at).first().asDict()
    verdict = metrics.pop("verdict")
    level = logging.WARNING if verdict == ALERT else logging.INFO
    logging.getLogger(f"cellstrata.{QUALITY_MODULE}").log(
        level, "%s%s %s", VERDICT_PREFIX, verdict, metrics
    )
    return verdict


def orphans(bronze_df: DataFrame) -> DataFrame:
    """Return the bronze events whose latest record fails validation, with the rejection reasons."""
    latest_df = events.normalise(
        events.deduplicate_events(bronze_df, copies=F.count("*"))
    )
    reasons = (
        condition.alias(name)
        for name, condition in events.get_rejection_conditions().items()
    )
    return latest_df.where(events.is_rejected()).select(
        "event_id", "copies", "ingestion_timestamp", *reasons
    )


def compute_lateness_profile(silver_df: DataFrame) -> DataFrame:
    """Return the event count and maximum lateness per ingestion day and lateness bucket."""
    lateness = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    bucket = F.when(lateness < 0, "ahead")
    for name, threshold in LATENESS_BUCKETS.items():
        bucket = bucket.when(lateness <= to_micros(threshold), name)
    return silver_df.groupBy(
        utc_day("ingested_at").alias("ingest_day"),
        bucket.otherwise("beyond").alias("band"),
    ).agg(
        F.count("*").alias("event_count"),
        F.unix_seconds(F.timestamp_micros(F.max(lateness))).alias("max_lateness_s"),
    )


@contextmanager
def logged_writes(warehouse: Warehouse) -> Iterator[list[tuple]]:
    """Capture this warehouse's sync write logs within the context, as rows matching ``JOB_LOG_COLUMNS``."""
    log_rows: list[tuple] = []

    def capture_record(record: logging.LogRecord) -> bool:
        if record.warehouse == warehouse.root:
            logged_at = datetime.fromtimestamp(record.created, timezone.utc)
            log_rows.append(
                (logged_at, record.name, record.levelname, record.getMessage())
            )
        return True

    write_log.addFilter(capture_record)
    try:
        yield log_rows
    finally:
        write_log.removeFilter(capture_record)


def parse_completed_writes(job_logs_df: DataFrame) -> DataFrame:
    """Parse completed table writes from the ``key=value`` fields in the job logs."""
    log_text = F.col("log_text")
    return job_logs_df.where(
        log_text.contains("table_insert") & log_text.contains("phase=complete")
    ).select(
        "logged_at",
        "module_name",
        _extract_field("function").alias("function_name"),
        *(
            _extract_field(key).alias(key)
            for key in ("target_table", "operation", "ingest_batch_id")
        ),
        _extract_count_field("new_rows").alias("new_rows"),
        F.coalesce(
            _extract_count_field("rows_inserted"), _extract_count_field("rows_affected")
        ).alias("rows_written"),
    )


def summarise_alert_history(job_logs_df: DataFrame) -> DataFrame:
    """Return the quality check's pass count, alert count, last alert time and last verdict for each day."""
    log_text = F.col("log_text")
    is_alert = F.col("alert")
    outcome = F.when(log_text.contains(VERDICT_PREFIX + ALERT), True).when(
        log_text.contains(VERDICT_PREFIX + OK), False
    )
    checks_df = (
        job_logs_df.where(F.col("module_name") == QUALITY_MODULE)
        .withColumn("alert", outcome)
        .dropna(subset="alert")
    )
    return checks_df.groupBy(utc_day("logged_at").alias("log_day")).agg(
        F.count_if(~is_alert).alias("ok_count"),
        F.count_if(is_alert).alias("alert_count"),
        F.max(F.when(is_alert, F.col("logged_at"))).alias("last_alert_at"),
        _verdict(F.max(F.struct("logged_at", "alert"))["alert"]).alias("last_verdict"),
    )


def _verdict(is_alert: Column) -> Column:
    return F.when(is_alert, ALERT).otherwise(OK)


def _extract_field(key: str) -> Column:
    return F.get(F.regexp_extract_all("log_text", F.lit(f"(?:^| ){key}=([^ ]*)"), 1), 0)


def _extract_count_field(key: str) -> Column:
    return F.regexp_extract(_extract_field(key), r"^\d{1,18}\z", 0).try_cast("bigint")

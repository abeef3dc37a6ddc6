"""Producer monitoring: publish rate and detection of lost events."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.times import to_micros
from cellstrata.operators.grouping import union_all
from cellstrata.operators.joins import lookup_join
from cellstrata.operators.ordering import with_preceding_sum
from cellstrata.operators.staging import stage
from cellstrata.sources.streams import process_available_batches
from cellstrata.streaming import events
from cellstrata.warehouse.store import Warehouse, stage_by_period
from cellstrata.warehouse.tables import Table

PRODUCER_MODULE = "producer_network_events"

# A message matches a publish if its delay is within these bounds. The negative minimum allows for clock skew.
MIN_ARRIVAL_DELAY = timedelta(minutes=-1)
MAX_ARRIVAL_DELAY = timedelta(hours=1)
_MATCH_WINDOW_HOURS = math.ceil(
    max(-MIN_ARRIVAL_DELAY, MAX_ARRIVAL_DELAY) / timedelta(hours=1)
)

PUBLISH_RATE = Table(
    "audit",
    "publish_rate",
    "minute_start timestamp, published bigint, per_second double",
    key=("minute_start",),
    by_day_of="minute_start",
)
EVENT_OBSERVATIONS = Table(
    "audit",
    "event_sightings",
    "event_id string, seen_at timestamp, is_arrival boolean, copies bigint, batch_id bigint",
    key=("event_id", "seen_at", "is_arrival", "batch_id"),
    by_day_of="seen_at",
    hourly=True,
)
PUBLISHED_EVENTS = Table(
    "audit",
    "event_sendings",
    "event_id string, sent_at timestamp, arrivals bigint, first_received_at timestamp, lost boolean",
    key=("event_id", "sent_at"),
    by_day_of="sent_at",
    hourly=True,
)


def parse_initial_publishes(job_logs: DataFrame) -> DataFrame:
    """Return the producer log lines that record a published event, excluding resends."""
    log_text = F.col("log_text")
    is_producer_log = F.col("module_name") == PRODUCER_MODULE
    return job_logs.where(
        is_producer_log
        & log_text.contains("event_sent")
        & log_text.contains("dup=False")
    )


def update_publish_rate(warehouse: Warehouse, job_logs: DataFrame) -> None:
    """Update the per-minute publish counts from new log lines.

    Late lines must always be counted, so there is no watermark. The state is one counter per minute.
    """
    minute_counts = (
        parse_initial_publishes(job_logs)
        .groupBy(F.window("logged_at", "1 minute"))
        .count()
    )
    rates = minute_counts.selectExpr(
        "window.start AS minute_start", "count AS published", "count / 60 AS per_second"
    )
    warehouse.create(PUBLISH_RATE)
    checkpoint_dir = warehouse.progress_folder(PUBLISH_RATE)
    process_available_batches(
        rates,
        checkpoint_dir,
        lambda batch, _: warehouse.upsert(PUBLISH_RATE, batch),
        mode="update",
    )


def update_published_events(
    warehouse: Warehouse, job_logs: DataFrame, messages: DataFrame
) -> None:
    """Record new publishes and arrivals, and upsert the delivery status of the affected events.

    A stream-stream join would need watermarks, which drop late rows and delay output for the latest publishes.
    Instead, a publish is marked as lost until a matching message arrives, regardless of processing order.
    Both tables are partitioned by hour, so a batch reads and rewrites only the partitions near its own rows.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("event_id", "seen_at", "is_arrival").agg(
            F.count("*").alias("copies")
        )
        staged, hours = stage_by_period(
            EVENT_OBSERVATIONS, counts.withColumn("batch_id", F.lit(batch_id))
        )
        if not hours:
            return
        warehouse.insert_new(EVENT_OBSERVATIONS, staged, hours)
        # New rows affect publishes up to one match window away, whose arrivals can be one more window away.
        candidates = warehouse.read(
            EVENT_OBSERVATIONS, _around(hours, 2 * _MATCH_WINDOW_HOURS)
        )
        observations = lookup_join(
            candidates,
            staged.rows.select("event_id").distinct(),
            ["event_id"],
            staged.size,
        )
        in_affected_hours = PUBLISHED_EVENTS.period().isin(
            _around(hours, _MATCH_WINDOW_HOURS)
        )
        warehouse.upsert(
            PUBLISHED_EVENTS, match_arrivals(observations).where(in_affected_hours)
        )

    publishes = parse_initial_publishes(job_logs).selectExpr(
        "regexp_extract(log_text, 'event_id=([^ ]*)', 1) AS event_id",
        "logged_at AS seen_at",
        "false AS is_arrival",
    )
    arrivals = events.filter_messages_with_id(messages).selectExpr(
        "event_id", "received_at AS seen_at", "true AS is_arrival"
    )
    for table in (EVENT_OBSERVATIONS, PUBLISHED_EVENTS):
        warehouse.create(table)
    process_available_batches(
        publishes.unionByName(arrivals).where("event_id != ''"),
        warehouse.progress_folder(EVENT_OBSERVATIONS),
        process_batch,
    )


def match_arrivals(observations: DataFrame) -> DataFrame:
    """Return the arrival count and first arrival time within the match window of each publish.

    Joining publishes to arrivals would be quadratic for an id that is published many times. Instead,
    the window bounds are sorted together with the arrivals, and the running arrival count at the
    two bounds gives the number of arrivals in the window and identifies the first one.
    """
    seen_at_micros = F.unix_micros("seen_at")
    # Break timestamp ties so that both bounds are inclusive: window start, then arrivals, then window end.
    bounds = [
        F.struct(
            (seen_at_micros + to_micros(offset)).alias("moment"),
            F.lit(tiebreaker).alias("turn"),
        )
        for offset, tiebreaker in ((MIN_ARRIVAL_DELAY, -1), (MAX_ARRIVAL_DELAY, 1))
    ]
    counts = observations.groupBy("event_id", "seen_at", "is_arrival").agg(
        F.sum("copies").alias("copies")
    )
    bound_rows = counts.where(~F.col("is_arrival")).select(
        "event_id", "seen_at", "is_arrival", F.inline(F.array(*bounds))
    )
    arrivals = counts.where("is_arrival").withColumns(
        {"moment": seen_at_micros, "turn": F.lit(0)}
    )
    running_counts = with_preceding_sum(
        union_all([bound_rows, arrivals]),
        ["event_id", "moment", "turn"],
        "copies",
        "earlier",
    )
    timeline = stage(running_counts, messages=F.count_if("is_arrival"))

    publishes = timeline.rows.where(~F.col("is_arrival")).groupBy(
        "event_id", F.col("seen_at").alias("sent_at")
    )
    publishes = publishes.agg(
        F.min("earlier").alias("earlier"),
        (F.max("earlier") - F.min("earlier")).alias("arrivals"),
    )
    arrival_times = timeline.rows.where("is_arrival").select("earlier", "seen_at")
    return lookup_join(
        publishes, arrival_times, ["earlier"], timeline.totals["messages"], "left"
    ).selectExpr(
        "event_id",
        "sent_at",
        "arrivals",
        "if(arrivals > 0, seen_at, NULL) AS first_received_at",
        "arrivals = 0 AS lost",
    )


def _around(hours: Iterable[int], margin: int) -> list[int]:
    return sorted(
        {hour + offset for hour in hours for offset in range(-margin, margin + 1)}
    )

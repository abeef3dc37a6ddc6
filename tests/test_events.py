"""Tests for event decoding, the scheduled sync and the streaming jobs. Malformed payloads are synthetic."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from cellstrata.errors import MissingInputError
from cellstrata.functions.times import EPOCH
from cellstrata.gold.coverage import get_serving_towers, build_tower_finder
from cellstrata.operators.staging import create_small_dataframe
from cellstrata.plain_sql import build_plain_sql
from cellstrata.silver.rules import TOWER_RULES
from cellstrata.sources.streams import to_messages, read_table_stream
from cellstrata.streaming import checks, delivery, events, live, sync
from cellstrata.streaming.queries import sync_audit_log
from cellstrata.streaming.sync import Run, StageCounts
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import (
    CHECKPOINTS,
    EVENT_TABLES,
    EVENTS_CLEAN,
    EVENTS_HOURLY,
    EVENTS_RAW,
)
from tests.builders import FileStreamSource, Topic, payload, records, silver, utc
from tests.compare import run_sql
from tests.plans import get_physical_plan

FIRST = Run("first", utc("2026-02-01 10:20"))
SECOND = Run("second", utc("2026-02-08 10:20"))


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path / "network_events.parquet")


@pytest.fixture
def crash_after(monkeypatch):
    """Simulate a process crash by making the next call to a warehouse method complete and then raise."""

    def inject_crash(method: str) -> None:
        original = getattr(Warehouse, method)

        def call_then_crash(*args):
            monkeypatch.undo()
            original(*args)
            raise SimulatedCrash

        monkeypatch.setattr(Warehouse, method, call_then_crash)

    return inject_crash


def decoded(spark, payloads, *columns):
    messages = create_small_dataframe(
        spark, [(text, text) for text in payloads], "sent string, payload string"
    )
    return {
        row[0]: row[1:] for row in records(events.decode(messages), "sent", *columns)
    }


def test_decode_rejects_anything_but_a_single_valid_json_object(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        '[{"event_id": "a"}]',
        '{"event_id": "a"',
        '{"event_id": "a"} x',
    ]
    malformed += [
        '{"event_id": "a"}{}',
        '{"event_id": "a"},{}',
        '{"event_id": "a"}]',
        '{"event_id": "a"},null]',
    ]
    malformed += [
        "{'event_id': 'a'}",
        '{"event_id": "a", "rsrp": NaN}',
        '{"event_id": "a",}',
    ]
    assert decoded(spark, malformed, "readable", "event_id") == dict.fromkeys(
        malformed, (False, None)
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        " {\n} ": (None, None),
        '{"rsrp": -90, "event_id": " \\u00e9 "}': (" é ", -90),
        '{"rsrp": "-90", "event_id": "a"}': ("a", None),
        '{"rsrp": "NaN", "event_id": 912345678}': ("912345678", None),
        '{"rsrp": {"event_id": "inner"}, "event_id": {"a" : [1, true]}}': (
            '{"a":[1,true]}',
            None,
        ),
        '{"rsrp": 1, "rsrp": true, "event_id": "a", "event_id": "b"}': ("b", None),
        '{"rsrp": -1.25e2, "Event_Id": "a", "other": {"event_id": "b"}}': (None, -125),
    }
    assert decoded(spark, expected, "readable", "event_id", "rsrp") == {
        k: (True, *v) for k, v in expected.items()
    }


def test_converts_kafka_records_to_messages(spark):
    schema = "offset bigint, partition int, timestamp timestamp, value binary"
    positions = {"é": (7, 0), "b": (7, 1), "a": (8, 0)}
    kafka_df = create_small_dataframe(
        spark,
        [
            (*position, FIRST.at, payload(event_id).encode())
            for event_id, position in positions.items()
        ],
        schema,
    )
    actual = records(
        events.decode(to_messages(kafka_df)), "message_id", "received_at", "event_id"
    )
    assert [row[1:] for row in actual] == [
        (FIRST.at, event_id) for event_id in positions
    ]


def test_landing_deduplicates_by_max_raw_time_and_reads_incrementally(
    spark, warehouse, topic, tmp_path
):
    topic.send(
        payload("a", event_time="not-a-date"),
        payload("a"),
        payload("b", rsrp=-1),
        payload("b", rsrp=-2),
    )
    topic.send(payload("b", event_time=None), payload(None), "cut")
    messages = read_table_stream(spark, str(tmp_path), "network_events")
    assert sync.land_topic(warehouse, messages, FIRST) == StageCounts(5, 2, 0, 0, 2)
    assert sync.land_topic(warehouse, messages, FIRST) == StageCounts(0, 0, 2, 0, 0)
    topic.send(payload("a", event_time="zzz"), payload("c"))
    assert sync.land_topic(warehouse, messages, SECOND) == StageCounts(2, 2, 2, 0, 1)
    assert records(
        warehouse.read(EVENTS_RAW),
        "event_id",
        "left(event_time_raw, 4)",
        "rsrp",
        "ingest_batch_id",
    ) == [
        ("a", "not-", -90, "first"),
        ("b", "2026", -2, "first"),
        ("c", "2026", -90, "second"),
    ]


@pytest.mark.parametrize("method", ["append", "replace", "upsert", "replace_days"])
def test_sync_retry_recovers_from_crash_after_write(
    spark, warehouse, topic, crash_after, method
):
    messages = topic.send(
        payload("a"),
        payload("a"),
        payload("b", rsrp=-120),
        payload("c", phone_number="123"),
    )
    crash_after(method)
    with pytest.raises(SimulatedCrash):
        sync.sync(warehouse, messages, FIRST)
    assert warehouse.read(EVENTS_HOURLY).isEmpty() == (method != "replace_days")

    sync.sync(Warehouse(spark, warehouse.root), messages, FIRST)
    assert list(warehouse.row_counts(EVENT_TABLES).values()) == [3, 1, 2, 1]
    assert records(warehouse.read(EVENTS_HOURLY)) == [
        (utc("2026-02-01 10:00"), "LTE", 2, -105, 10, 1, FIRST.at)
    ]


def test_incremental_sync_recovers_from_crash_between_table_and_id_writes(
    spark, warehouse, topic, crash_after
):
    sync.sync(warehouse, topic.send(payload("a")), FIRST, layers=["bronze"])
    crash_after("append")
    with pytest.raises(SimulatedCrash):
        sync.land_topic(warehouse, topic.send(payload("a"), payload("b")), SECOND)
    assert (
        sync.land_topic(warehouse, topic.send(payload("b"), payload("c")), SECOND).after
        == 3
    )
    assert records(warehouse.read(EVENTS_RAW), "event_id") == [("a",), ("b",), ("c",)]


def test_incremental_sync_avoids_full_scans_and_shuffling_stored_ids(
    warehouse, topic, monkeypatch, as_if_large
):
    sync.sync(warehouse, topic.send(payload("a"), payload("b")), FIRST)
    full_scans = []
    plans = []
    original_read = Warehouse.read
    original_write = DataFrameWriter.parquet

    def spy_read(self, table, days=None):
        full_scans.extend([table] if days is None else [])
        return original_read(self, table, days)

    monkeypatch.setattr(Warehouse, "read", spy_read)
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_write(writer, path),
    )
    sync.sync(warehouse, topic.send(payload("b"), payload("c")), SECOND)

    assert EVENTS_RAW not in full_scans and EVENTS_CLEAN not in full_scans
    join_matches = [
        re.search(r"ShuffledHashJoin.*?event_ids_[^\n]*", plan, re.DOTALL)
        for plan in plans
    ]
    assert [
        ("Bucketed: true" in match[0], "Exchange" in match[0])
        for match in join_matches
        if match
    ] == [(True, False)] * 2
    assert records(
        warehouse.read(sync.SYNC_AUDIT).where("run_name = 'second'"),
        "stage",
        "rows_after",
    ) == [
        ("bronze", 3),
        ("gold", 1),
        ("silver", 3),
    ]
    assert sync.read_watermark(warehouse) == SECOND.at


def test_audit_parses_sync_log_lines(spark, warehouse, topic):
    with checks.logged_writes(warehouse) as log_lines:
        sync.sync(
            warehouse,
            topic.send(payload("a"), payload("b"), payload("c", rsrp=None)),
            FIRST,
        )
    assert [re.search(r"phase=(\w+)", line[-1])[1] for line in log_lines] == [
        "start",
        "complete",
    ] * 3
    writes = checks.parse_completed_writes(
        create_small_dataframe(spark, log_lines, checks.JOB_LOG_COLUMNS)
    )
    assert records(
        writes,
        "target_table",
        "operation",
        "ingest_batch_id",
        "new_rows",
        "rows_written",
    ) == [
        ("bronze.network_events_raw", "MERGE", "first", 3, 3),
        ("gold.network_events_hourly", "INSERT", None, 1, 1),
        ("silver.network_events_clean", "MERGE", None, 2, 2),
    ]


def test_second_sync_logs_zero_new_rows(spark, awkward_dir):
    landed_count, initial_count, bucket_count = (
        run_sql(statement, awkward_dir).num_rows
        for statement in (
            build_plain_sql("stream_topic_to_bronze"),
            "FROM network_events_raw",
            build_plain_sql("stream_full_sync"),
        )
    )
    audit_rows = records(
        sync_audit_log(spark, awkward_dir),
        "run_no",
        "target_table",
        "ingest_batch_id",
        "rows_written",
    )
    bronze_write, gold_write, silver_write, *second_run_writes = (
        row[2:] for row in audit_rows
    )
    assert (bronze_write, gold_write) == (
        ("run-1", landed_count - initial_count),
        (None, bucket_count),
    ) and silver_write[1] > 0
    assert second_run_writes == [("run-2", 0), gold_write, (None, 0)]


def test_counts_events_outside_python_datetime_range(spark, warehouse, topic):
    times = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"]
    messages = topic.send(*(payload(time, event_time=time) for time in times))
    sync.sync(warehouse, messages, FIRST)
    live.update_tower_hourly(
        warehouse,
        messages,
        build_tower_finder(get_serving_towers(silver(spark, TOWER_RULES, {}))),
    )
    earliest = (-62_135_600_400, 1)
    latest = (253_402_300_800, 1)
    assert records(
        warehouse.read(EVENTS_HOURLY), "unix_seconds(bucket_hour)", "event_count"
    ) == [latest]
    assert records(
        warehouse.read(live.TOWER_HOURLY), "unix_seconds(bucket_hour)", "event_count"
    ) == [earliest, latest]


def test_watermark_falls_back_to_silver_then_epoch(spark, warehouse, topic):
    assert sync.read_watermark(warehouse) == EPOCH
    sync.sync(warehouse, topic.send(payload("a")), FIRST, layers=["bronze"])
    sync.merge_clean_events(warehouse, FIRST)
    assert (
        warehouse.read(CHECKPOINTS).isEmpty()
        and sync.read_watermark(warehouse) == FIRST.at
    )
    warehouse.replace(
        CHECKPOINTS,
        create_small_dataframe(
            spark, [(sync.JOB_NAME, utc("2026-01-05"), FIRST.at)], CHECKPOINTS.ddl
        ),
    )
    assert sync.read_watermark(warehouse) == utc("2026-01-05")


def test_landing_requires_message_stream(warehouse):
    with pytest.raises(MissingInputError):
        sync.sync(warehouse, None, FIRST)


def test_refresh_preserves_same_day_hours_before_cutoff_and_drops_empty_buckets(
    warehouse, topic
):
    times = ["2026-02-01T09:59:59", "2026-02-01T10:00", "2026-03-01"]
    sync.sync(
        warehouse,
        topic.send(*(payload(time, event_time=time) for time in times)),
        FIRST,
    )
    warehouse.replace(
        EVENTS_CLEAN,
        warehouse.read(EVENTS_CLEAN).where("event_id = '2026-02-01T10:00'"),
    )

    counts = sync.refresh_hourly(
        warehouse, Run("zoneless", datetime(2026, 2, 8, 10, 20))
    )
    assert (counts.before, counts.deleted, counts.inserted, counts.after) == (
        3,
        2,
        1,
        2,
    )
    assert records(warehouse.read(EVENTS_HOURLY), "bucket_hour", "updated_at") == [
        (utc("2026-02-01 09:00"), FIRST.at),
        (utc("2026-02-01 10:00"), SECOND.at),
    ]


def test_empty_event_tables_pass_quality_check(warehouse, caplog):
    for table in EVENT_TABLES:
        warehouse.create(table)
    tables = warehouse.read(EVENTS_RAW), warehouse.read(EVENTS_CLEAN)
    assert records(checks.build_quality_report(*tables, FIRST.at)) == [
        (0, 0, 0, 0, 0, 0, 0, "OK")
    ]
    with caplog.at_level("INFO", "cellstrata"):
        assert checks.log_quality_report(*tables, FIRST.at) == "OK"
    assert "Streaming QA: OK" in caplog.text


def test_hourly_aggregates_handle_duplicates_late_events_and_batch_replay(
    warehouse, topic, crash_after, tmp_path
):
    latest_event = payload("a", event_time="2026-02-08T10:00")
    live.update_hourly(warehouse, topic.send(latest_event, latest_event))
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))

    modified_event = payload("a", event_time="2026-02-08T10:00", rsrp=-120, sinr=None)
    at_cutoff = payload("b", event_time="2026-02-01T10:00")
    before_cutoff = payload("c", event_time="2026-02-01T09:59")
    crash_after("replace_days")
    with pytest.raises(SimulatedCrash):
        live.update_hourly(
            warehouse,
            topic.send(latest_event, modified_event, at_cutoff, before_cutoff),
        )
    live.update_hourly(
        warehouse, topic.send(at_cutoff, payload("d", event_time="2026-02-01T10:30"))
    )

    assert records(live.read_recent_hours(warehouse)) == [
        (utc("2026-02-01 10:00"), "LTE", 2, -90, 10, 0),
        (utc("2026-02-08 10:00"), "LTE", 2, -105, 10, 1),
    ]


def test_tower_hourly_counts_very_late_events_exactly_once(
    spark, warehouse, topic, crash_after
):
    tower_finder = build_tower_finder(
        get_serving_towers(
            silver(spark, TOWER_RULES, {"cell": "7"}, {"cell": "8", "lat": "41"})
        )
    )
    late_event = payload("old", event_time="2020-01-01", latitude=41)
    crash_after("append")
    with pytest.raises(SimulatedCrash):
        live.update_tower_hourly(
            warehouse, topic.send(payload("a"), late_event), tower_finder
        )
    live.update_tower_hourly(
        warehouse, topic.send(late_event, late_event.replace("D1", "D2")), tower_finder
    )
    assert records(warehouse.read(live.TOWER_HOURLY), "cell", "event_count") == [
        (7, 1),
        (8, 2),
    ]


def test_published_event_is_marked_lost_until_received(
    spark, warehouse, topic, tmp_path, crash_after
):
    job_logs = FileStreamSource(
        spark,
        tmp_path / "logs",
        "logged_at timestamp, module_name string, log_text string",
    )

    def build_producer_log(event_id):
        return (
            utc("2026-02-01 23:30"),
            delivery.PRODUCER_MODULE,
            f"event_sent event_id={event_id} dup=False",
        )

    delivery.update_published_events(
        warehouse,
        job_logs.add(build_producer_log("a")),
        topic.send(payload("b"), at="2026-02-01 23:29"),
    )
    assert records(warehouse.read(delivery.PUBLISHED_EVENTS), "event_id", "lost") == [
        ("a", True)
    ]

    topic.send(payload("a"), payload("a"), at="2026-02-02 00:30")
    crash_after("append")
    with pytest.raises(SimulatedCrash):
        delivery.update_published_events(warehouse, job_logs.stream(), topic.stream())
    delivery.update_published_events(
        warehouse,
        job_logs.add(build_producer_log("a"), build_producer_log("b")),
        topic.stream(),
    )
    assert records(
        warehouse.read(delivery.PUBLISHED_EVENTS),
        "event_id",
        "arrivals",
        "first_received_at",
        "lost",
    ) == [
        ("a", 2, utc("2026-02-02 00:30"), False),
        ("b", 1, utc("2026-02-01 23:29"), False),
    ]


def test_delivery_reconciliation_does_not_read_or_rewrite_unaffected_hours(
    spark, warehouse, topic, tmp_path, monkeypatch
):
    job_logs = FileStreamSource(
        spark,
        tmp_path / "logs",
        "logged_at timestamp, module_name string, log_text string",
    )

    def send_and_receive(event_id, timestamp):
        producer_log = (
            utc(timestamp),
            delivery.PRODUCER_MODULE,
            f"event_sent event_id={event_id} dup=False",
        )
        delivery.update_published_events(
            warehouse,
            job_logs.add(producer_log),
            topic.send(payload(event_id), at=timestamp),
        )

    def list_data_files():
        return {
            path
            for table in (delivery.EVENT_OBSERVATIONS, delivery.PUBLISHED_EVENTS)
            for path in original_read(table).inputFiles()
        }

    def spy_read(*args):
        df = original_read(*args)
        scanned_files.update(df.inputFiles())
        return df

    original_read = warehouse.read
    scanned_files = set()
    send_and_receive("a", "2026-02-01 08:30")
    morning_files = list_data_files()
    monkeypatch.setattr(warehouse, "read", spy_read)
    send_and_receive("b", "2026-02-01 15:30")
    assert (
        scanned_files
        and scanned_files.isdisjoint(morning_files)
        and morning_files < list_data_files()
    )
    assert records(original_read(delivery.PUBLISHED_EVENTS), "event_id", "lost") == [
        ("a", False),
        ("b", False),
    ]

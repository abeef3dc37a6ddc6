"""Generate source tables of edge cases: skewed keys, ties, boundary values, nulls and outlier coordinates.

All data, including the malformed strings, is synthetic and generated from a fixed seed.
"""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cellstrata.silver.rules import (
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
    CleaningRules,
)
from tests.builders import build_line_table, utc

DAYS = [date(2026, 1, day) for day in (21, 22, 27, 28, 29, 30, 31)] + [
    date(2026, 2, 1),
    date(2026, 2, 4),
]
HOT_PHONE = "900000001"
PHONES = (
    [HOT_PHONE] * 8
    + [f"9000000{n}" for n in range(10, 20)]
    + ["900000001 ", "é1", "Z", None, "", "N/A"]
)
TIME_SUFFIXES = [
    "",
    " 00:00",
    "T10:00:00",
    " 10:00:00",
    " 10:00:00.000999",
    " 10:00:00.5",
    " 17:30",
    " 23:59:59.999",
]
MISSING_VALUES = [None, "", "-", " ", "NA", "#N/A N/A", "1.#IND"]
MALFORMED_NUMBERS = ["5%", "1.234,5", "  ", "inf", "1e-05", "9" * 400, "\x015", "٣"]
EDGE_CASE_STRINGS = [
    'a;"b",c',
    " padded ",
    "línea\nnueva",
    "back\\slash\\",
    "#hash",
    "😀",
    "NULL",
    None,
]
NETWORK_TYPE_LABELS = [
    "LTE",
    " 4g",
    "5G/LTE",
    "WCDMA",
    "VoLTE",
    "voice lte",
    "HSPA+",
    "edge",
    "2",
    " 5 ",
    "wifi",
    "",
    None,
]
TOWER_POSITIONS = [
    (39.7, -8.9),
    (39.7, -8.7),
    (39.75, -8.8),
    (39.758, -8.8),
    (39.766, -8.8),
    (39.7755, -8.8),
]
TOWER_POSITIONS += [(50, 3), (39.6, -8.6)]
RUN_TIMES = [
    "2026-01-21 12:00",
    "2026-01-22 00:20",
    "2026-01-27 11:20",
    "2026-01-27 12:20",
    "2026-01-28 12:00",
]
POSITIONS = [(39.71, -8.81)] * 4 + [
    (39.75, -8.8),
    (0, 0),
    (-39.7, 171.1),
    (90, 0),
    (397.5, -8.7),
    (39.76, -8.79),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    tables = {
        LOG_RULES.name: _generate_line_table(
            rng, LOG_RULES, 700, _generate_network_log
        ),
        CALL_TEST_RULES.name: _generate_line_table(
            rng, CALL_TEST_RULES, 500, _generate_call_test
        ),
        CUSTOMER_RULES.name: _generate_line_table(
            rng, CUSTOMER_RULES, 300, _generate_customer
        ),
        TOWER_RULES.name: _generate_line_table(rng, TOWER_RULES, 300, _generate_tower),
        **_generate_event_tables(rng),
        **_generate_register_tables(rng),
    }
    for name, table in tables.items():
        shuffled = table.take(rng.sample(range(table.num_rows), table.num_rows))
        pq.write_table(shuffled, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_line_table(
    rng: Random, rules: CleaningRules, count: int, generate_record
) -> pa.Table:
    lines = []
    for _ in range(count):
        day = rng.choice(DAYS)
        file_day = day + timedelta(days=rng.choice([0] * 12 + [-1, 1, 3, 4]))
        ingested_at = utc(file_day.isoformat()) + timedelta(
            hours=rng.choice([25, 28, 28.001]), microseconds=500
        )
        line = {
            **generate_record(rng, day),
            "file_day": file_day,
            "ingested_at": ingested_at,
        }
        for column in rules.dataset.numeric:
            if (random_value := rng.random()) < 0.03:
                line[column] = rng.choice(
                    MALFORMED_NUMBERS if random_value < 0.006 else MISSING_VALUES
                )
        lines.append(line)
    return build_line_table(rules, lines + rng.sample(lines, count // 10))


def _generate_timestamp(rng: Random, day: date) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(
            [None, " NaN ", "2026-02-30", "2026-01-20 24:00", "2026-01-20 10:00Z", " "]
        )
    date_format = rng.choice(["%Y-%m-%d"] * 6 + ["%m/%d/%Y", "%d/%m/%Y", "\t%Y-%m-%d"])
    return day.strftime(date_format) + rng.choice(TIME_SUFFIXES)


def _position(rng: Random) -> tuple[float, float]:
    random_position = round(rng.uniform(39.5, 39.9), 4), round(rng.uniform(-9, -8.6), 4)
    return rng.choice([rng.choice(POSITIONS), random_position])


def _generate_network_log(rng: Random, day: date) -> dict:
    latitude, longitude = _position(rng)
    return {
        "timestamp_log": _generate_timestamp(rng, day),
        "phone_number": rng.choice(PHONES),
        "devicemodel": rng.choice(EDGE_CASE_STRINGS),
        "network_type": rng.choice(NETWORK_TYPE_LABELS),
        "rsrp": rng.choice(
            [
                "-95 dBm",
                "+007 dBm",
                "-95.01 dBm",
                "-95,02",
                "-200DBM",
                " -60 dBm",
                "1e2",
            ]
        ),
        "rsrq": rng.choice(["-9 dB", "15 dB", "-30.5 dB"]),
        "sinr": rng.choice(["3.01 dB", "3.02 dB", "-.5", "26."]),
        "downlink_mbps": rng.choice(
            ["0 Mbps", "5000 Mbps", "5000.1 Mbps", "-1 Mbps", "12.345 Mbps"]
        ),
        "velocity_kmh": rng.choice(["0.0 km/h", "+5%", "88,5 km/h"]),
        "latitude": str(latitude),
        "longitude": str(longitude),
    }


def _generate_call_test(rng: Random, day: date) -> dict:
    return {
        "date_of_test": _generate_timestamp(rng, day),
        "phone_number": rng.choice(PHONES),
        "signal_dbm": rng.choice(["-80", "-141", "-30", "0"]),
        "speed_m_s": rng.choice(["0,00", "-0,1", "12,5"]),
        "distance_from_site_m": rng.choice(["1,005", "2,675", "-3", "1234567,891"]),
        "call_test_duration_s": rng.choice(
            ["60", "-0,004", "-1,255", "123456789012345"]
        ),
        "call_test_result": rng.choice(
            ["SUCCESS", " ok", "DROP", "DROP", "drop ", None]
        ),
        "call_test_technology": rng.choice(NETWORK_TYPE_LABELS),
        "mos": rng.choice(["1,9", "2,1", "2", "1,01", "1,02", "0", "2,3", "1,7", "7"]),
    }


def _generate_customer(rng: Random, _: date) -> dict:
    return {
        "phone_number": rng.choice(PHONES[:-7] + PHONES[-6:]),
        "account_length": rng.choice(
            ["12", "12,9", "-0.9", "2147483647.9", "2147483648"]
        ),
        "day_charge": rng.choice(["10.10", "10,1", "0.005", "20.2"]),
        "eve_charge": rng.choice(["0.2", "10.3"]),
        "custserv_calls": str(rng.randrange(6)),
        "churn": rng.choice(
            ["False", "f ", "0.0", "NAN", " ", None, " T", "1.0"] * 9 + ["maybe"]
        ),
    }


def _generate_tower(rng: Random, day: date) -> dict:
    cell = rng.randrange(12)
    lat, lon = (
        TOWER_POSITIONS[cell % len(TOWER_POSITIONS)]
        if rng.random() < 0.9
        else rng.choice(TOWER_POSITIONS)
    )
    return {
        "radio": rng.choice(NETWORK_TYPE_LABELS),
        "area": rng.choice(["1", "1.9", "2"]),
        "cell": str(cell),
        "unit": None if cell == 3 else "0",
        "lat": str(lat),
        "lon": str(lon),
        "range_m": rng.choice(["100", "-5", "-0.5", "-9999999999"]),
        "snapshot_date": rng.choice(
            [day.isoformat()] * 20 + [None, "pending", "2026-02-30", " 2026-01-28"]
        ),
        "status": (
            "DOWN"
            if day == DAYS[4]
            else rng.choice(["ACTIVE", " Live", "DOWN", "DOWN", None])
        ),
    }


def _generate_event(rng: Random, reference_time: str) -> dict:
    ts = utc(reference_time) + timedelta(
        hours=rng.choice([0, 0, 1, -1, -24, -72, -168, -169, -240])
    )
    ts += timedelta(microseconds=rng.choice([0, 0, -1, 1]))
    ts_strings = [
        ts.isoformat(),
        f"{ts:%Y-%m-%d %H:%M}",
        f" {ts:%Y-%m-%dT%H:%M}-03:30",
        f"{ts:%Y-%m-%d}",
    ]
    latitude, longitude = _position(rng)
    return {
        "event_id": rng.choice(
            ["hot", "Hot ", *(f"e{rng.randrange(150)}" for _ in range(4))]
        ),
        "phone_number": rng.choice(
            [HOT_PHONE] * 12 + [" 912345678\t", "812345678", "9123456789", None]
        ),
        "device_id": rng.choice(["D1", " D2 ", "", None]),
        "network_type": rng.choice(NETWORK_TYPE_LABELS),
        "rsrp": rng.choice([-110.0, -110.1, -200.0, 0.0, -80.5, -90.0, None]),
        "sinr": rng.choice([1.5, 99.0, -99.0, None]),
        "latitude": rng.choice([float(latitude)] * 12 + [None]),
        "longitude": float(longitude),
        "event_time": rng.choice(
            ts_strings * 5
            + ["2026", "10:00:00", "not-a-date", "2026-01-28T10:00+19:00", None]
        ),
    }


def _generate_event_tables(rng: Random) -> dict[str, pa.Table]:
    bronze_events, messages, logs = [], [], []
    for i in range(300):
        run_at = rng.choice(RUN_TIMES)
        event = _generate_event(rng, run_at)
        event["event_time_raw"] = event.pop("event_time")
        if i % 20 == 0:
            event[rng.choice(["rsrp", "sinr", "longitude"])] = math.nan
        bronze_events.append(
            {
                **event,
                "ingestion_timestamp": utc(run_at),
                "ingest_batch_id": f"batch-{i}",
            }
        )

    for _ in range(400):
        sent_at = rng.choice(
            [
                "2026-01-29 00:00",
                "2026-01-31 23:30",
                "2026-02-01 00:00",
                "2026-02-05 00:00",
            ]
        )
        event = _generate_event(rng, sent_at)
        event["event_id"] += rng.choice(["", "+"])
        overrides = rng.choice(
            [{}] * 12 + [{"sinr": "7"}, {"event_id": None}, {"phone_number": 912345678}]
        )
        text = json.dumps(event | overrides)
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            delay = timedelta(
                seconds=rng.choice([-60.000001, -60, 0, 0, 3600, 3600.000001])
            )
            payload = rng.choice(
                [text] * 30 + [text[:-1], text + "x", f"[{text}]", "null", "", None]
            )
            messages.append(
                {
                    "message_id": 3 * len(messages),
                    "received_at": utc(sent_at) + delay,
                    "payload": payload,
                }
            )
        line = f"event_sent event_id={event['event_id']} dup={rng.random() < 0.2} event_id=other"
        logs.append((sent_at, "producer_network_events", line))

    logs += [
        (
            "2026-02-01 00:00",
            "producer_network_events",
            "event_sent event_id= dup=False",
        ),
        (
            "2026-02-01 00:00",
            "sync_a",
            "table_insert phase=complete new_rows=1=2 function= function=f x_operation=no",
        ),
        (
            "2026-02-01 00:00",
            "sync_a",
            "new_rows=7 table_insert phase=complete rows_inserted=None rows_affected=05",
        ),
        (
            "2026-02-01 00:00",
            "sync_a",
            f"table_insert\nphase=completed rows_inserted={'9' * 19} new_rows=3\n",
        ),
        ("2026-02-01 23:59", "stream_quality", "Streaming QA: OK"),
        (
            "2026-02-01 23:59",
            "stream_quality",
            "Streaming QA: OK, then Streaming QA: ALERTA",
        ),
        ("2026-02-02 00:00", "stream_quality", "Streaming QA: OK"),
        ("2026-02-03 00:00", "stream_quality", "streaming qa: ok"),
    ]
    watermarks = {
        "bronze_to_silver_network_events": utc("2026-01-27 12:20"),
        "Bronze_to_silver_network_events": None,
    }
    return {
        "network_events_raw": pa.Table.from_pylist(bronze_events),
        "network_events": pa.Table.from_pylist(messages),
        "job_logs": pa.Table.from_pylist(
            [
                {
                    "logged_at": utc(logged_at),
                    "module_name": module,
                    "log_level": "INFO",
                    "log_text": text,
                }
                for logged_at, module, text in logs
            ]
        ),
        "streaming_checkpoints": pa.Table.from_pylist(
            [
                {
                    "job_name": job,
                    "last_silver_watermark": watermark,
                    "updated_at": utc("2026-01-27"),
                }
                for job, watermark in watermarks.items()
            ]
        ),
    }


def _generate_register_tables(rng: Random) -> dict[str, pa.Table]:
    lines = [
        "",
        "radio,mcc,net",
        "LTE;268;1",
        ",268",
        "LTE,268,1,1,1,0,-8.7,39.7,1,1,1,1,1,0,",
    ]
    for _ in range(80):
        fields = [
            rng.choice([" LTE", '"NR"', "NA"]),
            rng.choice(["268", " +268 ", "0268", "268.0", "214"]),
            "1",
            "1",
            rng.choice(["1", "1", "2", "3", "99999999999"]),
            rng.choice(["0", "0", "0", ""]),
            rng.choice(["-9.0", "-8.6", "-8.59", "-8.7", "-87e-1"]),
            rng.choice(["39.5", "39.9", "39.7", "north"]),
            *rng.choices(
                ["1", "2147483648", "wide", "", "1.5"], k=rng.choice([6, 6, 2])
            ),
        ]
        lines.append(",".join(fields))
    cell_keys = ["268-1-1-1-0"] * 3 + ["268-1-1-2-0", "268-1-1-3", "268-1-1-3-", None]
    outages = [
        {
            "outage_id": outage_id,
            "cell_key": rng.choice(cell_keys),
            "down_from": rng.choice([*DAYS, None]),
            "repaired_on": rng.choice([*DAYS, None]),
        }
        for outage_id in range(14)
    ]
    return {
        "cell_register": pa.table({"line_id": range(len(lines)), "line_text": lines}),
        "cell_outages": pa.Table.from_pylist(outages),
    }

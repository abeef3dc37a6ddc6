"""Builders for small test inputs. All phone numbers, devices and readings are synthetic."""

from __future__ import annotations

import json
import shutil
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from cellstrata.operators.staging import create_small_dataframe
from cellstrata.silver.load import to_silver
from cellstrata.silver.rules import CleaningRules

UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")

# Default field values for a valid raw line. Unlisted fields default to "1".
VALID_CELLS = {
    "phone_number": "900000001",
    "timestamp_log": "2026-01-20 10:00:00",
    "date_of_test": "2026-01-20 10:00:00",
    "snapshot_date": "2026-01-20",
    "latitude": "39.7",
    "longitude": "-8.9",
    "lat": "39.7",
    "lon": "-8.9",
    "rsrp": "-90 dBm",
    "signal_dbm": "-80",
    "average_signal": "0",
    "mos": "4,0",
    "call_test_result": "SUCCESS",
    "status": "ACTIVE",
    "churn": "False",
}
VALID_EVENT = {
    "phone_number": "900000001",
    "device_id": "D1",
    "network_type": "LTE",
    "rsrp": -90.0,
    "sinr": 10.0,
    "latitude": 39.7,
    "longitude": -8.9,
    "event_time": "2026-02-01T10:15:00Z",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def build_line_table(rules: CleaningRules, overrides: Iterable[Mapping]) -> pa.Table:
    """Build one raw line per mapping by applying its overrides to valid defaults, with increasing line IDs."""
    columns = rules.dataset.columns
    defaults = {name: VALID_CELLS.get(name, "1") for name in columns}
    defaults |= {"file_day": date(2026, 1, 20), "ingested_at": utc("2026-01-21 01:00")}
    fields = [(name, pa.string()) for name in columns]
    schema = pa.schema(
        [
            ("line_id", pa.int64()),
            *fields,
            ("file_day", pa.date32()),
            ("ingested_at", UTC_TIMESTAMP),
        ]
    )
    return pa.Table.from_pylist(
        [{"line_id": 10 * n, **defaults, **row} for n, row in enumerate(overrides, 1)],
        schema,
    )


def build_raw_lines_df(
    spark: SparkSession, rules: CleaningRules, *overrides: Mapping
) -> DataFrame:
    return spark.createDataFrame(build_line_table(rules, overrides))


def silver(spark: SparkSession, rules: CleaningRules, *overrides: Mapping) -> DataFrame:
    return to_silver(build_raw_lines_df(spark, rules, *overrides), rules)


def copy_filtered_source(
    source_dir: str, target_dir: Path, line_ids_by_table: Mapping[str, list[int]]
) -> str:
    """Copy the source directory, filtering the listed tables to the given line IDs."""
    shutil.copytree(source_dir, target_dir)
    for name, line_ids in line_ids_by_table.items():
        path = target_dir / f"{name}.parquet"
        pq.write_table(
            pq.read_table(path).filter(pc.field("line_id").isin(line_ids)), path
        )
    return str(target_dir)


def payload(event_id: str | None, **overrides) -> str:
    return json.dumps({"event_id": event_id, **VALID_EVENT, **overrides})


class FileStreamSource:
    """A streaming source backed by a directory that tests add Parquet files to one at a time."""

    def __init__(self, spark: SparkSession, source_dir: Path, columns: str) -> None:
        self._spark = spark
        self._folder = source_dir
        self._columns = columns
        source_dir.mkdir(parents=True)

    def add(self, *rows: tuple) -> DataFrame:
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            create_small_dataframe(self._spark, rows, self._columns).toArrow(), path
        )
        return self.stream()

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._columns).parquet(str(self._folder))


class Topic(FileStreamSource):
    def __init__(self, spark: SparkSession, source_dir: Path) -> None:
        super().__init__(
            spark,
            source_dir,
            "message_id bigint, received_at timestamp, payload string",
        )
        self._sent = 0

    def send(self, *payloads: str | None, at: str = "2026-02-01 10:20") -> DataFrame:
        self._sent += len(payloads)
        return self.add(
            *(
                (n, utc(at), text)
                for n, text in enumerate(payloads, self._sent - len(payloads))
            )
        )


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last. Timestamps keep their time zone, which ``collect`` would drop."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    arrays = [
        column.cast(UTC_TIMESTAMP) if getattr(column.type, "tz", None) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in arrays), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    inputs: Iterable,
    dtype: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    input_df = create_small_dataframe(spark, zip(inputs), f"cell {dtype}")
    return dict(records(input_df.select("cell", column_fn("cell").alias("result"))))

"""Id index and metadata for an event table, so that a sync need not recount its rows or reshuffle its ids.

Sidecar files hold the table's hash-bucketed ids and metadata with its row count and latest ingestion time. Incoming
events are looked up by shuffling them to match the buckets. The metadata also records the table's file count and size.
If those no longer match, after an interrupted run or another job's write, the ledger is rebuilt from the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata import filesystem
from cellstrata.functions.times import from_epoch_micros
from cellstrata.operators.joins import fits_broadcast
from cellstrata.operators.staging import StagedFrame, measured, stage, staging_scope
from cellstrata.session import run_concurrently
from cellstrata.warehouse.catalog import quote_sql_literal
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import Table

ID_BUCKETS_SETTING = "spark.cellstrata.idBuckets"


class _LedgerMetadata(NamedTuple):
    usage: list[int]
    ids_folder: str
    buckets: int
    rows: int
    latest_micros: int | None


class Ledger:
    """Tracks the ids and statistics of a table keyed by ``event_id``, with ingestion time in ``timestamp_column``."""

    def __init__(
        self, warehouse: Warehouse, table: Table, timestamp_column: str
    ) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._table = table
        self._stamp = timestamp_column
        self._latest = F.unix_micros(F.max(timestamp_column))
        warehouse.create(table)
        self._note = self._stored_note() or self._derive()

    @property
    def rows(self) -> int:
        return self._note.rows

    @property
    def latest(self) -> datetime | None:
        return (
            None
            if self._note.latest_micros is None
            else from_epoch_micros(self._note.latest_micros)
        )

    def fill(self, df: DataFrame) -> int:
        """Atomically overwrite the table and return the number of rows written."""
        row_count = self._warehouse.replace(self._table, df)
        self._note = self._derive()
        return row_count

    def insert_new(self, candidates: StagedFrame) -> int:
        """Insert the events whose ids are not yet in the table, and return the number inserted."""
        if not candidates.size:
            return 0
        metadata = self._note
        with staging_scope(), self._ids_table(
            metadata.ids_folder, metadata.buckets
        ) as ids_table:
            candidate_ids = candidates.rows.select("event_id")
            candidate_ids = candidate_ids.hint(
                "broadcast"
                if fits_broadcast(candidate_ids, candidates.size)
                else "shuffle_hash"
            )
            existing_ids = self._spark.table(ids_table).join(
                candidate_ids, "event_id", "left_semi"
            )
            new_events = stage(
                candidates.rows.join(existing_ids, "event_id", "left_anti"),
                latest=self._latest,
            )
            if new_events.size:
                self._write_note(None)
                run_concurrently(
                    self._spark,
                    lambda: self._warehouse.append(self._table, new_events.rows),
                    lambda: new_events.rows.select("event_id")
                    .repartition(metadata.buckets, "event_id")
                    .write.insertInto(ids_table),
                )
                latest = max(
                    {metadata.latest_micros, new_events.totals["latest"]} - {None},
                    default=None,
                )
                self._note = metadata._replace(
                    usage=self._usage(),
                    rows=metadata.rows + new_events.size,
                    latest_micros=latest,
                )
                self._write_note(self._note)
        return new_events.size

    def _derive(self) -> _LedgerMetadata:
        num_buckets = int(
            self._spark.conf.get(
                ID_BUCKETS_SETTING, str(self._spark.sparkContext.defaultParallelism)
            )
        )
        metadata = _LedgerMetadata(
            self._usage(),
            f"_ids-{uuid.uuid4().hex}",
            num_buckets,
            rows=0,
            latest_micros=None,
        )
        if any(metadata.usage):
            existing = (
                self._warehouse.read(self._table)
                .select("event_id", self._stamp)
                .repartition(num_buckets, "event_id")
            )
            existing, metrics = measured(existing, latest=self._latest)
            with self._ids_table(metadata.ids_folder, num_buckets) as ids_table:
                existing.select("event_id").write.insertInto(ids_table)
            metadata = metadata._replace(
                rows=metrics.get["size"], latest_micros=metrics.get["latest"]
            )
        self._write_note(metadata)
        return metadata

    @contextmanager
    def _ids_table(self, directory: str, num_buckets: int) -> Iterator[str]:
        """Temporarily register the directory as a table, because Spark supports bucketing only through its catalog."""
        name = f"event_ids_{uuid.uuid4().hex}"
        location = quote_sql_literal(self._beside(directory))
        storage_clause = f"USING parquet CLUSTERED BY (event_id) INTO {num_buckets} BUCKETS LOCATION {location}"
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {name} (event_id string) {storage_clause}"
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def _stored_note(self) -> _LedgerMetadata | None:
        if filesystem.exists(self._spark, location := self._beside("_LEDGER")):
            with suppress(ValueError, TypeError):
                metadata = _LedgerMetadata(
                    *json.loads(filesystem.read_text(self._spark, location))
                )
                return metadata if metadata.usage == self._usage() else None
        return None

    def _write_note(self, metadata: _LedgerMetadata | None) -> None:
        filesystem.write_text(
            self._spark, self._beside("_LEDGER"), json.dumps(metadata), overwrite=True
        )

    def _usage(self) -> list[int]:
        """Return the number of data files in the table and their total size in bytes."""
        location = self._warehouse.location(self._table)
        names = (
            name
            for name in filesystem.list_directory(self._spark, location)
            if not name.startswith(("_", "."))
        )
        return [
            *map(
                sum,
                zip(
                    *(
                        filesystem.usage(self._spark, f"{location}/{name}")
                        for name in names
                    ),
                    strict=True,
                ),
            )
        ]

    def _beside(self, name: str) -> str:
        return f"{self._warehouse.location(self._table)}/{name}"

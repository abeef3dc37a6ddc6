"""Read and write the declared tables as Parquet directories under a single root.

Each table version is stored in ``ROOT/LAYER/NAME/vNNNNNN``. A full overwrite writes the next version
directory and then adds a commit marker, so readers see either the old or the new version and a failed
write has no effect. Appends and partition overwrites write to the current version through Spark's own
committers. Only one job may write to a table at a time.

Versions written by this run are deleted as soon as it supersedes them. Versions from earlier runs
are kept; :meth:`Warehouse.superseded` lists them for the storage retention policy.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from cellstrata import filesystem
from cellstrata.errors import MissingInputError, UnusableDataError
from cellstrata.filesystem import ManagedDirectory
from cellstrata.operators.joins import filter_new_rows
from cellstrata.operators.staging import (
    StagedFrame,
    measured,
    create_scratch_folder,
    create_small_dataframe,
    stage,
    staging_scope,
)
from cellstrata.session import map_concurrently
from cellstrata.warehouse.catalog import NULL_PARTITION, Catalog
from cellstrata.warehouse.tables import Table, backquoted

_VERSION_PATTERN = re.compile(r"v\d+")
_COMMIT_MARKER = "_SCHEMA"
_DROPPED = "_DROPPED"
_ADDED_MARKER_PREFIX = "_ADDED-"

# A partition value: a date, or hours since the Unix epoch for an hourly table.
Period = date | int

# Maps each table's base path to the version directory that this run committed there.
_own_versions: dict[str, ManagedDirectory] = {}


class WriteResult(StrEnum):
    """The outcome of loading or building a table."""

    LOADED = "loaded"
    CLEARED = "cleared"
    SKIPPED = "skipped"


class Warehouse:
    """Table storage under ``root``. Once a ``database`` is set, every writer keeps the tables registered in it."""

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.catalog = Catalog(spark, self.root, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse on shared storage that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def exists(self, table: Table) -> bool:
        return self._current(table) is not None

    def location(self, table: Table) -> str:
        """Return the path of the table's current version."""
        if (current_path := self._current(table)) is None:
            raise MissingInputError(f"Table {table} does not exist in {self.root}")
        return current_path

    def read(self, table: Table, periods: Iterable[Period] | None = None) -> DataFrame:
        """Read the table, or only the date or hour partitions given in ``periods``."""
        table, location = self.as_stored(table), self.location(table)
        paths = [location]
        if periods is not None:
            # Pass explicit partition paths to avoid listing the files of all other partitions.
            requested = {f"{table.partition}={period}" for period in periods}
            paths = [
                f"{location}/{name}"
                for name in filesystem.list_directory(self.spark, location)
                if name in requested
            ]
        if not paths:
            return table.conform(create_small_dataframe(self.spark, [], table.ddl))
        reader = self.spark.read.schema(table.stored_ddl).option("basePath", location)
        return reader.parquet(*paths).selectExpr(*map(backquoted, table.columns))

    def read_since(self, table: Table, start_date: date) -> DataFrame:
        """Read the partitions dated on or after ``start_date``."""
        return self.read(table, self.days(table, since=start_date))

    def as_stored(self, table: Table) -> Table:
        """Return the table definition, including any columns added by schema evolution."""
        if (version := self.schema_version(table)) is None:
            return table
        added_types = json.loads(
            filesystem.read_text(
                self.spark, f"{self.location(table)}/{_ADDED_MARKER_PREFIX}{version}"
            )
        )
        return replace(table, added=tuple(added_types.items()))

    def schema_version(self, table: Table) -> str | None:
        """Return the latest schema version that added columns, or None if the schema has not evolved."""
        location = self._current(table) if table.evolves else None
        names = filesystem.list_directory(self.spark, location) if location else []
        versions = (
            name.removeprefix(_ADDED_MARKER_PREFIX)
            for name in names
            if name.startswith(_ADDED_MARKER_PREFIX)
        )
        return max(
            versions, key=lambda version: [*map(int, version.split("."))], default=None
        )

    def add_columns(
        self, table: Table, column_types: Mapping[str, str], version: str
    ) -> None:
        """Add columns to the schema for all readers and writers. The new columns are null in existing rows."""
        added_types = dict(self.as_stored(table).added) | dict(column_types)
        filesystem.write_text(
            self.spark,
            f"{self.location(table)}/{_ADDED_MARKER_PREFIX}{version}",
            json.dumps(added_types),
        )
        self.catalog.follow(self.as_stored(table), self.location(table))

    def progress_folder(self, table: Table) -> str:
        """Return the checkpoint location for a stream writing to the table. Truncating the table resets it."""
        return f"{self.location(table)}/_progress"

    def stored_types(self, table: Table) -> dict[str, str]:
        """Return the column types in the table's files, using the declared types for columns not yet written."""
        table, location = self.as_stored(table), self.location(table)
        if all(
            name.startswith(("_", "."))
            for name in filesystem.list_directory(self.spark, location)
        ):
            return table.types
        return dict(table.added) | dict(
            self.spark.read.parquet(location, mergeSchema=bool(table.added)).dtypes
        )

    def days(self, table: Table, since: date = date.min) -> list[date]:
        """List the table's partition dates on or after ``since``."""
        pattern = re.compile(rf"{table.partition}=(\d{{4}}-\d\d-\d\d)")
        names = filesystem.list_directory(self.spark, self.location(table))
        partition_dates = (
            date.fromisoformat(match[1])
            for match in map(pattern.fullmatch, names)
            if match
        )
        return [day for day in partition_dates if day >= since]

    def row_counts(self, tables: Iterable[Table]) -> dict[Table, int | None]:
        """Read each table and return its row count, or None if it does not exist."""
        tables = list(tables)
        counts = map_concurrently(
            self.spark,
            lambda t: self.read(t).count() if self.exists(t) else None,
            tables,
        )
        return dict(zip(tables, counts, strict=True))

    def superseded(self, table: Table) -> list[str]:
        """List the table's version directories that readers no longer use."""
        latest_path = self._newest_marked(table)
        return [path for path in self._versions(table) if path != latest_path]

    def sql_name(self, table: Table) -> str:
        """Register the table in the catalog and return a SQL name that stays valid across rebuilds."""
        return self.catalog.register(self.as_stored(table), self.location(table))

    def create(self, table: Table) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        if self.exists(table):
            return False
        self.truncate(table)
        return True

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table, keeping its schema."""
        self._supersede(table, _COMMIT_MARKER)

    def drop(self, table: Table) -> None:
        """Drop the table if it exists."""
        if not self.exists(table):
            return
        self._supersede(table, _DROPPED)
        if not self.superseded(table):
            _own_versions.pop(self._home(table)).remove()

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the whole table and return its row count. ``df`` may read from the version being replaced."""
        writer, metrics = _create_writer(self.as_stored(table), df)

        def write_and_validate(location: str) -> None:
            writer.mode("append").parquet(location)
            null_columns = [
                column
                for column in table.never_empty
                if metrics.get["size"] and not metrics.get[column]
            ]
            if null_columns:
                raise UnusableDataError(
                    f"{table} was not replaced: {', '.join(null_columns)} is null in every row"
                )

        self._supersede(table, _COMMIT_MARKER, write_and_validate)
        return metrics.get["size"]

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df``, creating the table if needed, and return the number of rows written."""
        self.create(table)
        table, location = self.as_stored(table), self.location(table)
        writer, metrics = _create_writer(table, df)
        writer.mode("append").parquet(location)
        self.catalog.follow(table, location, metrics.get.get("days", "").split())
        return metrics.get["size"]

    def insert_new(
        self,
        table: Table,
        incoming: StagedFrame,
        periods: Iterable[Period] | None = None,
    ) -> int:
        """Insert the incoming rows whose key is not in the table, and return the number inserted.

        Existing rows are never updated, so the call is idempotent, even after a partial write.
        If the key determines the partition, pass the rows' ``periods`` to scan only those partitions.
        """
        df = incoming.rows
        if not self.create(table):
            df = filter_new_rows(
                df, incoming.size, self.read(table, periods), table.key
            )
        return self.append(table, df) if incoming.size else 0

    def replace_days(
        self, table: Table, df: DataFrame, days: Iterable[date] = ()
    ) -> int:
        """Overwrite the partitions present in ``df``, clear any other ``days``, and leave the rest unchanged."""
        table, location = self.as_stored(table), self.location(table)
        writer, metrics = _create_writer(table, df)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            location
        )
        for day in set(days).intersection(self.days(table)):
            if day.isoformat() not in metrics.get["days"]:
                empty_df = table.conform(df).drop(table.partition).limit(0)
                empty_df.write.mode("overwrite").parquet(
                    f"{location}/{table.partition}={day}"
                )
        self.catalog.follow(table, location, metrics.get["days"].split())
        return metrics.get["size"]

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Update rows with a matching key and insert the rest. Only affected partitions are rewritten."""
        self.create(table)
        table = self.as_stored(table)
        if table.partition is None:
            self.replace(table, _merged(table, self.read(table), df))
            return
        with staging_scope():
            changes, periods = stage_by_period(table, df)
            if periods:
                merged_df = _merged(table, self.read(table, periods), changes.rows)
                self.replace_days(replace(table, sorted_by_day=False), merged_df)

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _versions(self, table: Table) -> list[str]:
        """List the table's version directories, newest first."""
        base_path = self._home(table)
        names = filter(
            _VERSION_PATTERN.fullmatch, filesystem.list_directory(self.spark, base_path)
        )
        return [
            f"{base_path}/{name}"
            for name in sorted(names, key=_parse_version_number, reverse=True)
        ]

    def _newest_marked(self, table: Table) -> str | None:
        for path in self._versions(table):
            if any(
                filesystem.exists(self.spark, f"{path}/{marker}")
                for marker in (_COMMIT_MARKER, _DROPPED)
            ):
                return path
        return None

    def _current(self, table: Table) -> str | None:
        path = self._newest_marked(table)
        return (
            None
            if path is None or filesystem.exists(self.spark, f"{path}/{_DROPPED}")
            else path
        )

    def _supersede(
        self, table: Table, marker: str, write_data: Callable[[str], None] | None = None
    ) -> None:
        next_version = (
            max(map(_parse_version_number, self._versions(table)), default=0) + 1
        )
        version_dir = ManagedDirectory(
            self.spark, f"{self._home(table)}/v{next_version:06d}"
        )
        table, schema_version = self.as_stored(table), self.schema_version(table)
        try:
            if write_data:
                write_data(version_dir.location)
            if schema_version:
                filesystem.write_text(
                    self.spark,
                    f"{version_dir.location}/{_ADDED_MARKER_PREFIX}{schema_version}",
                    json.dumps(dict(table.added)),
                )
            filesystem.write_text(
                self.spark, f"{version_dir.location}/{marker}", table.stored_ddl
            )
        except BaseException:
            version_dir.remove()
            raise
        self.catalog.follow(
            table, version_dir.location if marker == _COMMIT_MARKER else None
        )
        previous_dir = _own_versions.get(self._home(table))
        if previous_dir and previous_dir.location != version_dir.location:
            previous_dir.remove()
        _own_versions[self._home(table)] = version_dir


def stage_by_period(table: Table, df: DataFrame) -> tuple[StagedFrame, list[Period]]:
    """Stage ``df`` and return it with the date or hour partitions of ``table`` that it affects."""
    staged = stage(df, periods=_collect_periods(table.period()))
    return staged, sorted(
        map(
            int if table.hourly else date.fromisoformat,
            staged.totals["periods"].split(),
        )
    )


def _parse_version_number(path: str) -> int:
    return int(path.rpartition("v")[2])


def _collect_periods(period: Column) -> Column:
    return F.concat_ws(" ", F.collect_set(period).cast("array<string>"))


def _create_writer(table: Table, df: DataFrame) -> tuple[DataFrameWriter, Observation]:
    df = table.conform(df)
    non_null_counts = {column: F.count(column) for column in table.never_empty}
    if table.partition is None:
        df, metrics = measured(df, **non_null_counts)
        return df.write, metrics
    df = df.withColumn(table.partition, table.period())
    if not table.sorted_by_day:
        # Rebalance to write few files per partition while still splitting any that is too large for one task.
        df = df.hint("rebalance", table.partition)
    partition_value = F.coalesce(
        F.col(table.partition).cast("string"), F.lit(NULL_PARTITION)
    )
    df, metrics = measured(
        df, days=_collect_periods(partition_value), **non_null_counts
    )
    return df.write.partitionBy(table.partition), metrics


def _merged(table: Table, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    changes_df = table.conform(changes_df)
    join_expr = F.expr(
        " AND ".join(f"stored.{column} <=> changes.{column}" for column in table.key)
    )
    return (
        stored_df.alias("stored")
        .join(changes_df.alias("changes"), join_expr, "left_anti")
        .unionByName(changes_df)
    )

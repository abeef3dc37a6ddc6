"""Test safe overwrites, merges and file cleanup for warehouse tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellstrata.errors import MissingInputError, UnusableDataError
from cellstrata.operators.staging import create_small_dataframe, stage
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import Table
from tests.builders import records, utc

UNPARTITIONED_TABLE = Table(
    "silver",
    "plain",
    "name string, value bigint",
    key=("name",),
    never_empty=("value",),
)
DAILY_TABLE = Table(
    "gold", "daily", "at timestamp, value bigint", key=("at",), by_day_of="at"
)
MONDAY = utc("2026-01-19 23:30")
TUESDAY = utc("2026-01-20 00:30")
FRIDAY = utc("2026-01-23")


@pytest.fixture
def plain(spark):
    return lambda *rows: create_small_dataframe(spark, rows, UNPARTITIONED_TABLE.ddl)


@pytest.fixture
def daily(spark):
    return lambda *rows: create_small_dataframe(spark, rows, DAILY_TABLE.ddl)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def inject_task_failure(df):
    return df.repartition(2).withColumn(
        "value", F.raise_error("a lost task").cast("bigint")
    )


def test_reading_missing_table_raises_with_table_name(warehouse):
    with pytest.raises(MissingInputError, match="silver.plain"):
        warehouse.read(UNPARTITIONED_TABLE)


def test_create_is_noop_if_table_exists(warehouse, plain):
    assert warehouse.create(UNPARTITIONED_TABLE)
    assert warehouse.read(UNPARTITIONED_TABLE).dtypes == [
        ("name", "string"),
        ("value", "bigint"),
    ]
    warehouse.append(UNPARTITIONED_TABLE, plain(("a", 1)))
    assert not warehouse.create(UNPARTITIONED_TABLE)
    assert records(warehouse.read(UNPARTITIONED_TABLE)) == [("a", 1)]


def test_failed_writes_preserve_existing_rows(warehouse, plain, daily):
    warehouse.replace(UNPARTITIONED_TABLE, plain(("a", 1)))
    warehouse.replace(DAILY_TABLE, daily((MONDAY, 1)))
    for write, table, df in [
        (warehouse.replace, UNPARTITIONED_TABLE, plain(("b", 2))),
        (warehouse.upsert, UNPARTITIONED_TABLE, plain(("a", 2))),
        (warehouse.append, UNPARTITIONED_TABLE, plain(("b", 2))),
        (warehouse.replace_days, DAILY_TABLE, daily((MONDAY, 2))),
    ]:
        with pytest.raises(PySparkException, match="a lost task"):
            write(table, inject_task_failure(df))
    assert records(warehouse.read(UNPARTITIONED_TABLE)) == [("a", 1)]
    assert records(warehouse.read(DAILY_TABLE)) == [(MONDAY, 1)]
    assert warehouse.superseded(UNPARTITIONED_TABLE) == []


def test_uncommitted_version_from_killed_writer_is_ignored(warehouse, plain, tmp_path):
    warehouse.replace(UNPARTITIONED_TABLE, plain(("a", 1)))
    plain(("half", 0)).write.parquet(str(tmp_path / "warehouse/silver/plain/v000002"))
    assert records(warehouse.read(UNPARTITIONED_TABLE)) == [("a", 1)]
    warehouse.replace(UNPARTITIONED_TABLE, plain(("b", 2)))
    assert records(warehouse.read(UNPARTITIONED_TABLE)) == [("b", 2)]


def test_replace_rejects_all_null_required_column(warehouse, plain):
    warehouse.replace(UNPARTITIONED_TABLE, plain(("a", 1), ("b", None)))
    with pytest.raises(UnusableDataError, match="value is null in every row"):
        warehouse.replace(UNPARTITIONED_TABLE, plain(("c", None)))
    assert warehouse.read(UNPARTITIONED_TABLE).count() == 2
    assert warehouse.replace(UNPARTITIONED_TABLE, plain()) == 0


def test_insert_new_is_idempotent_and_preserves_existing_rows(warehouse, plain):
    warehouse.replace(UNPARTITIONED_TABLE, plain(("a", 1), ("a", 2)))
    incoming = stage(plain(("a", 9), ("b", 3)))
    assert [warehouse.insert_new(UNPARTITIONED_TABLE, incoming) for _ in range(2)] == [
        1,
        0,
    ]
    assert records(warehouse.read(UNPARTITIONED_TABLE)) == [
        ("a", 1),
        ("a", 2),
        ("b", 3),
    ]


def test_upsert_matches_null_keys(warehouse, plain):
    warehouse.upsert(UNPARTITIONED_TABLE, plain(("a", 1), (None, 2)))
    warehouse.upsert(UNPARTITIONED_TABLE, plain((None, 3), ("b", 4)))
    assert records(warehouse.read(UNPARTITIONED_TABLE)) == [
        ("a", 1),
        ("b", 4),
        (None, 3),
    ]


def test_only_target_partitions_are_rewritten(warehouse, daily, tmp_path):
    warehouse.replace(
        DAILY_TABLE, daily((MONDAY, 1), (TUESDAY, 2), (FRIDAY, 3), (None, 4))
    )
    monday_files = {
        file for file in list_data_files(tmp_path) if "day=2026-01-19" in str(file)
    }
    warehouse.replace_days(
        DAILY_TABLE, daily((TUESDAY, 5)), [date(2026, 1, 20), date(2026, 1, 23)]
    )
    warehouse.upsert(DAILY_TABLE, daily((utc("2026-01-20 05:00"), 6)))
    assert records(warehouse.read(DAILY_TABLE), "value") == [(1,), (4,), (5,), (6,)]
    assert monday_files and monday_files <= list_data_files(tmp_path)


def test_reading_by_date_prunes_partitions(warehouse, daily):
    warehouse.replace(DAILY_TABLE, daily((MONDAY, 1), (TUESDAY, 2), (FRIDAY, 3)))
    recent_df = warehouse.read_since(DAILY_TABLE, date(2026, 1, 20))
    assert records(recent_df, "value") == [(2,), (3,)]
    assert not any("2026-01-19" in file for file in recent_df.inputFiles())
    assert warehouse.read(DAILY_TABLE, [date(2030, 1, 1)]).isEmpty()


def test_drop_deletes_files_from_current_run(warehouse, plain, tmp_path):
    warehouse.replace(UNPARTITIONED_TABLE, plain(("a", 1)))
    warehouse.replace(UNPARTITIONED_TABLE, plain(("b", 2)))
    warehouse.drop(UNPARTITIONED_TABLE)
    warehouse.drop(UNPARTITIONED_TABLE)
    assert not warehouse.exists(UNPARTITIONED_TABLE) and not list_data_files(tmp_path)


def test_files_from_previous_runs_are_listed_as_superseded_but_not_deleted(
    spark, warehouse, plain, tmp_path
):
    old_version_dir = tmp_path / "warehouse/silver/plain/v000001"
    plain(("old", 1)).write.parquet(str(old_version_dir))
    (old_version_dir / "_SCHEMA").write_text(UNPARTITIONED_TABLE.ddl)
    original_files = list_data_files(tmp_path)
    assert records(warehouse.read(UNPARTITIONED_TABLE)) == [("old", 1)]

    warehouse.drop(UNPARTITIONED_TABLE)
    assert not Warehouse(spark, warehouse.root).exists(UNPARTITIONED_TABLE)
    assert (
        warehouse.create(UNPARTITIONED_TABLE)
        and warehouse.read(UNPARTITIONED_TABLE).isEmpty()
    )
    assert list_data_files(tmp_path) == original_files
    assert warehouse.superseded(UNPARTITIONED_TABLE) == [f"file:{old_version_dir}"]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_views_reflect_changes_from_every_write_mode(
    spark, daily, tmp_path, monkeypatch, in_catalog
):
    database = "followed" if in_catalog else None
    if database:
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / 'database'}'")
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), database)
    warehouse.create(DAILY_TABLE)
    warehouse.catalog.publish_view(
        "total", f"SELECT sum(value) AS total FROM {warehouse.sql_name(DAILY_TABLE)}"
    )
    view = f"{database}.total" if database else "total"

    # The writer has no database configured and, like a later process, leaves old version directories on disk.
    totals = []
    writer = Warehouse(spark, warehouse.root)
    for write, row in [
        (writer.replace, (MONDAY, 1)),
        (writer.append, (TUESDAY, 10)),
        (writer.replace_days, (MONDAY, 2)),
        (writer.append, (None, 100)),
        (writer.replace, (MONDAY, 99)),
    ]:
        monkeypatch.setattr("cellstrata.warehouse.store._own_versions", {})
        write(DAILY_TABLE, daily(row))
        totals.append(spark.table(view).first().total)
    assert totals == [1, 11, 12, 112, 99]

    table_name = warehouse.sql_name(DAILY_TABLE)
    warehouse.drop(DAILY_TABLE)
    assert not spark.catalog.tableExists(table_name)

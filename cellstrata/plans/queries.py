"""Drills: named queries that exercise setup, failure recovery and resets on real inputs in a scratch warehouse.

Run one before relying on the procedure in production; its result shows the tables at each stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.bronze.landing import read_landed_ids
from cellstrata.district import BATCH_RUN_AT
from cellstrata.operators.grouping import union_all
from cellstrata.operators.staging import (
    create_scratch_folder,
    create_small_dataframe,
    staging_scope,
)
from cellstrata.plans import layers
from cellstrata.plans.batch import (
    DELIVERY_AUDIT_TABLE,
    run_batch,
    run_delivery,
    run_landing,
)
from cellstrata.silver.load import read_silver
from cellstrata.silver.rules import (
    ALL_RULES,
    CUSTOMER_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
    CleaningRules,
)
from cellstrata.sources.inputs import read_lines, read_table
from cellstrata.sources.streams import deliver, read_table_stream
from cellstrata.streaming.queries import CLOSING_RUN, TOPIC
from cellstrata.streaming.sync import SYNC_AUDIT, Run, sync
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import (
    BATCH_TABLES,
    CHECKPOINTS,
    EVENT_TABLES,
    EVENTS_CLEAN,
    Table,
)

# Two consecutive syncs. The first sees the messages received before its run time, the second sees all of them.
SYNC_RUNS = (
    Run("run-1", datetime(2026, 2, 1, tzinfo=timezone.utc)),
    Run("run-2", CLOSING_RUN.at),
)


class InjectedFailure(Exception):
    """Raised by a drill to abort a run at a chosen point."""


def batch_medallion_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abort the batch after two silver loads, rerun it to completion, and count every table's rows."""
    warehouse = Warehouse.scratch(spark)
    with suppress(InjectedFailure):
        run_batch(
            warehouse,
            source_dir,
            BATCH_RUN_AT,
            _inject_failure_before(CALL_TEST_RULES.table, TOWER_RULES.table),
        )
    return _run_batch_and_count_rows(Warehouse(spark, warehouse.root), source_dir)


def raw_to_gold_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw datasets as daily CSV folders, run the batch from those files, and count every table's rows."""
    bronze_dir = create_scratch_folder(spark, "bronze")
    run_landing(spark, source_dir, bronze_dir, BATCH_RUN_AT)
    return _run_batch_and_count_rows(Warehouse.scratch(spark), bronze_dir)


def nightly_delivery_run(
    spark: SparkSession, source_dir: str, replay_day: date = date(2026, 1, 29)
) -> DataFrame:
    """Deliver the days before, on and after ``replay_day``, replay that day, and reconcile every landed line."""
    warehouse = Warehouse.scratch(spark)
    bronze_dir = create_scratch_folder(spark, "bronze")

    def deliver_days(predicate: Column) -> None:
        run_delivery(
            warehouse,
            lambda ds: read_lines(spark, source_dir, ds).where(predicate),
            bronze_dir,
            BATCH_RUN_AT,
        )

    def reconcile(rules: CleaningRules) -> DataFrame:
        targets = {
            "quarantined_lines": rules.quarantine.raw,
            "silver_rows": rules.table,
        }
        lines = read_landed_ids(spark, bronze_dir, rules.dataset)
        for name, table in targets.items():
            lines = lines.join(
                warehouse.read(table).select("line_id", F.lit(1).alias(name)),
                "line_id",
                "left",
            )
        grouped = lines.groupBy(
            F.lit(rules.name).alias("dataset"),
            "file_day",
            F.col("day").alias("own_day"),
        )
        return grouped.agg(
            F.count("*").alias("landed_lines"),
            *(F.count(name).alias(name) for name in targets),
        )

    file_day = F.col("file_day")
    for day_filter in (
        file_day < replay_day,
        file_day == replay_day,
        file_day > replay_day,
        file_day == replay_day,
    ):
        deliver_days(day_filter)
    warehouse.create(DELIVERY_AUDIT_TABLE)
    return (
        union_all(map(reconcile, ALL_RULES))
        .join(warehouse.read(DELIVERY_AUDIT_TABLE), ["dataset", "file_day"])
        .select(
            "dataset",
            "file_day",
            "own_day",
            "accepted",
            "landed_lines",
            "quarantined_lines",
            "silver_rows",
        )
    )


def ensure_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run setup twice on a warehouse with one existing table, and report which tables each run created."""
    warehouse = _create_warehouse_with_customers(spark, source_dir)
    first = layers.set_up_warehouse(warehouse, source_dir)
    second = layers.set_up_warehouse(warehouse, source_dir)
    counts = warehouse.row_counts((*BATCH_TABLES, *EVENT_TABLES))
    return create_small_dataframe(
        spark,
        [
            (table.layer, table.name, table in first, table in second, count)
            for table, count in counts.items()
        ],
        "layer string, table_name string, created_first boolean, created_second boolean, row_count bigint",
    )


def reset_batch_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse, then reset its gold layer followed by its silver layer."""
    stages = {
        "loaded": lambda warehouse: run_batch(warehouse, source_dir, BATCH_RUN_AT),
        "gold_reset": layers.reset_gold,
        "silver_reset": layers.reset_silver,
    }
    return _count_rows_after_stages(Warehouse.scratch(spark), stages, BATCH_TABLES)


def reset_streaming_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync, truncate, resync and recreate the event tables, showing that a batch table is unaffected."""

    def sync_topic(warehouse: Warehouse) -> None:
        sync(warehouse, read_table_stream(spark, source_dir, TOPIC), CLOSING_RUN)

    stages = {
        "synced": sync_topic,
        "emptied": layers.empty_event_tables,
        "resynced": sync_topic,
        "recreated": layers.recreate_event_tables,
    }
    counts = _count_rows_after_stages(
        _create_warehouse_with_customers(spark, source_dir),
        stages,
        (CUSTOMER_RULES.table, *EVENT_TABLES),
    )
    return counts.select("stage", "table_name", "row_count")


def stream_sync_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abort a sync between the silver write and its watermark update, retry it, sync again, and return silver."""
    warehouse = Warehouse.scratch(spark)
    for run, messages in _split_topic_by_run(spark, source_dir):
        if run is SYNC_RUNS[0]:
            with suppress(InjectedFailure):
                sync(
                    warehouse,
                    messages,
                    run,
                    before_write=_inject_failure_before(CHECKPOINTS),
                )
        sync(Warehouse(spark, warehouse.root), messages, run)
    return warehouse.read(EVENTS_CLEAN)


def stream_run_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run two syncs and return each one's audited row counts for bronze, silver and gold."""
    warehouse = Warehouse.scratch(spark)
    for run, messages in _split_topic_by_run(spark, source_dir):
        sync(warehouse, messages, run)
    run_number = F.array_position(
        F.lit([run.name for run in SYNC_RUNS]), F.col("run_name")
    ).cast("int")
    return warehouse.read(SYNC_AUDIT).select(
        run_number.alias("run_no"),
        "stage",
        "run_at",
        "rows_before",
        "rows_deleted",
        "rows_inserted",
        "rows_after",
    )


def _inject_failure_before(*tables: Table) -> Callable[[Table], None]:
    def before_write(table: Table) -> None:
        if table in tables:
            raise InjectedFailure(f"Stopped before {table}")

    return before_write


def _split_topic_by_run(
    spark: SparkSession, source_dir: str
) -> Iterator[tuple[Run, DataFrame]]:
    topic = read_table(spark, source_dir, TOPIC)
    before_first_run = F.col("received_at") < SYNC_RUNS[0].at
    return zip(
        SYNC_RUNS,
        deliver([topic.where(before_first_run), topic.where(~before_first_run)]),
        strict=True,
    )


def _create_warehouse_with_customers(spark: SparkSession, source_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    with staging_scope():
        warehouse.replace(
            CUSTOMER_RULES.table,
            read_silver(
                spark, source_dir, CUSTOMER_RULES, CUSTOMER_RULES.table.columns
            ),
        )
    return warehouse


def _run_batch_and_count_rows(warehouse: Warehouse, source_dir: str) -> DataFrame:
    stages = {"loaded": lambda target: run_batch(target, source_dir, BATCH_RUN_AT)}
    return _count_rows_after_stages(warehouse, stages, BATCH_TABLES).select(
        "layer", "table_name", "row_count"
    )


def _count_rows_after_stages(
    warehouse: Warehouse,
    stages: Mapping[str, Callable[[Warehouse], object]],
    tables: Sequence[Table],
) -> DataFrame:
    """Run the stages in order, and record the tables' row counts after each."""
    rows = []
    for name, run_stage in stages.items():
        run_stage(warehouse)
        counts = warehouse.row_counts(tables)
        rows += [
            (name, table.layer, table.name, count is not None, count)
            for table, count in counts.items()
        ]
    schema = "stage string, layer string, table_name string, present boolean, row_count bigint"
    return create_small_dataframe(warehouse.spark, rows, schema)

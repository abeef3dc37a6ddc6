"""Silver jobs exposed as named queries. Each reads a source directory and writes to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.district import BATCH_RUN_AT
from cellstrata.operators.staging import stage, staging_scope
from cellstrata.silver.cleaning import parse
from cellstrata.silver.gate import gate_days
from cellstrata.silver.load import load_silver, run_per_dataset
from cellstrata.silver.rules import (
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
    CleaningRules,
)
from cellstrata.sources.archive import restore_delivery
from cellstrata.sources.inputs import read_lines, read_table, repartition_if_small
from cellstrata.warehouse.store import Warehouse


def silver_cdr_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the daily billing files as typed rows, keeping the latest valid record per phone number."""
    return _load_and_read_silver(
        read_lines(spark, source_dir, CUSTOMER_RULES.dataset), CUSTOMER_RULES
    )


def silver_network_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the radio measurements that have a timestamp and coordinates, clipped to physical ranges."""
    return _load_and_read_silver(
        read_lines(spark, source_dir, LOG_RULES.dataset), LOG_RULES
    )


def silver_call_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the call tests as typed rows, keeping the latest valid record per phone number and timestamp."""
    return _load_and_read_silver(
        read_lines(spark, source_dir, CALL_TEST_RULES.dataset), CALL_TEST_RULES
    )


def silver_towers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the tower inventories: one typed row per cell and snapshot."""
    return _load_and_read_silver(
        read_lines(spark, source_dir, TOWER_RULES.dataset), TOWER_RULES
    )


def silver_logs_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the radio measurements from archived CSV files, parsing each file with its own header."""
    lines = restore_delivery(
        read_table(spark, source_dir, "csv_drops"), LOG_RULES.dataset
    ).lines()
    return _load_and_read_silver(
        lines.withColumn("line_id", F.col("line_number")), LOG_RULES
    )


def daily_load_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each day's delivery independently and write the well-formed rows of the accepted days."""
    warehouse = Warehouse.scratch(spark)
    return run_per_dataset(
        spark,
        source_dir,
        lambda lines, rules: gate_days(warehouse, lines, rules, BATCH_RUN_AT),
    )


def _load_and_read_silver(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    warehouse = Warehouse.scratch(lines.sparkSession)
    warehouse.create(rules.table)
    load_silver(warehouse, lines, rules, BATCH_RUN_AT)
    return warehouse.read(rules.table).select(*rules.columns)

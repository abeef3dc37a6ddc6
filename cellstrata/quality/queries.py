"""Data quality reports exposed as named queries over a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.functions.technology import EVENT_TECHNOLOGY
from cellstrata.gold.from_source import build_scratch_warehouse
from cellstrata.operators.grouping import union_all
from cellstrata.operators.staging import staging_scope
from cellstrata.quality import accounting, cells, reports
from cellstrata.quality.contracts import CONTRACTS, validate_stored
from cellstrata.session import map_concurrently
from cellstrata.silver.breaker import count_malformed_by_column, get_malformed_examples
from cellstrata.silver.cleaning import parse
from cellstrata.silver.load import run_per_dataset, read_silver
from cellstrata.silver.rules import (
    ALL_RULES,
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
    CleaningRules,
)
from cellstrata.sources.datasets import DATASETS
from cellstrata.sources.inputs import (
    read_lines,
    read_table,
    require_lines,
    repartition_if_small,
)
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import GOLD_LAYER


def clean_numeric_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the distinct raw values of each numeric column, flagging missing and malformed ones."""
    return run_per_dataset(spark, source_dir, cells.numeric_texts)


def clean_boolean_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each distinct raw churn, tower status and test result value to its parsed boolean."""
    boolean_columns = {
        CUSTOMER_RULES: "churn",
        TOWER_RULES: "status",
        CALL_TEST_RULES: "call_test_result",
    }
    return union_all(
        cells.profile_boolean_values(
            read_lines(spark, source_dir, rules.dataset), rules, column
        )
        for rules, column in boolean_columns.items()
    )


def classify_technology_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each distinct technology label in the logs, call tests, towers and events."""
    labels_df = run_per_dataset(
        spark,
        source_dir,
        lambda lines, rules: cells.profile_technology_labels(lines, *rules.technology),
        (LOG_RULES, CALL_TEST_RULES, TOWER_RULES),
    )
    events_table = "network_events_raw"
    event_labels_df = cells.profile_technology_labels(
        read_table(spark, source_dir, events_table), "network_type", EVENT_TECHNOLOGY
    )
    return labels_df.unionByName(
        event_labels_df.withColumn("dataset", F.lit(events_table))
    )


def parse_mixed_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each distinct log and call test timestamp as both month-first and day-first."""
    return run_per_dataset(
        spark,
        source_dir,
        lambda lines, rules: cells.profile_timestamp_values(lines, rules.time),
        (LOG_RULES, CALL_TEST_RULES),
    )


def circuit_breaker_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each checked column's malformed rate and whether it would trip the circuit breaker."""

    def count_malformed(lines: DataFrame, rules: CleaningRules) -> DataFrame:
        return count_malformed_by_column(
            parse(repartition_if_small(lines, "line_id"), rules), rules
        ).drop("place", "bad_lines")

    return run_per_dataset(spark, source_dir, count_malformed)


def destroyed_value_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first five malformed values per checked column, to help diagnose a warning or rejected load."""
    return run_per_dataset(
        spark,
        source_dir,
        lambda lines, rules: get_malformed_examples(
            parse(repartition_if_small(lines, "line_id"), rules), rules
        ),
    )


def silver_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows per dataset that the silver load quarantines, drops, removes as duplicates, keeps and clips."""
    return run_per_dataset(
        spark,
        source_dir,
        lambda lines, rules: accounting.reconcile_row_counts(
            repartition_if_small(lines, "line_id"), rules
        ),
    )


def delivery_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check freshness per dataset and day: 95% of rows must land within four hours after the day ends."""
    return run_per_dataset(
        spark,
        source_dir,
        lambda lines, rules: accounting.measure_freshness(lines, rules.dataset),
    )


def bronze_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the raw datasets: geography, time span, outages, dropped calls, duplicates and churn rate."""
    raw_dfs = map_concurrently(
        spark, lambda dataset: require_lines(spark, source_dir, dataset), DATASETS
    )
    return reports.build_bronze_profile(*raw_dfs)


def storm_window_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the raw data covers the storm period, including tower outages and dropped calls."""
    return reports.check_storm_coverage(
        *(
            read_lines(spark, source_dir, rules.dataset)
            for rules in (LOG_RULES, CALL_TEST_RULES, TOWER_RULES)
        )
    )


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four silver tables to a scratch warehouse and run their quality checks."""
    warehouse = Warehouse.scratch(spark)

    def write_table(rules: CleaningRules) -> None:
        with staging_scope():
            warehouse.replace(
                rules.table, read_silver(spark, source_dir, rules, rules.table.columns)
            )

    map_concurrently(spark, write_table, ALL_RULES)
    return reports.build_silver_report(warehouse)


def gold_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both marts to a scratch warehouse and audit them before dashboards use the data."""
    return reports.build_gold_report(
        build_scratch_warehouse(spark, source_dir, *GOLD_LAYER)
    )


def mart_contract_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both marts to a scratch warehouse and count the violations of each contract rule."""
    warehouse = build_scratch_warehouse(spark, source_dir, *GOLD_LAYER)
    return union_all(validate_stored(warehouse, contract) for contract in CONTRACTS)

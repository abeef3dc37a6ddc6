"""The gold jobs as named queries. Each reads a source directory and writes any marts to a scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.district import STORM
from cellstrata.functions.times import local_day
from cellstrata.gold import churn_risk, coverage, network_quality, views
from cellstrata.gold.from_source import read_on_time_inputs, build_scratch_warehouse
from cellstrata.gold.late_data import merge_late_lines, read_late_days
from cellstrata.operators.nearest import SearchStrategy
from cellstrata.operators.staging import staging_scope
from cellstrata.operators.tiles import search_by_tiles
from cellstrata.session import map_concurrently
from cellstrata.silver.load import read_silver, read_silver_datasets, to_silver
from cellstrata.silver.rules import (
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
    CleaningRules,
)
from cellstrata.sources.inputs import read_lines
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import CHURN_RISK, NETWORK_QUALITY, TOWER_KEY

# The storm days and the following day, whose data was still incomplete when the storm ended.
STORM_BACKFILL_DAYS = (*STORM.days, date(2026, 1, 31))


def latest_tower_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest snapshot with coordinates for each physical tower."""
    return coverage.get_latest_towers(
        read_silver(spark, source_dir, TOWER_RULES, coverage.TOWER_COLUMNS)
    )


def nearest_tower(
    spark: SparkSession, source_dir: str, search: SearchStrategy | None = None
) -> DataFrame:
    """Return each radio log with its nearest tower and the distance to it, using an exact search."""
    log_columns = [
        "silver_row_id",
        "timestamp_log",
        "phone_number",
        "latitude",
        "longitude",
    ]
    silver_dfs = read_silver_datasets(
        spark, source_dir, {LOG_RULES: log_columns, TOWER_RULES: coverage.TOWER_COLUMNS}
    )
    return coverage.with_nearest_tower(
        silver_dfs[LOG_RULES],
        coverage.get_serving_towers(silver_dfs[TOWER_RULES]),
        search,
    ).select(
        F.col("silver_row_id").alias("log_row_id"),
        local_day("timestamp_log").alias("log_day"),
        "phone_number",
        "tower_row_id",
        *TOWER_KEY,
        "distance_m",
    )


def nearest_tower_by_tiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the nearest towers with the tile-based search, normally reserved for inventories too large to broadcast."""
    return nearest_tower(spark, source_dir, search_by_tiles)


def last_test_per_phone_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest call test result per phone and day."""
    return network_quality.get_latest_daily_tests(
        read_silver(
            spark, source_dir, CALL_TEST_RULES, network_quality.INPUTS[CALL_TEST_RULES]
        )
    )


def gold_network_quality_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the network quality mart: radio conditions and call outcomes per tower and day."""
    return (
        build_scratch_warehouse(spark, source_dir, NETWORK_QUALITY)
        .read(NETWORK_QUALITY)
        .drop(*TOWER_KEY)
    )


def gold_churn_risk_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the churn risk mart: billing, voice quality and storm exposure per customer and day."""
    return build_scratch_warehouse(spark, source_dir, CHURN_RISK).read(CHURN_RISK)


def storm_impact_executive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the executive view, which joins both marts by day."""
    return views.publish_executive_view(
        build_scratch_warehouse(spark, source_dir, NETWORK_QUALITY, CHURN_RISK)
    )


def network_quality_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the view of the latest network quality record for each antenna."""
    return views.publish_current_quality(
        build_scratch_warehouse(spark, source_dir, NETWORK_QUALITY)
    )


def masked_churn_view(
    spark: SparkSession, source_dir: str, salt: str = "example-salt"
) -> DataFrame:
    """Publish the churn mart with hashed phone numbers. Use a secret salt in production."""
    return views.publish_masked_churn(
        build_scratch_warehouse(spark, source_dir, CHURN_RISK), salt
    )


def down_antenna_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the antennas that were down on each day, for the infrastructure map."""
    mart_df = build_scratch_warehouse(spark, source_dir, NETWORK_QUALITY).read(
        NETWORK_QUALITY
    )
    return mart_df.where(~F.col("estado_antena")).select(
        "gold_row_id",
        "data_hora",
        "zona",
        "id_antena_conectada",
        "potencia_rsrp",
        "estado_antena",
        "telefones_falha",
    )


def network_quality_day_backfill(
    spark: SparkSession,
    source_dir: str,
    cutoff_date: date = STORM.last,
    days: Sequence[date] = STORM_BACKFILL_DAYS,
) -> DataFrame:
    """Build the mart from the files delivered up to ``cutoff_date``, then backfill ``days`` from all files."""
    warehouse = Warehouse.scratch(spark)

    def read_as_of_cutoff(rules: CleaningRules) -> DataFrame:
        lines = read_lines(spark, source_dir, rules.dataset).where(
            F.col("file_day") <= cutoff_date
        )
        return to_silver(lines, rules, network_quality.INPUTS[rules])

    with staging_scope():
        network_quality.store_network_quality(
            warehouse,
            *map_concurrently(spark, read_as_of_cutoff, network_quality.INPUTS),
        )
        full_inputs = read_silver_datasets(spark, source_dir, network_quality.INPUTS)
        network_quality.backfill_network_quality(warehouse, days, *full_inputs.values())

    return (
        warehouse.read(NETWORK_QUALITY)
        .dropna(subset="data_hora")
        .select(
            "data_hora",
            *TOWER_KEY,
            "estado_antena",
            "potencia_rsrp",
            "ruido_sinr",
            *network_quality.PHONE_COUNT_OUTCOMES,
            local_day("data_hora").isin(*days).alias("backfilled"),
        )
    )


def churn_late_data_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the churn mart from on-time lines, then merge those that arrived up to three days late."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(CHURN_RISK)
    with staging_scope():
        customers, logs, call_tests = read_on_time_inputs(spark, source_dir)
        churn_risk.store_churn_risk(warehouse, customers, logs, call_tests)
        merge_result = merge_late_lines(
            warehouse, customers, *read_late_days(spark, source_dir)
        )

    is_recomputed = F.col("data_referencia").isin(merge_result.days)
    return (
        warehouse.read(CHURN_RISK)
        .drop("gold_row_id")
        .withColumn("recomputed", is_recomputed)
    )

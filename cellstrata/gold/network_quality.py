"""The network quality mart: radio conditions and call outcomes per tower and day."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.geo import assign_zone
from cellstrata.functions.numbers import decimal_sums, merge_decimal_sums, rounded_mean
from cellstrata.functions.technology import TOWER_TECHNOLOGY
from cellstrata.functions.times import local_day, parse_day
from cellstrata.gold.coverage import (
    TOWER_COLUMNS,
    filter_located_towers,
    get_serving_towers,
    with_nearest_tower,
)
from cellstrata.gold.rebuilding import get_next_row_id, preserve_extra_columns
from cellstrata.operators.ordering import number_rows
from cellstrata.operators.staging import staging_scope
from cellstrata.silver.rules import LOG_RULES, CALL_TEST_RULES, TOWER_RULES
from cellstrata.warehouse.store import WriteResult, Warehouse
from cellstrata.warehouse.tables import NETWORK_QUALITY, TOWER_KEY

logger = logging.getLogger(__name__)

# The mart's silver input tables and the columns required from each.
INPUTS = {
    LOG_RULES: (
        "timestamp_log",
        "phone_number",
        "latitude",
        "longitude",
        "rsrp",
        "rsrq",
        "sinr",
        "downlink_mbps",
    ),
    CALL_TEST_RULES: ("date_of_test", "phone_number", "result"),
    TOWER_RULES: TOWER_COLUMNS,
}

# Maps each mean column in the mart to the log column it averages.
MEAN_SOURCE_COLUMNS = {
    "potencia_rsrp": "rsrp",
    "qualidade_rsrq": "rsrq",
    "ruido_sinr": "sinr",
    "velocidade_downlink": "downlink_mbps",
}

# Readings outside these ranges are treated as sensor faults.
VALID_RANGES = {
    "rsrp": (-140, -44),
    "rsrq": (-50, 30),
    "sinr": (-30, 80),
    "downlink_mbps": (0, 5000),
}

# Maps each phone count column to the outcome it counts, based on each phone's last call test of the day.
PHONE_COUNT_OUTCOMES = {
    "telefones_sucesso": True,
    "telefones_falha": False,
    "telefones_sem_teste": None,
}


def build_network_quality(warehouse: Warehouse) -> WriteResult:
    """Rebuild the mart from the stored silver tables. Fails if any of them is missing."""
    return store_network_quality(
        warehouse, *(warehouse.read(rules.table) for rules in INPUTS)
    )


def store_network_quality(
    warehouse: Warehouse, logs: DataFrame, call_tests: DataFrame, towers: DataFrame
) -> WriteResult:
    """Overwrite the mart. If there are no logs, it is emptied so that it never serves stale data."""
    with staging_scope():
        mart_df = with_gold_row_id(tower_days(logs, call_tests, towers))
        row_count = warehouse.replace(
            NETWORK_QUALITY, preserve_extra_columns(warehouse, NETWORK_QUALITY, mart_df)
        )
    logger.info("Stored %d rows in %s", row_count, NETWORK_QUALITY)
    return WriteResult.LOADED if row_count else WriteResult.CLEARED


def backfill_from_silver(warehouse: Warehouse, days: Sequence[date]) -> int:
    """Run :func:`backfill_network_quality` on the silver tables, reading logs and call tests only for ``days``."""
    logs, call_tests = (
        warehouse.read(rules.table, days) for rules in (LOG_RULES, CALL_TEST_RULES)
    )
    return backfill_network_quality(
        warehouse, days, logs, call_tests, warehouse.read(TOWER_RULES.table)
    )


def backfill_network_quality(
    warehouse: Warehouse,
    days: Sequence[date],
    logs: DataFrame,
    call_tests: DataFrame,
    towers: DataFrame,
) -> int:
    """Recompute and overwrite only the given days of the stored mart, and return their row count."""
    with staging_scope():
        mart_df = with_gold_row_id(
            tower_days(logs, call_tests, towers, days),
            get_next_row_id(warehouse, NETWORK_QUALITY, days),
        )
        return warehouse.replace_days(
            NETWORK_QUALITY,
            preserve_extra_columns(warehouse, NETWORK_QUALITY, mart_df, days),
            days,
        )


def with_gold_row_id(df: DataFrame, first_id: int = 1) -> DataFrame:
    """Add a sequential ``gold_row_id`` to the output of :func:`tower_days`, ordered by day and then tower."""
    return number_rows(df, ["data_hora", "silver_row_id"], "gold_row_id", first_id)


def tower_days(
    logs: DataFrame,
    call_tests: DataFrame,
    towers: DataFrame,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Build one mart row, without ``gold_row_id``, per tower snapshot with coordinates on ``days`` (default: all).

    Each log is assigned to its nearest tower. A full build returns no rows if there are no logs.
    """
    serving_towers = get_serving_towers(towers)
    has_rows = F.lit(days is not None or not logs.isEmpty())
    snapshots = (
        filter_located_towers(towers)
        .withColumn("day", parse_day("snapshot_date"))
        .where(has_rows)
    )
    logs = logs.withColumn("day", local_day("timestamp_log"))
    outcomes = get_latest_daily_tests(call_tests).selectExpr(
        "phone_number", "test_day AS day", "last_result"
    )
    if days is not None:
        snapshots, logs, outcomes = (
            df.where(F.col("day").isin(*days)) for df in (snapshots, logs, outcomes)
        )

    radio_metrics = _aggregate_radio_conditions(
        with_nearest_tower(logs, serving_towers), outcomes
    )
    return snapshots.join(radio_metrics, [*TOWER_KEY, "day"], "left").select(
        "silver_row_id",
        F.col("day").cast("timestamp_ntz").alias("data_hora"),
        assign_zone("lat", "lon").alias("zona"),
        F.col("lat").alias("latitude_ocorrencia"),
        F.col("lon").alias("longitude_ocorrencia"),
        F.col("lat").alias("torre_latitude"),
        F.col("lon").alias("torre_longitude"),
        F.col("cell").cast("bigint").alias("id_antena_conectada"),
        F.col("status").alias("estado_antena"),
        "distancia_antena_m",
        TOWER_TECHNOLOGY.decode().alias("tecnologia_rede"),
        *MEAN_SOURCE_COLUMNS,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in PHONE_COUNT_OUTCOMES),
        *TOWER_KEY,
    )


def get_latest_daily_tests(call_tests: DataFrame) -> DataFrame:
    """Return the latest call test's timestamp and result, and the test count, per phone and ``test_day``."""
    return (
        call_tests.dropna(subset="phone_number")
        .groupBy("phone_number", local_day("date_of_test").alias("test_day"))
        .agg(
            F.max("date_of_test").alias("last_test_at"),
            F.max_by("result", "date_of_test").alias("last_result"),
            F.count("*").alias("test_count"),
        )
    )


def plausible(metric: str) -> Column:
    """Return the ``metric`` column with out-of-range readings (sensor faults) set to null."""
    return F.when(F.col(metric).between(*VALID_RANGES[metric]), F.col(metric))


def _aggregate_radio_conditions(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute mean readings and phone counts per tower and day.

    Logs are pre-aggregated per phone. This counts each phone once, and reduces skew from phones
    with very many logs before the join with the test results.
    """
    per_phone = logs.groupBy(*TOWER_KEY, "day", "phone_number").agg(
        *(
            decimal_sums(plausible(metric)).alias(name)
            for name, metric in MEAN_SOURCE_COLUMNS.items()
        ),
        F.sum("distance_m").alias("metres"),
        F.count("distance_m").alias("distances"),
    )
    has_phone = F.isnotnull("phone_number")
    result = F.col("last_result")
    return (
        per_phone.join(outcomes, ["phone_number", "day"], "left")
        .groupBy(*TOWER_KEY, "day")
        .agg(
            *(
                rounded_mean(merge_decimal_sums(F.col(name))).alias(name)
                for name in MEAN_SOURCE_COLUMNS
            ),
            F.round(F.try_divide(F.sum("metres"), F.sum("distances")), 2).alias(
                "distancia_antena_m"
            ),
            *(
                F.count_if(has_phone & result.eqNullSafe(outcome)).alias(name)
                for name, outcome in PHONE_COUNT_OUTCOMES.items()
            ),
        )
    )

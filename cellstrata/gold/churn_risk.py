"""The churn risk mart: billing, voice quality and storm exposure per customer and day."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.errors import MissingInputError
from cellstrata.functions.geo import is_east
from cellstrata.functions.numbers import decimal_sums, rounded_mean
from cellstrata.functions.times import date_array_literal, local_day
from cellstrata.gold.rebuilding import preserve_extra_columns
from cellstrata.operators.grouping import collect_distinct_days, union_all
from cellstrata.silver.rules import CUSTOMER_RULES, LOG_RULES, CALL_TEST_RULES
from cellstrata.warehouse.store import WriteResult, Warehouse
from cellstrata.warehouse.tables import CHURN_RISK

logger = logging.getLogger(__name__)

CHARGES = ("day_charge", "eve_charge", "night_charge", "intl_charge")

# The mart's silver input tables and the columns required from each.
INPUTS = {
    CUSTOMER_RULES: (
        "silver_row_id",
        "phone_number",
        "account_length",
        "custserv_calls",
        "churn",
        *CHARGES,
    ),
    LOG_RULES: ("timestamp_log", "phone_number", "longitude"),
    CALL_TEST_RULES: ("date_of_test", "phone_number", "result", "mos"),
}


def build_churn_risk(warehouse: Warehouse) -> WriteResult:
    """Rebuild the mart from the stored silver tables. Fails if any of them is missing."""
    return store_churn_risk(
        warehouse, *(warehouse.read(rules.table) for rules in INPUTS)
    )


def store_churn_risk(
    warehouse: Warehouse, customers: DataFrame, logs: DataFrame, call_tests: DataFrame
) -> WriteResult:
    """Overwrite the mart. Fails if there are no customers; skips the write if there is no activity."""
    if customers.isEmpty():
        raise MissingInputError(f"There are no customers to build {CHURN_RISK} from")
    days = collect_activity_days(logs, call_tests)
    if not days:
        logger.warning(
            "There are neither logs nor tests, so %s stays as it is", CHURN_RISK
        )
        return WriteResult.SKIPPED
    mart_df = build_customer_days(customers, logs, call_tests, days)
    row_count = warehouse.replace(
        CHURN_RISK, preserve_extra_columns(warehouse, CHURN_RISK, mart_df)
    )
    logger.info("Stored %d rows in %s", row_count, CHURN_RISK)
    return WriteResult.LOADED


def collect_activity_days(logs: DataFrame, call_tests: DataFrame) -> list[date]:
    """Return the distinct dates that have at least one log or call test."""
    timestamps = logs.select("timestamp_log").union(call_tests.select("date_of_test"))
    return collect_distinct_days(timestamps, local_day("timestamp_log"))


def total_charge() -> Column:
    """Return the sum of a customer's four charges, or null if any of them is null."""
    return F.expr(" + ".join(CHARGES))


def build_customer_days(
    customers: DataFrame,
    logs: DataFrame,
    call_tests: DataFrame,
    days: Sequence[date] | None = None,
    first_id: int = 1,
) -> DataFrame:
    """Build one mart row per customer and day. ``days`` defaults to all days with activity.

    Each phone's activity is aggregated into a map keyed by day before the join, so rows are exploded
    by day only after the last shuffle. Silver customer ids are consecutive and ordered by phone, so
    gold ids ordered by day and phone can be computed arithmetically, without a sort.
    """
    days = collect_activity_days(logs, call_tests) if days is None else days
    customer_count = customers.select(F.max("silver_row_id")).scalar()
    customer_days = customers.join(
        _aggregate_activity_by_phone(logs, call_tests), "phone_number", "left"
    ).select("*", F.posexplode(date_array_literal(days)).alias("day_number", "day"))
    return customer_days.withColumn(
        "today", F.try_element_at("activity", "day")
    ).select(
        (
            F.col("day_number") * customer_count
            + F.col("silver_row_id")
            + (first_id - 1)
        ).alias("gold_row_id"),
        F.col("day").alias("data_referencia"),
        F.col("phone_number").alias("telefone"),
        F.coalesce("today.in_east", F.lit(False)).alias("afetado_tempestade"),
        total_charge().alias("receita_em_risco"),
        F.col("account_length").alias("tempo_subscrito"),
        F.col("custserv_calls").alias("total_chamadas_suporte"),
        F.coalesce("today.drops", F.lit(0)).alias("total_drops"),
        F.col("today.mos").alias("qualidade_audio_mos"),
        F.col("churn").alias("desistencia"),
    )


def _aggregate_activity_by_phone(logs: DataFrame, call_tests: DataFrame) -> DataFrame:
    log_events = logs.select(
        "phone_number", local_day("timestamp_log").alias("day"), "longitude"
    )
    test_events = call_tests.select(
        "phone_number", local_day("date_of_test").alias("day"), "result", "mos"
    )
    daily_metrics = F.struct(
        F.bool_or(is_east(F.col("longitude"))).alias("in_east"),
        F.count_if(~F.col("result")).alias("drops"),
        rounded_mean(decimal_sums(F.col("mos"))).alias("mos"),
    )
    return (
        union_all([log_events, test_events])
        .dropna(subset=["phone_number", "day"])
        .groupBy("phone_number", "day")
        .agg(daily_metrics.alias("facts"))
        .groupBy("phone_number")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "facts"))).alias(
                "activity"
            )
        )
    )

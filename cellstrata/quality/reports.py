"""Single-row data quality reports for each layer. A failed check sets its column to false instead of raising."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.district import STORM, Period
from cellstrata.functions.flags import parse_churn
from cellstrata.functions.numbers import parse_number
from cellstrata.functions.times import (
    local_day,
    timestamp_ntz_literal,
    parse_local_time,
)
from cellstrata.operators.joins import with_totals
from cellstrata.sources.datasets import CDR_CUSTOMERS
from cellstrata.warehouse import tables
from cellstrata.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

# Data quality check thresholds.
REGION_LATITUDES = (39, 40)
MIN_TIMESTAMPED_LOGS_PERCENT = 90
RSRP_RANGE = (-140, -60)
MAX_MOS = 5.5
MIN_COMPLETENESS_PERCENT = 99


def build_bronze_profile(
    customers_df: DataFrame,
    logs_df: DataFrame,
    tests_df: DataFrame,
    towers_df: DataFrame,
) -> DataFrame:
    """Profile the raw data: geography, time span, outages, dropped calls, duplicates and churn rate."""
    if "deviceid" not in logs_df.columns:
        logger.error("The radio logs lack the device id column")
    min_lat, max_lat = REGION_LATITUDES
    tower_metrics = towers_df.withColumns(
        {name: parse_number(name) for name in ("lat", "lon")}
    ).agg(
        *_min_max_aggregates({"tower_lat": "lat", "tower_lon": "lon"}),
        _never(~F.col("lat").between(min_lat, max_lat)).alias("towers_in_region"),
        _count_outage_lines(towers_df),
    )
    log_metrics = logs_df.withColumns(
        {"time": parse_local_time("timestamp_log"), "lat": parse_number("latitude")}
    ).agg(
        *_min_max_aggregates({"log_time": "time", "log_lat": "lat"}),
        _never(F.col("lat") > max_lat).alias("logs_in_region"),
    )
    test_metrics = tests_df.agg(
        F.count_if(_is_dropped_call()).alias("drop_lines"),
        _any_row_matches(F.col("mos").contains(",")).alias("mos_has_comma"),
    )
    row_counts_df = customers_df.groupBy(*CDR_CUSTOMERS.columns).agg(
        F.count("*").alias("copies")
    )
    churned_count = F.sum(F.when(parse_churn("churn"), F.col("copies")).otherwise(0))
    billing_metrics = row_counts_df.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("billing_duplicates"),
        (100 * churned_count / F.sum("copies")).alias("churn_rate_pct"),
    )
    return with_totals(tower_metrics, log_metrics, test_metrics, billing_metrics)


def check_storm_coverage(
    logs_df: DataFrame, tests_df: DataFrame, towers_df: DataFrame, storm: Period = STORM
) -> DataFrame:
    """Report the raw data's coverage of the storm period. Call tests are counted up to 00:00 on its last day."""
    time_range_df = logs_df.withColumn("time", parse_local_time("timestamp_log")).agg(
        *_min_max_aggregates({"time": "time"}),
        _any_row_matches(F.col("rsrp").contains("dBm")).alias("rsrp_has_unit"),
    )
    log_metrics = time_range_df.select(
        local_day("time_min").alias("first_log_day"),
        local_day("time_max").alias("last_log_day"),
        F.expr("extract(DAY FROM time_max - time_min) AS span_days"),
        "rsrp_has_unit",
    )
    tower_metrics = towers_df.agg(
        F.count("*").alias("tower_lines"), _count_outage_lines(towers_df)
    )
    start, end = (
        timestamp_ntz_literal(datetime.combine(day, time.min))
        for day in (storm.first, storm.last)
    )
    in_storm = F.col("time").between(start, end)
    test_metrics = tests_df.withColumn("time", parse_local_time("date_of_test")).agg(
        F.count_if(in_storm).alias("storm_tests"),
        F.count_if(in_storm & _is_dropped_call()).alias("storm_drops"),
    )
    return with_totals(log_metrics, tower_metrics, test_metrics)


def build_silver_report(warehouse: Warehouse) -> DataFrame:
    """Check the stored silver tables for parsed timestamps, valid ranges, unique customers and boolean types."""
    row_count = F.count("*")
    log_metrics = warehouse.read(tables.NETWORK_LOGS).agg(
        row_count.alias("log_rows"),
        F.count("timestamp_log").alias("timed_logs"),
        *_min_max_aggregates({"rsrp": "rsrp"}),
        (
            F.count("timestamp_log") * 100 >= row_count * MIN_TIMESTAMPED_LOGS_PERCENT
        ).alias("times_ok"),
        _never(~F.col("rsrp").between(*RSRP_RANGE)).alias("rsrp_ok"),
    )
    test_metrics = warehouse.read(tables.CALL_TESTS).agg(
        *_min_max_aggregates({"mos": "mos"}),
        F.count_if(F.isnull("result")).alias("null_results"),
        _never(F.col("mos") > MAX_MOS).alias("mos_ok"),
    )
    customer_metrics = warehouse.read(tables.CDR_CUSTOMERS).agg(
        row_count.alias("customer_rows"),
        F.count_distinct("silver_row_id").alias("customer_ids"),
        F.count_distinct("phone_number").alias("customer_phones"),
        (F.count_distinct("phone_number") == row_count).alias("customers_ok"),
    )
    tower_types = warehouse.stored_types(tables.TOWERS)
    types_ok = (
        tower_types.get("status") == tower_types.get("radio_ohe_lte") == "boolean"
    )
    return with_totals(log_metrics, test_metrics, customer_metrics).withColumn(
        "types_ok", F.lit(types_ok)
    )


def build_gold_report(warehouse: Warehouse) -> DataFrame:
    """Audit the stored marts: antenna-day completeness, null keys, outages, churners and revenue at risk."""
    day_count = F.count_distinct("data_hora")
    antenna_count = F.count_distinct("id_antena_conectada")
    missing_coordinates = F.isnull("torre_latitude") | F.isnull("torre_longitude")
    is_down = ~F.col("estado_antena")
    network_metrics = warehouse.read(tables.NETWORK_QUALITY).agg(
        F.count("*").alias("network_rows"),
        day_count.alias("day_count"),
        antenna_count.alias("antenna_count"),
        F.count_if(missing_coordinates).alias("null_coordinates"),
        F.count_if(is_down).alias("down_rows"),
        (
            F.count("*") * 100 >= day_count * antenna_count * MIN_COMPLETENESS_PERCENT
        ).alias("matrix_ok"),
        _never(missing_coordinates).alias("coordinates_ok"),
        _any_row_matches(is_down).alias("storm_seen"),
    )
    missing_phone = F.isnull("telefone")
    missing_date = F.isnull("data_referencia")
    churn_metrics = warehouse.read(tables.CHURN_RISK).agg(
        F.count("*").alias("churn_rows"),
        F.count_if(missing_phone).alias("null_phones"),
        F.count_if(missing_date).alias("null_days"),
        F.count_if("desistencia").alias("churner_rows"),
        F.sum("receita_em_risco").alias("revenue_at_risk"),
        _never(missing_phone | missing_date).alias("keys_ok"),
    )
    return with_totals(network_metrics, churn_metrics)


def log_report(title: str, report_df: DataFrame) -> list[str]:
    """Log a single-row report and return the names of its failed checks."""
    metrics = report_df.first().asDict()
    failed_checks = [name for name, value in metrics.items() if value is False]
    logger.info("%s: %s", title, metrics)
    if failed_checks:
        logger.warning("%s: failed checks: %s", title, ", ".join(failed_checks))
    return failed_checks


def _min_max_aggregates(columns: Mapping[str, str]) -> list[Column]:
    agg_funcs = {"min": F.min, "max": F.max}
    return [
        func(column).alias(f"{prefix}_{suffix}")
        for prefix, column in columns.items()
        for suffix, func in agg_funcs.items()
    ]


def _any_row_matches(condition: Column) -> Column:
    return F.count_if(condition) > 0


def _never(condition: Column) -> Column:
    return F.count_if(condition) == 0


def _is_dropped_call() -> Column:
    return F.col("call_test_result") == "DROP"


def _count_outage_lines(towers_df: DataFrame) -> Column:
    is_down = (
        F.col("status") == "DOWN" if "status" in towers_df.columns else F.lit(False)
    )
    return F.count_if(is_down).alias("down_lines")

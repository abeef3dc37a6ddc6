"""Named analytics queries over a source directory. Each query cleans only the columns it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellstrata.analytics import customers, mobility, outages, sketches, storm
from cellstrata.functions.technology import LOG_TECHNOLOGY
from cellstrata.gold import churn_risk, network_quality
from cellstrata.gold.coverage import TOWER_COLUMNS
from cellstrata.gold.from_source import read_customer_days, read_tower_days
from cellstrata.session import run_concurrently
from cellstrata.silver.load import read_silver, read_silver_datasets
from cellstrata.silver.rules import (
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
)
from cellstrata.sources.inputs import read_lines
from cellstrata.warehouse.tables import TOWER_KEY

_TOWER_STATUS_COLUMNS = (*TOWER_KEY, "snapshot_date", "status")
_LOG_LOCATION_COLUMNS = ("timestamp_log", "phone_number", "latitude", "longitude")
_VOICE_QUALITY_INPUTS = {
    CUSTOMER_RULES: ["phone_number"],
    LOG_RULES: ["timestamp_log"],
    CALL_TEST_RULES: ["date_of_test", "phone_number", "mos"],
}


def down_fraction_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track repair progress as the number of sites down each day relative to the storm's first day."""
    return outages.compute_down_fraction(
        read_silver(
            spark, source_dir, TOWER_RULES, ["snapshot_date", "status", "lat", "lon"]
        )
    )


def tower_outage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each tower outage with its start, its duration and whether it ended in a repair."""
    return outages.find_outage_episodes(
        read_silver(spark, source_dir, TOWER_RULES, _TOWER_STATUS_COLUMNS)
    )


def tower_inventory_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the changes between consecutive tower inventory snapshots."""
    return outages.detect_inventory_changes(
        read_silver(spark, source_dir, TOWER_RULES, _TOWER_STATUS_COLUMNS)
    )


def outage_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster each day's down towers into connected areas for dispatching repair crews."""
    towers = read_silver(
        spark,
        source_dir,
        TOWER_RULES,
        ["silver_row_id", "snapshot_date", "status", "lat", "lon"],
    )
    return outages.cluster_outages(towers)


def revenue_behind_down_towers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the affected customers and revenue per down tower, for prioritizing repairs."""
    required_columns = {
        CUSTOMER_RULES: ["phone_number", "churn", *churn_risk.CHARGES],
        LOG_RULES: _LOG_LOCATION_COLUMNS,
        TOWER_RULES: TOWER_COLUMNS,
    }
    return outages.compute_outage_revenue_impact(
        *read_silver_datasets(spark, source_dir, required_columns).values()
    )


def nearest_active_tower(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each log whose nearest tower was down, find the nearest tower that was active that day."""
    required_columns = {
        LOG_RULES: ["silver_row_id", "timestamp_log", "latitude", "longitude"],
        TOWER_RULES: TOWER_COLUMNS,
    }
    return outages.find_fallback_towers(
        *read_silver_datasets(spark, source_dir, required_columns).values()
    )


def tower_handovers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily handovers between towers, with the mean pre-handover signal power and distance."""
    required_columns = {
        LOG_RULES: ["line_id", "rsrp", *_LOG_LOCATION_COLUMNS],
        TOWER_RULES: TOWER_COLUMNS,
    }
    return mobility.compute_handovers(
        *read_silver_datasets(spark, source_dir, required_columns).values(),
        tiebreak="line_id",
    )


def tower_call_drops_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the test call drop rate and the mean site distance of dropped calls per tower and day."""
    required_columns = {
        LOG_RULES: ["line_id", *_LOG_LOCATION_COLUMNS],
        CALL_TEST_RULES: [
            "date_of_test",
            "phone_number",
            "result",
            "distance_from_site_m",
        ],
        TOWER_RULES: TOWER_COLUMNS,
    }
    return mobility.compute_call_drop_rates(
        *read_silver_datasets(spark, source_dir, required_columns).values(),
        tiebreak="line_id",
    )


def customer_mos_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's seven-day rolling average voice quality (MOS)."""
    billing, logs, call_tests = read_silver_datasets(
        spark, source_dir, _VOICE_QUALITY_INPUTS
    ).values()
    return customers.compute_rolling_mos(
        billing, call_tests, churn_risk.collect_activity_days(logs, call_tests)
    )


def support_calls_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's seven-day rolling support call count from the daily billing snapshots."""
    return customers.compute_rolling_support_calls(
        read_lines(spark, source_dir, CUSTOMER_RULES.dataset)
    )


def revenue_at_risk_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project 30-day revenue at risk for customers with poor voice quality and repeated support calls."""
    silver, support_calls = run_concurrently(
        spark,
        lambda: read_silver_datasets(
            spark,
            source_dir,
            _VOICE_QUALITY_INPUTS,
            {CUSTOMER_RULES: churn_risk.CHARGES},
        ),
        lambda: support_calls_7d(spark, source_dir),
    )
    days = churn_risk.collect_activity_days(silver[LOG_RULES], silver[CALL_TEST_RULES])
    return customers.revenue_at_risk(
        silver[CUSTOMER_RULES], silver[CALL_TEST_RULES], support_calls, days
    )


def storm_cancellations_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily cancellations and the retention rate, inside and outside the storm zone."""
    logs = read_silver(spark, source_dir, LOG_RULES, churn_risk.INPUTS[LOG_RULES])
    return customers.compute_daily_cancellations(
        read_lines(spark, source_dir, CUSTOMER_RULES.dataset), logs
    )


def retention_priority_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each day's top 100 storm-affected, non-churned customers by revenue at risk."""
    return customers.rank_retention_priorities(read_customer_days(spark, source_dir))


def drop_rate_proxy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the percentage of tested phones whose last call failed, per antenna and day."""
    return storm.compute_antenna_drop_rates(
        network_quality.with_gold_row_id(read_tower_days(spark, source_dir))
    )


def storm_phase_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare network quality before, during and after the storm, per zone and technology."""
    return storm.compare_storm_phases(read_tower_days(spark, source_dir))


def storm_impact_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate storm impact per day and zone, counting each antenna and customer once."""
    silver = read_silver_datasets(
        spark,
        source_dir,
        network_quality.INPUTS,
        churn_risk.INPUTS,
        {LOG_RULES: ["line_id"]},
    )
    network_mart, churn_mart = run_concurrently(
        spark,
        lambda: network_quality.tower_days(
            silver[LOG_RULES], silver[CALL_TEST_RULES], silver[TOWER_RULES]
        ),
        lambda: churn_risk.build_customer_days(
            silver[CUSTOMER_RULES], silver[LOG_RULES], silver[CALL_TEST_RULES]
        ),
    )
    return storm.compute_impact_by_zone(
        network_mart, churn_mart, silver[LOG_RULES], tiebreak="line_id"
    )


def approx_distinct_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct phones per day and zone, with totals."""
    return sketches.estimate_distinct_phones(
        read_silver(spark, source_dir, LOG_RULES, _LOG_LOCATION_COLUMNS)
    )


def approx_signal_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily percentiles of signal power and download speed to show tails that averages hide."""
    columns = ["timestamp_log", "rsrp", "downlink_mbps", *LOG_TECHNOLOGY.flags]
    return sketches.estimate_signal_percentiles(
        read_silver(spark, source_dir, LOG_RULES, columns)
    )

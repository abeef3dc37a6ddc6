"""Test that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict

from cellstrata.analytics import queries, sketches
from cellstrata.functions.technology import LOG_TECHNOLOGY
from cellstrata.plain_sql import build_plain_sql
from tests.compare import run_sql


def test_distinct_phone_estimates_by_group_and_total(spark, sample_dir):
    phones_by_group = defaultdict(list)
    for log in run_sql(
        build_plain_sql("silver_network_logs"), sample_dir("sf0.01")
    ).to_pylist():
        zone = ("Norte" if log["latitude"] > 39.75 else "Sul") + (
            "-Leste" if log["longitude"] > -8.8 else "-Oeste"
        )
        day = log["timestamp_log"].date()
        if log["phone_number"] is not None:
            for group in ((day, zone), (day, "all"), (None, zone), (None, "all")):
                phones_by_group[group].append(log["phone_number"])

    estimates = queries.approx_distinct_phones(spark, sample_dir("sf0.01")).collect()
    assert len(estimates) == len(phones_by_group)
    for row in estimates:
        phones = phones_by_group[row.log_day, row.zona]
        assert row.log_count == len(phones)
        assert abs(row.approx_phones - len(set(phones))) <= max(
            2, 0.05 * len(set(phones))
        )


def test_distinct_phone_estimate_when_cardinality_exceeds_sketch_size(spark):
    logs_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS phone_number",
        "TIMESTAMP_NTZ '2026-01-20' AS timestamp_log",
        "39 + id % 3 AS latitude",
        "0 AS longitude",
    )
    grand_total = (
        sketches.estimate_distinct_phones(logs_df)
        .where("log_day IS NULL AND zona = 'all'")
        .first()
    )
    assert abs(grand_total.approx_phones - 200_000) <= 10_000
    assert sketches.estimate_distinct_phones(logs_df.where("latitude < 0")).isEmpty()


def test_percentile_rank_error_is_within_one_percent(spark, sample_dir):
    readings = defaultdict(list)
    for log in run_sql(
        build_plain_sql("silver_network_logs"), sample_dir("sf0.01")
    ).to_pylist():
        group = log["timestamp_log"].date(), next(
            name for flag, name in LOG_TECHNOLOGY.flags.items() if log[flag]
        )
        if log["rsrp"] is not None:
            readings[*group, "rsrp"].append(log["rsrp"])
        if log["downlink_mbps"] is not None and 0 <= log["downlink_mbps"] <= 5000:
            readings[*group, "downlink_mbps"].append(log["downlink_mbps"])

    estimates = queries.approx_signal_percentiles(spark, sample_dir("sf0.01")).collect()
    assert len(estimates) == len(readings)
    for row in estimates:
        values = readings[row.log_day, row.technology, row.measure]
        assert row.value_count == len(values) and row.p05 <= row.p50 <= row.p95
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.01
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.01
            ) * len(values)

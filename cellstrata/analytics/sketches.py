"""Approximate dashboard metrics for very large log tables, using fixed-size sketches merged map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.geo import assign_zone
from cellstrata.functions.technology import LOG_TECHNOLOGY
from cellstrata.functions.times import local_day
from cellstrata.gold.network_quality import plausible

# 2**14 HLL registers give a standard error of 0.8%; the percentile rank error is at most 0.1%.
_HLL_LG_CONFIG_K = 14
_PERCENTILE_ACCURACY = 1_000

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_distinct_phones(logs: DataFrame) -> DataFrame:
    """Count logs and estimate distinct phones per day and zone. Totals merge HLL sketches to avoid a rescan."""
    sketches = (
        logs.dropna(subset="phone_number")
        .groupBy(
            local_day("timestamp_log").alias("log_day"),
            assign_zone("latitude", "longitude").alias("zona"),
        )
        .agg(
            F.count("*").alias("logs"),
            F.hll_sketch_agg("phone_number", _HLL_LG_CONFIG_K).alias("phones"),
        )
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("phones"))
    totals = sketches.cube("log_day", "zona").agg(
        F.sum("logs").alias("log_count"), estimate.alias("approx_phones")
    )
    return totals.fillna({"zona": "all"})


def estimate_signal_percentiles(logs: DataFrame) -> DataFrame:
    """Estimate percentiles of signal power and download speed per day and technology."""
    measures = ["rsrp", "downlink_mbps"]
    readings = logs.select(
        local_day("timestamp_log").alias("log_day"),
        LOG_TECHNOLOGY.decode().alias("technology"),
        *(plausible(measure).alias(measure) for measure in measures),
    ).unpivot(["log_day", "technology"], measures, "measure", "value")
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        readings.dropna(subset="value")
        .groupBy("log_day", "technology", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )

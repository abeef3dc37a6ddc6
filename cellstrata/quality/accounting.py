"""Row count reconciliation and freshness metrics for raw lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstrata.bronze.landing import own_day
from cellstrata.functions.numbers import clip
from cellstrata.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from cellstrata.gold.late_data import ALLOWED_LATENESS_DAYS
from cellstrata.silver.cleaning import is_malformed, parse, cast_integer_columns
from cellstrata.silver.rules import CleaningRules
from cellstrata.sources.datasets import Dataset

# Freshness SLO: this percentage of a day's lines must land within this many seconds of the end of the day.
FRESHNESS_SLO_PERCENT = 95
FRESHNESS_SLO_SECONDS = 4 * SECONDS_PER_HOUR


def reconcile_row_counts(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one row with the counts of quarantined, dropped, superseded and kept lines, in a single pass."""
    drop_conditions = {
        "quarantined": is_malformed(),
        "no_coordinates": _any_of([F.isnull(column) for column in rules.position]),
        "no_time": F.isnull(rules.time) if rules.time else F.lit(False),
    }
    drop_reason = F.coalesce(
        *(F.when(condition, name) for name, condition in drop_conditions.items())
    )
    is_clipped = _any_of(
        [
            F.col(name) != clip(F.col(name), *bounds)
            for name, bounds in rules.bounds.items()
        ]
    )
    classified = cast_integer_columns(parse(lines, rules), rules).withColumns(
        {"loss": drop_reason, "clipped": is_clipped, "lines": F.lit(1)}
    )
    if rules.one_row_per_key:
        classified = classified.groupBy("loss", *rules.order).agg(
            F.count("*").alias("lines"), F.max_by("clipped", "line_id").alias("clipped")
        )

    is_valid = F.isnull("loss")
    return classified.agg(
        _count_lines_where(F.lit(True)).alias("lines_in"),
        *(
            _count_lines_where(F.col("loss") == name).alias(name)
            for name in drop_conditions
        ),
        (_count_lines_where(is_valid) - F.count_if(is_valid)).alias("superseded"),
        F.count_if(is_valid).alias("kept"),
        F.count_if(is_valid & F.col("clipped")).alias("clipped"),
    )


def measure_freshness(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the exact p95 ingestion delay and the number of lines past the allowed lateness, per ``own_day``.

    Lines are pre-aggregated by second of delay, so the running total processes each distinct value only once.
    """
    grouped = lines.groupBy(
        own_day(dataset).alias("own_day"), F.unix_seconds("ingested_at").alias("landed")
    )
    day_end = (F.unix_date("own_day").cast("bigint") + 1) * SECONDS_PER_DAY
    delays = grouped.agg(F.count("*").alias("lines")).withColumn(
        "delay", F.col("landed") - day_end
    )

    day_window = Window.partitionBy("own_day")
    running_total = F.sum("lines").over(day_window.orderBy(F.asc_nulls_last("delay")))
    ranked = delays.withColumn(
        "covers",
        running_total * 100 >= F.sum("lines").over(day_window) * FRESHNESS_SLO_PERCENT,
    )
    percentile = F.min(F.when(F.col("covers"), F.col("delay")))
    return (
        ranked.dropna(subset="own_day")
        .groupBy("own_day")
        .agg(
            F.sum("lines").alias("line_count"),
            percentile.alias("p95_delay_s"),
            (percentile <= FRESHNESS_SLO_SECONDS).alias("objective_met"),
            _count_lines_where(
                F.col("delay") > ALLOWED_LATENESS_DAYS * SECONDS_PER_DAY
            ).alias("too_late_lines"),
        )
    )


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _count_lines_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))

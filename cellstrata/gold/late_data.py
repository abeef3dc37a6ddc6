"""Merge late-arriving logs and call tests into the stored churn mart."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.bronze.landing import list_landed_partitions, own_day
from cellstrata.functions.times import is_in_dates
from cellstrata.gold import churn_risk
from cellstrata.gold.rebuilding import get_next_row_id, preserve_extra_columns
from cellstrata.operators.grouping import union_all
from cellstrata.operators.staging import stage, staging_scope
from cellstrata.session import run_concurrently
from cellstrata.silver.cleaning import parse, get_required_raw_columns, silver_rows
from cellstrata.silver.rules import LOG_RULES, CALL_TEST_RULES, CleaningRules
from cellstrata.sources.inputs import read_lines
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import CHURN_RISK

logger = logging.getLogger(__name__)

ALLOWED_LATENESS_DAYS = 3


class LateMergeResult(NamedTuple):
    """The days recomputed by a merge, and the counts of accepted and rejected late lines."""

    days: list[date]
    late_lines: int
    refused_lines: int


def days_late(rules: CleaningRules) -> Column:
    """Return the days from a raw line's event date to its delivery date, or 0 if it has no valid timestamp."""
    return F.coalesce(F.datediff("file_day", own_day(rules.dataset)), F.lit(0))


def merge_late_lines(
    warehouse: Warehouse,
    customers: DataFrame,
    log_lines: DataFrame,
    test_lines: DataFrame,
    delivered_since: date | None = None,
) -> LateMergeResult:
    """Recompute and overwrite only the days with lines that arrived one to three days late.

    The inputs must include every line delivered for those days, since a late call test can supersede an earlier
    report of the same test. With ``delivered_since``, only late lines delivered on or after it trigger a recompute.
    """
    summary = _summarize_late_arrivals(log_lines, test_lines, delivered_since)
    logger.info(
        "Merging %d late lines; refused %d as too late",
        summary.late_lines,
        summary.refused_lines,
    )
    if not summary.days:
        return summary
    with staging_scope():
        logs, call_tests, first_id = run_concurrently(
            warehouse.spark,
            lambda: _build_silver_rows_for_days(log_lines, LOG_RULES, summary.days),
            lambda: _build_silver_rows_for_days(
                test_lines, CALL_TEST_RULES, summary.days
            ),
            lambda: get_next_row_id(warehouse, CHURN_RISK, summary.days),
        )
        mart_df = churn_risk.build_customer_days(
            customers, logs, call_tests, first_id=first_id
        )
        warehouse.replace_days(
            CHURN_RISK,
            preserve_extra_columns(warehouse, CHURN_RISK, mart_df, summary.days),
            summary.days,
        )
    return summary


def read_late_days(
    spark: SparkSession, source_dir: str, delivered_since: date | None = None
) -> list[DataFrame]:
    """Read the log and call test lines required by :func:`merge_late_lines`.

    If both datasets are landed, their partitions are pruned by directory name to the days with late arrivals.
    """
    dataset_partitions = [
        list_landed_partitions(spark, source_dir, rules.dataset)
        for rules in (LOG_RULES, CALL_TEST_RULES)
    ]
    since = delivered_since or date.min
    late_days = {
        day
        for partitions in dataset_partitions
        for day, file_day in partitions
        if file_day > day and file_day >= since
    }
    return [
        read_lines(
            spark,
            source_dir,
            rules.dataset,
            late_days if all(dataset_partitions) else None,
        )
        for rules in (LOG_RULES, CALL_TEST_RULES)
    ]


def _summarize_late_arrivals(
    log_lines: DataFrame, test_lines: DataFrame, since: date | None
) -> LateMergeResult:
    arrivals = union_all(
        lines.select("file_day", own_day(rules.dataset).alias("day"))
        for lines, rules in ((log_lines, LOG_RULES), (test_lines, CALL_TEST_RULES))
    )
    if since:
        arrivals = arrivals.where(F.col("file_day") >= since)
    lateness = F.datediff("file_day", "day")
    daily_counts = arrivals.groupBy("day").agg(
        F.count_if(lateness.between(1, ALLOWED_LATENESS_DAYS)).alias("late"),
        F.count_if(lateness > ALLOWED_LATENESS_DAYS).alias("refused"),
    )
    count_rows = daily_counts.where("late + refused > 0").collect()
    late_days = sorted(row.day for row in count_rows if row.late)
    return LateMergeResult(
        late_days,
        sum(row.late for row in count_rows),
        sum(row.refused for row in count_rows),
    )


def _build_silver_rows_for_days(
    lines: DataFrame, rules: CleaningRules, days: list[date]
) -> DataFrame:
    """Build silver rows for ``days``. No circuit breaker applies, as the lines are a subset of many deliveries."""
    columns = churn_risk.INPUTS[rules]
    candidates = lines.where(
        F.col("file_day") <= days[-1] + timedelta(days=ALLOWED_LATENESS_DAYS)
    )
    accepted = candidates.where(
        is_in_dates(own_day(rules.dataset), days)
        & (days_late(rules) <= ALLOWED_LATENESS_DAYS)
    )
    parsed = stage(
        parse(accepted, rules).select(*get_required_raw_columns(rules, columns))
    )
    return silver_rows(parsed.rows, rules, columns)

"""Incremental silver load: run a delivery through the daily quality gate and merge it into the stored table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.bronze.landing import own_day
from cellstrata.functions.times import is_in_dates
from cellstrata.operators.ordering import number_staged_rows
from cellstrata.operators.staging import StagedFrame, stage, staging_scope
from cellstrata.session import run_concurrently
from cellstrata.silver.breaker import log_malformed_values
from cellstrata.silver.cleaning import (
    ROW_ID,
    is_malformed,
    parse,
    get_required_raw_columns,
    silver_rows,
)
from cellstrata.silver.gate import validate_daily_deliveries
from cellstrata.silver.quarantine import quarantine
from cellstrata.silver.rules import CleaningRules
from cellstrata.sources.inputs import repartition_if_small
from cellstrata.warehouse.store import Period, Warehouse, stage_by_period
from cellstrata.warehouse.tables import Table

logger = logging.getLogger(__name__)


def merge_delivery(
    warehouse: Warehouse, lines: DataFrame, rules: CleaningRules, run_at: datetime
) -> DataFrame:
    """For each accepted day, merge valid rows into silver and quarantine malformed rows.

    Returns each day's validation result. Rows with a null :func:`own_day` are never landed in
    bronze; they count toward validation but are neither merged nor quarantined.
    """
    columns = [column for column in rules.table.columns if column != ROW_ID]
    parsed = parse(
        repartition_if_small(lines, "line_id").withColumn(
            "landed", own_day(rules.dataset).isNotNull()
        ),
        rules,
    )
    with staging_scope():
        required_columns = [*get_required_raw_columns(rules, columns), "raw", "landed"]
        parsed = stage(
            parsed.select(*required_columns), damaged=F.count_if(is_malformed())
        )
        daily_results = validate_daily_deliveries(parsed.rows, rules).toArrow()
        for result in daily_results.to_pylist():
            if not result["accepted"]:
                logger.warning(
                    "Refused %s of %s because of %s",
                    rules.name,
                    result["file_day"],
                    result["first_breach"],
                )
        accepted_days = (
            daily_results["file_day"].filter(daily_results["accepted"]).to_pylist()
        )
        is_accepted = F.col("landed") & is_in_dates(F.col("file_day"), accepted_days)
        silver_df = silver_rows(parsed.rows.where(is_accepted), rules, columns)
        run_concurrently(
            warehouse.spark,
            lambda: upsert_rows(
                warehouse, rules.table, silver_df, staged=not rules.one_row_per_key
            ),
            lambda: quarantine(warehouse, parsed.rows, rules, run_at, only=is_accepted),
            lambda: parsed.totals["damaged"]
            and log_malformed_values(parsed.rows, rules),
        )
    return warehouse.spark.createDataFrame(daily_results)


def upsert_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, staged: bool = False
) -> int:
    """Upsert rows that have a new key or a higher ``line_id`` than the stored row, and return their count.

    Row IDs continue from the highest stored ID. Only the affected partitions are compared, and they are rewritten
    only if a stored row is updated. Rows that are already stored are skipped, so reruns are idempotent.
    Set ``staged`` if ``df`` derives directly from staged data, to re-read it as needed instead of staging a copy.
    """
    warehouse.create(table)
    source, partitions = _prepare_merge_source(table, df, staged)
    # Wrap the join key in a struct to make the comparison null-safe.
    join_key = F.struct(*table.key).alias("_key")
    target_df = warehouse.read(table, partitions).select(
        join_key, F.col("line_id").alias("_replaced")
    )
    matched_df = source.rows.select(join_key, "line_id").join(target_df, "_key")
    match_count, update_count = matched_df.selectExpr(
        "count(*)", "count_if(_replaced < line_id)"
    ).first()
    if match_count > update_count:
        joined_df = source.rows.select("*", join_key).join(target_df, "_key", "left")
        source = stage(
            joined_df.where("_replaced IS NULL OR _replaced < line_id").drop(
                "_key", "_replaced"
            )
        )
    if not source.size:
        return 0
    first_id = (warehouse.read(table).agg(F.max(ROW_ID)).first()[0] or 0) + 1
    sort_columns = [table.by_day_of, "line_id"] if table.by_day_of else ["line_id"]
    write = warehouse.upsert if update_count else warehouse.append
    write(
        table,
        number_staged_rows(source.rows, source.size, sort_columns, ROW_ID, first_id),
    )
    return source.size


def _prepare_merge_source(
    table: Table, df: DataFrame, staged: bool
) -> tuple[StagedFrame, list[Period] | None]:
    """Return the source as a counted, reusable ``StagedFrame`` and the affected partitions (None if unpartitioned)."""
    if not table.partition:
        return StagedFrame(df, df.count(), {}) if staged else stage(df), None
    if not staged:
        return stage_by_period(table, df)
    row_counts = dict(df.groupBy(table.period()).count().collect())
    return StagedFrame(df, sum(row_counts.values()), {}), sorted(
        period for period in row_counts if period is not None
    )

"""Tests for the writes performed when merging a delivery into silver."""

from __future__ import annotations

from cellstrata.district import BATCH_RUN_AT
from cellstrata.silver.merge import merge_delivery
from cellstrata.silver.rules import LOG_RULES
from tests.builders import build_raw_lines_df, records


def test_new_logs_are_written_once_to_staging_and_once_to_target_table(
    spark, warehouse, writes
):
    first_batch = [{"timestamp_log": "2026-01-21 09:00:00"}, {}]
    merge_delivery(
        warehouse,
        build_raw_lines_df(spark, LOG_RULES, *first_batch),
        LOG_RULES,
        BATCH_RUN_AT,
    )
    assert (
        sum("rsrp" in columns and "row_id" not in columns for columns, _ in writes) == 2
    )
    merge_delivery(
        warehouse,
        build_raw_lines_df(spark, LOG_RULES, *first_batch, {}),
        LOG_RULES,
        BATCH_RUN_AT,
    )
    assert records(warehouse.read(LOG_RULES.table), "silver_row_id", "line_id") == [
        (1, 20),
        (2, 10),
        (3, 30),
    ]

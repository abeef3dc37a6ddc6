"""Test the silver load's circuit breaker, quarantine and output tables. Malformed values are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from cellstrata.district import BATCH_RUN_AT
from cellstrata.errors import CircuitBreakerError, MissingInputError, StructureError
from cellstrata.silver.gate import gate_days, get_accepted_table
from cellstrata.silver.load import load_silver
from cellstrata.silver.merge import merge_delivery
from cellstrata.silver.rules import (
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
)
from cellstrata.warehouse.store import WriteResult
from tests.builders import build_raw_lines_df, records, silver, utc

SOUND, DAMAGED = {}, {"mos": "4,2/5"}


@pytest.fixture
def load(spark, warehouse):
    return lambda rules, *lines: load_silver(
        warehouse, build_raw_lines_df(spark, rules, *lines), rules, BATCH_RUN_AT
    )


def test_exactly_five_percent_malformed_per_column_loads_with_warnings(
    warehouse, load, caplog
):
    assert (
        load(
            CALL_TEST_RULES,
            DAMAGED,
            {"signal_dbm": "5%"},
            {"date_of_test": "soon"},
            *[SOUND] * 17,
        )
        is WriteResult.LOADED
    )
    assert warehouse.read(CALL_TEST_RULES.quarantine.raw).count() == 3
    assert (
        caplog.text.count("Cleaning call_tests destroys 1 cells") == 3
        and "of mos, first ['4,2/5']" in caplog.text
    )


def test_circuit_breaker_blocks_all_writes_above_five_percent_malformed(load, tmp_path):
    with pytest.raises(
        CircuitBreakerError, match="call_tests would destroy 5.3% of mos"
    ):
        load(CALL_TEST_RULES, DAMAGED, *[SOUND] * 18)
    assert not list(tmp_path.iterdir())


def test_invalid_deliveries_leave_existing_table_unchanged(spark, warehouse, load):
    load(CALL_TEST_RULES, {"mos": "3,5"})
    with pytest.raises(MissingInputError):
        load(CALL_TEST_RULES)
    with pytest.raises(StructureError, match="lacks the required columns mos"):
        load_silver(
            warehouse,
            build_raw_lines_df(spark, CALL_TEST_RULES, SOUND).drop("mos"),
            CALL_TEST_RULES,
            BATCH_RUN_AT,
        )
    assert load(CALL_TEST_RULES, {"date_of_test": None}) is WriteResult.SKIPPED
    assert records(warehouse.read(CALL_TEST_RULES.table), "mos") == [(3.5,)]
    assert warehouse.read(CALL_TEST_RULES.quarantine.audit).isEmpty()


def test_rerun_restores_missing_quarantine_rows_without_duplicates(spark, warehouse):
    malformed_line = {"churn": "maybe", "day_mins": " 7% ", "eve_mins": "N/A"}
    raw_df = build_raw_lines_df(
        spark, CUSTOMER_RULES, SOUND, malformed_line, malformed_line, *[SOUND] * 40
    )
    load_silver(warehouse, raw_df, CUSTOMER_RULES, BATCH_RUN_AT)
    warehouse.truncate(CUSTOMER_RULES.quarantine.audit)
    load_silver(warehouse, raw_df, CUSTOMER_RULES, utc("2026-03-01"))

    quarantine_df, audit_df = (
        warehouse.read(table) for table in CUSTOMER_RULES.quarantine
    )
    assert quarantine_df.count() == audit_df.count() == 2
    joined_df = quarantine_df.join(audit_df, ["row_id", "line_id"])
    assert records(
        joined_df,
        "line_number",
        "day_mins",
        "eve_mins",
        "substring_index(error_description, ': ', -1)",
    ) == [
        (3, " 7% ", None, "day_mins, churn"),
        (4, " 7% ", None, "day_mins, churn"),
    ]


def test_deduplication_keeps_latest_valid_row_intact(spark):
    earlier_lines = [{"phone_number": "b"}] * 20
    latest_lines = [
        {"phone_number": "b", "day_mins": None},
        {"phone_number": "b", "day_mins": "?"},
    ]
    missing_phone_lines = [
        {"phone_number": "N/A"},
        {"phone_number": "", "day_mins": "2"},
    ]
    customers_df = silver(
        spark,
        CUSTOMER_RULES,
        *earlier_lines,
        *latest_lines,
        *missing_phone_lines,
        {"phone_number": "b "},
    )
    actual = records(customers_df, "silver_row_id", "phone_number", "day_mins")
    assert actual == [(1, "b", None), (2, "b ", 1), (3, None, 2)]


def test_optional_columns_may_be_absent(spark, warehouse):
    for rules in (LOG_RULES, TOWER_RULES):
        load_silver(
            warehouse,
            build_raw_lines_df(spark, rules, SOUND).drop(*rules.dataset.optional),
            rules,
            BATCH_RUN_AT,
        )
    assert records(warehouse.read(LOG_RULES.table), "phone_number", "rsrp") == [
        (None, -90)
    ]
    assert records(warehouse.read(TOWER_RULES.table), "status") == [(False,)]


def test_quality_gate_writes_no_rows_for_rejected_day(spark, warehouse):
    rejected_day = {"file_day": date(2026, 1, 21)}
    raw_df = build_raw_lines_df(
        spark,
        CALL_TEST_RULES,
        rejected_day | DAMAGED,
        rejected_day,
        DAMAGED,
        *[{"mos": " 4,0"}] * 19,
    )
    for _ in range(2):
        gate_results_df = gate_days(warehouse, raw_df, CALL_TEST_RULES, BATCH_RUN_AT)
    assert records(gate_results_df) == [
        (date(2026, 1, 20), 20, 1, None, True, 19),
        (date(2026, 1, 21), 2, 1, "mos", False, 0),
    ]
    assert (
        records(warehouse.read(get_accepted_table(CALL_TEST_RULES)), "mos")
        == [(" 4,0",)] * 19
    )
    assert records(warehouse.read(CALL_TEST_RULES.quarantine.audit), "line_number") == [
        (4,)
    ]


def test_merge_keeps_highest_line_id_regardless_of_delivery_order(
    spark, warehouse, tmp_path
):
    def merge_and_list_files(*lines):
        merge_delivery(
            warehouse,
            build_raw_lines_df(spark, CALL_TEST_RULES, *lines),
            CALL_TEST_RULES,
            BATCH_RUN_AT,
        )
        return set((tmp_path / "warehouse/silver/call_tests").rglob("*.parquet"))

    null_phone = {"phone_number": None}
    first_files = merge_and_list_files(
        null_phone | {"line_id": 5}, {"line_id": 6, "date_of_test": "2026-01-19"}
    )
    second_files = merge_and_list_files(null_phone | {"line_id": 9, "mos": "2"})
    assert (
        merge_and_list_files(
            null_phone | {"line_id": 7, "mos": "3"},
            {"line_id": 6, "date_of_test": "2026-01-19"},
        )
        == second_files
    )
    assert ["day=2026-01-19" in str(file) for file in first_files & second_files] == [
        True
    ]
    assert records(
        warehouse.read(CALL_TEST_RULES.table), "line_id", "mos", "silver_row_id"
    ) == [(6, 4, 1), (9, 2, 3)]

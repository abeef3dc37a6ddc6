"""Test the analytics on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from cellstrata.analytics import customers, mobility, outages
from cellstrata.quality.accounting import measure_freshness
from cellstrata.silver.rules import (
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
)
from tests.builders import build_raw_lines_df, records, silver, utc

SOUTH = {"latitude": "39.7"}
NORTH = {"latitude": "40.7"}


def january(day: int) -> date:
    return date(2026, 1, day)


@pytest.fixture(scope="module")
def two_towers(spark):
    """Return tower 1 in the south and tower 2 in the north."""
    return silver(spark, TOWER_RULES, {}, {"cell": "2", "lat": "40.7"})


@pytest.fixture(scope="module")
def inventories(spark):
    """Return tower snapshots starting January 20, with each cell up (U), down (D) or absent (blank) per day."""
    histories = {"1": "DDU DD", "2": "UD  U ", "3": "  D DU"}
    lines = (
        {
            "cell": cell,
            "snapshot_date": str(january(day)),
            "status": {"U": "ACTIVE", "D": "DOWN"}[state],
        }
        for cell, history in histories.items()
        for day, state in enumerate(history, 20)
        if state != " "
    )
    return silver(spark, TOWER_RULES, *lines)


@pytest.fixture(scope="module")
def voice_tests(spark):
    """Return call tests with a daily mean MOS of 1.5 on January 20 and 2.5 on January 26."""
    scores = {
        "2026-01-20 10:00": "1",
        "2026-01-20 11:00": "2",
        "2026-01-23 10:00": None,
        "2026-01-26 10:00": "2,5",
    }
    return silver(
        spark,
        CALL_TEST_RULES,
        *({"date_of_test": ts, "mos": mos} for ts, mos in scores.items()),
    )


@pytest.fixture(scope="module")
def support(spark):
    """Return rolling support calls from a running total that is corrected on January 21 and decreases on January 22."""
    totals = [(20, "5"), (21, "6"), (21, "7"), (22, "1"), (27, "2"), (28, "2")]
    lines = (
        {"file_day": january(day), "custserv_calls": total} for day, total in totals
    )
    return customers.compute_rolling_support_calls(
        build_raw_lines_df(spark, CUSTOMER_RULES, *lines)
    )


def test_handovers_are_computed_per_phone_and_day(spark, two_towers):
    logs_df = silver(
        spark,
        LOG_RULES,
        SOUTH | {"timestamp_log": "2026-01-20 10:00", "rsrp": "-100"},
        NORTH | {"timestamp_log": "2026-01-20 11:00", "rsrp": "-70"},
        SOUTH | {"timestamp_log": "2026-01-20 12:00", "rsrp": "-110"},
        NORTH | {"timestamp_log": "2026-01-20 13:00"},
        SOUTH | {"timestamp_log": "2026-01-21 10:00"},
        NORTH | {"timestamp_log": "2026-01-21 11:00", "phone_number": "other"},
    )
    handovers_df = mobility.compute_handovers(logs_df, two_towers).drop(
        "mean_leaving_distance_m"
    )
    assert records(handovers_df) == [
        (january(20), 1, 2, 2, 1, -105),
        (january(20), 2, 1, 1, 1, -70),
    ]


def test_call_is_attributed_to_tower_of_latest_prior_log_on_same_day(spark, two_towers):
    logs_df = silver(
        spark, LOG_RULES, SOUTH, NORTH | {"timestamp_log": "2026-01-20 12:00"}
    )
    calls = [
        ("20 09:59", "DROP", "1"),
        ("20 10:00", "DROP", "3,01"),
        ("20 10:30", "DROP", "3,02"),
    ]
    calls += [
        ("20 11:59", "OK", "9"),
        ("20 12:00", "OK", "9"),
        ("21 10:00", "DROP", "1"),
    ]
    columns = ("date_of_test", "call_test_result", "distance_from_site_m")
    calls_df = silver(
        spark,
        CALL_TEST_RULES,
        *(
            dict(zip(columns, (f"2026-01-{day_time}", *rest), strict=True))
            for day_time, *rest in calls
        ),
    )
    assert records(mobility.compute_call_drop_rates(logs_df, calls_df, two_towers)) == [
        (1, january(20), 3, 2, 66.67, 3.02),
        (2, january(20), 1, 0, 0, None),
    ]


def test_snapshot_gap_ends_outage_as_unrepaired(inventories):
    episodes_df = outages.find_outage_episodes(inventories)
    assert records(
        episodes_df, "cell", "day(first_day)", "day(last_day)", "days_down", "repaired"
    ) == [
        (1, 20, 21, 2, True),
        (1, 24, 25, 2, False),
        (2, 21, 21, 1, False),
        (3, 22, 22, 1, False),
        (3, 24, 24, 1, True),
    ]


def test_inventory_is_compared_with_previous_available_snapshot(inventories):
    assert records(
        outages.detect_inventory_changes(inventories),
        "day(snapshot_day)",
        "cell",
        "change_kind",
    ) == [
        (21, 2, "went_down"),
        (22, 1, "repaired"),
        (22, 2, "removed"),
        (22, 3, "added"),
        (24, 1, "went_down"),
        (24, 2, "added"),
        (25, 2, "removed"),
        (25, 3, "repaired"),
    ]


def test_rolling_mos_averages_daily_means_over_seven_days(spark, voice_tests):
    days = [january(day) for day in (19, 25, 26, 27)]
    rolling_mos_df = customers.compute_rolling_mos(
        silver(spark, CUSTOMER_RULES, {}), voice_tests, days
    )
    assert records(
        rolling_mos_df, "day(activity_day)", "avg_mos_7d", "days_with_mos"
    ) == [
        (19, None, 0),
        (25, 1.5, 1),
        (26, 2, 2),
        (27, 2.5, 1),
    ]


def test_rolling_support_calls_sum_positive_deltas_over_seven_days(support):
    assert records(support, "day(file_day)", "new_calls", "custserv_calls_7d") == [
        (20, 0, 0),
        (21, 2, 2),
        (22, 0, 2),
        (27, 1, 3),
        (28, 0, 1),
    ]


def test_revenue_is_at_risk_with_poor_quality_and_repeated_calls(
    spark, voice_tests, support
):
    days = [january(day) for day in (20, 21, 26)]
    at_risk_df = customers.revenue_at_risk(
        silver(spark, CUSTOMER_RULES, {}), voice_tests, support, days
    )
    assert records(at_risk_df, "day(activity_day)", "revenue_at_risk_eur") == [
        (20, 0),
        (21, 120),
        (26, 0),
    ]


def test_cancellation_is_counted_once_and_never_on_first_record(spark):
    histories = {"stays": "000", "leaves": "011", "came gone": "101", "east": "001"}
    billing_lines = (
        {"phone_number": phone, "file_day": january(day), "churn": churn}
        for phone, history in histories.items()
        for day, churn in enumerate(history, 20)
    )
    logs_df = silver(
        spark,
        LOG_RULES,
        {"phone_number": "east", "timestamp_log": "2026-01-28", "longitude": "-8.7"},
    )
    assert records(
        customers.compute_daily_cancellations(
            build_raw_lines_df(spark, CUSTOMER_RULES, *billing_lines), logs_df
        )
    ) == [
        (january(21), False, 2, 1, 4, 0.5),
        (january(21), True, 1, 0, None, 1),
        (january(22), False, 1, 0, None, 0.5),
        (january(22), True, 1, 1, 4, 0),
    ]


@pytest.mark.parametrize(
    ("late", "delay_s", "met"), [(1, 4 * 3_600, True), (2, 3 * 86_400 + 1, False)]
)
def test_freshness_sla_allows_five_percent_of_lines_after_4am(
    spark, late, delay_s, met
):
    ingestion_times = ["2026-01-21 04:00"] * (20 - late) + [
        "2026-01-24 00:00:01"
    ] * late
    lines_df = build_raw_lines_df(
        spark, LOG_RULES, *({"ingested_at": utc(ts)} for ts in ingestion_times)
    )
    assert records(measure_freshness(lines_df, LOG_RULES.dataset)) == [
        (january(20), 20, delay_s, met, late)
    ]


def test_fallback_towers_search_all_logs_only_once(spark, as_if_large, writes):
    towers_df = silver(
        spark, TOWER_RULES, {"status": "DOWN"}, {"cell": "2", "lat": "40.7"}
    )
    later_logs = (
        {"timestamp_log": f"{january(20) + timedelta(days)} 10:00:00"}
        for days in (1, 64)
    )
    logs_df = silver(spark, LOG_RULES, SOUTH, NORTH, *later_logs)
    fallbacks_df = outages.find_fallback_towers(logs_df, towers_df)
    assert sum("MapInArrow" in plan for _, plan in writes) == 1
    assert records(
        fallbacks_df, "log_row_id", "log_day", "down_tower_row_id", "active_row_id"
    ) == [(1, january(20), 1, 2)]

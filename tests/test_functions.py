"""Tests for column-level parsing and conversion functions. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from cellstrata.functions import flags, geo, numbers, technology, text, times
from cellstrata.operators.staging import create_small_dataframe
from tests.builders import evaluate, records, utc


def test_parse_number_handles_units_whitespace_and_decimal_commas(spark):
    expected = {
        "-95 dBm": -95,
        "1,5": 1.5,
        "1e5": 15,
        "+7": 7,
        "5.": 5,
        ".5": 0.5,
        " 1 2\t": 12,
        "0x1F": 1,
        "3d": 3,
    }
    assert evaluate(spark, numbers.parse_number, expected) == expected


def test_malformed_numbers_parse_to_null_but_count_as_readings(spark):
    malformed = [
        "1.234,5",
        "5%",
        "inf",
        "1e-05",
        "  ",
        "--8",
        "4-6",
        " - ",
        "−73",
        "1\xa0204",
        "٣",
        "\x005",
        "9" * 400,
        ".",
    ]
    assert set(evaluate(spark, numbers.parse_number, malformed).values()) == {None}
    assert set(evaluate(spark, numbers.has_reading, malformed).values()) == {True}


@pytest.mark.parametrize("read", [numbers.parse_number, numbers.parse_speed])
def test_missing_values_parse_to_null_and_do_not_count_as_readings(spark, read):
    missing_values = [None, *text.MISSING_MARKERS, *numbers.MISSING_READING_MARKERS]
    assert set(evaluate(spark, read, missing_values).values()) == {None}
    assert set(evaluate(spark, numbers.has_reading, missing_values).values()) == {False}


def test_parse_speed_handles_slash_in_unit(spark):
    expected = {"0.0 km/h": 0, "88,5 km/h": 88.5, "5%": 5, "km/h": None}
    assert evaluate(spark, numbers.parse_speed, expected) == expected


def test_missing_markers_require_exact_match(spark):
    expected = {"NA": None, " NA": " NA", "Na": "Na", "-": "-", "": None}
    assert evaluate(spark, text.null_if_missing, expected) == expected


def test_clip_preserves_nulls(spark):
    expected = {None: None, -200.0: -140, -100.0: -100, 0.0: -60}
    assert (
        evaluate(
            spark,
            lambda column: numbers.clip(F.col(column), -140, -60),
            expected,
            "double",
        )
        == expected
    )


def test_european_number_formatting(spark):
    expected = {
        3.5: "3,5",
        60.0: "60,0",
        1.256: "1,26",
        1.005: "1,01",
        -2.675: "-2,68",
        -0.004: "0,0",
        None: None,
    }
    expected[1e21] = "1000000000000000000000,0"
    assert evaluate(spark, numbers.european_text, expected, "double") == expected


def test_rounded_mean_matches_decimal_arithmetic(spark):
    rng = Random(1)
    sizes = rng.choices([2, 4, 50], k=400)
    groups = {
        n: [Decimal(rng.randint(-14000, 14000)) / 100 for _ in range(size)]
        for n, size in enumerate(sizes)
    }
    groups[400] = [Decimal("3.01"), Decimal("3.02")] * 20_000
    groups[401] = [Decimal("3.0149999"), Decimal("3.0150001")]
    groups[402], groups[403] = [Decimal("3.014999999999")], [
        Decimal("-3.01"),
        Decimal("-3.01999999999999"),
    ]
    groups[404] = [Decimal("3e20"), Decimal("1e20")]
    df = create_small_dataframe(
        spark,
        [(n, float(v)) for n, values in groups.items() for v in values],
        "n int, v double",
    )
    means = (
        df.repartition(5)
        .groupBy("n")
        .agg(numbers.rounded_mean(numbers.decimal_sums(F.col("v"))))
    )
    two_places = Decimal("0.01")
    expected = {
        n: float((sum(values) / len(values)).quantize(two_places, ROUND_HALF_UP))
        for n, values in groups.items()
    }
    assert dict(records(means)) == expected


def test_parse_churn_handles_boolean_variants(spark):
    expected = {
        " T": True,
        "YES": True,
        "1.0": True,
        "f ": False,
        "0.0": False,
        None: False,
        "N/A": False,
        "\t": False,
    }
    expected |= {" NaN": False, "maybe": None, "-": None, "1x0": None, "yeſ": None}
    assert evaluate(spark, flags.parse_churn, expected) == expected


def test_tower_status_and_test_result_default_to_false(spark):
    statuses = {
        " Live\n": True,
        "o\N{KELVIN SIGN}": False,
        "inactive": False,
        None: False,
    }
    results = {"Passed": True, "DROP": False, None: False}
    assert evaluate(spark, flags.parse_tower_status, statuses) == statuses
    assert evaluate(spark, flags.parse_test_result, results) == results


@pytest.mark.parametrize(
    ("vocabulary", "classes"),
    [
        (technology.LOG_TECHNOLOGY, "NR CDMA LTE OTHER OTHER NR OTHER"),
        (technology.EVENT_TECHNOLOGY, "NR OTHER LTE OTHER OTHER NR OTHER"),
        (technology.TEST_TECHNOLOGY, "NR OTHER VOLTE UMTS OTHER NR OTHER"),
        (technology.TOWER_TECHNOLOGY, "LTE CDMA LTE OTHER CDMA NR OTHER"),
    ],
)
def test_technology_classification_uses_source_specific_precedence(
    spark, vocabulary, classes
):
    labels = ["5G/LTE", "WCDMA", "voice lte", "HSPA+", " 2 ", "Unregistered", None]
    expected = dict(zip(labels, classes.split(), strict=True))
    assert evaluate(spark, vocabulary.classify, expected) == expected


def test_one_hot_round_trip(spark):
    vocabulary = technology.TOWER_TECHNOLOGY
    classes = create_small_dataframe(
        spark, zip(vocabulary.flags.values()), "name string"
    )
    encoded_df = classes.withColumns(vocabulary.encode(F.col("name")))
    assert all(sum(row) == 1 for row in records(encoded_df, *vocabulary.flags))
    assert all(
        name == decoded
        for name, decoded in records(encoded_df.select("name", vocabulary.decode()))
    )


def test_parse_local_time(spark):
    expected = {
        "01/02/2026": datetime(2026, 1, 2),
        "28/01/2026T07:05": datetime(2026, 1, 28, 7, 5),
        " 2026-01-20 00:03:11.351999999\n": datetime(2026, 1, 20, 0, 3, 11, 351_000),
        "2026-03-08 02:30": datetime(2026, 3, 8, 2, 30),
    }
    malformed = [
        "2026",
        "10:00:00",
        "2026-1-2",
        "2026-02-30",
        "13/13/2026",
        "2026-01-20 24:00",
        "2026-01-20 10:00Z",
    ]
    expected |= dict.fromkeys(
        [
            *malformed,
            "2026-01-20  10:00",
            "2026-01-20 10:00:00.1234567890",
            "0000-01-01",
            None,
        ]
    )
    assert evaluate(spark, times.parse_local_time, expected) == expected


def test_parse_local_time_day_first(spark):
    expected = {"01/02/2026": datetime(2026, 2, 1), "01/28/2026": datetime(2026, 1, 28)}
    assert (
        evaluate(
            spark,
            lambda column: times.parse_local_time(column, day_first=True),
            expected,
        )
        == expected
    )


def test_parse_instant(spark):
    expected = {
        "2026-01-20": utc("2026-01-20"),
        " 2026-01-20 10:00 ": utc("2026-01-20 10:00"),
        "2026-01-20T10:00+01:00": utc("2026-01-20 09:00"),
        "2026-01-20T10:00:00-18:00": utc("2026-01-21 04:00"),
        "2026-01-20T10:00:00.123456789Z": utc("2026-01-20 10:00:00.123456"),
    }
    malformed = [
        "",
        "2026",
        "10:00:00",
        "2026/01/20",
        "2026-01-20Z",
        "2026-01-20T10:00+18:01",
        "2026-01-20T10",
        None,
    ]
    expected |= dict.fromkeys(malformed)
    assert evaluate(spark, times.parse_instant, expected) == expected


def test_utc_day_and_hour_truncation_before_and_after_epoch(spark):
    post_epoch = utc("2026-01-20 23:59:59.999999")
    pre_epoch = utc("1969-12-31 23:59:59.5")
    days = evaluate(spark, times.utc_day, [post_epoch, pre_epoch], "timestamp")
    assert days == {post_epoch: date(2026, 1, 20), pre_epoch: date(1969, 12, 31)}
    hours = evaluate(spark, times.utc_hour, [post_epoch, pre_epoch], "timestamp")
    assert hours == {
        post_epoch: utc("2026-01-20 23:00"),
        pre_epoch: utc("1969-12-31 23:00"),
    }


def test_great_circle_distance(spark):
    def distance_from_origin(longitude):
        return geo.great_circle_m(
            geo.to_unit_sphere(F.lit(0), F.lit(0)),
            geo.to_unit_sphere(F.lit(0), longitude),
        )

    distances = evaluate(spark, distance_from_origin, [0.0, 1.0, 180.0, None], "double")
    assert distances == {
        0: 0,
        1: pytest.approx(111_194.93),
        180: pytest.approx(20_015_086.8),
        None: None,
    }


def test_zone_boundaries_are_assigned_to_south_and_west(spark):
    coordinates = create_small_dataframe(
        spark, [(39.75, -8.8), (39.751, -8.799)], "lat double, lon double"
    )
    assert records(coordinates.select("lat", geo.assign_zone("lat", "lon"))) == [
        (39.75, "Sul-Oeste"),
        (39.751, "Norte-Leste"),
    ]

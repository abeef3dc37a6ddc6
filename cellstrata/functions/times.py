"""Date and time helpers for parsing mixed formats and truncating to UTC days and hours.

Nothing here depends on the session time zone or the current date. Input strings are validated with a
regex before casting, because Spark would also accept a bare year, or a bare time using today's date.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellstrata.functions.text import is_filled, is_one_of

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_SLASH_DATE = r"\d\d/\d\d/(?!0000)\d{4}"
_TIME_OF_DAY = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_MILLISECOND_WIDTH = len("2026-01-20 00:00:00.000")


def parse_local_time(text: Column | str, day_first: bool = False) -> Column:
    """Parse an ISO or slash-separated date with an optional time as ``timestamp_ntz``, truncated to milliseconds.

    ``01/02/2026`` is January 2 unless ``day_first`` is set. Falls back to the other day/month order if the
    preferred one gives an invalid date. Returns null if the text cannot be parsed.
    """
    matched_text = F.regexp_extract(
        text, rf"^\s*+((?:{_ISO_DATE}|{_SLASH_DATE})(?:{_TIME_OF_DAY})?)\s*\z", 1
    )
    truncated = F.substring(matched_text, 1, _MILLISECOND_WIDTH)
    replacements = ["$3-$2-$1", "$3-$1-$2"] if day_first else ["$3-$1-$2", "$3-$2-$1"]
    candidates = [
        truncated,
        *(
            F.regexp_replace(truncated, r"^(\d\d)/(\d\d)/(\d{4})", replacement)
            for replacement in replacements
        ),
    ]
    return F.coalesce(
        *(candidate.try_cast("timestamp_ntz") for candidate in candidates)
    )


def has_time(name: str) -> Column:
    """Return true if a timestamp field is populated. A populated value that fails to parse counts as data loss."""
    return is_filled(name) & ~is_one_of(name, ["nan", ""])


def parse_instant(text: Column | str) -> Column:
    """Parse ISO 8601 text as a timestamp, or null if invalid. The offset defaults to UTC and the time to midnight."""
    pattern = rf"^\s*+({_ISO_DATE}(?:{_TIME_OF_DAY}|(?=\s*\z)))(Z|[+-]\d\d:\d\d)?\s*\z"
    local_time, offset = (F.regexp_extract(text, pattern, group) for group in (1, 2))
    padding = F.substr(F.lit("0000-00-00 00:00:00"), F.length(local_time) + 1)
    return F.concat(
        local_time, padding, F.when(offset == "", "Z").otherwise(offset)
    ).try_cast("timestamp")


def parse_day(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.regexp_extract(text, rf"^{_ISO_DATE}\z", 0).try_cast("date")


def local_day(name: str) -> Column:
    """Return the date part of a ``timestamp_ntz`` column."""
    return F.col(name).cast("date")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, SECONDS_PER_HOUR))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds, as returned by Spark's ``unix_micros``, to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds for arithmetic with ``unix_micros``.

    Spark intervals would be affected by daylight saving time in the session time zone.
    """
    return duration // timedelta(microseconds=1)


def format_utc_timestamp(dt: datetime) -> str:
    """The UTC wall clock of ``moment``, as in ``2026-02-11 00:00:00``."""
    return as_utc(dt).replace(tzinfo=None).isoformat(sep=" ")


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would interpret the datetime in the system time zone."""
    return F.lit(format_utc_timestamp(dt)).cast("timestamp_ntz")


def is_in_dates(day: Column, days: Iterable[date]) -> Column:
    """Return true if ``day`` is in ``days``. Avoids ``isin``, which cannot pass dates before year 1000 to Spark."""
    return F.array_contains(date_array_literal(days), day)


def date_array_literal(days: Iterable[date]) -> Column:
    """Build an ``array<date>`` literal."""
    return F.lit([day.isoformat() for day in days]).cast("array<date>")

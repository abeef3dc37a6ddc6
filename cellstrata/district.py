"""Boundaries of the monitored district and the campaign and storm dates, used as default job parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def contains(self, day: Column) -> Column:
        return day.between(self.first, self.last)


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


AREA = BoundingBox(south=39.5, north=39.9, west=-9.0, east=-8.6)

# Latitude and longitude that split the district into four zones. The storm hit the eastern zones.
NORTH_BOUNDARY_LAT = 39.75
EAST_BOUNDARY_LON = -8.80

CAMPAIGN = Period(date(2026, 1, 20), date(2026, 2, 4))
STORM = Period(date(2026, 1, 28), date(2026, 1, 30))

# Fixed run timestamp that keeps the output of the named batch queries reproducible.
BATCH_RUN_AT = datetime(2026, 2, 11, tzinfo=timezone.utc)

"""Lookup of the serving tower for a position."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.errors import UnusableDataError
from cellstrata.functions.technology import TOWER_TECHNOLOGY
from cellstrata.functions.times import parse_day
from cellstrata.operators.grouping import deduplicate_by_rank
from cellstrata.operators.nearest import SiteFinder, SearchStrategy, build_site_finder
from cellstrata.operators.staging import stage
from cellstrata.warehouse.tables import TOWER_KEY

# The silver tower columns used by the gold layer and the analyses.
TOWER_COLUMNS = (
    "silver_row_id",
    *TOWER_KEY,
    "lat",
    "lon",
    "snapshot_date",
    "status",
    *TOWER_TECHNOLOGY.flags,
)

# Fallback that ranks snapshots without a valid date as the oldest.
_MISSING_DATE_SENTINEL = date(1900, 1, 1)


def filter_located_towers(towers: DataFrame) -> DataFrame:
    """Return the tower rows that have both coordinates."""
    return towers.dropna(subset=["lat", "lon"])


def filter_dated_snapshots(towers: DataFrame) -> DataFrame:
    """Parse the snapshot date into ``snapshot_day`` and drop rows without a valid date."""
    return towers.withColumn("snapshot_day", parse_day("snapshot_date")).dropna(
        subset="snapshot_day"
    )


def get_latest_towers(towers: DataFrame) -> DataFrame:
    """Return the latest snapshot with coordinates for each physical tower, regardless of status."""
    snapshot_day = F.coalesce(parse_day("snapshot_date"), F.lit(_MISSING_DATE_SENTINEL))
    snapshots = filter_located_towers(towers).select(
        F.col("silver_row_id").alias("tower_row_id"),
        *TOWER_KEY,
        "lat",
        "lon",
        "snapshot_date",
        "status",
        TOWER_TECHNOLOGY.decode().alias("technology"),
    )
    return deduplicate_by_rank(
        snapshots, TOWER_KEY, snapshot_day, -F.col("tower_row_id")
    )


def get_serving_towers(towers: DataFrame) -> DataFrame:
    """Return the id, key and coordinates of each candidate serving tower. Fails if there are none."""
    staged_towers = stage(
        get_latest_towers(towers).select("tower_row_id", *TOWER_KEY, "lat", "lon")
    )
    if staged_towers.size == 0:
        raise UnusableDataError("No tower has coordinates")
    return staged_towers.rows


def with_nearest_tower(
    points: DataFrame, serving_towers: DataFrame, search: SearchStrategy | None = None
) -> DataFrame:
    """Add ``tower_row_id``, the tower key and ``distance_m`` for the nearest tower from :func:`get_serving_towers`."""
    return build_tower_finder(serving_towers, search)(points)


def build_tower_finder(
    serving_towers: DataFrame, search: SearchStrategy | None = None
) -> SiteFinder:
    """Index the towers once and return a reusable function equivalent to :func:`with_nearest_tower`."""
    find_nearest = build_site_finder(serving_towers, "tower_row_id", search=search)
    return (
        lambda points: find_nearest(points)
        .select(*points.columns, "site.*", "distance_m")
        .drop("lat", "lon")
    )

"""Geospatial expressions for great-circle distances and district zone assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellstrata import district

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
# Within this tolerance, floating-point error can reorder two cosines or map them to the same distance.
COSINE_TOLERANCE = 1e-14


def has_position(latitude: str, longitude: str) -> Column:
    """Return true if both coordinates are finite numbers."""
    return F.expr(
        f"abs({latitude}) < double('inf') AND abs({longitude}) < double('inf')"
    )


def to_unit_sphere(latitude: Column | str, longitude: Column | str) -> Column:
    """Build a position struct with precomputed trigonometric terms for reuse across comparisons.

    ``x``, ``y`` and ``z`` are Cartesian coordinates on the unit sphere, so the poles and the antimeridian
    need no special handling.
    """
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    terms = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
        "cos": F.cos(lat),
        "lon": lon,
    }
    return F.struct(*(term.alias(name) for name, term in terms.items()))


def central_angle_cosine(a: Column, b: Column) -> Column:
    """Return the cosine of the central angle between two :func:`to_unit_sphere` positions.

    Uses the spherical law of cosines; closer positions give larger values. The result is clamped to [-1, 1]
    because floating-point error can push it out of range.
    """
    cosine = a["z"] * b["z"] + a["cos"] * b["cos"] * F.cos(b["lon"] - a["lon"])
    return F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0))


def great_circle_m(a: Column, b: Column) -> Column:
    """Return the distance in metres between two :func:`to_unit_sphere` positions, or null if either is incomplete."""
    return F.when(
        F.isnotnull(a["x"] + b["x"]),
        F.acos(central_angle_cosine(a, b)) * EARTH_RADIUS_M,
    )


def find_nearest_site(sites: Column, position: Column) -> Column:
    """Return the site nearest to ``position``, breaking ties by lowest ID.

    ``sites`` is an array of structs, each with an ``id`` and a ``position`` built by :func:`to_unit_sphere`.
    """
    sort_keys = F.transform(
        sites,
        lambda site, index: F.struct(
            great_circle_m(position, site["position"]), site["id"], index.alias("place")
        ),
    )
    return F.get(
        sites, F.when(F.size(sites) == 1, 0).otherwise(F.array_min(sort_keys)["place"])
    )


def is_east(
    longitude: Column, boundary_lon: float = district.EAST_BOUNDARY_LON
) -> Column:
    """Return true if the longitude is east of the boundary, on the storm-affected side of the district."""
    return longitude > boundary_lon


def assign_zone(
    latitude: str,
    longitude: str,
    boundary_lat: float = district.NORTH_BOUNDARY_LAT,
    boundary_lon: float = district.EAST_BOUNDARY_LON,
) -> Column:
    """Return the published name of the district quadrant, such as ``Norte-Leste`` or ``Sul-Oeste``."""
    return F.concat(
        F.when(F.col(latitude) > boundary_lat, "Norte").otherwise("Sul"),
        F.when(is_east(F.col(longitude), boundary_lon), "-Leste").otherwise("-Oeste"),
    )

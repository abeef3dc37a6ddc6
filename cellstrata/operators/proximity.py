"""Distance-based (single-linkage) clustering of sites, without enumerating all nearby pairs.

Space is partitioned into a grid of cubes small enough that all sites in one cube are connected. Two neighbouring
cubes are connected if their closest sites are, which takes one nearest-site search per site and neighbouring cube.
The cost of a dense area is therefore linear rather than quadratic in its number of sites.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.geo import AXES, EARTH_RADIUS_M, to_unit_sphere
from cellstrata.operators.components import connected_components, relabel
from cellstrata.operators.joins import fits_broadcast, lookup_join
from cellstrata.operators.nearest import with_nearest_site
from cellstrata.operators.staging import StagedFrame, stage

# With 1.8 cubes per radius, a cube's diagonal is within the radius, and connected sites are at most two
# cubes apart on each axis. Edges are undirected, so only one of each pair of opposite offsets is needed.
_CUBES_PER_RADIUS = 1.8
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
_CUBES_PER_TASK = 10_000


def cluster_nearby(
    sites: DataFrame, site_id: str, within: Sequence[str], radius_m: float
) -> DataFrame:
    """Add ``cluster_id`` (the smallest ``site_id`` in the site's cluster) and ``cluster_size``.

    Sites must have ``lat`` and ``lon``. Two sites share an edge if they match on the ``within`` columns and are
    at most ``radius_m`` apart. Each connected component is a cluster.
    """
    cube_size = 2 * math.sin(radius_m / EARTH_RADIUS_M / 2) / _CUBES_PER_RADIUS
    position = to_unit_sphere("lat", "lon")
    cube_key = [*within, *AXES]
    binned_sites = stage(
        sites.withColumns({axis: F.floor(position[axis] / cube_size) for axis in AXES})
    ).rows
    # Identify each cube by its smallest site id.
    cubes = stage(binned_sites.groupBy(*cube_key).agg(F.min(site_id).alias("_cube")))
    sites_with_cube = lookup_join(
        binned_sites, cubes.rows, cube_key, cubes.size
    ).select(*sites.columns, "_cube")
    positions = sites_with_cube.groupBy("_cube", "lat", "lon").agg(
        F.min(site_id).alias(site_id)
    )

    neighbours = _find_neighbouring_cubes(cubes, within)
    # Each position fans out to dozens of cubes, so repartition across all cores even for a few megabytes of input.
    repartitioned = positions.repartition(
        sites.sparkSession.sparkContext.defaultParallelism, site_id
    )
    probes = lookup_join(
        repartitioned, neighbours.rows, ["_cube"], neighbours.size
    ).selectExpr(
        "_cube AS a", "_neighbour AS _cube", "lat AS latitude", "lon AS longitude"
    )
    nearest = with_nearest_site(
        stage(probes).rows, positions, site_id, within=["_cube"]
    )
    edges = nearest.where(F.col("distance_m") <= radius_m).selectExpr("a", "_cube AS b")

    members = relabel(sites_with_cube, "_cube", connected_components(edges))
    clusters = stage(
        members.groupBy("_cube").agg(
            F.min(site_id).alias("cluster_id"), F.count("*").alias("cluster_size")
        )
    )
    return lookup_join(members, clusters.rows, ["_cube"], clusters.size).drop("_cube")


def _find_neighbouring_cubes(cubes: StagedFrame, within: Sequence[str]) -> StagedFrame:
    offsets = ", ".join(
        f"struct({x} AS dx, {y} AS dy, {z} AS dz)" for x, y, z in _NEIGHBOUR_OFFSETS
    )
    repartitioned = cubes.rows.repartition(cubes.size // _CUBES_PER_TASK + 1, "_cube")
    neighbour_keys = repartitioned.selectExpr(
        "*", f"inline(array({offsets}))"
    ).selectExpr(
        "_cube AS _neighbour",
        *within,
        *(f"{axis} + d{axis} AS {axis}" for axis in AXES),
    )
    # Spark estimates the exploded side to be as small as the cubes, and without a hint would load it in every task.
    occupied = cubes.rows.hint(
        "broadcast" if fits_broadcast(cubes.rows, cubes.size) else "shuffle_hash"
    )
    return stage(
        neighbour_keys.join(occupied, [*within, *AXES]).select("_cube", "_neighbour")
    )

"""Exact nearest-neighbour search from points to sites, without a cross join.

The strategy depends on the number of distinct site positions. Small sets are broadcast as a k-d tree, so
the points are neither shuffled nor scanned twice. Larger sets are searched with tile-based joins. Both
strategies only find the candidates that are nearest within rounding tolerance. The same expression then
selects the final site, so their results are identical.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.geo import (
    great_circle_m,
    has_position,
    find_nearest_site,
    to_unit_sphere,
)
from cellstrata.operators import kd_tree
from cellstrata.operators.evaluation import with_column_once
from cellstrata.operators.joins import fits_broadcast
from cellstrata.operators.staging import stage
from cellstrata.operators.tiles import search_by_tiles

SiteFinder = Callable[[DataFrame], DataFrame]
SearchStrategy = Callable[[DataFrame, Sequence[str]], SiteFinder]

# Every Python worker holds its own copy of the tree, so a site uses more memory than a broadcast join row.
_ROWS_PER_SITE = 2

# Pickle the k-d tree module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kd_tree)


def with_nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    id_column: str,
    within: Sequence[str] = (),
    search: SearchStrategy | None = None,
) -> DataFrame:
    """Add a ``site`` struct with the columns of each point's nearest site, and ``distance_m``.

    Points need ``latitude`` and ``longitude``; sites need ``lat``, ``lon`` and a unique integer
    ``id_column``. Ties are broken by the smallest id. If ``within`` is given, only sites that match the
    point on those columns are considered. Both new columns are null for points with no position or no
    candidate site. ``search`` overrides the automatic choice of strategy.
    """
    return build_site_finder(sites_df, id_column, within, search)(points_df)


def build_site_finder(
    sites_df: DataFrame,
    id_column: str,
    within: Sequence[str] = (),
    search: SearchStrategy | None = None,
) -> SiteFinder:
    """Index the sites once and return a function that applies :func:`with_nearest_site` to any points."""
    min_id_site = F.min_by(
        F.struct(*(column for column in sites_df.columns if column not in within)),
        id_column,
    )
    valid_sites_df = sites_df.where(has_position("lat", "lon")).dropna(
        subset=[id_column, *within]
    )
    positions = stage(
        valid_sites_df.groupBy(*within, "lat", "lon").agg(
            F.min(id_column).alias("_id"), min_id_site.alias("site")
        )
    )
    if search is None:
        search = (
            search_by_tree
            if fits_broadcast(sites_df, positions.size * _ROWS_PER_SITE)
            else search_by_tiles
        )
    find_sites = search(positions.rows, within)
    distance = great_circle_m(
        to_unit_sphere("latitude", "longitude"), to_unit_sphere("site.lat", "site.lon")
    )
    return lambda points_df: find_sites(points_df).withColumn("distance_m", distance)


def search_by_tree(sites_df: DataFrame, within: Sequence[str]) -> SiteFinder:
    """Like :func:`search_by_tiles`, but uses a k-d tree. The site table must be small enough to broadcast."""

    def with_group(df: DataFrame) -> DataFrame:
        if not within:
            return df.withColumn("_group", F.lit(0))
        return df.join(
            F.broadcast(sites_df.groupBy(*within).agg(F.min("_id").alias("_group"))),
            list(within),
            "left",
        )

    site_table = with_group(sites_df).select("_id", "_group", "lat", "lon").toArrow()
    ids, groups, lats, lons = (column.to_numpy() for column in site_table.columns)
    unique_groups, group_indices = np.unique(groups, return_inverse=True)
    tree = (
        kd_tree.build(group_indices, np.radians(lats), np.radians(lons))
        if len(ids)
        else None
    )
    broadcast_index = sites_df.sparkSession.sparkContext.broadcast(
        ((ids.astype(np.int64), lats, lons), unique_groups, tree)
    )

    @F.arrow_udf("array<struct<id: bigint, lat: double, lon: double>>")
    def find_candidates(group: pa.Array, lat: pa.Array, lon: pa.Array) -> pa.Array:
        fields, group_ids, site_tree = broadcast_index.value
        is_searchable = group.is_valid().to_numpy(zero_copy_only=False) & (
            site_tree is not None
        )
        counts, site_indices = np.zeros(len(group) + 1, np.int32), np.empty(0, np.intp)
        if is_searchable.any():
            group, lat, lon = (
                column.filter(is_searchable).to_numpy() for column in (group, lat, lon)
            )
            counts[1:][is_searchable], site_indices = kd_tree.search(
                site_tree, group_ids.searchsorted(group), lat, lon
            )
        values = pa.StructArray.from_arrays(
            [field[site_indices] for field in fields], ["id", "lat", "lon"]
        )
        return pa.ListArray.from_arrays(counts.cumsum(dtype=np.int32), values)

    search_group = F.when(has_position("latitude", "longitude"), F.col("_group"))
    candidate_positions = F.transform(
        "_near",
        lambda site: F.struct(
            site.id.alias("id"), to_unit_sphere(site.lat, site.lon).alias("position")
        ),
    )
    tie_break_id = find_nearest_site(
        candidate_positions, to_unit_sphere("latitude", "longitude")
    )["id"]
    nearest_id = F.when(F.size("_near") > 1, tie_break_id).otherwise(
        F.get("_near", 0)["id"]
    )

    def find_sites(points_df: DataFrame) -> DataFrame:
        candidates = find_candidates(
            search_group, F.radians("latitude"), F.radians("longitude")
        )
        matched_df = with_column_once(
            with_column_once(with_group(points_df), "_near", candidates),
            "_id",
            nearest_id,
        )
        return matched_df.join(
            F.broadcast(sites_df.select("_id", "site")), "_id", "left"
        ).select(*points_df.columns, "site")

    return find_sites

"""Nearest-site search for site tables that are too large to broadcast.

The points are partitioned into tiles, and each tile keeps only the sites that can be nearest to one of
its points. A tile with too many candidates is split recursively, so dense areas get small tiles while a
remote outlier keeps a large one. Points and candidates are then shuffled once, by tile, and each task
searches a k-d tree of its own candidates. This allows thousands of candidates per tile and keeps the tile count low.

A site is pruned from a tile when the tile lies entirely on the far side of the bisector between that
site and the one nearest to the tile's centre. This is the filtering rule of Kanungo et al., "An
efficient k-means clustering algorithm" (2002), applied to unit vectors. It never prunes a true nearest site.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cellstrata.functions.geo import (
    AXES,
    COSINE_TOLERANCE,
    EARTH_RADIUS_M,
    central_angle_cosine,
    has_position,
    find_nearest_site,
    to_unit_sphere,
)
from cellstrata.operators import kd_tree
from cellstrata.operators.evaluation import with_column_once
from cellstrata.operators.grouping import union_all
from cellstrata.operators.joins import lookup_join, with_totals
from cellstrata.operators.staging import StagedFrame, stage

logger = logging.getLogger(__name__)

_MIN_SPLITS = 4
_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 10_000
_SINGLE_POINT_CONDITION = "_box.south = _box.north AND _box.west = _box.east"
_SITE_COLUMNS = ["_id", "lat", "lon", "site"]

# Pickle the k-d tree module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kd_tree)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for splitting tiles. They affect performance only, never the result.

    A tile with more than ``longest_list`` candidates must be split, into children of about ``short_list``. Every tile
    is salted into buckets of ``many_points`` points, with its candidates replicated to each. A tile with several
    buckets and more than ``short_list`` candidates is therefore also worth splitting, but a level is added for such
    tiles alone only if the replicated rows would exceed the per-level budget of ``comparisons``.
    """

    short_list: int = 5_000
    longest_list: int = 50_000
    many_points: int = 100_000
    comparisons: int = 20_000_000


def search_by_tiles(
    sites: DataFrame, within: Sequence[str], tiling: TilingConfig = TilingConfig()
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds each point's nearest ``site``. Sites must have ``_id``, ``lat`` and ``lon``."""
    has_coordinates = has_position("latitude", "longitude")
    candidates = stage(sites.select(*within, *_SITE_COLUMNS, F.lit("").alias("_tile")))
    with_positions = F.transform(
        "_near",
        lambda site: site.withField("position", to_unit_sphere(site.lat, site.lon)),
    )
    best_candidate = find_nearest_site(
        with_positions, to_unit_sphere("_point.latitude", "_point.longitude")
    )["site"]
    nearest_site = F.when(F.size("_near") > 1, best_candidate).otherwise(
        F.get("_near", 0)["site"]
    )

    def add_nearest_site(points: DataFrame) -> DataFrame:
        partitioned = _TileIndex(
            points.where(has_coordinates), candidates, within, tiling
        ).dealt_to_tasks(points)
        return with_column_once(
            _with_nearest_candidates(partitioned), "site", nearest_site
        ).select("_point.*", "site")

    return add_nearest_site


def _with_nearest_candidates(partitioned: DataFrame) -> DataFrame:
    """Return each ``_point`` with ``_near``, an array of the nearest sites in its ``_leaf`` up to rounding error."""
    near_type = ArrayType(partitioned.schema["_site"].dataType)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site_batches, sites, tree = [], None, None
        for batch in batches:
            points = batch.filter(batch["_site"].is_null())
            if sites is None:
                site_batches.append(
                    batch.filter(batch["_site"].is_valid()).drop_columns("_point")
                )
                if not len(points):
                    continue
                site_table = pa.Table.from_batches(site_batches)
                sites = site_table["_site"].combine_chunks()
                leaves, leaf_indices = np.unique(
                    site_table["_leaf"].to_numpy(), return_inverse=True
                )
                if len(sites):
                    tree = kd_tree.build(
                        leaf_indices,
                        site_table["_lat"].to_numpy(),
                        site_table["_lon"].to_numpy(),
                    )
            has_leaf = points["_leaf"].is_valid().to_numpy(zero_copy_only=False)
            counts = np.zeros(len(points) + 1, np.int32)
            site_indices = np.empty(0, np.intp)
            if has_leaf.any():
                leaf, lat, lon = (
                    points[name].filter(has_leaf).to_numpy()
                    for name in ("_leaf", "_lat", "_lon")
                )
                counts[1:][has_leaf], site_indices = kd_tree.search(
                    tree, leaves.searchsorted(leaf), lat, lon
                )
            nearest = pa.ListArray.from_arrays(
                counts.cumsum(dtype=np.int32), sites.take(site_indices)
            )
            yield pa.record_batch({"_point": points["_point"], "_near": nearest})

    sites_first = partitioned.sortWithinPartitions(F.isnull("_site"))
    return sites_first.mapInArrow(
        search_partition,
        StructType([partitioned.schema["_point"]]).add("_near", near_type),
    )


class _TileIndex:
    """Hierarchical tile index. A tile's id is its path of grid cells, and each group's root is ``''``.

    A level has one row per tile, with its bounding ``_box``, its counts of ``_points`` and candidate ``_sites``,
    and the number of splits per axis (``_cuts``) if it is worth splitting.
    """

    def __init__(
        self,
        points: DataFrame,
        sites: StagedFrame,
        within: Sequence[str],
        tiling: TilingConfig,
    ) -> None:
        self._within = list(within)
        self._key = [*within, "_tile"]
        self._tiling = tiling
        self._divided: list[StagedFrame] = []

        positions, position_count, _ = stage(
            points.select(*within, "latitude", "longitude", F.lit("").alias("_tile"))
        )
        # A level scans the positions, at a cost of about two comparisons each, and compares each candidate twice
        # with each child of its tile. More splits mean fewer levels, which pays off until the second cost dominates.
        budget = max(tiling.comparisons, 2 * position_count)
        self._most_cuts = max(_MIN_SPLITS, math.isqrt(budget // (2 * sites.size or 1)))

        self._candidates = [sites.rows]
        self._last = self._level(self._roots(positions, sites.rows), sites.rows)
        while self._last.totals["overfull"] or self._last.totals["copies"] > budget:
            self._divided.append(self._last)
            positions = self._step_down(positions.drop("_parent"), self._last).dropna(
                subset="_parent"
            )
            if len(self._divided) > 1:
                positions = stage(positions).rows
            tiles = self._occupied_parts(positions)
            self._candidates.append(self._contenders(self._candidates[-1], tiles))
            self._last = self._level(tiles.rows, self._candidates[-1])

    def dealt_to_tasks(self, points: DataFrame) -> DataFrame:
        """Co-partition ``_point`` and ``_site`` rows by leaf tile (``_leaf``), with their coordinates in radians.

        A point's partition holds all the sites of its leaf. A point without coordinates or candidates has no leaf.
        """
        unsplit_tiles = [level.rows.where(F.isnull("_cuts")) for level in self._divided]
        leaves = union_all([*unsplit_tiles, self._last.rows]).where("_sites > 0")
        total_rows = F.coalesce(F.expr("sum(_points + _sites * _shares)"), F.lit(0))
        leaves = stage(
            leaves.withColumn("_leaf", F.monotonically_increasing_id()), work=total_rows
        )
        leaf_lookup = leaves.rows.select(*self._key, "_leaf", "_shares")
        total_rows = leaves.totals["work"]
        cores = points.sparkSession.sparkContext.defaultParallelism
        tasks = max(
            1,
            total_rows // _ROWS_PER_TASK,
            min(cores, total_rows // _MIN_ROWS_PER_TASK),
        )

        def build_routing_columns(
            leaf: Column, salt: Column, lat: str, lon: str
        ) -> list[Column]:
            task = F.pmod(F.hash(leaf) + salt, tasks).cast("int").alias("_task")
            return [
                task,
                leaf.alias("_leaf"),
                F.radians(lat).alias("_lat"),
                F.radians(lon).alias("_lon"),
            ]

        site_rows = lookup_join(
            union_all(self._candidates), leaf_lookup, self._key, leaves.size
        )
        site_rows = site_rows.withColumn(
            "_share", F.expr("explode(sequence(0, _shares - 1))")
        ).select(
            *build_routing_columns(F.col("_leaf"), F.col("_share"), "lat", "lon"),
            F.expr("struct(_id AS id, lat, lon, site) AS _site"),
        )
        if self._divided or self._within:
            tiled_points = reduce(
                self._step_down, self._divided, points.withColumn("_tile", F.lit(""))
            )
            points_with_leaf = lookup_join(
                tiled_points, leaf_lookup, self._key, leaves.size, "left"
            )
        else:
            points_with_leaf = with_totals(points, leaf_lookup.drop("_tile"))
        salt = F.pmod(
            F.xxhash64("latitude", "longitude", F.spark_partition_id()),
            F.coalesce("_shares", F.lit(tasks)),
        )
        point_rows = points_with_leaf.select(
            *build_routing_columns(
                F.when(has_position("latitude", "longitude"), F.col("_leaf")),
                salt,
                "latitude",
                "longitude",
            ),
            F.struct(*points.columns).alias("_point"),
        )
        return (
            union_all([site_rows, point_rows])
            .repartitionById(tasks, "_task")
            .drop("_task")
        )

    def _roots(self, positions: DataFrame, sites: DataFrame) -> DataFrame:
        """Build the root tiles. Each bounding box covers most of its sites; overflow cells cover everything outside."""
        lat, lon = (
            F.percentile_approx(axis, [0.02, 0.98], 100) for axis in ("lat", "lon")
        )
        boxes = sites.groupBy(*self._within).agg(_box(lat[0], lat[1], lon[0], lon[1]))
        point_counts = positions.groupBy(*self._within).agg(
            F.count("*").alias("_points")
        )
        return union_all([boxes, point_counts]).withColumn("_tile", F.lit(""))

    def _level(self, tiles: DataFrame, candidates: DataFrame) -> StagedFrame:
        """Count the candidates of each tile that has points, and decide whether to split it."""
        tiling = self._tiling
        site_counts = candidates.groupBy(*self._key).agg(F.count("*").alias("_sites"))
        level = (
            union_all([site_counts, tiles])
            .groupBy(*self._key)
            .agg(*(F.max(name).alias(name) for name in ("_box", "_points", "_sites")))
        )
        level = level.where("_points > 0").withColumn(
            "_shares", F.ceil(F.col("_points") / tiling.many_points)
        )

        site_count = F.col("_sites")
        bucket_count = F.col("_shares")
        # Below the root, a single-position tile has only exact ties as candidates, and the first is selected.
        can_split = ~F.expr(_SINGLE_POINT_CONDITION) | (F.col("_tile") == "")
        must_split = can_split & (site_count > tiling.longest_list)
        should_split = must_split | can_split & (site_count > tiling.short_list) & (
            bucket_count > 1
        )
        metrics = {
            "divisible": F.when(should_split, 1),
            "overfull": F.when(must_split, 1),
            "copies": F.when(should_split, (bucket_count - 1) * site_count),
        }
        target_splits = F.greatest(
            F.ceil(F.sqrt(site_count / tiling.short_list)), F.lit(_MIN_SPLITS)
        )
        level = level.withColumn(
            "_cuts",
            F.when(should_split, F.least(target_splits, F.lit(self._most_cuts))),
        )
        level = stage(
            level,
            **{
                name: F.coalesce(F.sum(metric), F.lit(0))
                for name, metric in metrics.items()
            },
        )
        logger.debug(
            "Level %d has %d tiles: %s", len(self._divided), level.size, level.totals
        )
        return level

    def _step_down(self, points: DataFrame, level: StagedFrame) -> DataFrame:
        """Reassign the points in the level's split tiles to their child ``_tile``, and set their ``_parent``."""
        row = "coalesce(width_bucket(latitude, _box.south, _box.north, _cuts), 0)"
        column = "coalesce(width_bucket(longitude, _box.west, _box.east, _cuts), 0)"
        child_columns = {
            "_parent": F.expr("if(_cuts IS NULL, NULL, _tile)"),
            "_tile": F.expr(
                f"if(_cuts IS NULL, _tile, _tile || '/' || string({row} * (_cuts + 2) + {column}))"
            ),
        }
        grids = level.rows.dropna(subset="_cuts").select(*self._key, "_box", "_cuts")
        if level is self._divided[0] and not self._within:
            points = with_totals(points, grids.drop("_tile"))
        else:
            points = lookup_join(
                points, grids, self._key, level.totals["divisible"], "left"
            )
        return points.withColumns(child_columns).drop("_box", "_cuts")

    def _occupied_parts(self, points: DataFrame) -> StagedFrame:
        """Return the non-empty child tiles, with the minimum bounding boxes of their points."""
        tiles = (
            points.withColumn("_here", to_unit_sphere("latitude", "longitude"))
            .groupBy(*self._key, "_parent")
            .agg(
                F.count("*").alias("_points"),
                _box(
                    F.min("latitude"),
                    F.max("latitude"),
                    F.min("longitude"),
                    F.max("longitude"),
                ),
                *(
                    F.expr(f"{bound}(_here.{axis}) AS _{bound}_{axis}")
                    for bound in ("min", "max")
                    for axis in AXES
                ),
            )
        )
        return stage(tiles)

    def _contenders(self, candidates: DataFrame, tiles: StagedFrame) -> DataFrame:
        """Prune each tile's inherited candidates to those that can be as close as the site nearest its centre."""
        centre = to_unit_sphere(
            F.expr("_box.south / 2 + _box.north / 2"),
            F.expr("_box.west / 2 + _box.east / 2"),
        )
        parent_key = [*self._within, "_parent"]
        inherited = candidates.select(
            *self._within, F.col("_tile").alias("_parent"), *_SITE_COLUMNS
        )
        # Each candidate fans out to its tile's children, so repartition across all cores even for a few megabytes.
        repartitioned = inherited.repartition(
            candidates.sparkSession.sparkContext.defaultParallelism, "_id"
        )
        with_positions = with_column_once(
            repartitioned, "_position", to_unit_sphere("lat", "lon")
        )
        pairs = lookup_join(
            with_positions,
            tiles.rows.withColumn("_centre", centre),
            parent_key,
            tiles.size,
        )
        pairs = pairs.withColumn(
            "_cosine", central_angle_cosine(F.col("_centre"), F.col("_position"))
        )

        # Aggregating only the id keeps this a hash aggregation. A struct would force a sort of all pairs.
        nearest = pairs.groupBy(*self._key, "_parent").agg(
            F.max_by("_id", "_cosine").alias("_id"), F.max("_cosine").alias("_best")
        )
        positions = inherited.select(
            *parent_key, "_id", to_unit_sphere("lat", "lon").alias("_favourite")
        )
        nearest = lookup_join(
            positions, stage(nearest).rows, [*parent_key, "_id"], tiles.size
        ).drop("_parent", "_id")

        diffs = {axis: f"(_position.{axis} - _favourite.{axis})" for axis in AXES}
        margin = " + ".join(
            f"greatest({diff} * _min_{axis}, {diff} * _max_{axis})"
            for axis, diff in diffs.items()
        )
        is_tied = f"acos(_cosine) * {EARTH_RADIUS_M} = acos(_best) * {EARTH_RADIUS_M}"
        can_be_nearest = f"{margin} >= {-COSINE_TOLERANCE} AND (NOT ({_SINGLE_POINT_CONDITION}) OR {is_tied})"
        filtered_pairs = lookup_join(pairs, nearest, self._key, tiles.size).where(
            can_be_nearest
        )
        return stage(filtered_pairs.select(*self._key, *_SITE_COLUMNS)).rows


def _box(south: Column, north: Column, west: Column, east: Column) -> Column:
    return F.struct(
        south.alias("south"),
        north.alias("north"),
        west.alias("west"),
        east.alias("east"),
    ).alias("_box")

"""Test both nearest-site search strategies and proximity clustering against brute-force results."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from cellstrata.functions.geo import EARTH_RADIUS_M
from cellstrata.operators import kd_tree
from cellstrata.operators.nearest import with_nearest_site, search_by_tree
from cellstrata.operators.proximity import cluster_nearby
from cellstrata.operators.staging import create_small_dataframe
from cellstrata.operators.tiles import TilingConfig, search_by_tiles
from tests.builders import records
from tests.plans import get_physical_plan

# Small candidate lists force several tiling levels with only a few hundred sites.
DEEP_TILING = TilingConfig(short_list=4, longest_list=25, many_points=5, comparisons=0)
both_searches = pytest.mark.parametrize(
    "search",
    [search_by_tree, partial(search_by_tiles, tiling=DEEP_TILING)],
    ids=["tree", "tiles"],
)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    cosine = np.sin(lat_a) * np.sin(lat_b) + np.cos(lat_a) * np.cos(lat_b) * np.cos(
        lon_b - lon_a
    )
    return EARTH_RADIUS_M * np.arccos(cosine.clip(-1, 1))


def generate_points(seed: int, count: int) -> np.ndarray:
    """Generate coordinates split evenly across a dense town, its district, the globe, the date line and a pole."""
    rng = np.random.default_rng(seed)
    regions = [
        ((39.74, -8.81), (0.003, 0.003)),
        ((39.7, -8.8), (0.2, 0.2)),
        ((0, 0), (90, 180)),
    ]
    regions += [((10, 180), (0.5, 0.5)), ((89.9, 0), (0.1, 180))]
    positions = np.concatenate(
        [
            centre + rng.uniform(-1, 1, (count // 5, 2)) * spread
            for centre, spread in regions
        ]
    )
    positions[:, 1] = (positions[:, 1] + 180) % 360 - 180
    return rng.permutation(positions)


def build_point_and_site_dfs(spark, points, sites, groups=1):
    def build_df(positions, schema):
        return create_small_dataframe(
            spark,
            [(n, n % groups, *position) for n, position in enumerate(positions)],
            schema,
        )

    return (
        build_df(points, "n int, day int, latitude double, longitude double"),
        build_df(sites, "id bigint, day int, lat double, lon double"),
    )


@both_searches
@pytest.mark.parametrize("groups", [1, 3])
def test_nearest_site_matches_brute_force(spark, search, groups):
    sites = generate_points(1, 300)
    points = np.concatenate(
        [
            generate_points(2, 1000),
            [(39.74, -8.81)] * 500,
            [(0, 0), (397.5, -8.7), (-1e6, 1e9)],
        ]
    )
    group_cols = ["day"] if groups > 1 else []
    nearest_df = with_nearest_site(
        *build_point_and_site_dfs(spark, points, sites, groups),
        "id",
        group_cols,
        search,
    )
    actual = records(nearest_df, "n", "site.id", "distance_m")

    same_group = (
        np.arange(len(points))[:, None] % groups == np.arange(len(sites)) % groups
    )
    expected = np.where(same_group, distances(points, sites), np.inf)
    assert [site for _, site, _ in actual] == expected.argmin(axis=1).tolist()
    assert [distance for _, _, distance in actual] == pytest.approx(
        expected.min(axis=1), abs=0.01
    )


@both_searches
def test_ties_are_broken_by_smallest_id(spark, search):
    mirrored_sites = [(39.7, -8.7), (39.7, -8.9)]
    colocated_sites = [(10.0, 10.0)] * 40
    polar_sites = [(80.0, float(lon)) for lon in range(-180, 180, 4)]
    points = [(39.7, -8.8), (10.0, 10.0), (90.0, 0.0)] * 10
    nearest_df = with_nearest_site(
        *build_point_and_site_dfs(
            spark, points, mirrored_sites + colocated_sites + polar_sites
        ),
        "id",
        search=search,
    )
    assert [site for _, site in records(nearest_df, "n", "site.id")] == [0, 2, 42] * 10


def test_both_searches_break_near_ties_by_reported_distance(spark):
    rng = np.random.default_rng(11)
    points = np.concatenate(
        [[(39.7281, -8.3032)], (rng.uniform(0, 1, (3_000, 2)) * 4 + (38, -10)).round(4)]
    )
    offsets = np.where(np.arange(len(points))[:, None] % 2, (0, 0.001), (0.001, 0))
    sites = (
        np.stack([points + offsets, points - offsets], axis=1).reshape(-1, 2).round(4)
    )
    tree_results, tile_results = (
        records(
            with_nearest_site(
                *build_point_and_site_dfs(spark, points, sites), "id", search=search
            ),
            "n",
            "site.id",
            "distance_m",
        )
        for search in (search_by_tree, search_by_tiles)
    )
    assert tree_results == tile_results and tree_results[0][1] == 0


@both_searches
def test_points_with_invalid_coordinates_or_no_candidate_site_are_unmatched(
    spark, search
):
    points = [
        (1.0, 1.0),
        (1.0, 1.0),
        (None, 1.0),
        (1.0, 1.0),
        (np.nan, 1.0),
        (1.0, 1.0),
        (1.0, np.inf),
    ]
    points, sites = build_point_and_site_dfs(
        spark, points, [(2.0, 2.0), (None, 2.0)], groups=2
    )
    actual = records(
        with_nearest_site(points, sites, "id", ["day"], search),
        "n",
        "site.id",
        "distance_m IS NULL",
    )
    assert actual == [(0, 0, False), *((n, None, True) for n in range(1, 7))]
    assert (
        records(with_nearest_site(points, sites.limit(0), "id", search=search), "site")
        == [(None,)] * 7
    )
    assert with_nearest_site(points.limit(0), sites, "id", search=search).isEmpty()


def test_small_site_table_is_broadcast_without_shuffling_points(spark):
    plan = get_physical_plan(
        with_nearest_site(
            *build_point_and_site_dfs(
                spark, generate_points(1, 50), generate_points(2, 50)
            ),
            "id",
        ).where("site.id > 3")
    )
    assert plan.count("ArrowEvalPython") == 1 and "hashpartitioning" not in plan


def test_sites_over_broadcast_limit_use_join_based_search(spark, as_if_large):
    points = generate_points(3, 200)
    sites = generate_points(4, 400)
    nearest_df = with_nearest_site(
        *build_point_and_site_dfs(spark, points, sites), "id"
    )
    assert not any(
        operator in get_physical_plan(nearest_df)
        for operator in ("ArrowEvalPython", "NestedLoop", "Cartesian")
    )
    assert [site for _, site in records(nearest_df, "n", "site.id")] == distances(
        points, sites
    ).argmin(axis=1).tolist()


def test_large_site_table_is_not_replicated_across_tiles(spark, writes):
    points = generate_points(12, 500)
    sites = generate_points(13, 20_000)
    nearest_df = with_nearest_site(
        *build_point_and_site_dfs(spark, points, sites), "id", search=search_by_tiles
    )
    assert [site for _, site in records(nearest_df, "n", "site.id")] == distances(
        points, sites
    ).argmin(axis=1).tolist()
    assert [
        sum(name in columns for columns, _ in writes) for name in ("lat", "latitude")
    ] == [2, 1]


def test_single_tile_search_avoids_cross_join(spark):
    points_df = spark.range(3).selectExpr(
        "id AS n", "double(id) AS latitude", "double(id) AS longitude"
    )
    _, sites_df = build_point_and_site_dfs(spark, [], [(0.0, 0.0), (1.5, 1.5)])
    nearest_df = with_nearest_site(points_df, sites_df, "id", search=search_by_tiles)
    assert records(nearest_df, "n", "site.id") == [(0, 0), (1, 1), (2, 1)]


@pytest.mark.parametrize("site_count", [1, 2, 4, 5, 9, 33, 1000])
@pytest.mark.parametrize("frontier", [50, 10**6])
def test_kd_tree_matches_brute_force_across_sizes(monkeypatch, site_count, frontier):
    monkeypatch.setattr(kd_tree, "_MAX_FRONTIER", frontier)
    points = generate_points(5, 500)
    sites = generate_points(6, 1000)[:site_count]
    tree = kd_tree.build(np.zeros(site_count), *np.radians(sites).T)
    _, nearest_indices = kd_tree.search(
        tree, np.zeros(len(points)), *np.radians(points).T
    )
    assert nearest_indices.tolist() == distances(points, sites).argmin(axis=1).tolist()


def test_single_kd_tree_handles_skewed_group_sizes():
    rng = np.random.default_rng(8)
    points = generate_points(9, 2000)
    sites = generate_points(10, 1500)
    site_groups = rng.geometric(0.3, len(sites))
    point_groups = rng.choice(np.unique(site_groups), len(points))
    _, nearest_indices = kd_tree.search(
        kd_tree.build(site_groups, *np.radians(sites).T),
        point_groups,
        *np.radians(points).T,
    )
    expected = np.where(
        point_groups[:, None] == site_groups, distances(points, sites), np.inf
    )
    assert nearest_indices.tolist() == expected.argmin(axis=1).tolist()


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(7)
    sparse_sites = (39.7, -8.8) + rng.uniform(-0.07, 0.07, (260, 2))
    dense_sites = (39.9, -8.6) + rng.uniform(-0.002, 0.002, (120, 2))
    date_line_chain = [(0, (359.8 + 0.00445 * n) % 360 - 180) for n in range(100)]
    sites = np.concatenate([sparse_sites, dense_sites, date_line_chain, [(5, 5)] * 4])
    _, sites_df = build_point_and_site_dfs(spark, [], sites, groups=2)
    actual = records(
        cluster_nearby(sites_df, "id", ["day"], 1000),
        "id",
        "cluster_id",
        "cluster_size",
    )

    days = np.arange(len(sites)) % 2
    reachable = (distances(sites, sites) <= 1000) & (days[:, None] == days)
    for _ in range(len(sites).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    assert actual == [(n, row.argmax(), row.sum()) for n, row in enumerate(reachable)]

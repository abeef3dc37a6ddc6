"""An array-backed k-d tree for finding the nearest sites to a batch of points within a task.

Positions are unit vectors. A fourth axis encodes the group and spaces groups further apart than any two
positions can be, so a single tree can index all groups.
"""

from __future__ import annotations

import numpy as np

_LEAF_SIZE = 4
_GROUP_SPACING = 4.0
# Floating-point error can reorder squared chord distances within this tolerance, so both sites remain candidates.
_ROUNDING_TOLERANCE = 2e-14
_MAX_FRONTIER = 2_000_000


def build(group: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> dict:
    """Build the tree level by level, splitting each node at the median of its widest axis. Angles are in radians."""
    vectors = _embed_coordinates(group, lat, lon)
    keys = _compute_split_keys(vectors)
    depth = ((len(lat) - 1) // _LEAF_SIZE).bit_length()
    # Pad with duplicate sites so that all nodes in a level have the same size.
    site_indices = np.resize(np.arange(len(lat)), -(-len(lat) >> depth) << depth)
    splits, boxes = [], []
    for level in range(depth + 1):
        site_indices = site_indices.reshape(1 << level, -1)
        low = vectors[site_indices].min(axis=1)
        high = vectors[site_indices].max(axis=1)
        axis = (high - low).argmax(axis=1)
        site_indices = np.take_along_axis(
            site_indices, keys[site_indices, axis[:, None]].argsort(axis=1), axis=1
        )
        median = site_indices[:, site_indices.shape[1] // 2]
        splits.append((axis, keys[median, axis]))
        boxes.append((low, high, vectors[median]))
    return {
        "splits": splits,
        "boxes": boxes,
        "leaves": site_indices,
        "vectors": vectors,
    }


def search(
    tree: dict, group: np.ndarray, lat: np.ndarray, lon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-point counts and flattened indices of the nearest same-group sites, within rounding tolerance."""
    queries = _embed_coordinates(group, lat, lon)
    query_idx = np.arange(len(queries))
    node_idx = np.zeros(len(queries), dtype=np.intp)

    # Each point's leaf gives an upper bound on its nearest distance. Bounding boxes beyond it are pruned.
    keys = _compute_split_keys(queries)
    leaf_idx = node_idx
    for axis, threshold in tree["splits"][:-1]:
        leaf_idx = 2 * leaf_idx + (
            keys[query_idx, axis[leaf_idx]] >= threshold[leaf_idx]
        )
    bound = _squared_norm(
        tree["vectors"][tree["leaves"][leaf_idx]] - queries[:, None]
    ).min(axis=1)
    for low, high, median in tree["boxes"][1:]:
        if len(query_idx) > _MAX_FRONTIER and len(queries) > 1:
            halves = np.array_split(np.arange(len(queries)), 2)
            results = [
                search(tree, group[half], lat[half], lon[half]) for half in halves
            ]
            return tuple(map(np.concatenate, zip(*results, strict=True)))
        query_idx = query_idx.repeat(2)
        node_idx = (2 * node_idx[:, None] + (0, 1)).ravel()
        coords = queries.take(query_idx, axis=0)
        np.minimum.at(
            bound, query_idx, _squared_norm(coords - median.take(node_idx, axis=0))
        )
        in_range = (
            _squared_norm(
                coords
                - coords.clip(low.take(node_idx, axis=0), high.take(node_idx, axis=0))
            )
            <= bound[query_idx] + _ROUNDING_TOLERANCE
        )
        query_idx = query_idx[in_range]
        node_idx = node_idx[in_range]

    site_idx = tree["leaves"][node_idx].ravel()
    query_idx = query_idx.repeat(tree["leaves"].shape[1])
    squared_distances = _squared_norm(
        tree["vectors"].take(site_idx, axis=0) - queries.take(query_idx, axis=0)
    )
    np.minimum.at(bound, query_idx, squared_distances)
    in_range = squared_distances <= bound[query_idx] + _ROUNDING_TOLERANCE
    pairs = np.unique(query_idx[in_range] << 32 | site_idx[in_range])
    return np.bincount(pairs >> 32, minlength=len(queries)), pairs & 0xFFFFFFFF


def _embed_coordinates(
    group: np.ndarray, lat: np.ndarray, lon: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.cos(lat) * np.cos(lon),
            np.cos(lat) * np.sin(lon),
            np.sin(lat),
            group * _GROUP_SPACING,
        ]
    )


def _compute_split_keys(vectors: np.ndarray) -> np.ndarray:
    """Add ``x`` to the group axis, so that a split inside a group partitions it by position."""
    return np.column_stack([vectors[:, :3], vectors[:, 3] + vectors[:, 0]])


def _squared_norm(offsets: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", offsets, offsets)

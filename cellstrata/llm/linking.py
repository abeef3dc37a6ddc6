"""Compute connected components in few iterations, for graphs with many small components and a few large stars.

Each task contracts a bounded partition of the edges to one root per component. A node assigned different roots in
different partitions links those roots, and these links form the next, smaller graph. Roots are chosen by hash, so
even a single long chain shrinks by a constant factor in each iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.operators.components import relabel
from cellstrata.operators.joins import lookup_join
from cellstrata.operators.staging import StagedFrame, stage


def label_components(edges: DataFrame, edges_per_task: int = 1_000_000) -> StagedFrame:
    """Return each ``node`` of the ``(a, b)`` edges with a ``label``, the representative node of its component."""
    graph = stage(edges.where("a != b").selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    num_partitions = math.ceil(graph.size / edges_per_task) or 1
    partitioned_edges = graph.rows.repartition(num_partitions).select(
        "a", "b", F.xxhash64("a").alias("x"), F.xxhash64("b").alias("y")
    )
    local_roots = stage(
        partitioned_edges.mapInArrow(_contract_edges, "node bigint, label bigint")
    )
    if num_partitions == 1:
        return local_roots
    canonical_roots = stage(
        local_roots.rows.groupBy("node").agg(
            F.min_by("label", F.xxhash64("label")).alias("label")
        )
    )
    root_edges = lookup_join(
        local_roots.rows.toDF("node", "a"),
        canonical_roots.rows.toDF("node", "b"),
        ["node"],
        canonical_roots.size,
    )
    return stage(
        relabel(
            canonical_roots.rows,
            "label",
            label_components(root_edges.drop("node").distinct(), edges_per_task),
        )
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    a, b, *hashes = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    _, first_indices, node_indices = np.unique(
        np.concatenate(hashes), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_indices]
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(first_indices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})

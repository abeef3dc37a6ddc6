"""Test which side of the hash join tasks hold in memory during proximity clustering."""

from __future__ import annotations

import pytest

from cellstrata.operators.joins import BROADCAST_ROWS_SETTING
from cellstrata.operators.proximity import _find_neighbouring_cubes
from cellstrata.operators.staging import stage
from tests.builders import records


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_join_build_side_is_cubes_not_neighbour_coordinates(
    spark, configure, writes, limit, join
):
    configure(BROADCAST_ROWS_SETTING, limit)
    cubes = stage(
        spark.range(5).selectExpr("id AS x", "0L AS y", "0L AS z", "id AS _cube")
    )
    neighbour_pairs = _find_neighbouring_cubes(cubes, [])
    assert records(neighbour_pairs.rows) == [
        (a, b) for a in range(5) for b in range(5) if 0 < a - b <= 2
    ]
    assert join in writes[-1][1] and "BuildRight" in writes[-1][1]

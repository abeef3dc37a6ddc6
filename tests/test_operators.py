"""Test the general-purpose operators against plain Python results, using skewed data with a hot key."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cellstrata.errors import JobError
from cellstrata.operators.components import connected_components
from cellstrata.operators.evaluation import with_column_once
from cellstrata.operators.grouping import deduplicate_by_rank, top_n_per_key
from cellstrata.operators.joins import lookup_join, filter_new_rows
from cellstrata.operators.ordering import (
    with_last_preceding_value,
    with_global_rank,
    number_rows,
    number_staged_rows,
    with_preceding_sum,
)
from cellstrata.operators.staging import (
    shared_folder,
    create_small_dataframe,
    stage,
    staging_scope,
)
from cellstrata.session import run_concurrently
from tests.builders import records
from tests.plans import get_physical_plan

_random = Random(3)
# Long runs of nulls force values to be forward-filled across entire range partitions.
ROWS = [
    (
        _random.choice(["hot", "hot", "a", "é", "😀", "～", None]),
        n,
        _random.randrange(9) if n % 400 < 5 else None,
    )
    for n in range(1200)
]
SORTED_ROWS = sorted(ROWS, key=lambda row: (row[0] is None, row[0], row[1]))


@pytest.fixture
def rows(spark):
    return create_small_dataframe(
        spark, ROWS, "key string, id bigint, value bigint"
    ).repartition(6, "id")


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_rows_are_numbered_in_code_point_order_with_nulls_last(rows, any_size):
    numbered_df = number_rows(rows, ["key", "id"], "number", start=2)
    assert records(numbered_df, "number", "id") == [
        (n, row[1]) for n, row in enumerate(SORTED_ROWS, 2)
    ]


def test_global_rank_of_subset_is_relative_to_all_ids(spark, any_size):
    ids = sorted(
        {-(2**63), 2**63 - 1, *range(-70, 200), *Random(4).sample(range(10**12), 300)}
    )
    all_ids_df = create_small_dataframe(spark, zip(ids), "id bigint")
    ranked_df = with_global_rank(
        all_ids_df.where("id % 3 != 0"), all_ids_df, "id", "number", start=2
    )
    assert records(ranked_df) == [
        (row_id, rank) for rank, row_id in enumerate(ids, 2) if row_id % 3
    ]


def test_running_total(rows, any_size):
    totals = accumulate((row[2] or 0 for row in SORTED_ROWS[:-1]), initial=0)
    expected = sorted(
        (row[1], total) for row, total in zip(SORTED_ROWS, totals, strict=True)
    )
    assert (
        records(
            with_preceding_sum(rows, ["key", "id"], "value", "total"), "id", "total"
        )
        == expected
    )


def test_last_value_is_forward_filled_across_range_partitions(rows, any_size):
    lagged_values = [None, *(row[2] for row in SORTED_ROWS[:-1])]
    filled_values = accumulate(
        lagged_values, lambda last, value: last if value is None else value
    )
    expected = sorted(
        (row[1], last) for row, last in zip(SORTED_ROWS, filled_values, strict=True)
    )
    assert (
        records(
            with_last_preceding_value(rows, ["key", "id"], "value", "last"),
            "id",
            "last",
        )
        == expected
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, rows, as_if_large):
    numbered_df = number_rows(rows.repartition(5), ["key"], "number").repartition(
        3, "id"
    )
    before = sorted(numbered_df.collect(), key=lambda row: row.number)
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect(), key=lambda row: row.number) == before
    assert [row.number for row in before] == list(range(1, len(ROWS) + 1))


def test_ordering_operators_handle_empty_input(rows):
    empty_df = rows.where("id < 0")
    assert number_rows(empty_df, ["id"], "number").isEmpty()
    assert with_preceding_sum(empty_df, ["id"], "value", "total").isEmpty()
    assert with_last_preceding_value(empty_df, ["id"], "value", "last").isEmpty()


def test_hot_key_is_split_across_partitions(rows, as_if_large):
    filled_df = with_last_preceding_value(
        rows.withColumn("key", F.lit("hot")), ["key", "id"], "value", "last"
    )
    partition_stats_df = (
        filled_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max("last"))
    )
    assert max(count for _, count, _ in partition_stats_df.collect()) < len(ROWS) / 4


def test_deduplicate_keeps_highest_ranked_row_and_groups_null_keys(rows):
    expected = {row[0]: row for row in ROWS}
    assert {
        row[0]: row for row in records(deduplicate_by_rank(rows, ["key"], "id"))
    } == expected


def test_top_rows_per_key(rows):
    top_df = top_n_per_key(rows, ["key"], [F.desc("id")], 3, "place")
    top_hot_ids = [row[1] for row in reversed(ROWS) if row[0] == "hot"][:3]
    assert records(top_df.where("key = 'hot'"), "place", "id") == list(
        enumerate(top_hot_ids, 1)
    )
    assert top_df.count() == 3 * len({row[0] for row in ROWS})


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_regular_join(spark, rows, any_size, how):
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
        "key string, fact int",
    )
    assert records(lookup_join(rows, lookup_df, ["key"], 5, how)) == records(
        rows.join(lookup_df, "key", how)
    )


def test_lookup_over_broadcast_limit_uses_sort_merge_join_and_splits_hot_key(
    spark, rows, as_if_large
):
    lookup_df = create_small_dataframe(spark, [(0, "found")], "hot bigint, fact string")
    joined_df = lookup_join(
        rows.withColumn("hot", F.expr("id div 1000000")), lookup_df, ["hot"], 1
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 2


def test_filter_new_rows_excludes_existing_keys(spark, rows, any_size):
    incoming_df = create_small_dataframe(spark, [("hot",), ("new",)], "key string")
    assert records(filter_new_rows(incoming_df, 2, rows, ["key"])) == [("new",)]


def test_with_column_once_prevents_reevaluation_in_filters(rows):
    hashed_df = with_column_once(rows, "digest", F.md5("key"))
    assert hashed_df.count() == len(ROWS)
    assert (
        get_physical_plan(hashed_df.where("digest > '1' AND digest < 'f'")).count(
            "md5("
        )
        == 1
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(100, n) for n in range(101, 140)]
    edges_df = create_small_dataframe(
        spark, [*chain, *star, (200, 201), (201, 200), (300, 300)], "a bigint, b bigint"
    )
    components_df = (
        connected_components(edges_df)
        .rows.groupBy("label")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    assert records(components_df, "nodes") == [
        (list(range(61)),),
        (list(range(100, 140)),),
        ([200, 201],),
    ]


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(
            create_small_dataframe(spark, [], "a bigint, b bigint")
        ).size
        == 0
    )


def test_staging_scope_cleans_up_only_its_own_data(spark, rows):
    def get_staging_dir(staged):
        return Path(urlparse(staged.rows.inputFiles()[0]).path).parent

    outer_dir = get_staging_dir(stage(rows))
    with pytest.raises(KeyError), staging_scope():
        scoped_dir = run_concurrently(spark, lambda: get_staging_dir(stage(rows)))[0]
        assert scoped_dir.exists()
        raise KeyError
    assert outer_dir.exists() and not scoped_dir.exists()


def test_stage_writes_to_shared_folder(spark, rows):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in stage(rows).rows.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_staged_rows_are_numbered_in_order_without_restaging(spark):
    df = spark.range(65_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', nullif(string(hash(id) % 50), '7')) AS name"
    )
    numbered_df = number_staged_rows(df, 65_000, ["name", "id"], "number")
    assert not numbered_df.inputFiles()
    assert [
        number for *_, number in records(numbered_df, "name", "id", "number")
    ] == list(range(1, 65_001))

"""Tests for the gold marts: input validation, incremental rebuilds and data contracts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellstrata.bronze.landing import land
from cellstrata.district import BATCH_RUN_AT
from cellstrata.errors import MissingInputError, StructureError, UnusableDataError
from cellstrata.gold import queries, views
from cellstrata.gold.churn_risk import (
    build_churn_risk,
    build_customer_days,
    store_churn_risk,
)
from cellstrata.gold.late_data import LateMergeResult, merge_late_lines, read_late_days
from cellstrata.gold.network_quality import (
    backfill_from_silver,
    backfill_network_quality,
    build_network_quality,
    store_network_quality,
)
from cellstrata.plain_sql import build_plain_sql
from cellstrata.quality import contracts, evolution
from cellstrata.silver.load import to_silver
from cellstrata.silver.rules import (
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
)
from cellstrata.warehouse.store import WriteResult
from cellstrata.warehouse.tables import CHURN_RISK, NETWORK_QUALITY
from tests.builders import copy_filtered_source, build_raw_lines_df, records, silver
from tests.compare import assert_same_rows, run_sql

DAY_1 = date(2026, 1, 20)
DAY_2 = date(2026, 1, 21)


@pytest.fixture(scope="module")
def customers(spark):
    return silver(spark, CUSTOMER_RULES, {}, {"phone_number": None})


@pytest.fixture(scope="module")
def logs(spark):
    return silver(spark, LOG_RULES, {}, {"timestamp_log": "2026-01-21"})


@pytest.fixture(scope="module")
def tests(spark):
    return silver(spark, CALL_TEST_RULES, {})


@pytest.fixture(scope="module")
def towers(spark):
    return silver(spark, TOWER_RULES, {}, {"snapshot_date": "2026-01-21"})


@pytest.mark.parametrize("build", [build_network_quality, build_churn_risk])
def test_mart_build_requires_silver_tables(warehouse, build):
    with pytest.raises(MissingInputError, match="silver"):
        build(warehouse)


def test_network_quality_handles_invalid_and_empty_inputs(
    warehouse, logs, tests, towers
):
    assert store_network_quality(warehouse, logs, tests, towers) is WriteResult.LOADED
    with pytest.raises(UnusableDataError, match="No tower has coordinates"):
        store_network_quality(
            warehouse, logs, tests, towers.withColumn("lat", F.lit(None).cast("double"))
        )
    with pytest.raises(
        UnusableDataError, match="distancia_antena_m is null in every row"
    ):
        store_network_quality(
            warehouse,
            logs,
            tests,
            towers.withColumn("snapshot_date", F.lit("2025-01-01")),
        )
    assert warehouse.read(NETWORK_QUALITY).count() == 2

    assert (
        store_network_quality(warehouse, logs.limit(0), tests, towers)
        is WriteResult.CLEARED
    )
    assert warehouse.read(NETWORK_QUALITY).isEmpty()


def test_churn_risk_handles_invalid_and_empty_inputs(warehouse, customers, logs, tests):
    assert store_churn_risk(warehouse, customers, logs, tests) is WriteResult.LOADED
    with pytest.raises(MissingInputError, match="no customers"):
        store_churn_risk(warehouse, customers.limit(0), logs, tests)
    with pytest.raises(UnusableDataError, match="telefone is null in every row"):
        store_churn_risk(
            warehouse, customers.where("phone_number IS NULL"), logs, tests
        )
    assert (
        store_churn_risk(warehouse, customers, logs.limit(0), tests.limit(0))
        is WriteResult.SKIPPED
    )
    assert warehouse.read(CHURN_RISK).count() == 4
    assert warehouse.days(CHURN_RISK) == [DAY_1, DAY_2]


def test_backfill_preserves_other_partitions_and_id_uniqueness(
    spark, warehouse, logs, tests, towers
):
    store_network_quality(warehouse, logs, tests, towers)
    updated_towers = silver(
        spark,
        TOWER_RULES,
        {},
        {"cell": "2", "lat": "41"},
        {"snapshot_date": "2026-01-21"},
    )
    snapshots = []
    for _ in range(2):
        backfill_network_quality(
            warehouse,
            [DAY_1],
            logs.withColumn("rsrp", F.lit(-100.0)),
            tests,
            updated_towers,
        )
        snapshots.append(
            records(
                warehouse.read(NETWORK_QUALITY),
                "day(data_hora)",
                "potencia_rsrp",
                "gold_row_id",
            )
        )
    assert snapshots[0] == snapshots[1] == [(20, -100, 3), (20, None, 4), (21, -90, 2)]


def test_late_merge_matches_full_build_without_rejected_lines(
    spark, awkward_dir, tmp_path
):
    accepted_ids = {LOG_RULES.name: [], CALL_TEST_RULES.name: []}
    late_days = set()
    for line in run_sql(build_plain_sql("time_cells"), awkward_dir).to_pylist():
        lateness = (
            (line["file_day"] - line["parsed_time"].date()).days
            if line["parsed_time"]
            else 0
        )
        if lateness <= 3:
            accepted_ids[line["dataset"]].append(line["line_id"])
        if 1 <= lateness <= 3:
            late_days.add(line["parsed_time"].date())
    expected = run_sql(
        build_plain_sql("gold_churn_risk_daily"),
        copy_filtered_source(awkward_dir, tmp_path / "admitted", accepted_ids),
    )
    recomputed = [day in late_days for day in expected["data_referencia"].to_pylist()]
    expected = expected.drop_columns("gold_row_id").append_column(
        "recomputed", [recomputed]
    )
    assert_same_rows(queries.churn_late_data_merge(spark, awkward_dir), expected)


def test_late_merge_applies_corrections_adds_days_and_is_idempotent(
    spark, warehouse, customers, logs, tests
):
    store_churn_risk(warehouse, customers, logs, tests)
    corrected = {"mos": "2", "file_day": date(2026, 1, 23)}
    too_late = {"mos": "1", "file_day": date(2026, 1, 24)}
    test_lines = build_raw_lines_df(spark, CALL_TEST_RULES, {}, corrected, too_late)
    log_lines = build_raw_lines_df(
        spark,
        LOG_RULES,
        {"timestamp_log": "2026-01-19"},
        {"timestamp_log": "2026-01-18", "pci": "?"},
    )

    snapshots = []
    for _ in range(2):
        merge_result = merge_late_lines(warehouse, customers, log_lines, test_lines)
        snapshots.append(records(warehouse.read(CHURN_RISK)))
    assert merge_result == LateMergeResult(
        [date(2026, 1, 18), date(2026, 1, 19), DAY_1], late_lines=3, refused_lines=1
    )
    assert snapshots[0] == snapshots[1] and len({row[0] for row in snapshots[0]}) == 6
    with_phone_df = warehouse.read(CHURN_RISK).dropna(subset="telefone")
    assert records(with_phone_df, "day(data_referencia)", "qualidade_audio_mos") == [
        (19, None),
        (20, 2),
        (21, None),
    ]
    assert merge_late_lines(
        warehouse, customers, log_lines, test_lines, date(2026, 1, 24)
    ) == LateMergeResult([], 0, 1)


def test_masked_view_reflects_mart_updates_and_hashes_phone_numbers(
    spark, warehouse, customers, logs, tests
):
    store_churn_risk(warehouse, customers, logs, tests)
    # This dummy salt would break the SQL statement if it were not escaped.
    views.publish_masked_churn(warehouse, "it's \\ ${x}", name="masked")
    store_churn_risk(warehouse, customers, logs.limit(0), tests)
    digest = (
        spark.range(1).select(F.sha2(F.lit("it's \\ ${x}900000001"), 256)).first()[0]
    )
    assert records(spark.table("masked"), "phone_hash", "data_referencia") == [
        (digest, DAY_1),
        (None, DAY_1),
    ]
    assert "telefone" not in spark.table("masked").columns


def test_contract_counts_violations_per_rule(warehouse, customers, logs, tests):
    store_churn_risk(warehouse, customers, logs, tests)
    mart = warehouse.read(CHURN_RISK)
    invalid_df = mart.union(mart).withColumn(
        "qualidade_audio_mos", F.col("qualidade_audio_mos") + 1.01
    )
    assert records(
        contracts.validate(invalid_df, contracts.CHURN_RISK_CONTRACT),
        "rule_name",
        "violations",
        "passed",
    ) == [
        ("mos_range", 2, False),
        ("required_columns", 4, False),
        ("unique_key", 4, False),
    ]
    assert (
        records(
            contracts.validate(mart.limit(0), contracts.CHURN_RISK_CONTRACT), "passed"
        )
        == [(True,)] * 3
    )


def test_contract_rejects_schema_mismatch():
    with pytest.raises(StructureError, match="total_drops bigint"):
        contracts.require_schema(
            CHURN_RISK.types | {"total_drops": "int"}, contracts.CHURN_RISK_CONTRACT
        )


@pytest.mark.parametrize(
    ("offered", "verdict"),
    [
        ("b string, a int", ("none", "identical", "1.2.3", True)),
        ("a int, b string, c date", ("minor", "backward", "1.3.0", True)),
        ("a int, b string, c date NOT NULL", ("major", "breaking", "2.0.0", False)),
        ("a int, renamed string", ("major", "breaking", "2.0.0", False)),
        ("a bigint, b string", ("major", "breaking", "2.0.0", False)),
    ],
)
def test_schema_compatibility(spark, offered, verdict):
    assert (
        evolution.compare_schemas(
            {"a": "int", "b": "string"}, StructType.fromDDL(offered), "1.2.3"
        )
        == verdict
    )


def test_added_column_is_null_in_existing_rows_and_required_in_later_appends(
    warehouse, customers, logs, tests
):
    contract = contracts.CHURN_RISK_CONTRACT
    store_churn_risk(warehouse, customers, logs, tests)
    df = warehouse.read(CHURN_RISK, [DAY_2]).dropna(subset="telefone")
    assert not evolution.append_if_compatible(
        warehouse, contract, df.withColumnRenamed("telefone", "phone")
    ).accepted
    evolved_df = df.withColumn("discount", F.col("total_drops").cast("decimal(5, 2)"))
    assert (
        evolution.append_if_compatible(warehouse, contract, evolved_df).offered_version
        == "1.3.0"
    )
    assert not evolution.append_if_compatible(warehouse, contract, df).accepted

    assert contracts.get_published_contract(warehouse, contract).version == "1.3.0"
    assert records(warehouse.read(CHURN_RISK), "discount") == [(0,), *[(None,)] * 4]


def test_added_columns_are_visible_to_all_readers_and_preserved_by_merges_and_rebuilds(
    spark, warehouse, customers, logs, tests
):
    contract = contracts.CHURN_RISK_CONTRACT
    added_columns = {"day": F.lit("kept"), "odd `name`.": F.col("gold_row_id")}
    mart = build_customer_days(customers, logs, tests)
    warehouse.replace(CHURN_RISK, mart.where(F.col("data_referencia") == DAY_2))
    table_name = warehouse.sql_name(CHURN_RISK)
    nullable_columns = (
        F.when(F.col("gold_row_id") > 0, value).alias(column)
        for column, value in added_columns.items()
    )
    evolution.append_if_compatible(
        warehouse,
        contract,
        mart.where(F.col("data_referencia") == DAY_1).select("*", *nullable_columns),
    )

    late_test = build_raw_lines_df(
        spark, CALL_TEST_RULES, {"mos": "2", "file_day": DAY_2}
    )
    merge_late_lines(
        warehouse,
        customers,
        build_raw_lines_df(spark, LOG_RULES, {"timestamp_log": "2026-01-19"}),
        late_test,
    )
    assert records(
        warehouse.read(CHURN_RISK, [DAY_1]), "qualidade_audio_mos", "day"
    ) == [(2, "kept"), (None, "kept")]
    assert warehouse.read(CHURN_RISK, []).columns[-2:] == list(added_columns)
    assert contracts.log_violations(warehouse, contract) == [
        "churn_risk_daily required_columns"
    ]

    store_churn_risk(warehouse, customers, logs, tests)
    assert records(spark.table(table_name), "day", "`odd ``name``.`") == [
        ("kept", 1),
        ("kept", 2),
        *[(None, None)] * 2,
    ]


def test_backfill_and_late_merge_read_only_affected_partitions(
    spark, warehouse, customers, tmp_path
):
    overrides = {
        LOG_RULES: [{}, {"timestamp_log": "2026-01-21", "file_day": DAY_2}],
        CALL_TEST_RULES: [
            {},
            {"date_of_test": "2026-01-21", "file_day": DAY_2},
            {"mos": "2", "file_day": DAY_2},
        ],
        TOWER_RULES: [{}],
    }
    for rules, lines in (
        (rules, build_raw_lines_df(spark, rules, *lines))
        for rules, lines in overrides.items()
    ):
        warehouse.replace(rules.table, to_silver(lines, rules, rules.table.columns))
        land(lines, rules.dataset, str(tmp_path / "bronze"), BATCH_RUN_AT)
    other_partition_files = list(tmp_path.glob("**/day=2026-01-21/**/part-*"))
    for file in other_partition_files:
        file.write_text("Made-up damage that fails any job which opens the file.")
    for mart in (NETWORK_QUALITY, CHURN_RISK):
        warehouse.create(mart)

    assert (
        len(other_partition_files) == 4
        and backfill_from_silver(warehouse, [DAY_1]) == 1
    )
    merge_result = merge_late_lines(
        warehouse, customers, *read_late_days(spark, str(tmp_path / "bronze"))
    )
    assert merge_result == LateMergeResult([DAY_1], late_lines=1, refused_lines=0)
    assert records(warehouse.read(CHURN_RISK), "qualidade_audio_mos") == [(2,), (None,)]

"""End-to-end pipeline tests that invoke the CLI as a scheduler would."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellstrata.cli import main, discover_queries
from cellstrata.errors import MissingInputError
from cellstrata.plans import layers
from cellstrata.plans.queries import raw_to_gold_run
from cellstrata.silver.gate import get_accepted_table
from cellstrata.silver.load import read_silver
from cellstrata.silver.rules import (
    ALL_RULES,
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
)
from cellstrata.streaming import delivery, live
from cellstrata.warehouse import tables
from tests.builders import (
    FileStreamSource,
    Topic,
    build_line_table,
    payload,
    records,
    utc,
)


@pytest.fixture
def source(tmp_path) -> Path:
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for rules in ALL_RULES:
        pq.write_table(
            build_line_table(rules, [{}]), source_dir / f"{rules.name}.parquet"
        )
    return source_dir


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_pipeline_from_raw_tables_via_csv_to_published_views(
    spark, run, source, warehouse, monkeypatch, tmp_path, caplog
):
    bronze_dir = tmp_path / "bronze"
    staging_dir = tmp_path / "staging"
    warehouse_args = ("--warehouse", warehouse.root)
    assert run("land", "--source", source, "--bronze", bronze_dir) == 0
    assert run("inspect", "--bronze", bronze_dir) == 0

    monkeypatch.setattr(
        "cellstrata.operators.staging.shared_folder", lambda _: str(staging_dir)
    )
    assert run("batch", "--source", bronze_dir, *warehouse_args) == 0
    assert "Gold audit: failed checks: storm_seen" in caplog.text
    assert staging_dir.exists() and not list(staging_dir.iterdir())

    assert run("backfill", *warehouse_args, "2026-01-20") == 0
    assert run("merge-late", "--source", bronze_dir, *warehouse_args) == 0
    assert run("validate", *warehouse_args) == 0
    assert run("publish", *warehouse_args) == 0
    assert records(
        spark.table("vw_storm_impact_executive"), "zona", "receita_em_risco_eur"
    ) == [("Sul-Oeste", 4)]

    warehouse.append(tables.CHURN_RISK, warehouse.read(tables.CHURN_RISK))
    assert (
        run("validate", *warehouse_args) == 1
        and "churn_risk_daily unique_key" in caplog.text
    )
    assert run("reset", *warehouse_args, "gold") == 0
    assert [
        table for table in tables.BATCH_TABLES if not warehouse.exists(table)
    ] == list(tables.GOLD_LAYER)


def test_circuit_breaker_stops_batch_before_gold(run, source, warehouse):
    # Inject a synthetic malformed value.
    pq.write_table(
        build_line_table(CALL_TEST_RULES, [{"mos": "#####"}]),
        source / "call_tests.parquet",
    )
    assert run("batch", "--source", source, "--warehouse", warehouse.root) == 1
    assert not any(warehouse.exists(mart) for mart in tables.GOLD_LAYER)


def test_empty_input_is_reported_before_creating_tables(run, source, warehouse, caplog):
    pq.write_table(build_line_table(TOWER_RULES, []), source / "towers.parquet")
    for command in ("setup", "batch"):
        assert run(command, "--source", source, "--warehouse", warehouse.root) == 1
    assert "towers has no data" in caplog.text
    assert not any(warehouse.exists(table) for table in tables.BATCH_TABLES)


def test_gold_setup_requires_silver_tables(warehouse):
    with pytest.raises(MissingInputError, match="silver.cdr_customers"):
        layers.set_up_gold(warehouse)


def test_resetting_missing_layer_is_noop(warehouse, tmp_path):
    layers.reset_gold(warehouse)
    layers.reset_silver(warehouse)
    assert not list(tmp_path.iterdir())


def test_event_layers_sync_separately_and_survive_batch_resets(
    spark, run, source, warehouse, caplog
):
    Topic(spark, source / "network_events.parquet").send(
        payload("a"), payload("b", rsrp=None)
    )
    common_args = ("--warehouse", warehouse.root, "--at", "2026-02-01T11:20+01:00")
    assert run("sync", *common_args, "--source", source, "--layers", "bronze") == 0
    assert run("sync", *common_args, "--layers", "silver", "gold") == 0
    assert (
        run("check-events", *common_args) == 0 and "Streaming QA: ALERTA" in caplog.text
    )
    layers.reset_gold(warehouse)
    layers.reset_silver(warehouse)
    assert list(warehouse.row_counts(tables.EVENT_TABLES).values()) == [2, 1, 1, 1]


def test_nightly_deliveries_are_merged_incrementally(
    run, source, warehouse, tmp_path, caplog
):
    path_args = ("--bronze", tmp_path / "bronze", "--warehouse", warehouse.root)
    assert run("deliver", "--source", source, *path_args) == 0
    initial_files = set((tmp_path / "warehouse/silver/network_logs").rglob("*.parquet"))

    # A synthetic malformed value causes this day's call_tests delivery to be rejected.
    next_source = tmp_path / "later"
    next_day_fields = {"line_id": 20, "file_day": date(2026, 1, 21)}
    next_source.mkdir()
    for rules, overrides in (
        (LOG_RULES, {}),
        (CUSTOMER_RULES, {"churn": "yes"}),
        (CALL_TEST_RULES, {"mos": "#####"}),
    ):
        pq.write_table(
            build_line_table(rules, [next_day_fields | overrides]),
            next_source / f"{rules.name}.parquet",
        )
    assert run("deliver", "--source", next_source, *path_args) == 0
    assert (
        "Refused call_tests of 2026-01-21 because of mos" in caplog.text
        and "towers has no data" in caplog.text
    )

    stored_rows = [
        records(warehouse.read(rules.table), "line_id", "silver_row_id")
        for rules in ALL_RULES
    ]
    assert stored_rows == [[(20, 2)], [(10, 1), (20, 2)], [(10, 1)], [(10, 1)]]
    assert (
        initial_files < set(tmp_path.rglob("*.parquet"))
        and warehouse.read(CALL_TEST_RULES.quarantine.raw).isEmpty()
    )
    assert run("marts", "--warehouse", warehouse.root) == 0
    assert records(warehouse.read(tables.CHURN_RISK), "desistencia") == [(True,)]


def test_gate_and_live_commands_write_output_tables(spark, run, source, warehouse):
    Topic(spark, source / "network_events.parquet").send(payload("a"))
    event_sent_log = (
        utc("2026-02-01 10:15"),
        delivery.PRODUCER_MODULE,
        "event_sent event_id=a dup=False",
    )
    FileStreamSource(
        spark,
        source / "job_logs.parquet",
        "logged_at timestamp, module_name string, log_text string",
    ).add(event_sent_log)
    warehouse.replace(
        tables.TOWERS,
        read_silver(spark, str(source), TOWER_RULES, tables.TOWERS.columns),
    )
    table_by_command = {
        ("gate",): get_accepted_table(CALL_TEST_RULES),
        ("live", "hourly"): live.HOURLY,
        ("live", "tower-hourly"): live.TOWER_HOURLY,
        ("live", "publish-rate"): delivery.PUBLISH_RATE,
        ("live", "lost-events"): delivery.PUBLISHED_EVENTS,
    }
    for command, table in table_by_command.items():
        assert run(*command, "--source", source, "--warehouse", warehouse.root) == 0
        assert warehouse.read(table).count() == 1
    assert run("live", "hourly", "--warehouse", warehouse.root) == 1


def test_query_command_writes_parquet(spark, run, source, tmp_path):
    assert (
        run(
            "query",
            "last_test_per_phone_day",
            "--source",
            source,
            "--output",
            tmp_path / "result",
        )
        == 0
    )
    assert records(spark.read.parquet(str(tmp_path / "result")), "last_result") == [
        (True,)
    ]


def test_every_named_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())

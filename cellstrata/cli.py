"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cellstrata.bronze.inspection import check_file_structure
from cellstrata.errors import JobError, MissingInputError, StructureError
from cellstrata.functions.times import as_utc
from cellstrata.gold import churn_risk, network_quality, views
from cellstrata.gold.coverage import get_serving_towers, build_tower_finder
from cellstrata.gold.late_data import merge_late_lines, read_late_days
from cellstrata.plans import layers
from cellstrata.plans.batch import run_batch, run_delivery, run_landing
from cellstrata.quality.contracts import CONTRACTS, log_violations
from cellstrata.session import start_session
from cellstrata.silver.gate import gate_days
from cellstrata.silver.load import run_per_dataset
from cellstrata.sources import datasets
from cellstrata.sources.deliveries import scan_delivery
from cellstrata.sources.inputs import read_lines
from cellstrata.sources.streams import read_kafka_stream, read_table_stream
from cellstrata.streaming import checks, delivery, live, sync
from cellstrata.warehouse import tables
from cellstrata.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

Options = argparse.Namespace

_QUERY_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "quality",
    "analytics",
    "streaming",
    "plans",
    "models",
)
_RESETS = {
    "gold": layers.reset_gold,
    "silver": layers.reset_silver,
    "event-rows": layers.empty_event_tables,
    "event-tables": layers.recreate_event_tables,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code: 0 on success, 1 on a data or configuration error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("cellstrata").setLevel(logging.INFO)
    try:
        options.job(spark or start_session(), options)
    except JobError as error:
        logger.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"cellstrata.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _land(spark: SparkSession, options: Options) -> None:
    """Land the raw datasets in daily CSV folders and profile them."""
    run_landing(spark, options.source, options.bronze, options.at)


def _inspect(spark: SparkSession, options: Options) -> None:
    """Show delivered files that are missing a required column, and fail if there are any."""
    invalid_file_count = 0
    for dataset in datasets.DATASETS:
        delivery = scan_delivery(spark, f"{options.bronze}/{dataset.name}", dataset)
        invalid_files_df = check_file_structure(delivery, delivery.listing()).where(
            "NOT loadable"
        )
        invalid_files_df.show(truncate=False)
        invalid_file_count += invalid_files_df.count()
    if invalid_file_count:
        raise StructureError(f"{invalid_file_count} files lack a required column")


def _setup(spark: SparkSession, options: Options) -> None:
    """Validate the inputs and create any missing tables."""
    for table in layers.set_up_warehouse(_warehouse(spark, options), options.source):
        logger.info("Created %s", table)


def _batch(spark: SparkSession, options: Options) -> None:
    """Load silver and build both marts."""
    run_batch(_warehouse(spark, options), options.source, options.at)


def _deliver(spark: SparkSession, options: Options) -> None:
    """Land one delivery, apply the daily quality gate, and merge the result into the silver tables."""
    run_delivery(
        _warehouse(spark, options),
        partial(read_lines, spark, options.source),
        options.bronze,
        options.at,
    )


def _gate(spark: SparkSession, options: Options) -> None:
    """Validate each delivered day independently, write valid rows from accepted days, and show rejected days."""
    gate_results_df = run_per_dataset(
        spark,
        options.source,
        partial(gate_days, _warehouse(spark, options), run_at=options.at),
    )
    gate_results_df.where("NOT accepted").show(truncate=False)


def _marts(spark: SparkSession, options: Options) -> None:
    """Build both marts from the stored silver tables."""
    warehouse = _warehouse(spark, options)
    layers.set_up_gold(warehouse)
    network_quality.build_network_quality(warehouse)
    churn_risk.build_churn_risk(warehouse)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill the network quality mart for the given days from the stored silver tables."""
    network_quality.backfill_from_silver(_warehouse(spark, options), options.days)


def _merge_late(spark: SparkSession, options: Options) -> None:
    """Merge late-arriving logs and call tests into the churn mart."""
    warehouse = _warehouse(spark, options)
    late_dfs = read_late_days(spark, options.source, options.since)
    merge_late_lines(
        warehouse,
        warehouse.read(tables.CDR_CUSTOMERS),
        *late_dfs,
        delivered_since=options.since,
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the views over the marts. Pass --database to persist them after this command exits."""
    warehouse = _warehouse(spark, options)
    views.publish_executive_view(warehouse)
    views.publish_current_quality(warehouse)
    if options.salt_file:
        views.publish_masked_churn(
            warehouse, options.salt_file.read_text(encoding="utf-8").strip()
        )


def _validate(spark: SparkSession, options: Options) -> None:
    """Validate both marts against their data contracts, and fail on any error-severity violation."""
    warehouse = _warehouse(spark, options)
    if violated_rules := [
        rule for contract in CONTRACTS for rule in log_violations(warehouse, contract)
    ]:
        raise JobError(f"Violated contract rules: {', '.join(violated_rules)}")


def _sync(spark: SparkSession, options: Options) -> None:
    """Sync the event tables from Kafka or from TOPIC.parquet in a source folder."""
    run = sync.Run(f"sync-{options.at:%Y%m%dT%H%M%S}", options.at)
    sync.sync(
        _warehouse(spark, options),
        _read_source_messages(spark, options),
        run,
        options.layers,
    )


def _live(spark: SparkSession, options: Options) -> None:
    """Bring a live table up to date with the topic and with the sender's job_logs.parquet in the source folder."""
    warehouse = _warehouse(spark, options)
    messages_df = None
    if (
        options.table != "publish-rate"
        and (messages_df := _read_source_messages(spark, options)) is None
    ):
        raise MissingInputError(f"{options.table} needs --kafka or --source")
    if options.table == "hourly":
        live.update_hourly(warehouse, messages_df)
    elif options.table == "tower-hourly":
        live.update_tower_hourly(
            warehouse,
            messages_df,
            build_tower_finder(get_serving_towers(warehouse.read(tables.TOWERS))),
        )
    elif not options.source:
        raise MissingInputError(f"{options.table} needs --source for the sender's log")
    elif options.table == "publish-rate":
        delivery.update_publish_rate(
            warehouse, read_table_stream(spark, options.source, "job_logs")
        )
    else:
        delivery.update_published_events(
            warehouse, read_table_stream(spark, options.source, "job_logs"), messages_df
        )


def _check_events(spark: SparkSession, options: Options) -> None:
    """Check the event tables for duplicate IDs and orphan records. Alerts are logged without failing the job."""
    warehouse = _warehouse(spark, options)
    checks.log_quality_report(
        warehouse.read(tables.EVENTS_RAW),
        warehouse.read(tables.EVENTS_CLEAN),
        options.at,
    )


def _reset(spark: SparkSession, options: Options) -> None:
    """Drop the gold or silver tables, or truncate or recreate the event tables."""
    _RESETS[options.what](_warehouse(spark, options))


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query and either show its first rows or write the full result as Parquet."""
    result_df = discover_queries()[options.name](spark, options.source)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _read_source_messages(spark: SparkSession, options: Options) -> DataFrame | None:
    if options.kafka:
        return read_kafka_stream(spark, options.kafka, options.topic)
    return (
        read_table_stream(spark, options.source, options.topic)
        if options.source
        else None
    )


def _run_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    source, bronze, warehouse, run_time, topic = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument("--source", required=True, help="folder with the inputs")
    bronze.add_argument(
        "--bronze",
        required=True,
        help="folder with one folder of CSV files per dataset",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse.add_argument(
        "--database", help="catalog database in which tables and views are registered"
    )
    topic.add_argument(
        "--kafka", metavar="SERVERS", help="brokers from which the topic is read"
    )
    topic.add_argument(
        "--source",
        help="folder with TOPIC.parquet, which is read if there are no brokers",
    )
    topic.add_argument("--topic", default="network_events")
    now = datetime.now(timezone.utc).replace(microsecond=0)
    run_time.add_argument(
        "--at",
        type=_run_time,
        default=now,
        help="run time, UTC unless it has a zone (default: now)",
    )

    parser = argparse.ArgumentParser(prog="cellstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("land", _land, source, bronze, run_time)
    add_command("inspect", _inspect, bronze)
    add_command("setup", _setup, source, warehouse)
    add_command("batch", _batch, source, warehouse, run_time)
    add_command("deliver", _deliver, source, bronze, warehouse, run_time)
    add_command("gate", _gate, source, warehouse, run_time)
    add_command("marts", _marts, warehouse)
    add_command("backfill", _backfill, warehouse).add_argument(
        "days", nargs="+", type=date.fromisoformat
    )
    merge_late_parser = add_command("merge-late", _merge_late, source, warehouse)
    merge_late_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first delivery day that was not merged yet",
    )
    publish_parser = add_command("publish", _publish, warehouse)
    publish_parser.add_argument(
        "--salt-file", type=Path, help="file with the secret for the masked churn view"
    )
    add_command("validate", _validate, warehouse)

    sync_parser = add_command("sync", _sync, warehouse, run_time, topic)
    sync_parser.add_argument(
        "--layers", nargs="+", choices=sync.LAYERS, default=sync.LAYERS
    )
    live_tables = ("hourly", "tower-hourly", "publish-rate", "lost-events")
    add_command("live", _live, warehouse, topic).add_argument(
        "table", choices=live_tables
    )
    add_command("check-events", _check_events, warehouse, run_time)
    add_command("reset", _reset, warehouse).add_argument("what", choices=_RESETS)

    query_parser = add_command("query", _query, source)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument("--output", help="new folder for the result")
    return parser

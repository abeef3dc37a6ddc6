"""Nightly pipelines: raw data to bronze, and bronze to silver to gold, with quality checks between layers."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.bronze.landing import land, with_delivery_day
from cellstrata.errors import MissingInputError, StructureError
from cellstrata.gold.churn_risk import build_churn_risk
from cellstrata.gold.network_quality import build_network_quality
from cellstrata.operators.grouping import union_all
from cellstrata.operators.staging import staging_scope
from cellstrata.plans.layers import set_up_gold, set_up_silver
from cellstrata.quality.reports import (
    build_bronze_profile,
    build_gold_report,
    log_report,
    build_silver_report,
)
from cellstrata.session import map_concurrently
from cellstrata.silver.load import load_silver
from cellstrata.silver.merge import merge_delivery
from cellstrata.silver.rules import ALL_RULES, CleaningRules
from cellstrata.sources.datasets import DATASETS, Dataset
from cellstrata.sources.inputs import read_lines, require_lines
from cellstrata.warehouse.store import WriteResult, Warehouse
from cellstrata.warehouse.tables import CHURN_RISK, NETWORK_QUALITY, Table

logger = logging.getLogger(__name__)

DELIVERY_AUDIT_TABLE = Table(
    "audit",
    "delivery_verdicts",
    "dataset string, file_day date, line_count bigint, bad_lines bigint, first_breach string, accepted boolean",
    key=("dataset", "file_day"),
)


class BatchResult(NamedTuple):
    """The write result for each table, and the non-blocking quality checks that failed."""

    outcomes: dict[Table, WriteResult]
    failed_checks: list[str]


def run_landing(
    spark: SparkSession, source_dir: str, bronze_dir: str, run_at: datetime
) -> list[str]:
    """Land the four datasets in daily CSV folders, profile the landed data, and return the failed checks."""

    def land_dataset(dataset: Dataset) -> DataFrame:
        return land(read_lines(spark, source_dir, dataset), dataset, bronze_dir, run_at)

    with staging_scope():
        landed = map_concurrently(spark, land_dataset, DATASETS)
    return log_report("Bronze profile", build_bronze_profile(*landed))


def run_delivery(
    warehouse: Warehouse,
    read_delivery: Callable[[Dataset], DataFrame],
    bronze_dir: str,
    run_at: datetime,
) -> None:
    """Land one delivery of complete days, merge the accepted days into silver, and upsert an audit row per day.

    ``read_delivery`` returns a dataset's raw lines. A dataset that is missing or lacks a column is logged and skipped.
    The cost scales with the delivery rather than the warehouse, and an interrupted run is safe to rerun.
    """

    def ingest(rules: CleaningRules) -> DataFrame | None:
        try:
            lines = with_delivery_day(read_delivery(rules.dataset), run_at)
            land(lines, rules.dataset, bronze_dir, run_at)
            return merge_delivery(warehouse, lines, rules, run_at).withColumn(
                "dataset", F.lit(rules.name)
            )
        except (MissingInputError, StructureError) as error:
            logger.warning("%s", error)
            return None

    set_up_silver(warehouse)
    with staging_scope():
        if audit_dfs := [
            df
            for df in map_concurrently(warehouse.spark, ingest, ALL_RULES)
            if df is not None
        ]:
            warehouse.upsert(DELIVERY_AUDIT_TABLE, union_all(audit_dfs))


def run_batch(
    warehouse: Warehouse,
    source_dir: str,
    run_at: datetime,
    before_write: Callable[[Table], None] | None = None,
) -> BatchResult:
    """Load the four silver tables concurrently, validate them, then build and audit both marts.

    Every step overwrites its table or inserts only missing rows, so an interrupted run is safe to
    rerun. A rejected load aborts the run before gold. The ``before_write`` hook is called with each table
    about to be written, and can abort the run by raising.
    """
    spark = warehouse.spark

    def run_steps(
        steps: dict[Table, Callable[[], WriteResult]],
    ) -> dict[Table, WriteResult]:
        def run_step(table: Table) -> WriteResult:
            if before_write:
                before_write(table)
            return steps[table]()

        return dict(zip(steps, map_concurrently(spark, run_step, steps), strict=True))

    with staging_scope():
        inputs = map_concurrently(
            spark,
            lambda rules: require_lines(spark, source_dir, rules.dataset),
            ALL_RULES,
        )
        set_up_silver(warehouse)
        write_results = run_steps(
            {
                rules.table: partial(load_silver, warehouse, lines, rules, run_at)
                for rules, lines in zip(ALL_RULES, inputs, strict=True)
            }
        )
        failed_checks = log_report("Silver checks", build_silver_report(warehouse))

    with staging_scope():
        set_up_gold(warehouse)
        write_results |= run_steps(
            {
                NETWORK_QUALITY: partial(build_network_quality, warehouse),
                CHURN_RISK: partial(build_churn_risk, warehouse),
            }
        )
        failed_checks += log_report("Gold audit", build_gold_report(warehouse))
    return BatchResult(write_results, failed_checks)

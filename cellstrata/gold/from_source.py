"""Compute the marts directly from a source directory, for jobs that run without an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellstrata.gold import churn_risk, network_quality
from cellstrata.gold.late_data import days_late
from cellstrata.operators.staging import staging_scope
from cellstrata.session import map_concurrently
from cellstrata.silver.load import read_silver_datasets, to_silver
from cellstrata.silver.rules import CleaningRules
from cellstrata.sources.inputs import read_lines
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import CHURN_RISK, NETWORK_QUALITY, Table

_MART_BUILDERS = {
    NETWORK_QUALITY: (network_quality.INPUTS, network_quality.store_network_quality),
    CHURN_RISK: (churn_risk.INPUTS, churn_risk.store_churn_risk),
}


def read_tower_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the network quality mart rows from source files, without ``gold_row_id``."""
    return network_quality.tower_days(
        *read_silver_datasets(spark, source_dir, network_quality.INPUTS).values()
    )


def read_customer_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the churn risk mart rows from source files."""
    return churn_risk.build_customer_days(
        *read_silver_datasets(spark, source_dir, churn_risk.INPUTS).values()
    )


def read_on_time_inputs(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """Read the customers, logs and call tests for the churn risk mart, excluding late-arriving lines."""

    def read_on_time_dataset(rules: CleaningRules) -> DataFrame:
        lines = read_lines(spark, source_dir, rules.dataset)
        return to_silver(
            lines.where(days_late(rules) <= 0), rules, churn_risk.INPUTS[rules]
        )

    return map_concurrently(spark, read_on_time_dataset, churn_risk.INPUTS)


def build_scratch_warehouse(
    spark: SparkSession, source_dir: str, *marts: Table
) -> Warehouse:
    """Create a scratch warehouse and build the given marts in it."""
    warehouse = Warehouse.scratch(spark)
    with staging_scope():
        silver_dfs = read_silver_datasets(
            spark, source_dir, *(_MART_BUILDERS[mart][0] for mart in marts)
        )

        def build_mart(mart: Table) -> None:
            inputs, store_mart = _MART_BUILDERS[mart]
            warehouse.create(mart)
            store_mart(warehouse, *(silver_dfs[rules] for rules in inputs))

        map_concurrently(spark, build_mart, marts)
    return warehouse

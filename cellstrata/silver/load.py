"""Load silver tables, or build the same rows directly from a source directory without a warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.operators.grouping import union_all
from cellstrata.operators.staging import StagedFrame, staging_scope
from cellstrata.session import map_concurrently, run_concurrently
from cellstrata.silver.breaker import stage_and_validate, log_malformed_values
from cellstrata.silver.cleaning import (
    parse,
    get_required_raw_columns,
    silver_rows,
    is_valid_row,
)
from cellstrata.silver.quarantine import quarantine
from cellstrata.silver.rules import ALL_RULES, CleaningRules
from cellstrata.sources.inputs import read_lines, repartition_if_small
from cellstrata.warehouse.store import WriteResult, Warehouse

logger = logging.getLogger(__name__)

# Maps each silver dataset that a job reads to the columns it needs.
RequiredColumns = Mapping[CleaningRules, Sequence[str]]


def load_silver(
    warehouse: Warehouse, lines: DataFrame, rules: CleaningRules, run_at: datetime
) -> WriteResult:
    """Overwrite a silver table with the valid rows and quarantine the malformed ones.

    Nothing is written if the input is empty, a required column is missing or the circuit breaker trips.
    The input is parsed once and reused for the circuit breaker, the quarantine and the table write.
    """

    def overwrite_table(staged: StagedFrame) -> WriteResult:
        if rules.keep_if_empty and staged.rows.where(is_valid_row(rules)).isEmpty():
            logger.warning(
                "No line of %s survived, so %s stays as it is", rules.name, rules.table
            )
            return WriteResult.SKIPPED
        silver_df = silver_rows(staged.rows, rules, rules.table.columns, staged.size)
        logger.info(
            "Loaded %d rows into %s",
            warehouse.replace(rules.table, silver_df),
            rules.table,
        )
        return WriteResult.LOADED

    with staging_scope():
        required_columns = [
            *get_required_raw_columns(rules, rules.table.columns),
            "raw",
        ]
        staged = stage_and_validate(
            parse(repartition_if_small(lines, "line_id"), rules).select(
                *required_columns
            ),
            rules,
        )
        logger.info(
            "%d of %d lines of %s are damaged",
            staged.totals["damaged"],
            staged.size,
            rules.name,
        )
        write_result, *_ = run_concurrently(
            warehouse.spark,
            lambda: overwrite_table(staged),
            lambda: quarantine(warehouse, staged.rows, rules, run_at),
            lambda: staged.totals["damaged"]
            and log_malformed_values(staged.rows, rules),
        )
    return write_result


def to_silver(
    lines: DataFrame, rules: CleaningRules, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows that :func:`load_silver` would write, applying the same circuit breaker but writing no table.

    Only the source columns needed for validation and for ``columns`` are read.
    """
    columns = columns or rules.columns
    parsed_df = parse(repartition_if_small(lines, "line_id"), rules).select(
        *get_required_raw_columns(rules, columns)
    )
    return silver_rows(stage_and_validate(parsed_df, rules).rows, rules, columns)


def read_silver(
    spark: SparkSession,
    source_dir: str,
    rules: CleaningRules,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a dataset from the source directory and apply :func:`to_silver`."""
    return to_silver(read_lines(spark, source_dir, rules.dataset), rules, columns)


def read_silver_datasets(
    spark: SparkSession, source_dir: str, *requirements: RequiredColumns
) -> dict[CleaningRules, DataFrame]:
    """Run :func:`read_silver` for several datasets concurrently. Each is cleaned once, even if requested repeatedly."""
    columns: dict[CleaningRules, list[str]] = {}
    for rules, requested_columns in (
        item for requirement in requirements for item in requirement.items()
    ):
        columns[rules] = list(
            dict.fromkeys([*columns.get(rules, ()), *requested_columns])
        )
    silver_dfs = map_concurrently(
        spark,
        lambda rules: read_silver(spark, source_dir, rules, columns[rules]),
        columns,
    )
    return dict(zip(columns, silver_dfs, strict=True))


def run_per_dataset(
    spark: SparkSession,
    source_dir: str,
    job: Callable[[DataFrame, CleaningRules], DataFrame],
    datasets: Sequence[CleaningRules] = ALL_RULES,
) -> DataFrame:
    """Run a job on each dataset's raw rows and union the results, adding a leading ``dataset`` column."""

    def run_and_label(rules: CleaningRules) -> DataFrame:
        result_df = job(read_lines(spark, source_dir, rules.dataset), rules)
        return result_df.select(F.lit(rules.name).alias("dataset"), "*")

    return union_all(map_concurrently(spark, run_and_label, datasets))

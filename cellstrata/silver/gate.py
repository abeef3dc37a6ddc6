"""Daily quality gate: apply the circuit breaker per day, so that one bad delivery does not block the others."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.operators.staging import stage, staging_scope
from cellstrata.session import run_concurrently
from cellstrata.silver.breaker import count_malformed_by_column
from cellstrata.silver.cleaning import is_malformed, parse
from cellstrata.silver.quarantine import quarantine
from cellstrata.silver.rules import CleaningRules
from cellstrata.sources.inputs import repartition_if_small
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import Table


def get_accepted_table(rules: CleaningRules) -> Table:
    """Return the day-partitioned bronze table for a dataset's raw rows that pass the quality gate."""
    columns_ddl = ", ".join(f"{column} string" for column in rules.dataset.columns)
    return Table(
        "bronze",
        f"{rules.name}_passed",
        f"line_id bigint, {columns_ddl}, file_day date",
        by_day_of="file_day",
    )


def gate_days(
    warehouse: Warehouse, lines: DataFrame, rules: CleaningRules, run_at: datetime
) -> DataFrame:
    """Write well-formed rows and quarantine malformed rows for accepted days. Rejected days are not written.

    Returns each day's validation result, with ``passed_lines`` counted from the stored table.
    """
    table = get_accepted_table(rules)
    raw_columns = [
        F.col(name) if name in lines.columns else F.lit(None)
        for name in rules.dataset.columns
    ]
    raw_struct = F.struct(
        *(
            column.cast("string").alias(name)
            for name, column in zip(rules.dataset.columns, raw_columns)
        )
    )
    parsed_df = parse(
        repartition_if_small(lines, "line_id").withColumn("written", raw_struct), rules
    )

    with staging_scope():
        parsed_df = stage(
            parsed_df.select("line_id", "file_day", "destroyed", "raw", "written")
        ).rows
        results_df = warehouse.spark.createDataFrame(
            validate_daily_deliveries(parsed_df, rules).toArrow()
        )
        is_accepted = F.col("file_day").isin(
            [row.file_day for row in results_df.where("accepted").collect()]
        )
        passed_df = parsed_df.where(is_accepted & ~is_malformed()).select(
            "line_id", "written.*", "file_day"
        )
        warehouse.create(table)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_days(table, passed_df),
            lambda: quarantine(warehouse, parsed_df, rules, run_at, only=is_accepted),
        )

    stored_counts_df = (
        warehouse.read(table)
        .groupBy("file_day")
        .agg(F.count("*").alias("passed_lines"))
    )
    return results_df.join(stored_counts_df, "file_day", "left").fillna(
        {"passed_lines": 0}
    )


def validate_daily_deliveries(parsed_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return total and malformed row counts, the first breached column and an ``accepted`` flag per ``file_day``."""
    first_breach = F.min_by("column_name", F.when(F.col("breached"), F.col("place")))
    return (
        count_malformed_by_column(parsed_df, rules, by=["file_day"])
        .groupBy("file_day", "line_count", "bad_lines")
        .agg(
            first_breach.alias("first_breach"),
            (~F.bool_or("breached")).alias("accepted"),
        )
    )

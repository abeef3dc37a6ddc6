"""Data quality circuit breaker: reject a delivery if over 5% of the values in any checked column are malformed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.errors import CircuitBreakerError, MissingInputError
from cellstrata.operators.grouping import top_n_per_key
from cellstrata.operators.staging import StagedFrame, stage
from cellstrata.silver.cleaning import get_malformed_columns, is_malformed
from cellstrata.silver.rules import CleaningRules

logger = logging.getLogger(__name__)

MAX_MALFORMED_PERCENT = 5
EXAMPLES_PER_COLUMN = 5
_MAX_LOGGED_CHARS = 80


def stage_and_validate(parsed_df: DataFrame, rules: CleaningRules) -> StagedFrame:
    """Stage parsed rows, raising if the input is empty or any column exceeds the malformed threshold.

    ``totals["damaged"]`` holds the malformed row count. If it is within the threshold, no single
    column can exceed it, so the second pass for per-column counts is skipped.
    """
    staged = stage(parsed_df, damaged=F.count_if(is_malformed()))
    if staged.size == 0:
        raise MissingInputError(f"{rules.name} has no lines")
    if _exceeds_threshold(staged.totals["damaged"], staged.size):
        _raise_on_breach(staged.rows, rules)
    return staged


def count_malformed_by_column(
    parsed_df: DataFrame, rules: CleaningRules, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows and malformed values per group and checked column. ``place`` is its index in ``rules.checked``."""
    pattern_counts_df = parsed_df.groupBy(*by, "destroyed").agg(
        F.count("*").alias("lines")
    )
    count_exprs = [
        f"coalesce(sum(lines) FILTER (WHERE array_contains(lost, '{name}')), 0)"
        for name in rules.checked
    ]
    totals_df = (
        pattern_counts_df.withColumn("lost", get_malformed_columns())
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(lines), 0) AS line_count"),
            F.expr(
                "coalesce(sum(lines) FILTER (WHERE lost IS NOT NULL), 0) AS bad_lines"
            ),
            F.expr(f"array({', '.join(count_exprs)}) AS counts"),
        )
    )
    malformed_count = F.col("destroyed_count")
    row_count = F.col("line_count")
    return totals_df.select(
        "*", F.posexplode("counts").alias("place", "destroyed_count")
    ).select(
        *by,
        "place",
        F.lit(rules.checked)[F.col("place")].alias("column_name"),
        "line_count",
        "bad_lines",
        "destroyed_count",
        F.coalesce(F.try_divide(malformed_count, row_count), F.lit(0.0)).alias(
            "destroyed_share"
        ),
        _exceeds_threshold(malformed_count, row_count).alias("breached"),
    )


def get_malformed_examples(
    parsed_df: DataFrame, rules: CleaningRules, limit: int = EXAMPLES_PER_COLUMN
) -> DataFrame:
    """Return the first ``limit`` malformed raw values per column, with the column's total in ``destroyed_count``."""
    map_entries = ", ".join(f"'{name}', raw.{name}" for name in rules.checked)
    malformed_df = parsed_df.select(
        "line_id", "raw", F.explode(get_malformed_columns()).alias("column_name")
    )
    malformed_df = stage(
        malformed_df.selectExpr(
            "column_name", "line_id", f"map({map_entries})[column_name] AS raw_text"
        )
    ).rows
    counts_df = malformed_df.groupBy("column_name").agg(
        F.count("*").alias("destroyed_count")
    )
    examples_df = top_n_per_key(
        malformed_df, ["column_name"], [F.col("line_id")], limit, "example_no"
    )
    return examples_df.join(counts_df, "column_name").select(
        "column_name", "example_no", "line_id", "raw_text", "destroyed_count"
    )


def log_malformed_values(parsed_df: DataFrame, rules: CleaningRules) -> None:
    """Log one warning per column with malformed values, including the count and the first few examples."""
    examples = sorted(get_malformed_examples(parsed_df, rules).collect())
    for (column, count), column_examples in groupby(
        examples, lambda row: (row.column_name, row.destroyed_count)
    ):
        raw_values = [row.raw_text[:_MAX_LOGGED_CHARS] for row in column_examples]
        logger.warning(
            "Cleaning %s destroys %d cells of %s, first %s",
            rules.name,
            count,
            column,
            raw_values,
        )


def _raise_on_breach(parsed_df: DataFrame, rules: CleaningRules) -> None:
    breaches = sorted(
        count_malformed_by_column(parsed_df, rules).where("breached").collect(),
        key=lambda row: row.place,
    )
    if not breaches:
        return
    if "raw" in parsed_df.columns:
        log_malformed_values(parsed_df, rules)
    summary = ", ".join(
        f"{row.destroyed_share:.1%} of {row.column_name}" for row in breaches
    )
    raise CircuitBreakerError(
        f"Cleaning {rules.name} would destroy {summary}; the limit is {MAX_MALFORMED_PERCENT}%"
    )


def _exceeds_threshold(
    malformed_count: Column | int, row_count: Column | int
) -> Column | bool:
    """Compare the malformed rate with the threshold using integer arithmetic, so that exactly 5% passes."""
    return malformed_count * 100 > row_count * MAX_MALFORMED_PERCENT

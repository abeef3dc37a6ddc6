"""Reassemble CSV records with line breaks in quoted fields, without reading a whole file in one task.

A given line's ending quote state depends only on its starting state, so each line either sets the state to a fixed
value, toggles it, or leaves it unchanged. The state before a line is the value from the last line that set it, toggled
once per toggling line since. This is computed with running aggregates within each block and across a file's blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstrata.operators.joins import lookup_join
from cellstrata.operators.staging import stage

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_BLOCK_KEY = ["file", "block"]
_RECORD_KEY = ["file", "start"]


def build_field_pattern(separator: str) -> str:
    """Return a regex for one CSV field. A quote that does not start the field, or is never closed, is literal text."""
    return f'(?:"{_QUOTED_CONTENT_PATTERN}")?[^{separator}\\n]*+'


def ends_inside_quotes(line: Column, separator: str) -> Column:
    """Return whether a line ends inside a quoted field, assuming it starts outside one."""
    complete_fields_pattern = (
        f'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{separator}]*+{separator})*+'
    )
    return line.contains('"') & line.rlike(
        f'^{complete_fields_pattern}"{_QUOTED_CONTENT_PATTERN}\\z'
    )


def strip_carriage_return(column: str) -> Column:
    return F.expr(
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def assemble_multiline_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Assemble the lines (``value``) of complete files into non-empty records (``text``).

    Input and output both have ``file``, ``block`` and ``position``. A record belongs to the block it starts in, and
    positions are consecutive within a block. After an unclosed quote, each line becomes a separate record.
    """
    quote_states_df = _with_quote_states(lines_df, separator)
    complete_lines_df = quote_states_df.where(
        "NOT starts_inside AND NOT ends_inside"
    ).select(*_BLOCK_KEY, "position", "value")

    partial_lines_df = quote_states_df.where("starts_inside OR ends_inside")
    record_start = F.expr("if(starts_inside, NULL, (block, position))")
    parts_df = stage(
        _with_running_aggregate(
            partial_lines_df, "start", record_start, F.max, F.greatest
        )
    ).rows

    # An unclosed quote spans the rest of its file, so those lines must not be collected into one record.
    unclosed = stage(
        parts_df.groupBy(*_RECORD_KEY)
        .agg(F.bool_and("ends_inside").alias("unclosed"))
        .where("unclosed")
    )
    flagged_df = lookup_join(
        parts_df, unclosed.rows, _RECORD_KEY, unclosed.size, "left"
    )
    single_line_df = complete_lines_df.unionByName(
        flagged_df.where("unclosed").select(*complete_lines_df.columns)
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("block", "position", "value")))
    closed_df = (
        flagged_df.where("unclosed IS NULL")
        .groupBy(*_RECORD_KEY)
        .agg(sorted_parts.alias("parts"))
    )
    multiline_df = closed_df.select(
        "file", "start.*", F.array_join("parts.value", "\n").alias("value")
    )

    records_df = (
        single_line_df.unionByName(multiline_df)
        .withColumn("text", strip_carriage_return("value"))
        .where("text != ''")
    )
    position = F.row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("position"))
    return records_df.select(
        *_BLOCK_KEY, "text", position.cast("bigint").alias("position")
    )


def _with_quote_states(lines_df: DataFrame, separator: str) -> DataFrame:
    """Add the quote state flags ``starts_inside`` and ``ends_inside`` to each line."""
    end_states = {
        "if_outside": ends_inside_quotes(F.col("value"), separator),
        "if_inside": ends_inside_quotes(F.concat(F.lit('"'), "value"), separator),
    }
    toggle = F.expr("int(if_outside AND NOT if_inside)")
    toggle_counts_df = stage(
        _with_running_aggregate(
            stage(lines_df.withColumns(end_states)).rows,
            "flips",
            toggle,
            F.sum,
            _add_to_running_total,
        )
    ).rows
    fixed_state = F.expr(
        "if(if_outside = if_inside, (block, position, int(if_inside) + flips AS parity), NULL)"
    )
    last_fixed_state_df = _with_running_aggregate(
        toggle_counts_df, "settled", fixed_state, F.max, F.greatest, last_line=-1
    )
    starts_inside = (
        _add_to_running_total(F.col("settled.parity"), F.col("flips")) - toggle
    ) % 2 == 1
    quote_states_df = last_fixed_state_df.withColumn(
        "starts_inside", starts_inside
    ).selectExpr(
        *lines_df.columns,
        "starts_inside",
        "if(starts_inside, if_inside, if_outside) AS ends_inside",
    )
    return stage(quote_states_df).rows


def _with_running_aggregate(
    lines_df: DataFrame,
    output_column: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    last_line: int = 0,
) -> DataFrame:
    """Add a per-file running aggregate of ``value``. With ``last_line=-1`` the current line is excluded."""
    preceding_blocks_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, last_line)
    )
    block_agg_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        aggregate(value).alias(output_column)
    )
    preceding_agg_df = block_agg_df.withColumn(
        output_column, aggregate(F.col(output_column)).over(preceding_blocks_window)
    )
    return lines_df.join(preceding_agg_df, _BLOCK_KEY).withColumn(
        output_column,
        combine(F.col(output_column), aggregate(value).over(block_window)),
    )


def _add_to_running_total(earlier: Column, own: Column) -> Column:
    return F.coalesce(earlier, F.lit(0)) + own

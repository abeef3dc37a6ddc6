"""Column profiles: the distinct raw values of a column, with their counts and parsed results.

Values are counted before they are parsed, so parsing runs once per distinct value instead of once per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.numbers import has_reading
from cellstrata.functions.technology import Vocabulary
from cellstrata.functions.times import has_time, parse_local_time
from cellstrata.silver.rules import NUMBER_PARSER, CleaningRules


def count_raw_values(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``line_count`` for each ``column_name`` and ``raw_text``, including nulls."""
    unpivoted = lines.unpivot([], list(columns), "column_name", "raw_text")
    return unpivoted.groupBy("column_name", "raw_text").agg(
        F.count("*").alias("line_count")
    )


def numeric_texts(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Classify the raw values of the numeric columns as ``number``, ``absent`` or ``destroyed`` (unparseable)."""
    value = NUMBER_PARSER.read("raw_text")
    for name, parser in rules.special_cells.items():
        if name in rules.dataset.numeric:
            value = F.when(
                F.col("column_name") == name, parser.read("raw_text")
            ).otherwise(value)
    outcome = (
        F.when(~has_reading("raw_text"), "absent")
        .when(F.isnull("number_value"), "destroyed")
        .otherwise("number")
    )
    value_counts = count_raw_values(lines, rules.dataset.numeric).withColumn(
        "number_value", value
    )
    return value_counts.select(
        "column_name",
        "raw_text",
        outcome.alias("outcome"),
        "number_value",
        "line_count",
    )


def profile_boolean_values(
    lines: DataFrame, rules: CleaningRules, column: str
) -> DataFrame:
    """Return the distinct raw values of a boolean column, each with its parsed ``flag``."""
    value_counts = count_raw_values(lines, [column]).withColumn(
        "flag", rules.cells[column].read("raw_text")
    )
    return value_counts.select(
        "column_name",
        "raw_text",
        "flag",
        F.isnull("flag").alias("destroyed"),
        "line_count",
    )


def profile_technology_labels(
    df: DataFrame, column: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return the distinct labels of a technology column, each with its classification."""
    technology = vocabulary.classify("raw_text").alias("technology")
    return count_raw_values(df, [column]).select("raw_text", technology, "line_count")


def profile_timestamp_values(lines: DataFrame, column: str) -> DataFrame:
    """Return the distinct raw values of a timestamp column, parsed both month-first and day-first."""
    value_counts = count_raw_values(lines, [column]).withColumn(
        "parsed_time", parse_local_time("raw_text")
    )
    return value_counts.select(
        "raw_text",
        "parsed_time",
        parse_local_time("raw_text", day_first=True).alias("day_first_time"),
        (F.isnull("parsed_time") & has_time("raw_text")).alias("destroyed"),
        "line_count",
    )

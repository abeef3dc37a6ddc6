"""Raw-to-silver DataFrame transformations shared by all datasets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.errors import StructureError
from cellstrata.functions.numbers import clip
from cellstrata.operators.grouping import deduplicate_by_rank
from cellstrata.operators.ordering import number_rows, number_staged_rows
from cellstrata.silver.rules import CleaningRules

ROW_ID = "silver_row_id"
_SEPARATOR = ", "


def parse(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse raw columns into typed values. Raises ``StructureError`` if a required column is missing.

    Columns without a parser pass through unchanged. ``destroyed`` lists the checked columns
    that failed to parse, and ``raw`` preserves the original values of those malformed rows.
    """
    dataset, parsers = rules.dataset, rules.cells
    if missing_columns := [
        column for column in dataset.required if column not in lines.columns
    ]:
        raise StructureError(
            f"{dataset.name} lacks the required columns {', '.join(missing_columns)}"
        )
    passthrough_columns = [column for column in lines.columns if column not in parsers]
    null_defaults = {
        column: F.lit(None).cast("string")
        for column in dataset.optional
        if column not in lines.columns
    }

    parsed_df = lines.withColumns(null_defaults).withColumns(
        {f"_{name}": parser.read(name) for name, parser in parsers.items()}
    )
    parse_failures = [
        F.when(F.isnull(f"_{name}") & parsers[name].claims_value(name), name)
        for name in rules.checked
    ]
    return parsed_df.withColumn(
        "destroyed", F.concat_ws(_SEPARATOR, *parse_failures)
    ).selectExpr(
        *passthrough_columns,
        *(f"_{name} AS {name}" for name in parsers),
        "destroyed",
        f"if(destroyed = '', NULL, struct({', '.join(parsers)})) AS raw",
    )


def is_malformed() -> Column:
    """Return a condition matching parsed rows with at least one malformed value."""
    return F.col("destroyed") != ""


def is_valid_row(rules: CleaningRules) -> Column:
    """Return a condition matching parsed rows with no malformed values and no nulls in ``rules.essential``."""
    return reduce(and_, map(F.isnotnull, rules.essential), ~is_malformed())


def get_malformed_columns() -> Column:
    """Return a parsed row's malformed column names as an array, or null if there are none."""
    return F.when(is_malformed(), F.split("destroyed", _SEPARATOR))


def get_required_raw_columns(rules: CleaningRules, columns: Sequence[str]) -> list[str]:
    """Return the parsed columns that :func:`silver_rows` needs to produce ``columns``."""
    sort_columns = rules.order if rules.one_row_per_key or ROW_ID in columns else ()
    source_columns = [rules.source_of(column) for column in columns if column != ROW_ID]
    return list(
        dict.fromkeys(
            ["line_id", "destroyed", *rules.essential, *sort_columns, *source_columns]
        )
    )


def cast_integer_columns(parsed_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Cast integer columns to their target types, truncating fractions. Values that overflow become null."""
    int_types = {
        name: dtype
        for name, dtype in rules.table.types.items()
        if dtype in ("int", "bigint")
    }
    return parsed_df.selectExpr(
        *(
            (
                f"try_cast({name} AS {int_types[name]}) AS {name}"
                if name in int_types
                else name
            )
            for name in parsed_df.columns
        )
    )


def silver_rows(
    parsed_df: DataFrame,
    rules: CleaningRules,
    columns: Sequence[str],
    staged_size: int | None = None,
) -> DataFrame:
    """Transform valid parsed rows into the requested silver columns, which may include ``line_id``.

    Row numbering needs a global sort, so it only runs if ``silver_row_id`` is requested. If the input is
    staged and the result is read only once, pass ``staged_size`` to avoid materializing the sorted rows.
    """
    valid_df = parsed_df.select(*get_required_raw_columns(rules, columns)).where(
        is_valid_row(rules)
    )
    df = cast_integer_columns(valid_df.drop("destroyed"), rules)
    if rules.one_row_per_key:
        df = deduplicate_by_rank(df, rules.order, "line_id")
    if ROW_ID in columns and staged_size and not rules.one_row_per_key:
        df = number_staged_rows(df, staged_size, rules.order, ROW_ID)
    elif ROW_ID in columns:
        df = number_rows(df, rules.order, ROW_ID)

    derived_columns = {
        name: F.col(source) for name, source in rules.renamed.items() if name in columns
    }
    derived_columns |= {
        name: clip(F.col(name), *bounds)
        for name, bounds in rules.bounds.items()
        if name in columns
    }
    if rules.technology and rules.technology[0] in df.columns:
        label_column, vocabulary = rules.technology
        derived_columns |= vocabulary.encode(F.col(label_column))
    return df.withColumns(derived_columns).selectExpr(*columns)

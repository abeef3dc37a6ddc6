"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, output_column: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters reuse the column instead of re-evaluating the expression.

    Predicate pushdown inlines a derived column's whole expression into each filter condition, so a parser
    would run once per condition. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(output_column, expr).withColumn(
        output_column, F.explode(F.array(output_column))
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``. Inside a lambda, Spark would otherwise re-evaluate it per use."""
    return F.transform(F.array(expr), lambda value: func(value))[0]

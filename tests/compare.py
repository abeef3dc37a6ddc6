"""Compare Spark results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with each Parquet table in ``source_dir`` registered as a view."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, comparing floating-point values within a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    # Sort by floating-point columns last so that rounding errors do not order the two sides differently.
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns), strict=True
    ):
        mismatched_columns = [
            name
            for name in columns
            if not _values_match(name, actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: "instant" if getattr(field.type, "tz", None) else str(field.type)
        for field in table.schema
    }


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[dict]:
    records = [
        {name: _to_utc(value) for name, value in record.items()}
        for record in table.to_pylist()
    ]
    return sorted(
        records,
        key=lambda record: [(record[name] is None, record[name]) for name in columns],
    )


def _to_utc(value):
    return (
        value.astimezone(timezone.utc)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _values_match(column: str, actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(expected):
        return math.isnan(actual)
    # acos amplifies rounding error in the cosine, so shorter distances need a larger tolerance.
    tolerance = 0.02 / max(expected, 0.1) if column.endswith("distance_m") else 1e-9
    return math.isclose(
        actual,
        expected,
        rel_tol=1e-9,
        abs_tol=0.0101 if column == "distancia_antena_m" else tolerance,
    )

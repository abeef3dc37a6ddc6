"""Inspect delivered files before loading them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.text import is_filled
from cellstrata.sources.datasets import INGESTED_AT_COLUMN
from cellstrata.sources.deliveries import Delivery

STRUCTURE_REPORT_SCHEMA = """file_path string, dataset string, data_lines bigint, absent_columns string,
    repeated_columns string, unknown_headers int, loadable boolean"""


def unpivot_non_empty_cells(delivery: Delivery) -> DataFrame:
    """Unpivot a delivery's data lines into one row per non-empty cell."""
    lines = delivery.lines()
    stack_args = [
        f"'{name}', {name if name in lines.columns else 'string(NULL)'}"
        for name in delivery.dataset.columns
    ]
    cells = lines.selectExpr(
        "*",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, cell_text)",
    )
    return cells.where(is_filled("cell_text")).select(
        "line_number", "column_name", "file_path", "cell_text"
    )


def check_file_structure(delivery: Delivery, file_listing: DataFrame) -> DataFrame:
    """Compare each listed file's header with the dataset schema and report whether the file can be loaded."""
    dataset = delivery.dataset
    expected_headers = [header.lower() for header in dataset.headers.values()]
    headers = F.coalesce("headers", F.array())
    header_counts = F.transform(
        F.lit(expected_headers),
        lambda expected: F.size(F.filter(headers, lambda actual: actual == expected)),
    )
    files = file_listing.select("file_path").join(delivery.files(), "file_path", "left")
    files = files.withColumn(
        "uses", F.map_from_arrays(F.lit(dataset.columns), header_counts)
    )

    def filter_by_header_count(
        columns: Iterable[str], predicate: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            F.lit(list(columns)), lambda column: predicate(F.col("uses")[column])
        )

    return files.select(
        "file_path",
        F.lit(dataset.name).alias("dataset"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.concat_ws(
            ", ", filter_by_header_count(dataset.columns, lambda count: count == 0)
        ).alias("absent_columns"),
        F.concat_ws(
            ", ", filter_by_header_count(dataset.columns, lambda count: count > 1)
        ).alias("repeated_columns"),
        F.size(
            F.filter(
                headers,
                lambda actual: ~actual.isin(*expected_headers, INGESTED_AT_COLUMN),
            )
        ).alias("unknown_headers"),
        (
            F.size(filter_by_header_count(dataset.required, lambda count: count == 0))
            == 0
        ).alias("loadable"),
    )

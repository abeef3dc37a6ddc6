"""Read folders of delivered CSV files with schema drift between files.

Spark's CSV reader applies one header to all files. This module reads the files as plain text, which
keeps large files splittable, and then joins each line to the header of its own file. Line numbers
are derived from per-block line counts, so the lines themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from cellstrata import filesystem
from cellstrata.errors import MissingInputError
from cellstrata.functions.text import ascii_lower, trim_whitespace
from cellstrata.functions.times import parse_day
from cellstrata.operators.joins import lookup_join
from cellstrata.operators.ordering import with_preceding_sum
from cellstrata.operators.staging import StagedFrame, create_small_dataframe, stage
from cellstrata.sources.csv_records import (
    build_field_pattern,
    ends_inside_quotes,
    assemble_multiline_records,
    strip_carriage_return,
)
from cellstrata.sources.datasets import INGESTED_AT_COLUMN, Dataset

# Line 1 of a delivery is its header.
FIRST_LINE_NUMBER = 2

# Metadata columns added by the landing step, mapped to their CSV headers.
_METADATA_COLUMNS = {"line_id": "line_id", "ingested_at": INGESTED_AT_COLUMN}


@dataclass(frozen=True)
class Delivery:
    """The scanned CSV files of one dataset.

    ``records`` holds the non-empty records, ``blocks`` the record count per file block, and ``heads`` the
    header row of each file. ``path`` converts the URI in ``file`` to the ``file_path`` used to identify
    and sort files.
    """

    dataset: Dataset
    folder: str
    path: Column
    records: DataFrame
    blocks: StagedFrame
    heads: StagedFrame

    def files(self) -> DataFrame:
        """Return one row per file that has a header: ``file_path``, normalised ``headers`` and ``data_lines``."""
        fields = F.slice("cells", 1, "width")
        headers = F.transform(
            fields,
            lambda field: ascii_lower(trim_whitespace(F.coalesce(field, F.lit("")))),
        )
        return self._split(self.heads.rows).withColumns(
            {"file_path": self.path, "headers": headers}
        )

    def listing(self) -> DataFrame:
        """Return the ``file_path`` of every file in Spark's file index, including empty files."""
        spark = self.records.sparkSession
        uris = (
            uri.replace(":///", ":/", 1)
            for uri in _create_reader(spark).text(self.folder).inputFiles()
        )
        return create_small_dataframe(spark, zip(uris), "file string").select(
            self.path.alias("file_path")
        )

    def lines(self) -> DataFrame:
        """Return one row per data line: ``file_path``, ``file_day``, line numbers and the columns found in any file.

        ``line_number`` counts across all files, and ``line_of_day`` within one ``file_day``. For duplicate headers
        the last occurrence is used. ``line_id`` is included only if every file has it.
        """
        headers = {**self.dataset.headers, **_METADATA_COLUMNS}
        layout = self._block_layout(headers)
        all_have_ids = layout.totals["line_id"] == layout.size
        present_columns = [
            column
            for column in headers
            if layout.totals[column] and (column != "line_id" or all_have_ids)
        ]

        records_df = lookup_join(
            self.records, layout.rows, ["file", "block"], layout.size
        ).where("position >= first_data")
        return self._split(records_df).selectExpr(
            "file_path",
            "file_day",
            f"earlier_lines + position - first_data + {FIRST_LINE_NUMBER} AS line_number",
            f"earlier_of_day + position - first_data + {FIRST_LINE_NUMBER} AS line_of_day",
            *(f"get(cells, places.{column}) AS {column}" for column in present_columns),
        )

    def _split(self, records_df: DataFrame) -> DataFrame:
        """Parse each record into a ``cells`` array sized to the widest header. Empty and missing fields are null."""
        parsed = _parse_csv_fields(
            (f"cell_{index}" for index in range(self.heads.totals["widest"] or 1)),
            self.dataset.separator,
        )
        return (
            records_df.withColumn("parsed", parsed)
            .withColumn("cells", F.array("parsed.*"))
            .drop("parsed")
        )

    def _block_layout(self, headers: Mapping[str, str]) -> StagedFrame:
        """Compute each block's first data position, count of preceding data lines and column indices."""
        index_exprs = [
            f"size(headers) - nullif(int(array_position(reverse(headers), '{header.lower()}')), 0) AS {column}"
            for column, header in headers.items()
        ]
        blocks_df = self.blocks.rows.join(self.files(), "file").selectExpr(
            "file",
            "file_path",
            "block",
            "first_position + int(block = header_block) AS first_data",
            "records - int(block = header_block) AS data_lines",
            f"struct({', '.join(index_exprs)}) AS places",
        )
        delivery_day = _extract_delivery_day("file_path")
        running_total = F.sum("data_lines").over(
            Window.partitionBy("file_day").orderBy("file_path", "block")
        )
        blocks_df = blocks_df.withColumn("file_day", delivery_day).withColumn(
            "earlier_of_day", running_total - F.col("data_lines")
        )
        layout_df = with_preceding_sum(
            blocks_df, ["file_path", "block"], "data_lines", "earlier_lines"
        )
        return stage(
            layout_df, **{column: F.count(f"places.{column}") for column in headers}
        )


def scan_delivery(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    path: Column | None = None,
    below: str = "",
) -> Delivery:
    """Scan the ``.csv`` files under ``folder``, optionally limited by the glob suffix ``below``. Fails if none exist."""
    records_df = _scan_records(spark, folder, below, dataset)
    block_aggs = F.count("*").alias("records"), F.min("position").alias(
        "first_position"
    )
    blocks = stage(records_df.groupBy("file", "block").agg(*block_aggs))
    header_positions_df = blocks.rows.groupBy("file").agg(
        F.min("block").alias("block"),
        F.min_by("first_position", "block").alias("position"),
        (F.sum("records") - 1).alias("data_lines"),
    )
    separator = dataset.separator
    field_count = F.regexp_count(
        F.concat("text", F.lit(separator)),
        F.lit(build_field_pattern(separator) + separator),
    )
    header_rows = lookup_join(
        records_df, header_positions_df, ["file", "block", "position"], blocks.size
    ).withColumn("width", field_count)
    header_rows = stage(
        header_rows.withColumnRenamed("block", "header_block"), widest=F.max("width")
    )
    return Delivery(
        dataset,
        folder + below,
        decode_uri() if path is None else path,
        records_df,
        blocks,
        header_rows,
    )


def landed_lines(
    spark: SparkSession, folder: str, dataset: Dataset
) -> DataFrame | None:
    """Read ``file_day`` and the columns of files in the exact landing format, or return None if any file differs.

    Landed files share one header and have one record per line, each with an id. They need no line numbering, so
    they are read in place instead of being staged.
    """
    headers = {
        "line_id": "line_id",
        **dataset.headers,
        "ingested_at": INGESTED_AT_COLUMN,
    }
    expected_header = dataset.separator.join(headers.values())
    non_empty_df = _filter_non_empty_lines(
        _select_raw_lines(_create_reader(spark).option("lineSep", "\n").text(folder))
    )
    if [line.text for line in non_empty_df.head(1)] != [expected_header]:
        return None
    is_header = F.col("text") == expected_header
    blocks_df = (
        non_empty_df.withColumn("position", F.monotonically_increasing_id())
        .groupBy("file", "block")
        .agg(
            F.min("position")
            .eqNullSafe(F.min(F.when(is_header, F.col("position"))))
            .alias("headed"),
            F.count_if(
                is_header | ends_inside_quotes(F.col("text"), dataset.separator)
            ).alias("special"),
        )
    )
    files_df = blocks_df.groupBy("file").agg(
        (F.min_by("headed", "block") & (F.sum("special") == 1)).alias("regular")
    )
    if not files_df.where("NOT regular").isEmpty():
        return None
    fields = _parse_csv_fields(headers, dataset.separator).alias("cells")
    parsed_df = non_empty_df.where(~is_header).select(
        _extract_delivery_day(decode_uri()).alias("file_day"), fields
    )
    return parsed_df.select("file_day", "cells.*")


def decode_uri(uri: Column | str = "file") -> Column:
    """Decode a percent-encoded URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")


def _select_raw_lines(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start AS block", "value"
    )


def _filter_non_empty_lines(raw_lines_df: DataFrame) -> DataFrame:
    return raw_lines_df.select(
        "file", "block", strip_carriage_return("value").alias("text")
    ).where("text != ''")


def _parse_csv_fields(names: Iterable[str], separator: str) -> Column:
    return F.from_csv(
        "text",
        ", ".join(f"{name} string" for name in names),
        {"sep": separator, "escape": '"'},
    )


def _extract_delivery_day(path: Column | str) -> Column:
    return parse_day(F.regexp_extract(path, r".*/(?:file_)?day=([^/]+)/", 1))


def _scan_records(
    spark: SparkSession, folder: str, below: str, dataset: Dataset
) -> DataFrame:
    missing_input_error = MissingInputError(
        f"{dataset.name} has no CSV file under {folder}"
    )
    if not filesystem.exists(spark, folder):
        raise missing_input_error
    text_df = _create_reader(spark).option("lineSep", "\n").text(folder + below)
    raw_lines_df = _select_raw_lines(text_df)
    # Filter before assigning positions so that they are consecutive within a block.
    non_empty_df = _filter_non_empty_lines(raw_lines_df)
    has_open_quote = ends_inside_quotes(F.col("text"), dataset.separator)
    lines = stage(
        non_empty_df.withColumn("position", F.monotonically_increasing_id()),
        unfinished=F.count_if(has_open_quote),
    )
    if lines.size == 0 and not text_df.inputFiles():
        raise missing_input_error
    if not lines.totals["unfinished"]:
        return lines.rows

    multiline_files = stage(
        lines.rows.where(has_open_quote)
        .select("file", F.lit(True).alias("affected"))
        .distinct()
    )
    single_line_df = lookup_join(
        lines.rows, multiline_files.rows, ["file"], multiline_files.size, "left"
    ).where("affected IS NULL")
    numbered_df = raw_lines_df.withColumn("position", F.monotonically_increasing_id())
    multiline_df = lookup_join(
        numbered_df, multiline_files.rows, ["file"], multiline_files.size
    ).drop("affected")
    return single_line_df.drop("affected").unionByName(
        stage(assemble_multiline_records(multiline_df, dataset.separator)).rows
    )

"""Write CSV exports that preserve field values verbatim, and read them back."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellstrata import filesystem
from cellstrata.errors import JobError
from cellstrata.functions.times import format_utc_timestamp
from cellstrata.session import enable_concurrent_writers
from cellstrata.sources.datasets import INGESTED_AT_COLUMN

# Use standard CSV quoting. By default Spark escapes with backslashes and trims whitespace on write.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_FILE_PATTERN = re.compile(r"part-\d+-.*\.csv|_SUCCESS|_temporary")


def write_csv(df: DataFrame, folder: str, separator: str = ",") -> DataFrame:
    """Write CSV with a header, overwriting any previous export, and return the rows as read back.

    Fails if the folder contains anything other than an export, so a wrong path cannot cause data loss.
    """
    if not all(
        map(
            _EXPORT_FILE_PATTERN.fullmatch,
            filesystem.list_directory(df.sparkSession, folder),
        )
    ):
        raise JobError(f"{folder} holds other files than an earlier export")
    df.write.mode("overwrite").options(sep=separator, **_VERBATIM_CSV_OPTIONS).csv(
        folder
    )
    return read_exported_csv(df.sparkSession, folder, separator, df.schema)


def write_daily_csv(
    df: DataFrame,
    folder: str,
    separator: str,
    run_at: datetime,
    headers: Mapping[str, str] | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Write CSV partitioned by ``day=yyyy-MM-dd``, adding the run time as the ingestion timestamp.

    A ``file_day`` column adds a second partition level, ``file_day=yyyy-MM-dd``. Dynamic partition overwrite replaces
    only the leaf partitions that receive rows. Returns the whole folder as read back, with data columns as strings.
    Without ``rebalance`` there is no shuffle, and each task writes a file to every partition it has rows for.
    """
    partition_columns = [
        column for column in ("day", "file_day") if column in df.columns
    ]
    data_columns = [
        *(column for column in df.columns if column not in partition_columns),
        INGESTED_AT_COLUMN,
    ]
    output_df = df.withColumn(
        INGESTED_AT_COLUMN, F.lit(format_utc_timestamp(run_at))
    ).select(*data_columns, *partition_columns)
    if rebalance:
        output_df = output_df.hint("rebalance", *partition_columns)
    else:
        enable_concurrent_writers(df.sparkSession)
    renamed_df = output_df.withColumnsRenamed(dict(headers or {}))
    writer = renamed_df.write.mode("overwrite").options(
        sep=separator, partitionOverwriteMode="dynamic", **_VERBATIM_CSV_OPTIONS
    )
    writer.partitionBy(*partition_columns).csv(folder)
    schema_fields = [
        *(f"{column} string" for column in data_columns),
        *(f"{column} date" for column in partition_columns),
    ]
    return read_exported_csv(
        df.sparkSession, folder, separator, ", ".join(schema_fields)
    )


def read_exported_csv(
    spark: SparkSession, folder: str, separator: str, schema: StructType | str
) -> DataFrame:
    """Read the leading columns and the partition columns of CSV files written by this module."""
    return (
        spark.read.options(
            sep=separator, multiLine=True, lineSep="\n", **_VERBATIM_CSV_OPTIONS
        )
        .schema(schema)
        .csv(folder)
    )

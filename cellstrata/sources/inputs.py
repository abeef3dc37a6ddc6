"""Locate and read job inputs in a source folder."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata import filesystem
from cellstrata.errors import MissingInputError
from cellstrata.functions.times import parse_instant
from cellstrata.operators.staging import create_small_dataframe
from cellstrata.sources.datasets import Dataset
from cellstrata.sources.deliveries import landed_lines, scan_delivery

_SMALL_INPUT_BYTES_PER_CORE = 1 << 20
_IDS_PER_DAY = 10**12


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``NAME.parquet``."""
    return spark.read.parquet(
        resolve_input_path(spark, source_dir, name, f"{name}.parquet")
    )


def read_lines(
    spark: SparkSession,
    source_dir: str,
    dataset: Dataset,
    partition_days: Collection[date] | None = None,
) -> DataFrame:
    """Read a dataset's raw lines: ``line_id``, the data columns as strings, ``file_day`` and ``ingested_at``.

    A CSV line keeps the id assigned at landing; otherwise its id is derived from its position in that day's files.
    For CSV partitioned by day, ``partition_days`` optionally limits which partitions are read.
    """
    path = resolve_dataset_path(spark, source_dir, dataset)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    partition_glob = ""
    if partition_days is not None:
        partition_names = {f"day={day}" for day in partition_days}.intersection(
            filesystem.list_directory(spark, path)
        )
        if not partition_names:
            data_schema = ", ".join(f"{column} string" for column in dataset.columns)
            return create_small_dataframe(
                spark,
                [],
                f"line_id bigint, {data_schema}, file_day date, ingested_at timestamp",
            )
        partition_glob = "/{" + ",".join(sorted(partition_names)) + "}"
    return _cast_metadata_columns(
        scan_delivery(spark, path, dataset, below=partition_glob).lines(), dataset
    )


def line_id(file_day: Column, position: Column) -> Column:
    """Build an id that increases with delivery day and position in the day, regardless of which other days are read."""
    return (
        F.coalesce(F.unix_date(file_day), F.lit(0)).cast("bigint") * _IDS_PER_DAY
        + position
    )


def resolve_dataset_path(spark: SparkSession, source_dir: str, dataset: Dataset) -> str:
    """Return the first existing path among ``NAME.parquet``, ``NAME/``, ``bronze/NAME/`` and ``NAME.csv``."""
    name = dataset.name
    return resolve_input_path(
        spark,
        source_dir,
        name,
        f"{name}.parquet",
        name,
        f"bronze/{name}",
        f"{name}.csv",
    )


def require_lines(spark: SparkSession, source_dir: str, dataset: Dataset) -> DataFrame:
    """Like :func:`read_lines`, but raise an error naming the dataset if it is empty.

    Landed files are read in place, so they must not change while the returned DataFrame is in use.
    """
    path = resolve_dataset_path(spark, source_dir, dataset)
    landed_df = (
        None if path.endswith(".parquet") else landed_lines(spark, path, dataset)
    )
    lines_df = (
        read_lines(spark, source_dir, dataset)
        if landed_df is None
        else _cast_metadata_columns(landed_df, dataset)
    )
    if lines_df.isEmpty():
        raise MissingInputError(f"{dataset.name} has no data in {source_dir}")
    return lines_df


def resolve_input_path(
    spark: SparkSession, source_dir: str, name: str, *candidates: str
) -> str:
    """Return the path of the first of ``candidates`` that exists in the source folder."""
    for candidate in candidates:
        path = f"{str(source_dir).rstrip('/')}/{candidate}"
        if filesystem.exists(spark, path):
            return path
    raise MissingInputError(f"{name} has no data in {source_dir}")


def repartition_if_small(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small input to use all cores, as Spark would otherwise scan and parse it in one or two tasks."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        estimated_bytes
        > _SMALL_INPUT_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(id_column)


def _cast_metadata_columns(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    raw_ingested_at = (
        F.col("ingested_at") if "ingested_at" in lines_df.columns else F.lit("")
    )
    raw_line_id = (
        F.col("line_id")
        if "line_id" in lines_df.columns
        else line_id(F.col("file_day"), F.col("line_of_day"))
    )
    return lines_df.select(
        raw_line_id.try_cast("bigint").alias("line_id"),
        *(column for column in dataset.columns if column in lines_df.columns),
        "file_day",
        parse_instant(raw_ingested_at).alias("ingested_at"),
    )

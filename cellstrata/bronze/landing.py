"""Land raw lines as CSV, partitioned by event day and delivery day.

Lines are written to ``DATASET/day=EVENT_DAY/file_day=DELIVERY_DAY``. Each delivery has its own subpartition,
so late-arriving lines are added without modifying existing data and a rerun overwrites only its own subpartitions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata import filesystem
from cellstrata.district import Period
from cellstrata.errors import MissingInputError, StructureError
from cellstrata.functions.times import (
    date_array_literal,
    timestamp_ntz_literal,
    parse_day,
    parse_local_time,
)
from cellstrata.operators.evaluation import with_column_once
from cellstrata.operators.staging import create_small_dataframe
from cellstrata.sources.csv_folders import read_exported_csv, write_daily_csv
from cellstrata.sources.datasets import CALL_TESTS, NETWORK_LOGS, TOWERS, Dataset
from cellstrata.sources.inputs import line_id, resolve_dataset_path

_EVENT_DATE_COLUMNS = {
    NETWORK_LOGS.name: "timestamp_log",
    CALL_TESTS.name: "date_of_test",
    TOWERS.name: "snapshot_date",
}


def own_day(dataset: Dataset) -> Column:
    """Return a raw line's event day, which differs from its delivery day for late-arriving lines."""
    if dataset is TOWERS:
        return parse_day(_EVENT_DATE_COLUMNS[dataset.name])
    return (
        parse_local_time(_EVENT_DATE_COLUMNS[dataset.name]).cast("date")
        if dataset.name in _EVENT_DATE_COLUMNS
        else F.col("file_day")
    )


def land(
    lines: DataFrame, dataset: Dataset, bronze_dir: str, run_at: datetime
) -> DataFrame:
    """Write each line to its event day partition and return the dataset read back from bronze.

    Lines without an event day are dropped. Lines from undated files use the run date as their delivery day.
    Raises if the input is empty or the event date column is missing.
    """
    if lines.isEmpty():
        raise MissingInputError(f"{dataset.name} has no lines to land")
    if (
        date_column := _EVENT_DATE_COLUMNS.get(dataset.name, "file_day")
    ) not in lines.columns:
        raise StructureError(f"{dataset.name} lacks the required column {date_column}")
    dated_lines = with_column_once(
        with_delivery_day(lines, run_at), "day", own_day(dataset)
    ).dropna(subset="day")
    return _write_bronze(dated_lines, dataset, bronze_dir, run_at, regroup=False)


def with_delivery_day(lines: DataFrame, run_at: datetime) -> DataFrame:
    """Fill a null ``file_day`` with the run date and assign those lines IDs that sort after all earlier days."""
    run_date = timestamp_ntz_literal(run_at).cast("date")
    resolved_line_id = F.when(
        F.isnull("file_day"), line_id(run_date, F.col("line_id"))
    ).otherwise(F.col("line_id"))
    return lines.withColumns(
        {"line_id": resolved_line_id, "file_day": F.coalesce("file_day", run_date)}
    )


def read_landed_ids(
    spark: SparkSession, bronze_dir: str, dataset: Dataset
) -> DataFrame:
    """Read the ``line_id``, event ``day`` and ``file_day`` of every landed line."""
    path = f"{bronze_dir}/{dataset.name}"
    schema = "line_id bigint, day date, file_day date"
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return read_exported_csv(spark, path, dataset.separator, schema)


def list_landed_partitions(
    spark: SparkSession, bronze_dir: str, dataset: Dataset
) -> list[tuple[date, date]]:
    """List the (event day, delivery day) partitions. Return an empty list if the dataset has not been landed."""

    def list_partition_days(path: str, prefix: str) -> list[date]:
        names = filesystem.list_directory(spark, path)
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    root = resolve_dataset_path(spark, bronze_dir, dataset)
    return [
        (day, file_day)
        for day in list_partition_days(root, "day=")
        for file_day in list_partition_days(f"{root}/day={day}", "file_day=")
    ]


def replicate_snapshot(
    lines: DataFrame,
    dataset: Dataset,
    bronze_dir: str,
    period: Period,
    run_at: datetime,
) -> DataFrame:
    """Write a copy of the latest delivery to each daily partition in ``period``."""
    snapshot = lines.where(
        F.col("file_day") == lines.select(F.max("file_day")).scalar()
    )
    daily_snapshots = snapshot.withColumn(
        "day", F.explode(date_array_literal(period.days))
    ).withColumn("file_day", F.col("day"))
    return _write_bronze(daily_snapshots, dataset, bronze_dir, run_at)


def compute_control_totals(landed: DataFrame, dataset: Dataset) -> DataFrame:
    """Count lines and characters per day for reconciliation with the sender's control totals."""
    char_count = F.length(
        F.concat_ws(
            "", *(column for column in dataset.columns if column in landed.columns)
        )
    )
    return landed.groupBy(F.col("day").alias("own_day")).agg(
        F.count("*").alias("line_count"), F.sum(char_count).alias("char_count")
    )


def _write_bronze(
    lines: DataFrame,
    dataset: Dataset,
    bronze_dir: str,
    run_at: datetime,
    regroup: bool = True,
) -> DataFrame:
    data_columns = [column for column in dataset.columns if column in lines.columns]
    rows = lines.select("line_id", *data_columns, "day", "file_day")
    return write_daily_csv(
        rows,
        f"{bronze_dir}/{dataset.name}",
        dataset.separator,
        run_at,
        dataset.headers,
        regroup,
    )

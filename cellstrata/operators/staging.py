"""Materialise intermediate results on the cluster's shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellstrata.errors import JobError
from cellstrata.filesystem import ManagedDirectory
from cellstrata.session import configured

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_active_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "staging_scope", default=None
)


class StagedFrame(NamedTuple):
    """A materialised DataFrame, with its row count and any metrics observed during the write."""

    rows: DataFrame
    size: int
    totals: Mapping[str, Any]


def stage(rows: DataFrame, **metrics: Column) -> StagedFrame:
    """Write rows as Parquet and read them back.

    This truncates the lineage, enables column pruning in later scans, and gives the planner the actual size
    instead of an estimate, which would grow without bound in iterative joins.
    """
    spark = rows.sparkSession
    folder = _create_folder(spark, "stage")
    if (scope := _active_scope.get()) is not None:
        scope.append(folder)
    observed_df, observation = measured(rows, **metrics)
    observed_df.write.mode("append").parquet(folder.location)
    staged_df = spark.read.schema(rows.schema).parquet(folder.location)
    return StagedFrame(staged_df, observation.get["size"], observation.get)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> StagedFrame:
    """Stage the result of ``compute`` and clean up its intermediate files.

    Data staged by ``compute`` is removed at the end, and Spark deletes each step's shuffle files as that step ends.
    """
    outer_context = copy_context()
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS), staging_scope():
        return outer_context.run(stage, compute())


def measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe the row count (``size``) and any extra metrics during a write, without a second pass.

    Write the returned DataFrame unchanged: Spark counts a retried task exactly once only in a job's final stage.
    """
    observation = Observation()
    aggregates = [
        metric.alias(name)
        for name, metric in {"size": F.count(F.lit(1)), **metrics}.items()
    ]
    return rows.observe(observation, *aggregates), observation


@contextmanager
def staging_scope() -> Iterator[None]:
    """Remove all data staged inside the block on exit. Intended for jobs that write out their result."""
    folders: list[ManagedDirectory] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new temporary folder on shared storage that is removed when the application exits."""
    return _create_folder(spark, label).location


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise JobError("Set spark.checkpoint.dir to a folder that all executors share")
    folder = ManagedDirectory(
        spark, f"file:{tempfile.gettempdir()}/cellstrata-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    context.setCheckpointDir(folder.location)
    return context.getCheckpointDir()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _create_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    folder = ManagedDirectory(
        spark, f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder

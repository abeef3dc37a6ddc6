"""Spark session setup and helpers for running independent jobs concurrently in one session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance and housekeeping settings. Results do not depend on them.
DEFAULT_SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("cellstrata").config(
        map={**DEFAULT_SPARK_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output writers to avoid sorting by partition, unless a limit is already configured.

    The setting is never restored, because a write planned with it in another thread would fail without it.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Other threads see them too, so results must not depend on them."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first exception in argument order, if any.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(job)) for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item using :func:`run_concurrently`. Intended for a few items, such as the datasets."""
    return run_concurrently(spark, *(partial(job, item) for item in items))

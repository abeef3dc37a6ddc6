"""Streaming sources: the Kafka topic, stored tables read as streams, and folders populated in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.operators.staging import create_scratch_folder, staging_scope
from cellstrata.sources.inputs import resolve_input_path

_PARTITIONS_PER_TOPIC = 1 << 16
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Read a Kafka topic as a stream of messages. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return to_messages(spark.readStream.format("kafka").options(**options).load())


def to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the event jobs' input schema: ``message_id``, ``received_at``, ``payload``.

    Offsets are only unique within a partition, so the id combines offset and partition, in that order.
    """
    message_id = f"offset * {_PARTITIONS_PER_TOPIC} + partition AS message_id"
    return records_df.selectExpr(
        message_id, "timestamp AS received_at", "string(value) AS payload"
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams first started in this context, unless a provider is already set."""
    missing_settings = {
        name: value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def read_table_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` in place as a stream. If it is a folder, files added later are picked up."""
    path = resolve_input_path(spark, source_dir, name, f"{name}.parquet")
    # A file stream source requires a folder or a glob, and this glob also matches a single file.
    path_glob = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path_glob)


def deliver(batches: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Append the batches to a new scratch folder, yielding a stream over the folder after each write."""
    spark = batches[0].sparkSession
    folder = create_scratch_folder(spark, "feed")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(folder)
        yield spark.readStream.schema(batch_df.schema).parquet(folder)


def replay_as_stream(
    df: DataFrame, arrival_column: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Replay stored rows through :func:`deliver` in similarly sized batches, ordered by ``arrival_column``."""
    arrival_micros = F.unix_micros(arrival_column)
    quantiles = [index / num_batches for index in range(num_batches)]
    batch_starts = (
        df.select(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )
    cutoff_filters = [
        F.lit(False),
        *(
            F.coalesce(arrival_micros < start, F.lit(False))
            for start in batch_starts[1:]
        ),
        F.lit(True),
    ]
    return deliver(
        [
            df.where(before_end & ~before_start)
            for before_start, before_end in pairwise(cutoff_filters)
        ]
    )


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Pass all data that has arrived since the last call to ``handler``, then stop.

    ``checkpoint_dir`` holds Spark's offsets and state. The next call retries a failed batch with the same
    batch id, so ``handler`` must be idempotent. Its exceptions are re-raised without wrapping.
    """
    errors: list[Exception] = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with staging_scope():
                handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(handle_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
        if errors:
            raise errors[0]

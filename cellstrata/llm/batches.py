"""Apply vectorised functions to the texts of a partition in Arrow sub-batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the text, and are fastest when they fit in the CPU cache.
_SUB_BATCH_SIZE = 1 << 19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22


def map_sub_batches(
    df: DataFrame,
    input_columns: Sequence[str],
    batch_fn: Callable[..., Sequence],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_columns`` with the columns defined by ``output_ddl``, row for row and without a shuffle.

    ``batch_fn`` takes one Arrow array per input column and returns one array or list per output column.
    Other columns are passed through unless they share a name with an output column.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    replaced_names = {name.lower() for name in (*input_columns, *output_schema.names)}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in replaced_names
    ]
    # Rename columns by position, since mapInArrow does not support every column name.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    input_aliases = [f"_{df.columns.index(name)}" for name in input_columns]
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *output_schema]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in split_batches(batches, input_aliases):
            results = batch_fn(*(sub_batch[name] for name in input_aliases))
            yield pa.record_batch(
                [*(sub_batch[i] for i in passthrough_indices), *results],
                schema=arrow_schema,
            )

    return positional_df.mapInArrow(process_partition, schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *output_schema.names
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Batches are held off-heap in both the JVM and Python, where Spark's default uses hundreds of megabytes per task.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    target_size: int = _SUB_BATCH_SIZE,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into sub-batches of at most ``target_size`` bytes or elements plus one row."""
    for batch in batches:
        row_sizes = sum(_get_value_lengths(batch[name]) for name in columns)
        start_indices = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // target_size, prepend=-1)
        )
        for start, end in pairwise([*start_indices, len(batch)]):
            yield batch.slice(start, end - start)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _get_value_lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)

"""Helpers for applying Python functions to Arrow batches in size-bounded slices."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

SLICE_SIZE = 2 * 1024 * 1024
BATCH_BYTES = 4 * SLICE_SIZE
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` on wide rows, setting the session's Arrow batch size limit if it is unset.

    Both the JVM and Python hold several copies of a batch, and Spark's default limit is 64 MiB.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `slice_size` bytes or list elements in `column`, plus one row."""
    for batch in filter(len, batches):
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
            // slice_size
        )
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Iterable[Sequence]],
    fields: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace `column` with the `fields` (a DDL string) that `func` computes for each slice."""
    passthrough_schema = df.drop(column).schema
    result_schema = StructType.fromDDL(fields)
    arrow_types = to_arrow_schema(result_schema).types

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, column, slice_size):
            results = map(pa.array, func(batch[column]), arrow_types)
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *results],
                passthrough_schema.names + result_schema.names,
            )

    return map_batches(
        df, process_partition, StructType([*passthrough_schema, *result_schema])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, using empty bytes for nulls."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]

"""Estimate a DataFrame's input size from Spark's file listings, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Session config key: inputs up to this many bytes are cheap to process, even in a single task.
SMALL_INPUT_BYTES = "spark.tickloom.smallInputBytes"
_DEFAULT_SMALL_INPUT_BYTES = 8 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the DataFrame's sources. Unknown sizes count as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's input is too small to benefit from partition tuning."""
    threshold = df.sparkSession.conf.get(
        SMALL_INPUT_BYTES, str(_DEFAULT_SMALL_INPUT_BYTES)
    )
    return input_bytes(df) <= int(threshold)

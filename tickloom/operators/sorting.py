"""Global sorting and row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.scratch import pin_partitions

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
_MAX_PARTITIONS = 100_000


def sort_nulls_last(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort in ascending order with nulls last."""
    sort_keys = [F.asc_nulls_last(name) for name in order_by]
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_PARTITIONS:
        return df.repartitionByRange(_MAX_PARTITIONS, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    return df.orderBy(*sort_keys)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Sort with `sort_nulls_last` and prepend a one-based global row number column."""
    id_cols = {
        "_partition": F.spark_partition_id(),
        "_label": F.monotonically_increasing_id(),
    }
    pinned = pin_partitions(sort_nulls_last(df, order_by).withColumns(id_cols))
    # IDs are consecutive within a partition, so a per-partition offset turns them into row numbers.
    stats = sorted(
        pinned.groupBy("_partition").agg(F.count("*"), F.max("_label")).collect()
    )
    cumulative_counts = accumulate(row_count for _, row_count, _ in stats)
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    for (partition_id, _, max_id), cumulative_count in zip(stats, cumulative_counts):
        offsets[partition_id] = cumulative_count - max_id
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col("_partition")]
    return pinned.select((F.col("_label") + offset).alias(output_col), *df.columns)

"""Skew detection: find groups that are too large for a single task.

Adaptive query execution splits skewed joins, but never a window partition. Operators that process
a group in order therefore profile a small sample of the key columns first, and route skewed groups
through a separate plan. The same sample estimates how many tasks the other groups need. The
profile only chooses between exact plans; it never affects results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sources.sizes import is_small

# Session config: groups of up to this many rows are never worth splitting.
SMALL_GROUP_ROWS = "spark.tickloom.smallGroupRows"
_DEFAULT_SMALL_GROUP_ROWS = 50_000
# Session config: approximate maximum number of rows for one task to process in order.
TASK_ROWS = "spark.tickloom.taskRows"
_DEFAULT_TASK_ROWS = 500_000
_SAMPLED_ROWS_PER_SMALL_GROUP = 100
# Smaller shares would not help even with thousands of cores. Also bounds the collected result.
_MAX_SHARES = 32_768


@dataclass(frozen=True)
class Crowding:
    """The skewed groups of a table, identified by their key hashes.

    A group is skewed if it exceeds both `SMALL_GROUP_ROWS` and a fixed share (half by default) of
    an average task's rows. The number of skewed groups is therefore bounded by the task count
    rather than by key cardinality.
    """

    hashes: tuple[int, ...] = ()
    load: float = 0.0
    """Total rows in the skewed groups, as a multiple of the skew threshold."""
    tasks: int | None = None
    """Tasks needed to stay within `TASK_ROWS` rows each; None if Spark's default is enough."""

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def pieces(self) -> int:
        """Number of tasks to distribute the skewed rows across."""
        return math.ceil(2 * self.load)

    def contains(self, by: Sequence[str]) -> Column:
        """Return a predicate that is true for rows in a skewed group. Never null."""
        keys = ", ".join(f"`{name}`" for name in by)
        return F.expr(
            f"xxhash64({keys}) IN ({', '.join(f'{h}L' for h in self.hashes)})"
        )

    def split(self, df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split the rows into (non-skewed, skewed) DataFrames."""
        is_skewed = self.contains(by)
        return df.where(~is_skewed), df.where(is_skewed)


def detect_skew(df: DataFrame, by: Sequence[Column | str]) -> Crowding:
    """Return the skew profile for a single grouping."""
    return detect_skew_by_grouping(df, [by])[0]


def detect_skew_by_grouping(
    df: DataFrame,
    groupings: Sequence[Sequence[Column | str]],
    shares_per_partition: int = 2,
) -> list[Crowding]:
    """Return a skew profile for each grouping, computed in a single pass."""
    if is_small(df):
        return [Crowding() for _ in groupings]
    conf = df.sparkSession.conf
    small_group_rows = int(conf.get(SMALL_GROUP_ROWS, str(_DEFAULT_SMALL_GROUP_ROWS)))
    rows_per_task = int(conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS)))
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS_PER_SMALL_GROUP / small_group_rows)

    # An extra constant grouping covers all rows, so its count is the sample size.
    # No grouping can have more skewed groups than shares, so the limit below drops none of them.
    hashes = F.array(*(F.xxhash64(*by) for by in groupings), F.lit(0).cast("long"))
    largest_groups = (
        df.sample(fraction, seed=0)
        .select(hashes.alias("hashes"))
        .select(F.posexplode("hashes").alias("grouping", "hash"))
        .groupBy("grouping", "hash")
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > small_group_rows * fraction)
        .orderBy(F.desc("rows"))
        .limit(len(groupings) * _MAX_SHARES + 1)
        .collect()
    )
    sample_size = largest_groups[0].rows if largest_groups else 0
    required_tasks = math.ceil(sample_size / fraction / rows_per_task)
    # Spark may coalesce partitions down to one per core, based on their compressed size.
    guaranteed_tasks = min(
        shuffle_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    tasks = (
        max(required_tasks, shuffle_partitions)
        if required_tasks > guaranteed_tasks
        else None
    )
    num_shares = min(shares_per_partition * (tasks or shuffle_partitions), _MAX_SHARES)
    threshold = max(small_group_rows * fraction, sample_size / num_shares)
    skewed_groups = [group for group in largest_groups if group.rows > threshold]
    return [
        Crowding(
            hashes=tuple(
                group.hash for group in skewed_groups if group.grouping == index
            ),
            load=sum(group.rows for group in skewed_groups if group.grouping == index)
            / threshold,
            tasks=tasks,
        )
        for index in range(len(groupings))
    ]

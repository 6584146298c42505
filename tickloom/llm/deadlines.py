"""Earliest-deadline-first (EDF) scheduling of unit-length jobs without a sequential slot scan.

A job never waits for a lower-priority job. The higher-priority half of the jobs therefore takes
exactly the slots in which one of them is pending, found with a running sum, and the other half gets
the rest. Each half is split recursively over its own slots until every job has one. Each split
determines one bit of the `rank` of the job assigned to a slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.sources.scratch import materialize

_TASK_BITS = 13


def earliest_deadline_first(
    jobs: DataFrame, n_jobs: int, tiebreak_col: str, task_bits: int = _TASK_BITS
) -> DataFrame:
    """Assign a `slot` to each of `n_jobs` jobs based on its `release` and `deadline`.

    Release times must leave no slot idle, and `tiebreak_col` must break all deadline ties. Groups
    of more than 2 ** `task_bits` jobs are split across tasks, which does not affect the result.
    """
    jobs = _with_global_row_number(jobs, "rank", "deadline", tiebreak_col)
    slots = jobs.sparkSession.range(n_jobs).selectExpr(
        "id AS time", "true AS is_slot", "0L AS rank"
    )
    events = slots.union(jobs.select("release", F.lit(False), "rank"))
    rank_bits = max(n_jobs - 1, 0).bit_length()

    if rank_bits > task_bits:
        events = _with_global_row_number(events, "stretch", "time", "is_slot", "rank")
        events = events.withColumn("stretch", F.shiftright("stretch", task_bits))
    for bit in reversed(range(task_bits, rank_bits)):
        events = _with_balance(events, bit, "stretch")
        backlogs = compute_initial_backlogs(
            _summarise_balances(events), rank_bits + 1 - task_bits, task_bits
        )
        events = events.join(backlogs, ["stretch", "group"])
        events = materialize(
            _split_by_deadline_bit(events, bit, "stretch", F.col("backlog")),
            "slot-groups",
        )

    events = events.withColumn("band", F.shiftright("rank", task_bits)).repartition(
        "band"
    )
    for bit in reversed(range(min(rank_bits, task_bits))):
        events = _split_by_deadline_bit(
            _with_balance(events, bit, "band"), bit, "band", F.lit(0)
        )
    slots = events.where("is_slot").select("rank", F.col("time").alias("slot"))
    return jobs.join(slots, "rank").drop("rank")


def compute_initial_backlogs(
    chunks: DataFrame, chunk_bits: int, task_bits: int
) -> DataFrame:
    """Compute the `backlog` of pending jobs at the start of each chunk (`stretch`) of a `group`.

    Each chunk must have an index below 2 ** `chunk_bits` and the `last` and `lowest` values of its
    local balance. Spans of 2 ** `task_bits` chunks are recursively aggregated into the same two
    values, so no window partition exceeds that many rows.
    """
    preceding_window = Window.partitionBy("group", "span").orderBy("stretch")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("span", F.shiftright("stretch", task_bits))
    chunks = chunks.withColumn(
        "start", F.coalesce(F.sum("last").over(preceding_window), F.lit(0))
    )
    min_balance = F.col("start") + F.col("lowest")
    span_backlog = F.lit(0)
    chunks = chunks.withColumn("deepest", F.min(min_balance).over(preceding_window))
    if chunk_bits > task_bits:
        spans = chunks.groupBy("span", "group").agg(F.sum("last"), F.min(min_balance))
        spans = spans.toDF("stretch", "group", "last", "lowest")
        parent_backlogs = compute_initial_backlogs(
            spans, chunk_bits - task_bits, task_bits
        )
        chunks = chunks.join(
            parent_backlogs.toDF("span", "group", "inherited"), ["span", "group"]
        )
        span_backlog = F.col("inherited")
    backlog = F.col("start") - F.least("deepest", -span_backlog)
    return chunks.select("stretch", "group", backlog.alias("backlog"))


def _with_balance(events: DataFrame, bit: int, partition_col: str) -> DataFrame:
    """Add each event's `group` and its running `balance`: higher-priority releases minus slots."""
    delta = F.when(F.col("is_slot"), -1).otherwise(1 - F.getbit("rank", F.lit(bit)))
    events = events.withColumn("group", F.shiftright("rank", bit + 1))
    return events.withColumn(
        "balance", F.sum(delta).over(_time_ordered_window(partition_col, 0))
    )


def _summarise_balances(events: DataFrame) -> DataFrame:
    return events.groupBy("stretch", "group").agg(
        F.max(F.struct("time", "is_slot", "balance")).balance.alias("last"),
        F.min("balance").alias("lowest"),
    )


def _split_by_deadline_bit(
    events: DataFrame, bit: int, partition_col: str, backlog: Column
) -> DataFrame:
    """Assign free slots, where the balance reaches a new minimum, to the lower-priority half."""
    is_free = F.col("balance") < F.least(
        F.min("balance").over(_time_ordered_window(partition_col, -1)), -backlog
    )
    rank = F.col("rank") + F.shiftleft(is_free.cast("long"), bit)
    return events.select(partition_col, "time", "is_slot", rank.alias("rank"))


def _time_ordered_window(partition_col: str, frame_end: int) -> WindowSpec:
    window = Window.partitionBy(partition_col, "group").orderBy("time", "is_slot")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _with_global_row_number(
    df: DataFrame, output_col: str, *order_cols: str
) -> DataFrame:
    """Add a zero-based global row number without shuffling all rows into a single partition."""
    id_cols = {
        "piece": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    df = materialize(df.orderBy(*order_cols).withColumns(id_cols), "numbered")
    partitions = df.groupBy("piece").agg(
        F.count("*").alias("rows"), F.min(output_col).alias("first")
    )
    offset = (
        F.sum("rows").over(Window.orderBy("piece")) - F.col("rows") - F.col("first")
    )
    df = df.join(
        F.broadcast(partitions.select("piece", offset.alias("shift"))), "piece"
    )
    return df.withColumn(output_col, F.col(output_col) + F.col("shift")).drop(
        "piece", "shift"
    )

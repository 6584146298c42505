"""Merge intervals into maximal periods (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import slot


def summarise_activity(
    df: DataFrame, by: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return each key's `first` and `last` timestamp in every time bucket of length `gap`.

    No gap within a bucket can exceed `gap`, so the summary preserves all longer gaps. Its size
    per key is bounded by the time range, and rows are pre-aggregated before any shuffle.
    """
    bounds = [F.min(time_col).alias("first"), F.max(time_col).alias("last")]
    return (
        df.groupBy(*by, slot(time_col, gap)).agg(*bounds).select(*by, "first", "last")
    )


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta = timedelta(0),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap` apart. Assumes few per key."""
    window = Window.partitionBy(*by).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_period = F.col(start_col) - prev_max_end <= F.lit(gap)
    return (
        intervals.withColumn(
            "_opens", F.when(continues_period, None).otherwise(F.col(start_col))
        )
        .withColumn("_period", F.max("_opens").over(window))
        .groupBy(*by, "_period")
        .agg(
            F.max(end_col).alias(end_col), *(F.sum(name).alias(name) for name in summed)
        )
        .withColumnRenamed("_period", start_col)
    )

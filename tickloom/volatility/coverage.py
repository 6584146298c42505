"""Completeness of the snapshot feed and freshness of the published standard deviations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MICROSECOND, elapsed, is_aligned, slot
from tickloom.operators.grid import Grid
from tickloom.operators.rolling import RUN_ROWS
from tickloom.volatility.hourly import compute_hourly_mid_windows
from tickloom.volatility.snapshots import (
    SNAPSHOT_KEY,
    SNAPSHOTS,
    select_keyed_snapshots,
    mid_windows,
)

_WEEK_DAYS = 7


def compute_history_coverage(snaps: DataFrame) -> DataFrame:
    """Summarise each security's time range, runs, missing hours, off-hour rows and mid windows."""
    time = F.col("snap_time")
    totals = (
        select_keyed_snapshots(snaps, [])
        .groupBy("security_id")
        .agg(
            F.count("*").alias("snap_count"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.count_if(~is_aligned(time)).alias("off_hour_rows"),
        )
    )
    # Downsampling drops only isolated rows, and never the first row on an hour boundary.
    fills_hour = is_aligned(time) & ~time.eqNullSafe(F.lag(time).over(SNAPSHOTS.window))
    run_stats = (
        mid_windows(snaps)
        .withColumn("fills_hour", fills_hour)
        .groupBy("security_id")
        .agg(
            F.count_if(F.col(RUN_ROWS) > 1).alias("continuing_rows"),
            F.max(RUN_ROWS).alias("longest_run"),
            F.count_if("fills_hour").alias("filled_hours"),
            F.count("mid_mean").alias("mid_windows"),
        )
    )
    expected_hours = slot("last_time", HOUR) - slot(
        F.col("first_time") - F.lit(MICROSECOND), HOUR
    )
    return totals.join(run_stats, "security_id").select(
        "security_id",
        "snap_count",
        "first_time",
        "last_time",
        (F.col("snap_count") - F.col("continuing_rows")).alias("run_count"),
        "longest_run",
        (expected_hours - F.col("filled_hours")).alias("missing_hours"),
        "off_hour_rows",
        "mid_windows",
    )


def compute_staleness(snaps: DataFrame, grid: Grid) -> DataFrame:
    """Return each hourly `mid_stdev`'s window age and freshness: 'fresh', 'carried' or 'none'."""
    age = elapsed("window_end", "snap_time") / (HOUR // MICROSECOND)
    freshness = F.when(age == 0, "fresh").when(age > 0, "carried").otherwise("none")
    return compute_hourly_mid_windows(snaps, grid).select(
        *SNAPSHOT_KEY,
        "window_end",
        age.alias("age_hours"),
        freshness.alias("freshness"),
    )


def estimate_active_securities(snaps: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct security count per day, per trailing week and to date.

    One HyperLogLog sketch is built per day, with a standard error of 0.8% at 14 bits. The longer
    periods merge those sketches over a window with only one row per day.
    """
    # Hash the IDs because the sketch ignores empty strings, which are valid IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("security_id"), precision_bits)
    daily = (
        select_keyed_snapshots(snaps, [])
        .groupBy(F.col("snap_time").cast("date").alias("snap_date"))
        .agg(F.count("*").alias("snap_count"), sketch.alias("sketch"))
    )
    by_day = Window.partitionBy(F.lit(0)).orderBy(F.unix_date("snap_date"))
    sketches = {
        "day_securities": F.col("sketch"),
        "week_securities": F.hll_union_agg("sketch").over(
            by_day.rangeBetween(1 - _WEEK_DAYS, 0)
        ),
        "total_securities": F.hll_union_agg("sketch").over(by_day),
    }
    estimates = [
        F.hll_sketch_estimate(merged).alias(name) for name, merged in sketches.items()
    ]
    return daily.select("snap_date", "snap_count", *estimates)

"""Standard deviations over each security's most recent contiguous hourly snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.grid import Grid, fill_grid
from tickloom.operators.rolling import rolling_moments, with_rolling_moments
from tickloom.operators.skew import Crowding
from tickloom.volatility.snapshots import (
    DEVIATIONS,
    QUOTES,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    WINDOW_ROWS,
    select_keyed_snapshots,
    downsample_snapshots,
    with_mid_windows,
)


def compute_window_deviations(
    history: DataFrame,
    length: int = WINDOW_ROWS,
    end_time: datetime | None = None,
    crowding: Crowding | None = None,
    keep_last: int = 0,
) -> DataFrame:
    """Downsample the snapshots and compute the standard deviations of the windows ending on each.

    `history` may include rows from saved state, which keep their precomputed standard deviations.
    """
    saved_cols = [name for name in DEVIATIONS if name in history.columns]
    downsampled = downsample_snapshots(
        history, [*QUOTES, *saved_cols], end_time, crowding, keep_last
    )
    deviations = [
        F.coalesce(f"{name}_{length}", *([name] if saved_cols else [])).alias(name)
        for name in DEVIATIONS
    ]
    moments = rolling_moments(downsampled, SNAPSHOTS, QUOTES, [length])
    return moments.select("snap_id", *SNAPSHOT_KEY, *QUOTES, *deviations)


def forward_fill_deviations(
    history: DataFrame, length: int = WINDOW_ROWS, crowding: Crowding | None = None
) -> DataFrame:
    """Forward-fill each price's standard deviation over downsampled rows, with no age limit."""
    return compute_window_deviations(history, length, crowding=crowding).withColumns(
        {
            name: F.last(name, ignorenulls=True).over(SNAPSHOTS.so_far)
            for name in DEVIATIONS
        }
    )


def compute_hourly_deviations(
    history: DataFrame,
    grid: Grid,
    length: int = WINDOW_ROWS,
    crowding: Crowding | None = None,
) -> DataFrame:
    """Compute each security's three price standard deviations at every hour of the grid.

    Each value comes from that price's latest window, regardless of age, or is null if there is
    none. Within the grid only hour-aligned snapshots emit values, so a window that ends off the
    hour takes effect at the security's next hour-aligned snapshot. Requires a single shuffle.
    """
    windows = compute_window_deviations(history, length, grid.end, crowding)
    return fill_grid(windows, SNAPSHOTS, DEVIATIONS, grid).drop("observed")


def compute_deviations_at(
    snaps: DataFrame, hour: datetime, length: int = WINDOW_ROWS
) -> DataFrame:
    """Compute each security's three price standard deviations at `hour` from scratch."""
    return compute_hourly_deviations(snaps, Grid(hour, hour), length)


def compute_hourly_mid_windows(
    snaps: DataFrame,
    grid: Grid,
    length: int = WINDOW_ROWS,
    crowding: Crowding | None = None,
) -> DataFrame:
    """Return the hourly `mid_stdev` with its window's end time and first and last snapshot IDs."""
    window_struct = F.struct(
        "mid_stdev",
        F.col("snap_time").alias("window_end"),
        F.lag("snap_id", length - 1).over(SNAPSHOTS.window).alias("first_snap_id"),
        F.col("snap_id").alias("last_snap_id"),
    )
    windows = with_mid_windows(
        downsample_snapshots(snaps, ["mid"], grid.end, crowding), length
    )
    windows = windows.withColumn(
        "window", F.when(F.col("mid_stdev").isNotNull(), window_struct)
    )
    return fill_grid(windows, SNAPSHOTS, ["window"], grid).select(
        *SNAPSHOT_KEY, "window.*"
    )


def compute_snapshot_deviations(
    snaps: DataFrame, length: int = WINDOW_ROWS
) -> DataFrame:
    """Compute the rolling standard deviations at every snapshot, without forward-filling."""
    moments = with_rolling_moments(
        select_keyed_snapshots(snaps), SNAPSHOTS, QUOTES, [length]
    )
    deviations = [F.col(f"{name}_{length}").alias(name) for name in DEVIATIONS]
    return moments.select("snap_id", *SNAPSHOT_KEY, *deviations)

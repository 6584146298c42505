"""Shared definitions, rolling windows and log returns for the price snapshot series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.functions.values import positive_or_null
from tickloom.operators.rolling import is_consecutive, rolling_moments, downsample
from tickloom.operators.series import Series, drop_null_keys
from tickloom.operators.skew import Crowding, detect_skew

SNAPSHOTS = Series(key="security_id", time="snap_time", tiebreak="snap_id")
SNAPSHOT_KEY = ("security_id", "snap_time")
QUOTES = ("bid", "mid", "ask")
DEVIATIONS = tuple(f"{name}_stdev" for name in QUOTES)
WINDOW_ROWS = 20


def select_keyed_snapshots(
    snapshots_df: DataFrame, columns: Sequence[str] = QUOTES
) -> DataFrame:
    """Drop snapshots with a null security or time and select `snap_id`, the key and `columns`."""
    return drop_null_keys(snapshots_df, *SNAPSHOT_KEY).select(
        "snap_id", *SNAPSHOT_KEY, *columns
    )


def downsample_snapshots(
    snapshots_df: DataFrame,
    columns: Sequence[str],
    cutoff_time: datetime | None = None,
    crowding: Crowding | None = None,
    keep_last: int = 0,
) -> DataFrame:
    """Downsample snapshots with non-null keys so per-security windows are safe under skew.

    Snapshots after `cutoff_time` are reduced to one key-only row per security, so every security
    still appears in the output.
    """
    keyed_df = select_keyed_snapshots(snapshots_df, columns)
    time_col = F.col("snap_time")
    if cutoff_time is None:
        return downsample(keyed_df, SNAPSHOTS, crowding, keep_last)
    after_cutoff_groups = keyed_df.where(
        time_col > timestamp_literal(cutoff_time)
    ).groupBy("security_id")
    return downsample(
        keyed_df.where(time_col <= timestamp_literal(cutoff_time)),
        SNAPSHOTS,
        crowding,
        keep_last,
    ).unionByName(
        after_cutoff_groups.agg(F.min(time_col).alias("snap_time")),
        allowMissingColumns=True,
    )


def profile_security_skew(snapshots_df: DataFrame) -> Crowding:
    """Profile key skew in the raw snapshots for reuse across downstream calculations."""
    return detect_skew(select_keyed_snapshots(snapshots_df, []), [SNAPSHOTS.key])


def get_mid_series(snapshots_df: DataFrame) -> DataFrame:
    """Return the downsampled mid price series."""
    return downsample_snapshots(snapshots_df, ["mid"])


def with_mid_windows(downsampled_df: DataFrame, length: int = WINDOW_ROWS) -> DataFrame:
    """Add rolling `mid_mean` and `mid_stdev` to downsampled rows, null for incomplete windows."""
    return rolling_moments(
        downsampled_df, SNAPSHOTS, ["mid"], [length]
    ).withColumnsRenamed(
        {f"mid_mean_{length}": "mid_mean", f"mid_stdev_{length}": "mid_stdev"}
    )


def mid_windows(snapshots_df: DataFrame, length: int = WINDOW_ROWS) -> DataFrame:
    """Return the downsampled mid prices with their rolling mean and standard deviation."""
    return with_mid_windows(get_mid_series(snapshots_df), length)


def with_log_returns(downsampled_df: DataFrame) -> DataFrame:
    """Add `log_return` to downsampled rows.

    The return is null unless the current and previous hour's mids are both valid positive prices.
    """
    mid = positive_or_null("mid")
    log_return = F.log(mid / F.lag(mid).over(SNAPSHOTS.window))
    return downsampled_df.withColumn(
        "log_return", F.when(is_consecutive(SNAPSHOTS), log_return)
    )


def compute_log_returns(snapshots_df: DataFrame) -> DataFrame:
    """Return snapshots with a non-null `log_return`, at most one per security and clock hour."""
    return drop_null_keys(with_log_returns(get_mid_series(snapshots_df)), "log_return")


def build_return_histories(snapshots_df: DataFrame) -> DataFrame:
    """Collect each security's log returns into a time-ordered `history` array.

    With at most one return per hour, array size is bounded by the time span, not by feed volume.
    """
    entry = F.struct("snap_time", "log_return")
    history = F.sort_array(F.collect_list(entry)).alias("history")
    return compute_log_returns(snapshots_df).groupBy("security_id").agg(history)

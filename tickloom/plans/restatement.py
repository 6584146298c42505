"""Restate published hourly mid-price standard deviations after corrections and late snapshots.

Only the rows of affected securities are replaced, regardless of how many are affected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrival import is_late
from tickloom.operators.grid import Grid, expand_to_grid
from tickloom.operators.lookup import lookup_join, prune_unmatched
from tickloom.sources.scratch import materialize
from tickloom.sources.store import RESULTS, TableStore
from tickloom.volatility.corrections import apply_corrections, get_latest_corrections
from tickloom.volatility.hourly import compute_hourly_mid_windows
from tickloom.volatility.snapshots import SNAPSHOT_KEY, profile_security_skew


def publish_mid_deviations(store: TableStore, snaps: DataFrame, hours: Grid) -> None:
    """Publish mid-price standard deviations with their window bounds, skipping published ranges."""
    published_ranges = store.notes.get("published_ranges", [])
    range_key = f"{hours.start.isoformat()}/{hours.end.isoformat()}"
    if range_key not in published_ranges:
        with store.commit(published_ranges=[*published_ranges, range_key]) as commit:
            hourly = compute_hourly_mid_windows(snaps, hours)
            commit.upsert(
                RESULTS, hourly, SNAPSHOT_KEY, by_day="snap_time", days=hours.days
            )


def restate_corrected(
    store: TableStore, snaps: DataFrame, corrections: DataFrame, hours: Grid
) -> DataFrame:
    """Restate every hour of every corrected security and return the old and new values."""
    latest_corrections = materialize(get_latest_corrections(corrections), "corrections")
    securities = latest_corrections.select("security_id").distinct()
    corrected = apply_corrections(
        prune_unmatched(snaps, securities, ["security_id"]), latest_corrections
    )
    hourly = compute_hourly_mid_windows(
        corrected, hours, crowding=profile_security_skew(snaps)
    )
    # A security whose snapshots were all deleted still needs its old values cleared.
    security_hours = expand_to_grid(securities, "snap_time", hours)
    restated = security_hours.join(hourly, list(SNAPSHOT_KEY), "left")
    return _upsert_and_compare(store, restated, hours).drop("same_window")


def reprocess_late_snapshots(
    store: TableStore, snaps: DataFrame, hours: Grid
) -> DataFrame:
    """Recompute securities with late snapshots and return the hours whose window changed.

    `snaps` must contain all snapshots, both on-time and late.
    """
    securities = snaps.where(is_late("snap_time")).select("security_id").distinct()
    securities = materialize(securities, "securities")
    affected_snaps = lookup_join(snaps, securities, ["security_id"], "left_semi")
    recomputed = compute_hourly_mid_windows(
        affected_snaps, hours, crowding=profile_security_skew(snaps)
    )
    return (
        _upsert_and_compare(store, recomputed, hours)
        .where(~F.col("same_window"))
        .drop("same_window")
    )


def _upsert_and_compare(
    store: TableStore, updates: DataFrame, hours: Grid
) -> DataFrame:
    """Upsert the updates and return the old and new values for each row."""
    old = store.read(RESULTS, hours.days).alias("old")
    new = materialize(updates, "restated").alias("new")
    with store.commit() as commit:
        commit.upsert(RESULTS, new, SNAPSHOT_KEY, by_day="snap_time", days=hours.days)
    # A window's snapshots are contiguous, so the first and last snapshot ids identify it.
    old_bounds, new_bounds = (
        F.array(df["first_snap_id"], df["last_snap_id"]) for df in (old, new)
    )
    return new.join(old, list(SNAPSHOT_KEY), "left").select(
        *SNAPSHOT_KEY,
        old["mid_stdev"].alias("old_mid_stdev"),
        new["mid_stdev"].alias("new_mid_stdev"),
        (old_bounds == new_bounds).alias("same_window"),
    )

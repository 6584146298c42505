"""Save the rolling state at a cutoff and resume the hourly standard deviations from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.operators.grid import Grid
from tickloom.operators.skew import Crowding
from tickloom.sources.readers import get_date_column
from tickloom.sources.scratch import materialize
from tickloom.sources.store import RESULTS, Commit, TableStore
from tickloom.volatility.hourly import compute_hourly_deviations
from tickloom.volatility.snapshots import (
    SNAPSHOT_KEY,
    WINDOW_ROWS,
    profile_security_skew,
    select_keyed_snapshots,
)
from tickloom.volatility.state import build_rolling_state


def save_state(
    store: TableStore,
    snaps: DataFrame,
    cutoff: datetime,
    window_size: int = WINDOW_ROWS,
) -> None:
    """Save the rolling state of the snapshots before `cutoff`, preserving other cutoffs' states."""
    with store.commit() as commit:
        _write_state(commit, snaps, cutoff, window_size, profile_security_skew(snaps))


def read_state(
    store: TableStore, cutoff: datetime, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Read the state saved for the given cutoff and window size."""
    table_name = _state_table_name(cutoff, window_size)
    if table_name not in store:
        raise LookupError(
            f"{store.folder} has no state for {window_size} rows at {cutoff}"
        )
    return store.read(table_name).drop("cutoff")


def resume_deviations(
    store: TableStore, snaps: DataFrame, hours: Grid, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Compute, upsert and return a range's standard deviations from the state saved at its start.

    The source is read once, and if it is partitioned by `snap_date`, earlier partitions are
    pruned. The state for the hour after the range is saved as well.
    """
    recent_snaps = snaps.where(
        get_date_column(snaps, "snap_time") >= hours.start.date()
    )
    new_snaps = materialize(
        select_keyed_snapshots(recent_snaps).where(
            F.col("snap_time") >= timestamp_literal(hours.start)
        ),
        "newer",
    )
    history = read_state(store, hours.start, window_size).unionByName(
        new_snaps, allowMissingColumns=True
    )
    skew_profile = profile_security_skew(new_snaps)
    with store.commit() as commit:
        hourly = compute_hourly_deviations(history, hours, window_size, skew_profile)
        commit.upsert(
            RESULTS, hourly, SNAPSHOT_KEY, by_day="snap_time", days=hours.days
        )
        _write_state(commit, history, hours.end + hours.step, window_size, skew_profile)
    return store.read(RESULTS, hours.days).where(hours.contains("snap_time"))


def _write_state(
    commit: Commit,
    history: DataFrame,
    cutoff: datetime,
    window_size: int,
    skew_profile: Crowding,
) -> None:
    state = build_rolling_state(
        history.where(F.col("snap_time") < timestamp_literal(cutoff)),
        window_size,
        skew_profile,
    )
    commit.replace(
        _state_table_name(cutoff, window_size),
        state.withColumn("cutoff", timestamp_literal(cutoff)),
    )


def _state_table_name(cutoff: datetime, window_size: int) -> str:
    return f"state_{window_size}_{cutoff:%Y%m%dT%H%M%S%f}"

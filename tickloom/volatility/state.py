"""Minimal per-security state for computing rolling standard deviations incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.values import finite_or_null
from tickloom.operators.skew import Crowding
from tickloom.volatility.hourly import compute_window_deviations
from tickloom.volatility.snapshots import (
    DEVIATIONS,
    QUOTES,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    WINDOW_ROWS,
)


def build_rolling_state(
    history_df: DataFrame,
    length: int = WINDOW_ROWS,
    skew_profile: Crowding | None = None,
) -> DataFrame:
    """Return each security's last `length - 1` snapshots with its latest standard deviations.

    Future windows cannot look back past these snapshots, so the state unioned with later
    snapshots can replace the full history here and in `compute_hourly_deviations`.
    """
    deviations_df = compute_window_deviations(
        history_df, length, crowding=skew_profile, keep_last=length - 1
    )
    unbounded_window = SNAPSHOTS.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_recent = F.lead("snap_time", length - 1).over(SNAPSHOTS.window).isNull()
    return (
        deviations_df.select(
            "snap_id",
            *SNAPSHOT_KEY,
            *(finite_or_null(name).alias(name) for name in QUOTES),
            *(
                F.last(name, ignorenulls=True).over(unbounded_window).alias(name)
                for name in DEVIATIONS
            ),
            is_recent.alias("is_recent"),
        )
        .where("is_recent")
        .drop("is_recent")
    )


def get_current_deviations(state_df: DataFrame) -> DataFrame:
    """Return one row per security in the state, with its bid, mid and ask standard deviations."""
    return state_df.select("security_id", *DEVIATIONS).distinct()

"""Archive old snapshots, keeping live those needed for deviations from a cutoff onward."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.functions.values import holds, nan_to_null
from tickloom.operators.lookup import lookup_join, anti_join_by_keys
from tickloom.operators.series import keys_not_null
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.store import Commit, TableStore, collect_distinct_days
from tickloom.volatility.hourly import compute_window_deviations
from tickloom.volatility.snapshots import (
    DEVIATIONS,
    QUOTES,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    WINDOW_ROWS,
)


@dataclass(frozen=True)
class SnapshotArchive:
    """A live table and an archive table in one store.

    Both tables and the cutoff are committed atomically, so every snapshot is in exactly one table
    even if a run is interrupted.
    """

    store: TableStore
    length: int = WINDOW_ROWS
    live: str = "live"
    archive: str = "archive"

    @property
    def cutoff(self) -> datetime:
        """The time from which all deviations can be computed from the live table alone."""
        return self.store.noted_time("cutoff") or datetime.min

    def add(self, snapshots: DataFrame) -> None:
        """Append snapshots to the live table, skipping IDs in either table and storing NaN as null.

        A late snapshot from before the cutoff may complete or invalidate any older window, so its
        security's archived rows are restored to the live table until the next `archive_before`.
        """
        snapshots = snapshots.withColumns({name: nan_to_null(name) for name in QUOTES})
        with scratch_scope(), self.store.commit() as commit:
            if self.live not in commit:
                commit.append(self.archive, snapshots.limit(0), "snap_time")
            else:
                snapshots = anti_join_by_keys(snapshots, self.tiers(), ["snap_id"])
                late_rows = snapshots.where(
                    F.col("snap_time") < timestamp_literal(self.cutoff)
                )
                affected_ids = late_rows.select(
                    "security_id", F.lit(True).alias("_moves")
                ).distinct()
                if not (
                    affected_ids := materialize(affected_ids, "disturbed")
                ).isEmpty():
                    archived = lookup_join(
                        commit.read(self.archive), affected_ids, ["security_id"]
                    )
                    _move_rows(commit, archived, self.archive, self.live)
            commit.append(self.live, snapshots, "snap_time")

    def archive_before(self, cutoff: datetime) -> None:
        """Archive rows with a null key and rows not needed for deviations from the cutoff onward.

        Only day partitions that lose rows are rewritten, so repeating a cutoff is idempotent.
        """
        if cutoff < self.cutoff:
            raise ValueError(
                f"{self.store.folder} is already archived up to {self.cutoff}"
            )
        self.store.require_unchanged(length=self.length)
        live = self.store.read(self.live)
        with scratch_scope(), self.store.commit(cutoff=cutoff.isoformat()) as commit:
            boundaries = materialize(
                find_retention_boundaries(live, cutoff, self.length), "first-needed"
            )
            is_expired = F.struct("snap_time", "snap_id") < F.col("_first")
            df = lookup_join(
                live, boundaries.toDF("security_id", "_first"), ["security_id"]
            )
            df = df.withColumn(
                "_moves", is_expired | ~keys_not_null(*SNAPSHOT_KEY)
            ).drop("_first")
            _move_rows(commit, df, self.live, self.archive)

    def read_live(self, start: datetime) -> DataFrame:
        """Read live snapshots for deviations from `start` onward. Raise if before the cutoff."""
        if start < self.cutoff:
            raise ValueError(
                f"Hours before {self.cutoff} need the archive of {self.store.folder}"
            )
        self.store.require_unchanged(length=self.length)
        return self.store.read(self.live)

    def tiers(self) -> DataFrame:
        """Return all snapshots with a `tier` column set to 'live' or 'archive'."""
        live = self.store.read(self.live).withColumn("tier", F.lit("live"))
        archived = self.store.read(self.archive).withColumn("tier", F.lit("archive"))
        return live.unionByName(archived, allowMissingColumns=True)


def find_retention_boundaries(
    snapshots: DataFrame, cutoff: datetime, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Return the time and ID of the `first` row to retain for each security with pre-cutoff rows.

    A security retains its last `window_size - 1` such rows, which may start a later window, and
    the latest window for each price, whose deviation is forward-filled regardless of its age.
    """
    before_cutoff = snapshots.where(F.col("snap_time") < timestamp_literal(cutoff))
    df = compute_window_deviations(
        before_cutoff, window_size, keep_last=window_size - 1
    )
    sort_key = F.struct("snap_time", "snap_id")
    window_start = F.lag(sort_key, window_size - 1).over(SNAPSHOTS.window)
    is_recent = F.lead("snap_time", window_size - 1).over(SNAPSHOTS.window).isNull()
    df = df.withColumns({"start": window_start, "recent": F.when(is_recent, sort_key)})
    latest_starts = (
        F.max(F.when(F.col(name).isNotNull(), F.col("start"))) for name in DEVIATIONS
    )
    return df.groupBy("security_id").agg(
        F.least(F.min("recent"), *latest_starts).alias("first")
    )


def _move_rows(commit: Commit, df: DataFrame, source: str, target: str) -> None:
    """Move the rows flagged by `_moves` from the source table to the target table."""
    should_move = holds(F.col("_moves"))
    if days := collect_distinct_days(df.where(should_move), "snap_time"):
        day = F.col("snap_time").cast("date")
        in_affected_day = day.isin(days) | (day.isNull() & F.lit(None in days))
        commit.append(target, df.where(should_move).drop("_moves"), "snap_time", days)
        commit.replace(
            source,
            df.where(in_affected_day & ~should_move).drop("_moves"),
            "snap_time",
            days,
        )

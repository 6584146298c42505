"""Hourly standard deviations computed from a live snapshot stream."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import floor_datetime, timestamp_literal
from tickloom.functions.values import holds
from tickloom.operators.grid import Grid, expand_to_grid, fill_grid
from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.store import QUARANTINE, RESULTS, Commit, StoreView
from tickloom.streaming.clock import (
    advance_watermark,
    is_out_of_order,
    quarantine_reason,
)
from tickloom.streaming.job import StreamingJob, excerpt
from tickloom.volatility.hourly import (
    forward_fill_deviations,
    compute_hourly_deviations,
)
from tickloom.volatility.snapshots import (
    DEVIATIONS,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    WINDOW_ROWS,
    select_keyed_snapshots,
)
from tickloom.volatility.state import build_rolling_state

_STATE = "state"
_PENDING = "waiting"


class StreamingDeviations(StreamingJob):
    """Writes one row per security and hour in a range, once the watermark passes that hour.

    Inactive securities continue to get rows, and new ones are backfilled with nulls for earlier
    hours. On-time rows from out-of-order files are quarantined until a repair or end of input.

    Between batches, the job persists a rolling state and a buffer of subsequent snapshots. Both are
    tables, so it reuses the batch operators, including their handling of skewed securities. Each
    batch only appends its own rows to the buffer. The buffer is compacted into the state once that
    frees at least as many rows as it rewrites, so it never grows much larger than the state.
    """

    feeds = ("price_snaps",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours: Grid,
        length: int = WINDOW_ROWS,
        **options: Any,
    ) -> None:
        super().__init__(spark, folder, **options)
        self.store.require_unchanged(
            start=str(hours.start), end=str(hours.end), length=length
        )
        self.hours = hours
        self.length = length

    def repair(self, snapshots: DataFrame) -> DataFrame:
        """Reprocess quarantined rows and return the result. The query must be stopped.

        Published hours and state for the affected securities are recomputed from `snapshots`, the
        full feed to date. Rows for hours the stream has not yet reached remain quarantined.
        """
        cutoff = datetime.max if self.has_ended else _get_cutoff(self.store)
        is_before_cutoff = holds(F.col("snap_time") < timestamp_literal(cutoff))
        quarantined = self.store.read(QUARANTINE)
        with scratch_scope(), self.store.commit() as commit:
            past_snapshots = snapshots.where(is_before_cutoff)
            history = self._revise(
                commit,
                quarantined.where(is_before_cutoff),
                past_snapshots,
                quarantined.where(~is_before_cutoff),
                cutoff,
            )
            if not self.has_ended:
                affected_ids = history.select("security_id").distinct()
                buffered = commit.read(_PENDING)
                unaffected = _read_history(commit, buffered, cutoff).join(
                    affected_ids, "security_id", "left_anti"
                )
                history = history.unionByName(unaffected, allowMissingColumns=True)
                self._fold(commit, history, buffered.where(~is_before_cutoff))
        return self.result()

    def _plan(self, snapshots: DataFrame) -> DataFrame:
        return snapshots

    def _absorb(self, commit: Commit, batch: DataFrame) -> None:
        cutoff = _get_cutoff(commit)
        reason = quarantine_reason("snap_time", cutoff)
        last_arrival, rejected_count = batch.agg(
            F.max("received_at"), F.count(reason)
        ).first()
        if rejected_count or QUARANTINE not in commit:
            commit.append(
                QUARANTINE, batch.withColumn("problem", reason).dropna(subset="problem")
            )
        accepted = select_keyed_snapshots(batch.where(reason.isNull()))

        next_cutoff = floor_datetime(
            advance_watermark(cutoff, last_arrival, self.slack)
        )
        if next_cutoff > cutoff:
            buffered = commit.with_stored(_PENDING, accepted)
            history = _read_history(commit, buffered, next_cutoff)
            self._publish(commit, history, cutoff, next_cutoff)
            commit.notes["cutoff"] = next_cutoff.isoformat()
            is_finalized = F.col("snap_time") < timestamp_literal(next_cutoff)
            finalized_count, pending_count = buffered.agg(
                F.count_if(is_finalized), F.count_if(~is_finalized)
            ).first()
            if finalized_count > pending_count + commit.notes.get("state_rows", 0):
                self._fold(commit, history, buffered.where(~is_finalized))
                return
        commit.append(_PENDING, accepted)

    def _fold(self, commit: Commit, history: DataFrame, pending: DataFrame) -> None:
        """Rebuild the rolling state from `history` and overwrite the buffer with `pending`."""
        commit.replace(_STATE, build_rolling_state(history, self.length))
        commit.replace(_PENDING, pending)
        commit.notes["state_rows"] = commit.read(_STATE).count()

    def _flush(self, commit: Commit, snapshots: DataFrame) -> None:
        history = commit.with_stored(_STATE, commit.read(_PENDING))
        self._publish(commit, history, _get_cutoff(commit), datetime.max)
        quarantined = commit.read(QUARANTINE)
        if not (out_of_order := quarantined.where(is_out_of_order())).isEmpty():
            self._revise(
                commit,
                out_of_order,
                snapshots,
                quarantined.where(~is_out_of_order()),
                datetime.max,
            )

    def _revise(
        self,
        commit: Commit,
        released: DataFrame,
        snapshots: DataFrame,
        remaining: DataFrame,
        cutoff: datetime,
    ) -> DataFrame:
        """Release rows from quarantine, recompute their securities, and return their history."""
        affected_ids = materialize(
            released.select("security_id").distinct(), "securities"
        )
        history = excerpt(
            snapshots, lambda df: lookup_join(df, affected_ids, ["security_id"], "semi")
        )
        history = lookup_join(
            select_keyed_snapshots(history),
            remaining.select("snap_id"),
            ["snap_id"],
            "left_anti",
        )
        if published_hours := self.hours.between(datetime.min, cutoff):
            hourly = compute_hourly_deviations(history, published_hours, self.length)
            commit.upsert(
                RESULTS, hourly, SNAPSHOT_KEY, "snap_time", published_hours.days
            )
        commit.replace(QUARANTINE, remaining)
        return history

    def _publish(
        self,
        commit: Commit,
        history: DataFrame,
        cutoff: datetime,
        next_cutoff: datetime,
    ) -> None:
        """Write the hours between two cutoffs, and backfill earlier hours for new securities."""
        published_hours = self.hours.between(datetime.min, cutoff)
        new_hours = self.hours.between(cutoff, next_cutoff)
        if new_hours:
            if published_hours:
                hourly = self._continue(commit, history, published_hours, new_hours)
            else:
                hourly = compute_hourly_deviations(history, new_hours, self.length)
            commit.append(RESULTS, hourly, "snap_time", new_hours.days)
        first_seen = history.groupBy("security_id").agg(
            F.min("snap_time").alias("first_time")
        )
        new_securities = first_seen.where(
            F.col("first_time") >= timestamp_literal(cutoff)
        ).select("security_id")
        if published_hours and not new_securities.isEmpty():
            null_rows = expand_to_grid(
                new_securities, "snap_time", published_hours
            ).withColumns({name: F.lit(None).cast("double") for name in DEVIATIONS})
            commit.append(RESULTS, null_rows, "snap_time", published_hours.days)

    def _continue(
        self, commit: Commit, history: DataFrame, published_hours: Grid, new_hours: Grid
    ) -> DataFrame:
        """Forward-fill from the last published values; the state may hold newer, unpublished ones."""
        snap_time = F.col("snap_time")
        last_published = commit.read(RESULTS, [published_hours.end.date()]).where(
            snap_time == timestamp_literal(published_hours.end)
        )
        new_deviations = forward_fill_deviations(history, self.length).where(
            snap_time >= timestamp_literal(new_hours.start)
        )
        combined = new_deviations.unionByName(last_published, allowMissingColumns=True)
        return fill_grid(combined, SNAPSHOTS, DEVIATIONS, new_hours).drop("observed")


def _read_history(store: StoreView, buffered: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the state and buffered rows that represent all on-time snapshots before `cutoff`."""
    return store.with_stored(
        _STATE, buffered.where(F.col("snap_time") < timestamp_literal(cutoff))
    )


def _get_cutoff(store: StoreView) -> datetime:
    """Return the hour-aligned watermark. All earlier hours are complete and published."""
    return store.noted_time("cutoff") or datetime.min

"""Production schedule that publishes deviations hourly from the snapshots received so far."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrival import GRACE_PERIOD
from tickloom.functions.times import DAY, timestamp_literal
from tickloom.operators.grid import Grid
from tickloom.operators.lookup import lookup_join, prune_unmatched
from tickloom.sources.readers import get_date_column
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.store import RESULTS, TableStore
from tickloom.volatility.snapshots import (
    DEVIATIONS,
    QUOTES,
    SNAPSHOT_KEY,
    WINDOW_ROWS,
    profile_security_skew,
    select_keyed_snapshots,
    downsample_snapshots,
)
from tickloom.volatility.state import get_current_deviations, build_rolling_state

# Table of snapshots received for the open days, including those with a future `snap_time`.
_OPEN = "open"
# Table of rolling state built from all earlier snapshots.
_SETTLED = "settled"
_COLUMNS = (*QUOTES, "received_at")


@dataclass(frozen=True)
class HourlyScheduler:
    """Incremental hourly runs that resume from persisted state.

    Each run sees the snapshots up to its hour that arrived by the end of the grace period. Its
    results, state and hour are committed atomically, and published hours are never revised.

    The most recent days stay open: their snapshots are retained in full, so late arrivals are
    simply appended. If the source is partitioned by `received_date`, a run reads older files only
    when it receives a snapshot from before the open days.
    """

    store: TableStore
    length: int = WINDOW_ROWS
    grace: timedelta = GRACE_PERIOD
    open_days: int = 2
    """Number of days before the run date that stay open. Affects cost only, never results."""

    @property
    def last_hour(self) -> datetime | None:
        """The last completed hour."""
        return self.store.noted_time("last_hour")

    def publish(self, snapshots: DataFrame, hours: Grid) -> DataFrame:
        """Process the `hours` after the last completed hour and return the results table."""
        if self.open_days < 0:
            raise ValueError("The number of open days cannot be negative")
        self.store.require_unchanged(
            length=self.length,
            grace=self.grace.total_seconds(),
            open_days=self.open_days,
        )
        if _SETTLED not in self.store and (pending := self._due(hours)):
            self._run(
                pending[0],
                select_keyed_snapshots(snapshots.where(self._has_arrived(pending[0]))),
                settle=True,
            )
        if pending := self._due(hours):
            with scratch_scope():
                self._continue(pending, snapshots)
        return self.store.read(RESULTS)

    def _due(self, hours: Grid) -> list[datetime]:
        return [
            hour
            for hour in hours.times
            if self.last_hour is None or hour > self.last_hour
        ]

    def _has_arrived(self, hour: datetime) -> Column:
        return F.col("received_at") <= timestamp_literal(hour + self.grace)

    def _is_settled(self, hour: datetime) -> Column:
        return F.col("snap_time") < timestamp_literal(
            datetime.combine(hour, time.min) - self.open_days * DAY
        )

    def _continue(self, pending: list[datetime], snapshots: DataFrame) -> None:
        arrivals = self._arrivals_until(pending[-1], snapshots)
        histories = self._disturbed_histories(pending[-1], arrivals, snapshots)
        for hour in pending:
            batch = arrivals.where(
                self._has_arrived(hour) & ~self._has_arrived(self.last_hour)
            )
            if settle := histories is not None or hour.date() > self.last_hour.date():
                batch = batch.unionByName(
                    self._settled_past(histories), allowMissingColumns=True
                )
            self._run(hour, batch, settle)

    def _arrivals_until(self, final_hour: datetime, snapshots: DataFrame) -> DataFrame:
        """Materialize the snapshots received since the last run, once for all pending runs."""
        date_bounds = (
            (hour + self.grace).date() for hour in (self.last_hour, final_hour)
        )
        recent = select_keyed_snapshots(
            snapshots.where(
                get_date_column(snapshots, "received_at").between(*date_bounds)
            ),
            _COLUMNS,
        )
        arrivals = recent.where(
            self._has_arrived(final_hour) & ~self._has_arrived(self.last_hour)
        )
        return materialize(arrivals, "arrivals")

    def _disturbed_histories(
        self, final_hour: datetime, arrivals: DataFrame, snapshots: DataFrame
    ) -> DataFrame | None:
        """Return histories of securities with a late snapshot from before the open days, or None.

        Such a snapshot may complete or invalidate any old window, which cannot be determined from
        the bounded state.
        """
        is_late = F.col("received_at") - F.col("snap_time") > F.lit(
            self.open_days * DAY
        )
        affected_ids = _distinct_securities(
            arrivals.where(is_late & self._is_settled(final_hour))
        )
        if affected_ids.isEmpty():
            return None
        settled = snapshots.where(
            self._has_arrived(self.last_hour) & self._is_settled(final_hour)
        )
        settled = prune_unmatched(settled, affected_ids, ["security_id"])
        settled = downsample_snapshots(
            settled, _COLUMNS, crowding=profile_security_skew(snapshots)
        )
        histories = lookup_join(
            settled.unionByName(arrivals), affected_ids, ["security_id"], "left_semi"
        )
        return materialize(histories, "histories")

    def _settled_past(self, histories: DataFrame | None) -> DataFrame:
        """Return the settled state, substituting source snapshots for securities in `histories`."""
        state = self.store.read(_SETTLED)
        if histories is None:
            return state
        hour = self.last_hour
        replayed = histories.where(self._has_arrived(hour) & self._is_settled(hour))
        unaffected = state.join(
            _distinct_securities(histories), "security_id", "left_anti"
        )
        return unaffected.unionByName(replayed, allowMissingColumns=True)

    def _run(self, hour: datetime, batch: DataFrame, settle: bool) -> None:
        """Ingest a batch and publish one hour.

        If `settle` is true, the batch must include the settled history.
        """
        with scratch_scope(), self.store.commit(last_hour=hour.isoformat()) as commit:
            if settle:
                batch, is_settled = commit.with_stored(_OPEN, batch), self._is_settled(
                    hour
                )
                commit.replace(
                    _SETTLED, build_rolling_state(batch.where(is_settled), self.length)
                )
                commit.replace(_OPEN, select_keyed_snapshots(batch.where(~is_settled)))
            else:
                commit.append(_OPEN, select_keyed_snapshots(batch))
            recent = commit.read(_OPEN).where(
                F.col("snap_time") <= timestamp_literal(hour)
            )
            state = build_rolling_state(
                commit.with_stored(_SETTLED, recent), self.length
            )
            deviations = get_current_deviations(state).select(
                "security_id", timestamp_literal(hour).alias("snap_time"), *DEVIATIONS
            )
            deviations = materialize(deviations, "hour")
            commit.upsert(
                RESULTS,
                deviations,
                SNAPSHOT_KEY,
                by_day="snap_time",
                days=[hour.date()],
            )


def _distinct_securities(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("security_id").distinct()

"""Alerts for gaps in a security's hourly feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.arrival import is_late
from tickloom.functions.times import HOUR, MICROSECOND, elapsed, timestamp_literal
from tickloom.operators.lookup import lookup_join
from tickloom.operators.periods import summarise_activity, merge_intervals
from tickloom.operators.series import drop_null_keys
from tickloom.sources.scratch import materialize
from tickloom.sources.store import RESULTS, Commit
from tickloom.streaming.job import StreamingJob
from tickloom.streaming.revisions import UpsertTable
from tickloom.volatility.snapshots import SNAPSHOT_KEY

_PERIODS = UpsertTable("periods", "security_id", "resumed_at")
_ALERTS = UpsertTable(RESULTS, "security_id", "resumed_at")


class GapAlerts(StreamingJob):
    """Maintains one alert per security and `last_seen` time for every gap longer than an hour.

    An alert opens as soon as rows from other securities show that the hour has passed, and its
    `resumed_at` is set when the feed resumes. An on-time row inside a gap retracts or splits it.

    Each security's activity periods are partitioned by the day on which the following gap ended.
    A batch can only affect gaps that end after its earliest row, and only for securities in the
    batch or those that have just become inactive. Only changed rows are written, and the result
    is independent of file order.

    An open alert's duration grows with every batch, so `silent_micros` is stored as null until the
    input ends, and `result` computes it up to the latest event time.
    """

    feeds = ("price_snaps",)

    def result(self) -> DataFrame:
        return _with_gap_duration(super().result(), self.store.noted_time("now"))

    def _plan(self, snapshots: DataFrame) -> DataFrame:
        return (
            drop_null_keys(snapshots, *SNAPSHOT_KEY)
            .where(~is_late("snap_time"))
            .select(*SNAPSHOT_KEY)
        )

    def _absorb(self, commit: Commit, batch: DataFrame) -> None:
        min_time, max_time = batch.agg(F.min("snap_time"), F.max("snap_time")).first()
        previous_as_of = commit.noted_time("now") or datetime.min
        as_of = max(previous_as_of, max_time or previous_as_of)
        commit.notes["now"] = as_of.isoformat()
        new_activity = summarise_activity(batch, ["security_id"], "snap_time", HOUR)
        if RESULTS not in commit:
            _PERIODS.add(commit, _build_activity_periods(new_activity))
            _ALERTS.add(commit, _build_alerts(commit.read(_PERIODS.name), as_of))
        elif min_time is not None:
            newly_inactive = commit.read(_PERIODS.name, [None]).where(
                _is_gap(as_of) & ~_is_gap(previous_as_of)
            )
            affected_ids = newly_inactive.select("security_id").union(
                batch.select("security_id")
            )
            affected_ids = materialize(affected_ids.distinct(), "concerned")

            def read_affected(table: UpsertTable) -> DataFrame:
                recent = table.since(commit, min_time)
                return lookup_join(recent, affected_ids, ["security_id"], "left_semi")

            stored_periods = read_affected(_PERIODS)
            _PERIODS.exchange(
                commit,
                stored_periods,
                _build_activity_periods(
                    new_activity.union(stored_periods.select(new_activity.columns))
                ),
            )
            _ALERTS.exchange(
                commit,
                read_affected(_ALERTS),
                _build_alerts(read_affected(_PERIODS), as_of),
            )

    def _flush(self, commit: Commit, snapshots: DataFrame) -> None:
        open_alerts = _with_gap_duration(
            commit.read(RESULTS, [None]), commit.noted_time("now")
        )
        commit.replace(RESULTS, open_alerts, by_day="resumed_at", days=[None])


def _build_activity_periods(activity: DataFrame) -> DataFrame:
    periods = merge_intervals(activity, ["security_id"], "first", "last", HOUR)
    window = Window.partitionBy("security_id").orderBy("first")
    return periods.withColumn("resumed_at", F.lead("first").over(window))


def _is_gap(as_of: datetime) -> Column:
    return (
        elapsed("last", F.coalesce("resumed_at", timestamp_literal(as_of)))
        > HOUR // MICROSECOND
    )


def _build_alerts(periods: DataFrame, as_of: datetime) -> DataFrame:
    return periods.where(_is_gap(as_of)).select(
        "security_id",
        F.col("last").alias("last_seen"),
        "resumed_at",
        elapsed("last", "resumed_at").alias("silent_micros"),
    )


def _with_gap_duration(alerts: DataFrame, as_of: datetime) -> DataFrame:
    gap_end = F.coalesce("resumed_at", timestamp_literal(as_of))
    return alerts.withColumn("silent_micros", elapsed("last_seen", gap_end))

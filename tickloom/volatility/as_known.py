"""Point-in-time mid standard deviations, using only the snapshots received by each request time.

A late snapshot can complete or invalidate a window, so each request sees a different history.
Rather than replaying each history:

1. Find the window cores. A core is the interior of a window, and each of its snapshots is the only
   one in its clock hour. It therefore consists of first arrivals, and is valid until a second
   snapshot arrives for one of its hours.
2. Combine each core with the nearest known snapshot on either side. This yields every window
   version exactly once, with its validity interval in arrival time.
3. For each request, look up the latest window that was valid at request time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, timestamp_literal, slot
from tickloom.functions.values import finite_or_null
from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordered import OrderedGroups, previous, running_max, running_min
from tickloom.operators.periods import merge_intervals
from tickloom.operators.rolling import is_consecutive, run_start
from tickloom.operators.series import (
    Series,
    keys_not_null,
    top_n_per_group,
    drop_null_keys,
)
from tickloom.operators.skew import Crowding
from tickloom.sources.scratch import materialize
from tickloom.volatility.requests import filter_requested_snapshots
from tickloom.volatility.snapshots import (
    WINDOW_ROWS,
    profile_security_skew,
    select_keyed_snapshots,
)

# Fan-out of the two-level search index: hours per fine block, and fine blocks per coarse block.
_FAN_OUT = 32
_BLOCK = _FAN_OUT * HOUR
_NODE_KEY = ["security_id", "parent"]
_HOUR_KEY = ["security_id", "hour"]


def compute_point_in_time_mid_deviations(
    requests: DataFrame, snaps: DataFrame, length: int = WINDOW_ROWS
) -> DataFrame:
    """Return each request's `window_end`, `snap_ids` and `mid_stdev` as of its `asked_at`."""
    if length < 3:
        raise ValueError("A window needs at least three rows to be traced through time")
    keyed_snaps = select_keyed_snapshots(
        filter_requested_snapshots(snaps, requests), ["mid", "received_at"]
    ).withColumns({"mid": finite_or_null("mid"), "hour": slot("snap_time", HOUR)})
    first_arrivals = _get_first_arrivals(
        keyed_snaps, length - 2, profile_security_skew(snaps)
    )
    first_arrivals = materialize(first_arrivals, "first-arrivals")
    windows = _build_window_versions(keyed_snaps, first_arrivals, length)
    distinct_requests = requests.select(
        "request_id", "security_id", "wanted_time", "asked_at"
    ).distinct()
    matches = _find_latest_valid_windows(
        drop_null_keys(distinct_requests, "security_id", "wanted_time"), windows
    )
    results = _compute_window_details(matches, first_arrivals, length)
    return distinct_requests.select("request_id").join(results, "request_id", "left")


def _quote_struct() -> Column:
    return F.struct("snap_time", "snap_id", "mid")


def _get_first_arrivals(
    snaps: DataFrame, core_length: int, skew: Crowding
) -> DataFrame:
    """Return the first snapshot received per security and hour, with any `core` ending on it."""
    arrival_order = ["received_at", "snap_id"]
    if skew:
        unskewed, skewed = skew.split(snaps, ["security_id"])
        snaps = unskewed.unionByName(
            top_n_per_group(skewed, _HOUR_KEY, arrival_order, 2)
        )
    arrival_window = Window.partitionBy("security_id").orderBy("hour", *arrival_order)
    has_conflict = F.lead("hour").over(arrival_window) == F.col("hour")
    first_arrivals = snaps.withColumns(
        {
            "is_first": ~F.lag("hour").over(arrival_window).eqNullSafe(F.col("hour")),
            "rivalled_at": F.when(
                has_conflict, F.lead("received_at").over(arrival_window)
            ),
        }
    ).where("is_first")

    series = Series("security_id", "snap_time")
    core_frame = series.window.rowsBetween(1 - core_length, Window.currentRow)
    continues_run = (
        is_consecutive(series) & F.lag("mid").over(series.window).isNotNull()
    )
    run_duration = F.col("snap_time") - run_start(series, "follows")
    is_core_end = keys_not_null("mid") & (
        run_duration >= F.lit((core_length - 1) * HOUR)
    )
    neighbour = F.struct(_quote_struct().alias("quote"), "received_at", "rivalled_at")
    core = F.struct(
        F.max("received_at").over(core_frame).alias("since"),
        F.coalesce(
            F.min("rivalled_at").over(core_frame), timestamp_literal(datetime.max)
        ).alias("until"),
        F.lag(neighbour, core_length).over(series.window).alias("before"),
        F.lead(neighbour).over(series.window).alias("after"),
    )
    return first_arrivals.withColumn("follows", continues_run).select(
        *_HOUR_KEY,
        "snap_time",
        "snap_id",
        "mid",
        F.when(is_core_end, core).alias("core"),
    )


def _build_window_versions(
    snaps: DataFrame, first_arrivals: DataFrame, length: int
) -> DataFrame:
    """Return each window version's `first` and `last` snapshot and validity [`since`, `until`)."""
    cores = first_arrivals.where(F.col("core.since") < F.col("core.until")).select(
        "security_id", (F.col("snap_time") + F.lit(HOUR)).alias("window_end"), "core.*"
    )
    has_conflict = F.coalesce("before.rivalled_at", "after.rivalled_at").isNotNull()
    single_version = cores.where(~has_conflict).select(
        "security_id",
        "window_end",
        F.greatest("since", "before.received_at", "after.received_at").alias("since"),
        "until",
        F.col("before.quote").alias("first"),
        F.col("after.quote").alias("last"),
    )
    multi_version = _build_boundary_versions(
        snaps, cores.where(has_conflict).drop("before", "after"), length
    )
    window_end = F.col("window_end")
    return single_version.unionByName(multi_version).where(
        (F.col("since") < F.col("until"))
        & (F.col("last.snap_time") == window_end)
        & (F.col("first.snap_time") == window_end - F.lit((length - 1) * HOUR))
        & keys_not_null("first.mid", "last.mid")
    )


def _build_boundary_versions(
    snaps: DataFrame, cores: DataFrame, length: int
) -> DataFrame:
    """Return the boundary versions of cores with multiple snapshots in an adjacent hour.

    The boundaries are the latest known snapshot of the preceding hour and the earliest of the
    following hour. Either may be superseded by a later arrival while the core is valid.
    """
    cores = cores.withColumn("end_hour", slot("window_end", HOUR))
    candidates = snaps.withColumn(
        "end_hour", F.explode(F.array("hour", F.col("hour") + length - 1))
    )
    before_expiry = F.col("received_at") < F.col("until")
    is_last = F.col("hour") == F.col("end_hour")
    arrivals = (
        lookup_join(
            candidates, cores, ["security_id", "end_hour"], "inner", where=before_expiry
        )
        .withColumn("since", F.greatest("received_at", "since"))
        .groupBy("window_end", "security_id", "since", "until")
        .agg(
            F.max(F.when(~is_last, _quote_struct())).alias("first"),
            F.min(F.when(is_last, _quote_struct())).alias("last"),
        )
    )
    ordered_arrivals = OrderedGroups.of(
        materialize(arrivals, "arrivals"), ["window_end", "security_id"], ["since"]
    )
    versions = ordered_arrivals.add(
        first=running_max("first"), last=running_min("last")
    )
    versions = versions.reversed().add(displaced_at=previous("since")).rows()
    return versions.withColumn("until", F.least("displaced_at", "until")).drop(
        "displaced_at"
    )


def _build_block_levels(windows: DataFrame) -> list[tuple[timedelta, DataFrame]]:
    """Return the intervals in which each block had a valid window, coarse level first."""

    def merge_level(intervals: DataFrame, parent: Column) -> DataFrame:
        # Most windows never expire, so pre-aggregating leaves few intervals to merge.
        intervals = intervals.groupBy("security_id", "block", "until").agg(
            F.min("since").alias("since")
        )
        intervals = merge_intervals(
            intervals, ["security_id", "block"], "since", "until"
        )
        return materialize(
            intervals.withColumn("parent", parent.cast("long")), "blocks"
        )

    bucketed = windows.withColumn("block", slot("window_end", _BLOCK))
    fine = merge_level(bucketed, parent=F.floor(F.col("block") / _FAN_OUT))
    coarse = merge_level(fine.withColumn("block", F.col("parent")), parent=F.lit(0))
    return [(_FAN_OUT * _BLOCK, coarse), (_BLOCK, fine)]


def _find_latest_valid_windows(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Find each request's latest window that ends by `wanted_time` and was valid at `asked_at`.

    At each index level, a request probes two blocks: the one containing `wanted_time`, and the
    latest earlier one with a valid window. It therefore scans a few dozen rows rather than the
    security's full history.
    """
    is_valid = (F.col("since") <= F.col("asked_at")) & (
        F.col("asked_at") < F.col("until")
    )
    probes = requests.withColumn("parent", F.lit(0).cast("long"))
    windows = materialize(windows, "windows")
    for width, blocks in _build_block_levels(windows):
        target_block = slot("wanted_time", width)
        earlier = lookup_join(
            probes,
            blocks,
            _NODE_KEY,
            "inner",
            is_valid & (F.col("block") < target_block),
        )
        latest = earlier.groupBy(*requests.columns).agg(F.max("block").alias("parent"))
        probes = requests.withColumn("parent", target_block).unionByName(latest)
    leaves = windows.withColumn("parent", slot("window_end", _BLOCK))
    in_range = F.col("window_end") <= F.col("wanted_time")
    candidates = lookup_join(probes, leaves, _NODE_KEY, "inner", is_valid & in_range)
    matches = top_n_per_group(candidates, ["request_id"], [F.desc("window_end")])
    return materialize(
        matches.select("request_id", "security_id", "window_end", "first", "last"),
        "chosen",
    )


def _compute_window_details(
    matches: DataFrame, first_arrivals: DataFrame, length: int
) -> DataFrame:
    """Return each request's snapshot IDs and standard deviation, computed once per window."""
    window_key = ["security_id", "window_end", "first", "last"]
    windows = matches.select(window_key).distinct()
    end_hour = slot("window_end", HOUR)
    hour = F.col("hour")
    member = (
        F.when(hour == end_hour, F.col("last"))
        .when(hour == end_hour - (length - 1), F.col("first"))
        .otherwise(F.col("inner"))
    )
    members = lookup_join(
        windows.withColumn(
            "hour", F.explode(F.sequence(end_hour - (length - 1), end_hour))
        ),
        first_arrivals.select(*_HOUR_KEY, _quote_struct().alias("inner")),
        _HOUR_KEY,
    ).withColumn("member", member)
    details = members.groupBy(window_key).agg(
        F.sort_array(F.collect_list("member"))["snap_id"].alias("snap_ids"),
        F.stddev_samp(F.col("member.mid") - F.col("last.mid")).alias("mid_stdev"),
    )
    results = lookup_join(matches, materialize(details, "answers"), window_key, "inner")
    return results.select("request_id", "window_end", "snap_ids", "mid_stdev")

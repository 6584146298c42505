"""As-of lookups of standard deviations for a table of requested securities and times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.asof import asof_join
from tickloom.operators.lookup import prune_unmatched
from tickloom.sources.scratch import materialize
from tickloom.volatility.hourly import forward_fill_deviations
from tickloom.volatility.snapshots import DEVIATIONS, WINDOW_ROWS, profile_security_skew


def compute_requested_deviations(
    requests: DataFrame, snaps: DataFrame, length: int = WINDOW_ROWS
) -> DataFrame:
    """Return each request's standard deviations from the latest windows ending by `wanted_time`."""
    distinct_requests = requests.select(
        "request_id", "security_id", "wanted_time"
    ).distinct()
    filled = forward_fill_deviations(
        filter_requested_snapshots(snaps, requests),
        length,
        profile_security_skew(snaps),
    )
    deviations = filled.where(F.coalesce(*DEVIATIONS).isNotNull()).select(
        "security_id", F.col("snap_time").alias("wanted_time"), *DEVIATIONS
    )
    return asof_join(
        distinct_requests,
        materialize(deviations, "deviations"),
        ["security_id"],
        "wanted_time",
    )


def filter_requested_snapshots(snaps: DataFrame, requests: DataFrame) -> DataFrame:
    """Prune the snapshots to the requested securities and times when it is cheap to do so."""
    cutoffs = requests.groupBy("security_id").agg(
        F.max("wanted_time").alias("last_wanted")
    )
    in_range = F.col("snap_time") <= F.col("last_wanted")
    return prune_unmatched(snaps, cutoffs, ["security_id"], where=in_range)

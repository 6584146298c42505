"""Watermark tracking and late-data classification for feeds.

An on-time row arrives at most `MAX_DELAY` after its event time, so all on-time rows more than
`MAX_DELAY` older than the latest arrival have been received. Watermarks are based on arrival time
so that a single future-dated row cannot make all subsequent rows appear late.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.arrival import MAX_DELAY, is_late
from tickloom.functions.times import timestamp_literal


def advance_watermark(
    watermark: datetime, last_arrival: datetime | None, slack: timedelta
) -> datetime:
    """Return a feed's new watermark given its latest arrival time. It never moves backwards."""
    return (
        watermark
        if last_arrival is None
        else max(watermark, last_arrival - MAX_DELAY - slack)
    )


def quarantine_reason(time_col: str, watermark: datetime) -> Column:
    """Label rows 'late', or 'out_of_order' if on time but behind the watermark; otherwise null."""
    return F.when(is_late(time_col), "late").when(
        F.col(time_col) < timestamp_literal(watermark), "out_of_order"
    )


def is_out_of_order() -> Column:
    """Check whether a quarantined row was on time and therefore belongs in the final result."""
    return F.col("problem") == "out_of_order"

"""Thresholds and checks for late-arriving data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.values import holds

# Allowed lateness for scheduled hourly runs and for streaming jobs, respectively.
GRACE_PERIOD = timedelta(minutes=10)
MAX_DELAY = timedelta(hours=2)


def is_late(event_time_col: str, max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether a row arrived over `max_delay` after its event time; false for null times.

    The check depends only on the row, so batch and streaming agree regardless of micro-batching.
    """
    return holds(F.col("received_at") - F.col(event_time_col) > F.lit(max_delay))

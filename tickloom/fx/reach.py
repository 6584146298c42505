"""Find the prices that new spots can affect, and the spots that prices can depend on.

Both are keyed by pair and clock hour, so the key count scales with the time range, not tick volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import slot, bucket_start
from tickloom.fx.conversion import SPOT_TOLERANCE
from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import drop_null_keys

HOUR_START = "hour_start"


def get_affected_price_hours(spots: DataFrame) -> DataFrame:
    """Return the (pair, hour) buckets whose prices may be converted using the given spots."""
    return _hours(spots, neighbour=1)


def get_required_spot_hours(prices: DataFrame) -> DataFrame:
    """Return the (pair, hour) buckets that may contain a matching spot for the given prices."""
    return _hours(prices, neighbour=-1)


def within(ticks: DataFrame, hours: DataFrame) -> DataFrame:
    """Keep only the ticks in the given (pair, hour) buckets."""
    return _filter_by_hours(ticks, hours, "left_semi")


def exclude_hours(ticks: DataFrame, hours: DataFrame) -> DataFrame:
    """Drop the ticks in the given (pair, hour) buckets."""
    return _filter_by_hours(ticks, hours, "left_anti")


def _hours(ticks: DataFrame, neighbour: int) -> DataFrame:
    bucket = slot("ts", SPOT_TOLERANCE)
    hour_starts = F.array(
        bucket_start(bucket, SPOT_TOLERANCE),
        bucket_start(bucket + neighbour, SPOT_TOLERANCE),
    )
    valid_ticks = drop_null_keys(ticks, "ccy_pair", "ts")
    return valid_ticks.select(
        "ccy_pair", F.explode(hour_starts).alias(HOUR_START)
    ).distinct()


def _filter_by_hours(ticks: DataFrame, hours: DataFrame, how: str) -> DataFrame:
    bucketed_ticks = ticks.withColumn(
        HOUR_START, bucket_start(slot("ts", SPOT_TOLERANCE), SPOT_TOLERANCE)
    )
    return lookup_join(bucketed_ticks, hours, ["ccy_pair", HOUR_START], how).drop(
        HOUR_START
    )

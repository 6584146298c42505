"""Checks for spot rates that would produce incorrect converted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import is_positive
from tickloom.fx.conversion import SPOT_TOLERANCE, select_spot_rates
from tickloom.operators.asof import asof_join
from tickloom.operators.neighbours import with_neighbours
from tickloom.operators.series import drop_null_keys


def find_conflicting_spots(spots: DataFrame, prices: DataFrame) -> DataFrame:
    """Find timestamps where a pair has conflicting rates and count the prices each one affects.

    A missing rate counts as a distinct value. Exact duplicates are not conflicts.
    """
    key_columns = ["ccy_pair", "ts"]
    conflicts = (
        drop_null_keys(select_spot_rates(spots), *key_columns)
        .groupBy(*key_columns, "spot_mid_rate")
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(
            F.sum("copies").alias("spot_rows"),
            F.count("*").alias("distinct_rates"),
            F.min("spot_mid_rate").alias("min_rate"),
            F.max("spot_mid_rate").alias("max_rate"),
        )
        .where(F.col("distinct_rates") > 1)
    )
    matched = asof_join(
        drop_null_keys(prices, *key_columns).select("price_id", *key_columns),
        spots.select(*key_columns),
        by=["ccy_pair"],
        on="ts",
        tolerance=SPOT_TOLERANCE,
        matched_time="spot_ts",
    )
    price_counts = matched.groupBy("ccy_pair", F.col("spot_ts").alias("ts")).count()
    return conflicts.join(price_counts, key_columns, "left").select(
        *conflicts.columns, F.zeroifnull("count").alias("prices_affected")
    )


def find_spot_spikes(spots: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Find rates above, or below, both neighbours by more than the relative `threshold`.

    Both neighbours must be within an hour. Only finite, positive rates are compared, and the
    maximum is used when several share a timestamp.
    """
    valid_spots = spots.where(is_positive("spot_mid_rate"))
    adjacent_rates = with_neighbours(
        valid_spots, ["ccy_pair"], "ts", "spot_mid_rate", SPOT_TOLERANCE
    )
    rate = F.col("spot_mid_rate")
    is_up = rate > (1 + threshold) * F.greatest("previous", "next")
    is_down = rate < (1 - threshold) * F.least("previous", "next")
    return (
        drop_null_keys(adjacent_rates, "previous", "next")
        .where(is_up | is_down)
        .select(
            "ccy_pair",
            "ts",
            rate,
            F.col("previous").alias("previous_rate"),
            F.col("next").alias("next_rate"),
            F.when(is_up, "up").otherwise("down").alias("direction"),
        )
    )

"""Summarize input quality and arrival delays to decide whether and when a run should start."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrival import GRACE_PERIOD, is_late
from tickloom.functions.times import elapsed, is_aligned
from tickloom.functions.values import holds, is_finite, is_positive, nan_to_null
from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import keys_not_null
from tickloom.quality.verdicts import enforce_check
from tickloom.volatility.snapshots import QUOTES, SNAPSHOT_KEY


def run_input_checks(
    prices: DataFrame,
    rules: DataFrame,
    spots: DataFrame,
    snaps: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Return a `violations` count and `failed` flag per `check_name`. Each table is read once."""
    pairs_with_rules = rules.select(
        "ccy_pair", F.lit(True).alias("has_rule")
    ).distinct()
    violation_counts = [
        _count_violations(
            rules,
            rule_no_flag=~keys_not_null("convert_price"),
            rule_bad_factor=F.col("convert_price")
            & ~holds(nan_to_null("conversion_factor") != 0),
        ),
        _count_violations(
            lookup_join(prices, pairs_with_rules, ["ccy_pair"]),
            price_no_key=~keys_not_null("ccy_pair", "ts"),
            price_no_value=nan_to_null("price").isNull(),
            price_no_rule=keys_not_null("ccy_pair") & ~keys_not_null("has_rule"),
        ),
        _count_violations(
            spots,
            spot_no_key=~keys_not_null("ccy_pair", "ts"),
            spot_bad_rate=~holds(is_positive("spot_mid_rate")),
        ),
        _count_violations(
            snaps,
            snap_no_key=~keys_not_null(*SNAPSHOT_KEY),
            snap_off_hour=~is_aligned("snap_time"),
            snap_bad_price=~holds(reduce(and_, map(is_finite, QUOTES))),
        ),
    ]
    results = reduce(DataFrame.unionByName, violation_counts).withColumn(
        "failed", F.col("violations") > 0
    )
    enforce_check(results.where("failed").drop("failed"), "Failed input checks", strict)
    return results


def summarize_arrival_delays(feed: DataFrame, time_column: str) -> DataFrame:
    """Count the early, prompt, delayed (within the lateness limit) and late rows per arrival day.

    This shows what the hourly runs' grace period and the streams' lateness limit exclude.
    """
    delay = F.col("received_at") - F.col(time_column)
    is_early = F.col("received_at") < F.col(time_column)
    is_prompt = delay <= F.lit(GRACE_PERIOD)
    by_day = feed.where(keys_not_null(time_column)).groupBy(
        F.col("received_at").cast("date").alias("day")
    )
    return by_day.agg(
        F.count_if(is_early).alias("early"),
        F.count_if(~is_early & is_prompt).alias("prompt"),
        F.count_if(~is_prompt & ~is_late(time_column)).alias("delayed"),
        F.count_if(is_late(time_column)).alias("late"),
        F.max(elapsed(time_column, "received_at")).alias("max_delay_micros"),
    )


def _count_violations(df: DataFrame, **checks: Column) -> DataFrame:
    totals = df.agg(
        *(F.count_if(is_violation).alias(name) for name, is_violation in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "violations")

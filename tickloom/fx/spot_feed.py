"""Spot feed analysis: outage detection, hourly resampling and robust daily statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    MICROSECOND,
    elapsed,
    timestamp_literal,
    slot,
    bucket_start,
)
from tickloom.functions.values import finite_or_null, holds, is_finite
from tickloom.fx.conversion import SPOT_TOLERANCE
from tickloom.operators.grid import Grid, expand_to_grid
from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordered import OrderedGroups, previous
from tickloom.operators.periods import summarise_activity
from tickloom.operators.series import drop_null_keys
from tickloom.operators.skew import detect_skew
from tickloom.sources.scratch import materialize


def outage_impact(spots: DataFrame, prices: DataFrame) -> DataFrame:
    """Find each pair's feed gaps longer than the tolerance and count prices left without a spot.

    Outages are joined to prices by pair and day. Each join key has at most 25 outages.
    """
    tolerance = F.lit(SPOT_TOLERANCE)
    activity = summarise_activity(
        drop_null_keys(spots, "ccy_pair", "ts"), ["ccy_pair"], "ts", SPOT_TOLERANCE
    )
    next_spot_ts = F.lead("first").over(Window.partitionBy("ccy_pair").orderBy("first"))
    gaps = activity.select(
        "ccy_pair",
        F.col("last").alias("last_spot_ts"),
        next_spot_ts.alias("next_spot_ts"),
    )
    outage_start = F.col("last_spot_ts") + tolerance
    outage_end = F.col("next_spot_ts")
    outages = materialize(gaps.where(outage_end > outage_start), "outages")

    days = F.sequence(slot(outage_start, DAY), slot(outage_end, DAY))
    outage_days = outages.withColumn("day", F.explode(days))
    affected_prices = lookup_join(
        prices.select("price_id", "ccy_pair", "ts", slot("ts", DAY).alias("day")),
        outage_days,
        on=["ccy_pair", "day"],
        how="inner",
        where=(F.col("ts") > outage_start) & (F.col("ts") < outage_end),
    )
    counts = affected_prices.groupBy(*outages.columns).agg(F.count("*").alias("prices"))
    return outages.join(counts, outages.columns, "left").select(
        *outages.columns,
        elapsed(outage_start, outage_end).alias("uncovered_micros"),
        F.zeroifnull("prices").alias("prices_affected"),
    )


def sample_rates_hourly(rates: DataFrame, hours: Grid) -> DataFrame:
    """Return each pair's latest `spot_mid_rate` in the hour up to `at_hour`, bounds inclusive.

    This as-of join onto the grid is implemented as an aggregation to avoid shuffling raw ticks.
    """
    step, ts = F.lit(hours.step), F.col("ts")
    in_range = ts.between(
        timestamp_literal(hours.start) - step, timestamp_literal(hours.end)
    )
    # A spot exactly on the hour is a candidate for both that grid point and the next.
    hour_buckets = F.sequence(
        slot(ts - F.lit(MICROSECOND), hours.step), slot(ts, hours.step)
    )
    return (
        drop_null_keys(rates, "ccy_pair")
        .where(in_range)
        .withColumn("hour", F.explode(hour_buckets))
        .groupBy("hour", "ccy_pair")
        .agg(F.max(F.struct("ts", "spot_mid_rate")).alias("spot"))
        .select(
            "ccy_pair",
            bucket_start(F.col("hour") + 1, hours.step).alias("at_hour"),
            "spot.*",
        )
        .where(hours.contains("at_hour"))
    )


def hourly_rates(spots: DataFrame, rules: DataFrame, hours: Grid) -> DataFrame:
    """Compute hourly opening and time-weighted average rates for each pair with a rule.

    A spot is valid until the next one, for at most one hour.
    """
    step = F.lit(hours.step)
    rates = spots.select(
        "ccy_pair", "ts", finite_or_null("spot_mid_rate").alias("spot_mid_rate")
    )
    opening_rates = sample_rates_hourly(rates, hours).withColumnRenamed(
        "at_hour", "hour_start"
    )
    ticks = drop_null_keys(rates, "ccy_pair").where(
        (F.col("ts") > timestamp_literal(hours.start))
        & (F.col("ts") < timestamp_literal(hours.end) + step)
    )
    ticks = ticks.withColumn(
        "hour_start", bucket_start(slot("ts", hours.step), hours.step)
    )

    group_keys = ["hour_start", "ccy_pair"]
    skew = detect_skew(ticks, group_keys)
    if skew:
        ticks = ticks.groupBy(*group_keys, "ts").agg(
            F.max("spot_mid_rate").alias("spot_mid_rate")
        )
    rate_events = opening_rates.unionByName(
        ticks.where(F.col("ts") > F.col("hour_start"))
    )
    ordered_groups = OrderedGroups.of(
        rate_events, group_keys, ["ts", "spot_mid_rate"], skew
    )
    intervals = ordered_groups.reversed().add(next_ts=previous("ts")).rows()

    rate = F.col("spot_mid_rate")
    interval_end = F.least("next_ts", F.least("ts", "hour_start") + step)
    duration = F.when(
        rate.isNotNull(), elapsed(F.greatest("ts", "hour_start"), interval_end)
    )
    totals = (
        intervals.withColumn("held", duration)
        .groupBy(*group_keys)
        .agg(
            F.max(F.when(F.col("ts") <= F.col("hour_start"), rate)).alias(
                "spot_mid_rate"
            ),
            F.sum("held").alias("covered"),
            F.sum(rate * F.col("held")).alias("weighted"),
        )
    )
    grid = expand_to_grid(rules.select("ccy_pair"), "hour_start", hours)
    return grid.join(totals, group_keys, "left").select(
        "ccy_pair",
        "hour_start",
        "spot_mid_rate",
        F.zeroifnull("covered").alias("covered_micros"),
        F.try_divide("weighted", "covered").alias("weighted_rate"),
    )


def sigma_clipped_daily_stats(
    spots: DataFrame, sigma_threshold: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute each pair's daily rate mean and standard deviation with iterative sigma clipping.

    A day's retained rates always form a single range, so each pass filters the ticks against a
    small table of bounds and aggregates them map-side. Raw ticks are never shuffled or rewritten.
    """
    group_keys = ["ccy_pair", "spot_date"]
    rates = drop_null_keys(spots, "ccy_pair", "ts").where(is_finite("spot_mid_rate"))
    rates = rates.select(
        "ccy_pair",
        F.col("ts").cast("date").alias("spot_date"),
        F.col("spot_mid_rate").alias("rate"),
    ).persist()

    rate, low, high, mean = map(F.col, ("rate", "low", "high", "mean_rate"))
    max_deviation = sigma_threshold * F.col("rate_stdev")
    has_outliers = holds(
        (low < high) & (F.greatest(high - mean, mean - low) > max_deviation)
    )
    is_inlier = rate.between(low, high) & (F.abs(rate - mean) <= max_deviation)
    rate_aggs = [
        F.count("*").alias("kept_count"),
        F.avg(rate).alias("mean_rate"),
        F.stddev_samp(rate).alias("rate_stdev"),
        F.min(rate).alias("low"),
        F.max(rate).alias("high"),
    ]

    final_stats = []
    try:
        daily_stats = rates.groupBy(*group_keys).agg(
            F.count("*").alias("spot_count"), *rate_aggs
        )
        for iteration in range(max_passes + 1):
            should_clip = has_outliers & F.lit(iteration < max_passes)
            observation = Observation()
            daily_stats = materialize(
                daily_stats.observe(observation, F.count_if(should_clip).alias("open")),
                "clipping",
            )
            final_stats.append(
                daily_stats.where(~should_clip).withColumn("rounds", F.lit(iteration))
            )
            if not observation.get.get("open"):
                break
            inliers = lookup_join(
                rates,
                daily_stats.where(should_clip),
                group_keys,
                "inner",
                where=is_inlier,
            )
            daily_stats = inliers.groupBy(*group_keys, "spot_count").agg(*rate_aggs)
    finally:
        rates.unpersist()

    all_equal = (low == high) & (F.col("kept_count") > 1)
    return reduce(DataFrame.unionByName, final_stats).select(
        *group_keys,
        "spot_count",
        "rounds",
        "kept_count",
        "mean_rate",
        F.when(all_equal, 0.0).otherwise(F.col("rate_stdev")).alias("rate_stdev"),
    )

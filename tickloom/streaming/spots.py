"""Streaming jobs that monitor the spot feed. None depends on file arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrival import is_late
from tickloom.functions.times import HOUR, timestamp_literal, slot, bucket_start
from tickloom.functions.values import is_finite
from tickloom.fx.conversion import SPOT_TOLERANCE, select_spot_rates
from tickloom.operators.periods import merge_intervals
from tickloom.operators.series import top_n_per_group, drop_null_keys
from tickloom.sources.scratch import materialize
from tickloom.sources.store import RESULTS, Commit, with_previous_days
from tickloom.streaming.job import StreamingJob
from tickloom.streaming.revisions import UpsertTable

_STATISTICS = UpsertTable(RESULTS, "ccy_pair", "period_start")
_COVERAGE = UpsertTable(RESULTS, "ccy_pair", "covered_to")
_DISTINCT_SPOTS = "distinct_spots"
_PERIOD_KEY = ["ccy_pair", "period_start"]
_PERIODS_PER_HOUR = 4


class LatestSpots(StreamingJob):
    """Maintains the latest spot and spot count per currency pair. Late rows are never dropped."""

    feeds = ("fx_spots",)
    output_mode = "update"
    rereads_batch = False

    def _plan(self, spots: DataFrame) -> DataFrame:
        latest = F.max(F.struct("ts", "spot_mid_rate")).alias("latest")
        by_pair = drop_null_keys(select_spot_rates(spots), "ccy_pair", "ts").groupBy(
            "ccy_pair"
        )
        return by_pair.agg(latest, F.count("*").alias("spot_count"))

    def _absorb(self, commit: Commit, batch: DataFrame) -> None:
        versions = commit.with_stored(
            RESULTS, batch.select("ccy_pair", "latest.*", "spot_count")
        )
        commit.replace(
            RESULTS, top_n_per_group(versions, ["ccy_pair"], [F.desc("spot_count")])
        )


class SlidingSpotStats(StreamingJob):
    """Maintains count, min, max, mean and standard deviation of distinct on-time spots per pair.

    Periods are one-hour windows that slide every 15 minutes. Each batch is deduplicated against
    the spots stored for the same days, aggregated and merged with the stored statistics, so the
    table is always complete and only affected periods are written. No watermark is used, because
    it would drop on-time rows from a file that overlaps earlier ones.
    """

    feeds = ("fx_spots",)

    def _plan(self, spots: DataFrame) -> DataFrame:
        valid_spots = _filter_timely_spots(spots).where(is_finite("spot_mid_rate"))
        return valid_spots.select(
            "ccy_pair", "ts", F.col("spot_mid_rate").alias("rate")
        )

    def _absorb(self, commit: Commit, batch: DataFrame) -> None:
        days, min_ts = batch.agg(
            F.collect_set(F.col("ts").cast("date")), F.min("ts")
        ).first()
        new_spots = batch.distinct()
        if days and _DISTINCT_SPOTS in commit:
            seen = commit.read(_DISTINCT_SPOTS, days).where(
                F.col("ts") >= timestamp_literal(min_ts)
            )
            new_spots = new_spots.join(seen, new_spots.columns, "left_anti")
        new_spots = materialize(new_spots, "new-spots")
        commit.append(_DISTINCT_SPOTS, new_spots, by_day="ts", days=days)

        stats = _aggregate_period_stats(new_spots)
        days = with_previous_days(days)
        if RESULTS not in commit:
            _STATISTICS.add(commit, _zero_stdev_if_constant(stats), days)
        elif days:
            in_affected_range = F.col("period_start") > timestamp_literal(
                min_ts
            ) - F.lit(HOUR)
            stored = commit.read(RESULTS, days).where(in_affected_range)
            _STATISTICS.exchange(
                commit,
                stored,
                _zero_stdev_if_constant(_merge_period_stats(stats, stored)),
                days,
            )


class SpotCoverage(StreamingJob):
    """Tracks the contiguous intervals in which a pair has an on-time spot within `SPOT_TOLERANCE`.

    Intervals are partitioned by end date. A batch can only extend or merge intervals that end at
    or after its earliest spot, so it reads just those and writes the ones that change.
    """

    feeds = ("fx_spots",)

    def _plan(self, spots: DataFrame) -> DataFrame:
        return _filter_timely_spots(spots).select("ccy_pair", "ts")

    def _absorb(self, commit: Commit, batch: DataFrame) -> None:
        # Spots in the same clock hour leave no gap, so a busy pair shuffles only one row per hour.
        intervals = batch.groupBy(
            "ccy_pair", slot("ts", SPOT_TOLERANCE).alias("hour")
        ).agg(
            F.min("ts").alias("covered_from"),
            (F.max("ts") + F.lit(SPOT_TOLERANCE)).alias("covered_to"),
            F.count("*").alias("spot_count"),
        )
        if RESULTS not in commit:
            _COVERAGE.add(commit, _merge_coverage_intervals(intervals))
        elif min_ts := batch.agg(F.min("ts")).first()[0]:
            stored = _COVERAGE.since(commit, min_ts)
            _COVERAGE.exchange(
                commit,
                stored,
                _merge_coverage_intervals(intervals.drop("hour").unionByName(stored)),
            )


def _filter_timely_spots(spots: DataFrame) -> DataFrame:
    return drop_null_keys(spots, "ccy_pair", "ts").where(~is_late("ts"))


def _merge_coverage_intervals(intervals: DataFrame) -> DataFrame:
    return merge_intervals(
        intervals, ["ccy_pair"], "covered_from", "covered_to", summed=["spot_count"]
    )


def _zero_stdev_if_constant(stats: DataFrame) -> DataFrame:
    is_constant = (F.col("min_rate") == F.col("max_rate")) & (F.col("spot_count") > 1)
    return stats.withColumn(
        "rate_stdev", F.when(is_constant, 0.0).otherwise(F.col("rate_stdev"))
    )


def _aggregate_period_stats(spots: DataFrame) -> DataFrame:
    slide = HOUR / _PERIODS_PER_HOUR
    starts = (
        bucket_start(slot("ts", slide) - offset, slide)
        for offset in range(_PERIODS_PER_HOUR)
    )
    by_period = spots.withColumn("period_start", F.explode(F.array(*starts))).groupBy(
        _PERIOD_KEY
    )
    return by_period.agg(
        F.count("*").alias("spot_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("rate").alias("mean_rate"),
        F.stddev_samp("rate").alias("rate_stdev"),
    )


def _merge_period_stats(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge new and stored period statistics, using means and variances for numerical stability."""
    count = F.col("spot_count")
    mean = F.col("mean_rate")
    ss_within = F.zeroifnull(F.sum((count - 1) * F.col("rate_stdev") ** 2))
    ss_between = (
        (F.max(mean) - F.min(mean)) ** 2 * F.max(count) * F.min(count) / F.sum(count)
    )
    return (
        new.unionByName(stored)
        .groupBy(_PERIOD_KEY)
        .agg(
            F.sum(count).alias("spot_count"),
            F.min("min_rate").alias("min_rate"),
            F.max("max_rate").alias("max_rate"),
            F.when(F.count("*") == 1, F.max(mean))
            .otherwise(F.sum(count * mean) / F.sum(count))
            .alias("mean_rate"),
            F.when(F.count("*") == 1, F.max("rate_stdev"))
            .otherwise(F.sqrt((ss_within + ss_between) / (F.sum(count) - 1)))
            .alias("rate_stdev"),
        )
    )

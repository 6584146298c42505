"""Intermediate steps of the hourly standard deviation pipeline, for tracing published values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.defaults import HEAD_ROWS, REPORT_HOURS, WATCHED_SECURITY
from tickloom.functions.arrival import is_late
from tickloom.functions.times import timestamp_literal, is_aligned
from tickloom.operators.grid import expand_to_grid
from tickloom.operators.series import get_latest_before, drop_null_keys
from tickloom.operators.sorting import sort_nulls_last
from tickloom.sources.readers import read_snaps, read_table
from tickloom.volatility.hourly import (
    forward_fill_deviations,
    compute_hourly_deviations,
)
from tickloom.volatility.prices import opening_prices, quotes
from tickloom.volatility.queries import snap_contiguous_runs
from tickloom.volatility.snapshots import (
    DEVIATIONS,
    QUOTES,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    select_keyed_snapshots,
    mid_windows,
)

_ID_COLUMNS = ("snap_id", *SNAPSHOT_KEY)


def snapshots_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots within the reporting range, including both endpoints."""
    in_range = F.col("snap_time").between(
        timestamp_literal(REPORT_HOURS.start), timestamp_literal(REPORT_HOURS.end)
    )
    return quotes(read_snaps(spark, data_dir)).where(in_range)


def watched_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots for the watched security."""
    return quotes(read_snaps(spark, data_dir)).where(
        F.col("security_id") == WATCHED_SECURITY
    )


def first_watched_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest `HEAD_ROWS` snapshots for the watched security."""
    return (
        watched_snapshots(spark, data_dir)
        .orderBy("snap_time", "snap_id")
        .limit(HEAD_ROWS)
    )


def snapshots_in_series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all snapshots by security and time, with nulls last."""
    return sort_nulls_last(
        read_snaps(spark, data_dir).select(*_ID_COLUMNS), [*SNAPSHOT_KEY, "snap_id"]
    )


def snapshot_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each snapshot precedes the reporting range and whether it arrived late."""
    return read_snaps(spark, data_dir).select(
        "snap_id",
        (F.col("snap_time") < timestamp_literal(REPORT_HOURS.start)).alias(
            "precedes_range"
        ),
        is_late("snap_time").alias("is_late"),
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap in microseconds between consecutive snapshots of each security."""
    return snap_contiguous_runs(spark, data_dir).select(*_ID_COLUMNS, "gap_micros")


def series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each snapshot breaks the contiguity of its security's hourly series."""
    return snap_contiguous_runs(spark, data_dir).select(
        *_ID_COLUMNS, "contiguity_broken"
    )


def run_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and snapshot count of each contiguous run."""
    grouped_runs = snap_contiguous_runs(spark, data_dir).groupBy(
        "security_id", "sequence_id"
    )
    return grouped_runs.agg(
        F.min("snap_time").alias("first_time"),
        F.max("snap_time").alias("last_time"),
        F.count("*").alias("snap_count"),
    )


def complete_mid_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of every complete mid price window."""
    windows_df = drop_null_keys(mid_windows(read_snaps(spark, data_dir)), "mid_mean")
    return windows_df.select(*SNAPSHOT_KEY, "mid_mean", "mid_stdev")


def deviations_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled standard deviations at each security's on-the-hour snapshot times."""
    filled_df = forward_fill_deviations(read_snaps(spark, data_dir))
    return (
        filled_df.where(is_aligned("snap_time"))
        .select(*SNAPSHOT_KEY, *DEVIATIONS)
        .distinct()
    )


def range_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's latest standard deviations before the reporting range."""
    before_range_df = read_snaps(spark, data_dir).where(
        F.col("snap_time") < timestamp_literal(REPORT_HOURS.start)
    )
    seeds_df = get_latest_before(
        forward_fill_deviations(before_range_df), SNAPSHOTS, REPORT_HOURS.start
    )
    return seeds_df.select(*SNAPSHOT_KEY, *DEVIATIONS)


def securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct securities that have a snapshot with a non-null timestamp."""
    return (
        select_keyed_snapshots(read_snaps(spark, data_dir))
        .select("security_id")
        .distinct()
    )


def reporting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour in the reporting range with its count of on-the-hour snapshots."""
    hours_df = expand_to_grid(spark.range(1), "snap_time", REPORT_HOURS)
    counts_df = snapshots_in_range(spark, data_dir).groupBy("snap_time").count()
    return hours_df.join(counts_df, "snap_time", "left").select(
        "snap_time", F.zeroifnull("count").alias("snap_count")
    )


def security_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a grid with one row per security and hour in the reporting range."""
    return expand_to_grid(securities(spark, data_dir), "snap_time", REPORT_HOURS)


def security_hours_with_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each security-hour to its last on-the-hour snapshot, without forward filling."""
    grouped_snapshots = snapshots_in_range(spark, data_dir).groupBy(*SNAPSHOT_KEY)
    latest_df = grouped_snapshots.agg(
        F.max("snap_id").alias("snap_id"), F.max_by("mid", "snap_id").alias("mid")
    )
    return security_hours(spark, data_dir).join(latest_df, list(SNAPSHOT_KEY), "left")


def seeded_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the snapshots in the reporting range with each security's last snapshot before it."""
    seeds_df = opening_prices(read_snaps(spark, data_dir), REPORT_HOURS.start)
    return snapshots_in_range(spark, data_dir).unionByName(seeds_df)


def valued_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published row's key with its security's non-null count per deviation column."""
    security_window = Window.partitionBy("security_id")
    count_exprs = [
        F.count(f"{name}_stdev").over(security_window).alias(f"{name}_hours")
        for name in QUOTES
    ]
    return compute_hourly_deviations(read_snaps(spark, data_dir), REPORT_HOURS).select(
        *SNAPSHOT_KEY, *count_exprs
    )


def correction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason for each correction, replacing nulls with an empty string."""
    corrections_df = read_table(spark, data_dir, "snap_corrections")
    return (
        corrections_df.select("correction_id", "reason")
        .distinct()
        .fillna({"reason": ""})
    )

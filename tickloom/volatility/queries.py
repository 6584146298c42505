"""Predefined snapshot and standard deviation reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import HEAD_ROWS, REPORT_HOURS, REQUESTED_HOUR, WATCHED_SECURITY
from tickloom.operators.series import mark_runs
from tickloom.sources.readers import read_snaps, read_tables
from tickloom.volatility import as_known, beta, coverage, hourly, measures, requests
from tickloom.volatility.snapshots import SNAPSHOTS, select_keyed_snapshots


def stdev_at_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each security's three price standard deviations at the requested hour."""
    return hourly.compute_deviations_at(read_snaps(spark, folder), REQUESTED_HOUR)


def security_stdev_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watched security's first hourly standard deviations, reading only its rows."""
    snaps = read_snaps(spark, folder).where(F.col("security_id") == WATCHED_SECURITY)
    return (
        hourly.compute_hourly_deviations(snaps, REPORT_HOURS)
        .orderBy("snap_time")
        .limit(HEAD_ROWS)
    )


def rolling_stdev_all_snaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rolling standard deviations at every snapshot in the full history."""
    return hourly.compute_snapshot_deviations(read_snaps(spark, folder))


def stdev_on_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard deviations for each requested security and time."""
    tables = read_tables(spark, folder, "stdev_requests", "price_snaps")
    return requests.compute_requested_deviations(*tables)


def stdev_request_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's point-in-time mid standard deviation and its source snapshots."""
    tables = read_tables(spark, folder, "stdev_requests", "price_snaps")
    return as_known.compute_point_in_time_mid_deviations(*tables)


def snap_contiguous_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot with its preceding gap and contiguous run number."""
    return mark_runs(select_keyed_snapshots(read_snaps(spark, folder), []), SNAPSHOTS)


def snap_coverage_by_security(spark: SparkSession, folder: str) -> DataFrame:
    """Return completeness metrics for each security's hourly history."""
    return coverage.compute_history_coverage(read_snaps(spark, folder))


def stdev_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age of the source window for each published mid standard deviation."""
    return coverage.compute_staleness(read_snaps(spark, folder), REPORT_HOURS)


def approx_active_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of securities quoted per day, per trailing week and to date."""
    return coverage.estimate_active_securities(read_snaps(spark, folder))


def stdev_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return mid standard deviations over short, default and long windows at every snapshot."""
    return measures.sweep_window_lengths(read_snaps(spark, folder))


def top_volatile_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most volatile securities for each hour."""
    return measures.rank_most_volatile(read_snaps(spark, folder))


def approx_stdev_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly quantiles of the mid standard deviation across securities."""
    return measures.estimate_deviation_quantiles(read_snaps(spark, folder))


def mid_band_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for mids more than three standard deviations from the prior window's mean."""
    return measures.find_band_breaches(read_snaps(spark, folder))


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exponentially weighted volatility at every hourly return."""
    return measures.compute_ewma_volatility(read_snaps(spark, folder))


def security_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each security's hourly volatility into systematic and idiosyncratic components."""
    return beta.compute_market_betas(read_snaps(spark, folder))

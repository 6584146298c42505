"""Entry points that run each streaming job over the full contents of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import REPORT_HOURS
from tickloom.sources.readers import read_table
from tickloom.sources.scratch import scratch_folder
from tickloom.streaming.conversion import StreamingConversion
from tickloom.streaming.deviations import StreamingDeviations
from tickloom.streaming.gaps import GapAlerts
from tickloom.streaming.ingest import SnapshotIngest
from tickloom.streaming.replay import replay
from tickloom.streaming.spots import LatestSpots, SlidingSpotStats, SpotCoverage


def stream_hourly_stdev(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly standard deviations incrementally from the snapshot stream."""
    return replay(
        StreamingDeviations(spark, _create_job_folder(spark), REPORT_HOURS), folder
    )


def backfilled_hourly_stdev(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill hourly standard deviations by replaying an archive in three deliveries."""
    job = StreamingDeviations(spark, _create_job_folder(spark), REPORT_HOURS)
    return replay(job, folder, deliveries=3)


def stream_fx_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the price stream using rates from the spot stream."""
    rules = read_table(spark, folder, "fx_rules")
    return replay(StreamingConversion(spark, _create_job_folder(spark), rules), folder)


def stream_stdev_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the standard deviations, then reprocess quarantined rows to match the batch job."""
    job = StreamingDeviations(spark, _create_job_folder(spark), REPORT_HOURS)
    replay(job, folder)
    return job.repair(read_table(spark, folder, "price_snaps"))


def stream_fx_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the FX conversion, then reprocess quarantined rows to match the batch job."""
    job = StreamingConversion(
        spark, _create_job_folder(spark), read_table(spark, folder, "fx_rules")
    )
    replay(job, folder)
    return job.repair(read_table(spark, folder, "fx_spots"))


def stream_snap_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the snapshot stream and return both accepted and quarantined rows."""
    job = SnapshotIngest(spark, _create_job_folder(spark))
    replay(job, folder)
    return job.verdicts().drop("received_at")


def stream_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return open and closed alerts for gaps in each security's feed."""
    return replay(GapAlerts(spark, _create_job_folder(spark)), folder)


def stream_latest_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest spot rate for each currency pair."""
    return replay(LatestSpots(spark, _create_job_folder(spark)), folder)


def stream_spot_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spot statistics per currency pair over a one-hour window sliding every 15 minutes."""
    return replay(SlidingSpotStats(spark, _create_job_folder(spark)), folder)


def stream_spot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contiguous periods in which each currency pair has a usable spot rate."""
    return replay(SpotCoverage(spark, _create_job_folder(spark)), folder)


def _create_job_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")

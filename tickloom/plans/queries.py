"""Predefined job runs over a data folder. Each run writes to its own scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import REPORT_HOURS, SCHEDULED_HOURS, STATE_CUTOFF
from tickloom.functions.arrival import is_late
from tickloom.fx.conversion import select_spot_rates
from tickloom.operators.grid import Grid
from tickloom.plans import loads, restatement, rule_tables, saved_state, snapshot_table
from tickloom.plans.archive import SnapshotArchive
from tickloom.plans.both_jobs import Folders, run_jobs
from tickloom.plans.daily_conversion import load_deliveries
from tickloom.plans.hourly_schedule import HourlyScheduler
from tickloom.sources import schemas
from tickloom.sources.readers import (
    read_delivery,
    read_fx,
    read_snaps,
    read_table,
    read_tables,
    table_path,
)
from tickloom.sources.scratch import scratch_folder
from tickloom.sources.store import QUARANTINE, TableStore


def run_both_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run both jobs and summarize their outputs, which are retained at the returned paths."""
    output_folder = scratch_folder(spark, "both-jobs", keep=True)
    rates_paths = Folders(folder, f"{output_folder}/rates")
    stdev_paths = Folders(folder, f"{output_folder}/stdev")
    return run_jobs(spark, rates_paths, stdev_paths, REPORT_HOURS)


def delivered_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read snapshots from a delivered Parquet file the same way the standard deviation job does."""
    return read_delivery(spark, table_path(folder, "price_snaps"), schemas.SNAPSHOTS)


def load_rule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered rule files and return the validation status of each line."""
    return loads.load_rule_lines(
        _create_scratch_store(spark), read_table(spark, folder, "fx_rule_lines")
    )


def load_text_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load the text feed and return the union of the typed and quarantined rows."""
    store = _create_scratch_store(spark)
    loads.load_text_feed(store, read_table(spark, folder, "fx_text_prices"))
    return store.read(loads.TYPED_PRICES_TABLE).unionByName(
        store.read(QUARANTINE).drop("ts_text")
    )


def fx_rules_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply changes to the rule table up to the end of the reporting range."""
    rules, changes = read_tables(spark, folder, "fx_rules", "fx_rule_changes")
    return rule_tables.update_rules(
        _create_scratch_store(spark), rules, changes, REPORT_HOURS.end
    )


def fx_rule_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of each currency pair's rule."""
    rules, changes = read_tables(spark, folder, "fx_rules", "fx_rule_changes")
    return rule_tables.publish_rule_history(
        _create_scratch_store(spark), rules, changes
    )


def fx_conversion_daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the converted price table incrementally, one delivery at a time."""
    return load_deliveries(_create_scratch_store(spark), *read_fx(spark, folder))


def snap_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the snapshots and merge all corrections into them."""
    store = _create_scratch_store(spark)
    snapshot_table.store_snapshots(store, read_snaps(spark, folder))
    snapshot_table.merge_corrections(
        store, read_table(spark, folder, "snap_corrections")
    )
    return snapshot_table.read_snapshots(store)


def archive_old_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Store the snapshots, archive those the reporting range does not need, and return both tiers."""
    archive = SnapshotArchive(_create_scratch_store(spark))
    archive.add(read_snaps(spark, folder))
    archive.archive_before(REPORT_HOURS.start)
    return archive.tiers()


def stdev_save_state(spark: SparkSession, folder: str) -> DataFrame:
    """Save the rolling state at a cutoff and read it back."""
    store = _create_scratch_store(spark)
    saved_state.save_state(store, read_snaps(spark, folder), STATE_CUTOFF)
    return saved_state.read_state(store, STATE_CUTOFF)


def stdev_resume_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Save the rolling state at a cutoff, then resume from it to the end of the reporting range."""
    store = _create_scratch_store(spark)
    snaps = read_snaps(spark, folder)
    saved_state.save_state(store, snaps, STATE_CUTOFF)
    return saved_state.resume_deviations(
        store, snaps, Grid(STATE_CUTOFF, REPORT_HOURS.end)
    )


def stdev_hourly_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly schedule for the last hours of the reporting range."""
    return HourlyScheduler(_create_scratch_store(spark)).publish(
        read_snaps(spark, folder), SCHEDULED_HOURS
    )


def stdev_restate_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mid-price standard deviations, then restate the corrected securities."""
    store = _create_scratch_store(spark)
    snaps, corrections = read_tables(spark, folder, "price_snaps", "snap_corrections")
    restatement.publish_mid_deviations(store, snaps, REPORT_HOURS)
    return restatement.restate_corrected(store, snaps, corrections, REPORT_HOURS)


def stdev_repair_late_snaps(spark: SparkSession, folder: str) -> DataFrame:
    """Publish mid-price standard deviations from on-time snapshots, then reprocess with late data."""
    store = _create_scratch_store(spark)
    snaps = read_snaps(spark, folder)
    restatement.publish_mid_deviations(
        store, snaps.where(~is_late("snap_time")), REPORT_HOURS
    )
    return restatement.reprocess_late_snapshots(store, snaps, REPORT_HOURS)


def _create_scratch_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_folder(spark, "store"))

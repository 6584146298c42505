"""Corrections that update, insert or delete snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.changes import is_upsert, split_changes
from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import top_n_per_group
from tickloom.volatility.snapshots import SNAPSHOT_KEY, select_keyed_snapshots


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per security and time, by `issued_at` then `correction_id`."""
    valid, _ = split_changes(corrections, SNAPSHOT_KEY)
    newest_first = [F.desc("issued_at"), F.desc("correction_id")]
    return top_n_per_group(valid.drop("reason"), SNAPSHOT_KEY, newest_first)


def apply_corrections(snaps: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Drop the snapshots whose key matches a correction, then add the upserted rows."""
    unchanged = lookup_join(
        select_keyed_snapshots(snaps),
        latest_corrections.select(*SNAPSHOT_KEY),
        SNAPSHOT_KEY,
        "left_anti",
    )
    upserted = latest_corrections.where(is_upsert()).withColumnRenamed(
        "correction_id", "snap_id"
    )
    return unchanged.unionByName(select_keyed_snapshots(upserted))

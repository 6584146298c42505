"""Maintain the snapshot table (one row per security and time) and merge corrections into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import nan_to_null
from tickloom.operators.changes import is_upsert, split_changes
from tickloom.operators.series import top_n_per_group
from tickloom.sources.scratch import materialize
from tickloom.sources.store import QUARANTINE, TableStore, collect_distinct_days
from tickloom.volatility.corrections import get_latest_corrections
from tickloom.volatility.prices import quotes
from tickloom.volatility.snapshots import QUOTES, SNAPSHOT_KEY

SNAPSHOT_TABLE = "snapshots"


def store_snapshots(store: TableStore, snaps: DataFrame) -> None:
    """Initialize the table with the first snapshot delivered for each security and time."""
    deduplicated = top_n_per_group(quotes(snaps), SNAPSHOT_KEY, ["snap_id"]).select(
        *SNAPSHOT_KEY,
        F.lit(True).alias("was_delivered"),
        F.lit(None).cast("timestamp_ntz").alias("issued_at"),
        F.lit(None).cast("long").alias("correction_id"),
        F.lit(True).alias("is_present"),
        *QUOTES,
    )
    with store.commit() as commit:
        commit.replace(SNAPSHOT_TABLE, deduplicated, by_day="snap_time")


def merge_corrections(store: TableStore, corrections: DataFrame) -> None:
    """Merge corrections into the affected daily partitions and quarantine rejected ones.

    Each row records the correction that produced it, and deleted rows remain as tombstones. This
    makes the merge idempotent and independent of the order in which corrections arrive.
    """
    accepted, rejected = split_changes(corrections, SNAPSHOT_KEY)
    affected_days = collect_distinct_days(accepted, "snap_time")
    updates = get_latest_corrections(corrections).select(
        *SNAPSHOT_KEY,
        F.lit(False).alias("was_delivered"),
        "issued_at",
        "correction_id",
        is_upsert().alias("is_present"),
        *(nan_to_null(name).alias(name) for name in QUOTES),
    )
    existing = store.read(SNAPSHOT_TABLE, affected_days).join(
        updates, list(SNAPSHOT_KEY), "left_semi"
    )
    version = F.struct("issued_at", "correction_id", "is_present", *QUOTES)
    merged = (
        existing.unionByName(updates)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max("was_delivered").alias("was_delivered"),
            F.max(version).alias("version"),
        )
        .select(*SNAPSHOT_KEY, "was_delivered", "version.*")
    )
    merged = materialize(merged, "merged")
    with store.commit() as commit:
        commit.upsert(
            SNAPSHOT_TABLE, merged, SNAPSHOT_KEY, by_day="snap_time", days=affected_days
        )
        commit.upsert(QUARANTINE, rejected, ["correction_id"])


def read_snapshots(store: TableStore) -> DataFrame:
    """Read the current snapshots, each with its `origin`: 'kept', 'updated' or 'inserted'."""
    origin = (
        F.when(F.col("correction_id").isNull(), "kept")
        .when(F.col("was_delivered"), "updated")
        .otherwise("inserted")
    )
    active_snaps = store.read(SNAPSHOT_TABLE).where("is_present")
    return active_snaps.select(
        *SNAPSHOT_KEY, *QUOTES, origin.alias("origin"), "correction_id"
    )

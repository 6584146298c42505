"""Ingestion of the snapshot stream into a validated, deduplicated table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrival import is_late
from tickloom.functions.times import is_aligned
from tickloom.functions.values import finite_or_null
from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import keys_not_null, top_n_per_group
from tickloom.sources.store import QUARANTINE, RESULTS, Commit
from tickloom.streaming.job import StreamingJob
from tickloom.streaming.revisions import UpsertTable
from tickloom.volatility.snapshots import QUOTES, SNAPSHOT_KEY

_ACCEPTED = UpsertTable(RESULTS, *SNAPSHOT_KEY)


class SnapshotIngest(StreamingJob):
    """Accepts the first on-time snapshot received for each security and whole hour.

    All other rows are quarantined with a `status`: 'no_key', 'off_hour', 'late' or 'repeated'.
    The result is independent of file order. `dropDuplicates` is unsuitable because it keeps an
    arbitrary row within a batch and silently discards the rest.
    """

    feeds = ("price_snaps",)

    def verdicts(self) -> DataFrame:
        """Return all accepted and quarantined snapshots with their status."""
        return self.result().unionByName(self.store.read(QUARANTINE))

    def _plan(self, snapshots: DataFrame) -> DataFrame:
        status = (
            F.when(~keys_not_null(*SNAPSHOT_KEY), "no_key")
            .when(~is_aligned("snap_time"), "off_hour")
            .when(is_late("snap_time"), "late")
            .otherwise("accepted")
        )
        prices = {name: finite_or_null(name) for name in QUOTES}
        return snapshots.withColumns({**prices, "status": status})

    def _absorb(self, commit: Commit, batch: DataFrame) -> None:
        is_valid = F.col("status") == "accepted"
        candidates = batch.where(is_valid)
        days, first_arrival, last_arrival = candidates.agg(
            F.collect_set(F.col("snap_time").cast("date")),
            F.min("received_at"),
            F.max("received_at"),
        ).first()
        high_watermark = commit.noted_time("seen_until") or datetime.min
        commit.notes["seen_until"] = max(
            high_watermark, last_arrival or high_watermark
        ).isoformat()

        arrival_order = ["received_at", "snap_id"]
        if (
            RESULTS in commit
            and first_arrival is not None
            and first_arrival <= high_watermark
        ):
            # Only arrivals at or before the high watermark can replace previously accepted rows.
            batch_keys = candidates.select(*SNAPSHOT_KEY).distinct()
            existing = lookup_join(
                commit.read(RESULTS, days), batch_keys, SNAPSHOT_KEY, "left_semi"
            )
            candidates = candidates.unionByName(existing)
            deduplicated = top_n_per_group(candidates, SNAPSHOT_KEY, arrival_order)
            _ACCEPTED.exchange(commit, existing, deduplicated, days)
        else:
            deduplicated = top_n_per_group(candidates, SNAPSHOT_KEY, arrival_order)
            if RESULTS in commit:
                deduplicated = deduplicated.join(
                    commit.read(RESULTS, days), list(SNAPSHOT_KEY), "left_anti"
                )
            _ACCEPTED.add(commit, deduplicated.select(batch.columns), days)

        duplicates = candidates.join(commit.read(RESULTS, days), "snap_id", "left_anti")
        rejected = batch.where(~is_valid).unionByName(
            duplicates.withColumn("status", F.lit("repeated"))
        )
        commit.append(QUARANTINE, rejected)

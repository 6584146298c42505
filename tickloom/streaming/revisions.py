"""Merge-on-read upserts for date-partitioned tables, avoiding full partition rewrites.

Each batch reads only the stored rows it can affect, recomputes them and appends the changes. A
partition is compacted once its revisions outgrow its base data, which keeps amortized write and
read amplification to a small factor.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.sources.store import (
    CHANGE,
    DELETE,
    INSERT,
    UPDATE,
    Commit,
    Day,
    StoreView,
)


@dataclass(frozen=True)
class UpsertTable:
    """A table with at most one row per `key` and `time`. A null time counts as the latest."""

    name: str
    key: str
    time: str

    def since(self, store: StoreView, start_time: datetime) -> DataFrame:
        """Read the stored rows at or after `start_time`, pruning earlier date partitions."""
        days = [
            day
            for day in store.days(self.name)
            if day is None or day >= start_time.date()
        ]
        time = F.col(self.time)
        return store.read(self.name, days).where(
            time.isNull() | (time >= timestamp_literal(start_time))
        )

    def add(self, commit: Commit, df: DataFrame, days: Collection[Day] = ()) -> None:
        """Append rows that replace no stored rows. Pass `days` if they may span many partitions."""
        commit.append(self.name, df, self.time, days)

    def exchange(
        self, commit: Commit, old: DataFrame, new: DataFrame, days: Collection[Day] = ()
    ) -> None:
        """Replace the stored rows in `old` with `new`. Unchanged rows are not rewritten."""
        commit.revise(self.name, self._differences(old, new), self.key, self.time, days)
        if days_to_compact := commit.outgrown_days(self.name):
            commit.replace(
                self.name,
                commit.read(self.name, days_to_compact),
                self.time,
                days_to_compact,
            )

    def _differences(self, old: DataFrame, new: DataFrame) -> DataFrame:
        key_cols = self.key, self.time
        values = F.struct(*(name for name in new.columns if name not in key_cols))
        combined = old.select(*key_cols, values.alias("old")).unionByName(
            new.select(*key_cols, values.alias("new")), allowMissingColumns=True
        )
        paired = combined.groupBy(*key_cols).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        change_type = (
            F.when(F.isnull("old"), INSERT)
            .when(F.isnull("new"), DELETE)
            .otherwise(UPDATE)
        )
        changed = paired.where("NOT (old <=> new)").select(
            *key_cols, "new.*", change_type.alias(CHANGE)
        )
        return changed.select(*new.columns, CHANGE)

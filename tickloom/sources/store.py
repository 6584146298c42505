"""Parquet tables that persist between job runs and are updated atomically.

Spark writes every change to a new folder. A `commit_log` entry, published last, lists the folders
that make up each table. A job that fails midway therefore leaves the previous version readable,
and its progress metadata is always consistent with its data. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, slot
from tickloom.operators.lookup import lookup_join
from tickloom.sources import commit_log
from tickloom.sources.files import Location, ManagedFolder
from tickloom.sources.sizes import is_small

Day = date | None

# Table names shared across jobs.
RESULTS = "results"
QUARANTINE = "quarantine"
# The change type column used by `revise`, and its values.
CHANGE = "_change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_COMMITS = "commits"
_DAY_COLUMN = "stored_day"
_NULL_DAY_PARTITION = "none"
_FEW_DAYS = 14
_VERSION = "_version"
_FOLDERS_PER_MERGE = 16
_FOLDERS_PER_REWRITE = 4


class StoreView:
    """A point-in-time view of a store's tables and metadata."""

    def __init__(self, root: Location, contents: dict[str, Any]) -> None:
        self._root = root
        self._contents = contents

    @property
    def notes(self) -> dict[str, Any]:
        """Progress metadata recorded by the job."""
        return self._contents["notes"]

    def noted_time(self, name: str) -> datetime | None:
        """Parse an ISO timestamp from the metadata, or return None if it is not set."""
        value = self.notes.get(name)
        return None if value is None else datetime.fromisoformat(value)

    def __contains__(self, table: str) -> bool:
        return table in self._contents["tables"]

    def days(self, table: str) -> list[Day]:
        """The days for which a table has rows. None stands for rows without a time."""
        return [
            _parse_day(partition)
            for partition in self._contents["tables"][table]["folders"]
        ]

    def read(self, table: str, days: Collection[Day] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given day partitions."""
        entry = self._contents["tables"][table]
        partitions = sorted(
            entry["folders"] if days is None else {_label(day) for day in days}
        )
        folders = [
            folder
            for partition in partitions
            for folder in entry["folders"].get(partition, [])
        ]
        df = self._scan(entry, folders)
        return (
            _drop_superseded_rows(df, entry["key"], entry["by_day"])
            if "key" in entry
            else df
        )

    def with_stored(
        self, table: str, df: DataFrame, days: Collection[Day] | None = None
    ) -> DataFrame:
        """Union `df` with the stored table, if the table exists."""
        if table not in self:
            return df
        return df.unionByName(self.read(table, days), allowMissingColumns=True)

    def _scan(self, entry: dict[str, Any], folders: Sequence[str]) -> DataFrame:
        change_fields = f", {CHANGE} string, {_VERSION} long" if "key" in entry else ""
        reader = self._root.spark.read.schema(entry["schema"] + change_fields)
        return reader.parquet(*(f"{self._root.path}/{folder}" for folder in folders))


class Commit(StoreView):
    """An open transaction. Reads include its own uncommitted writes.

    `by_day` names the timestamp column whose date partitions the table, so later changes read and
    rewrite only the affected partitions. `days` lists those partitions, if they are known.
    """

    def __init__(self, store: TableStore, notes: dict[str, Any]) -> None:
        super().__init__(store._root, copy.deepcopy(store._contents))
        self._contents["number"] += 1
        self.notes.update(notes)
        self._store = store

    def append(
        self,
        table: str,
        df: DataFrame,
        by_day: str | None = None,
        days: Collection[Day] | None = None,
    ) -> None:
        """Append rows to a table."""
        self._write(table, _repartition_by_day(df, by_day, days), by_day)

    def replace(
        self,
        table: str,
        df: DataFrame,
        by_day: str | None = None,
        days: Collection[Day] | None = None,
    ) -> None:
        """Overwrite a whole table, or only the given day partitions."""
        self._forget(table, days)
        self.append(table, df, by_day, days)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        by_day: str | None = None,
        days: Collection[Day] | None = None,
    ) -> None:
        """Insert rows, replacing stored rows with the same non-null keys and day."""
        if by_day is not None and days is None:
            days = collect_distinct_days(df, by_day)
        merged = _repartition_by_day(df, by_day, days)
        if table in self:
            unmatched = self.read(table, days).join(
                df.select(*keys), list(keys), "left_anti"
            )
            merged = merged.unionByName(unmatched)
        self._forget(table, days)
        self._write(table, merged, by_day)

    def revise(
        self,
        table: str,
        changes: DataFrame,
        key: str,
        by_day: str,
        days: Collection[Day],
    ) -> None:
        """Append merge-on-read changes without rewriting partitions. `compact` materializes them.

        Each row's `CHANGE` marks it as an insert, or as an update or delete of the stored row with
        the same key and timestamp.
        """
        self._entry(table)["key"] = key
        version = F.lit(self._contents["number"]).cast("long")
        self.append(table, changes.withColumn(_VERSION, version), by_day, days)

    def outgrown_days(self, table: str) -> list[Day]:
        """List changed days with several delta folders whose total size exceeds the base folder."""

        def deltas_exceed_base(folders: Sequence[str]) -> bool:
            base_size, *delta_sizes = (
                (self._root / folder).size() for folder in folders
            )
            return sum(delta_sizes) > base_size

        changed = commit_log.changed_days(self._store._contents, self._contents, table)
        fragmented = (
            partition
            for partition, paths in changed.items()
            if len(paths) >= _FOLDERS_PER_REWRITE
        )
        return [
            _parse_day(partition)
            for partition in fragmented
            if deltas_exceed_base(changed[partition])
        ]

    def merge_small_folders(self) -> None:
        """Run size-tiered compaction on changed partitions with many similarly sized folders.

        This keeps the folder count per day low regardless of the number of appends. Write
        amplification stays bounded, as each rewrite moves a row to a folder several times larger.
        """
        for table, entry in self._contents["tables"].items():
            changed = commit_log.changed_days(
                self._store._contents, self._contents, table
            )
            for folders in (
                paths for paths in changed.values() if len(paths) >= _FOLDERS_PER_MERGE
            ):
                count = _count_compactable(
                    (self._root / folder).size() for folder in reversed(folders)
                )
                if count >= _FOLDERS_PER_MERGE:
                    folder, target = self._new_folder(table)
                    df = self._scan(entry, folders[-count:]).hint("rebalance")
                    df.write.mode("append").parquet(target.path)
                    folders[-count:] = [folder]

    def _entry(self, table: str) -> dict[str, Any]:
        return self._contents["tables"].setdefault(table, {"folders": {}})

    def _new_folder(self, table: str) -> tuple[str, Location]:
        target = (self._root / table).new_folder(
            str(self._contents["number"]), keep=True
        )
        if self._store.keep_versions is not None:
            self._store._last_used[target] = self._contents["number"]
        return target.path.removeprefix(f"{self._root.path}/"), target

    def _forget(self, table: str, days: Collection[Day] | None) -> None:
        if table in self:
            for day in self.days(table) if days is None else days:
                self._contents["tables"][table]["folders"].pop(_label(day), None)

    def _write(self, table: str, df: DataFrame, by_day: str | None) -> None:
        entry = self._entry(table)
        schema = df.drop(CHANGE, _VERSION).schema
        entry.update(schema=schema.toNullable().toDDL(), by_day=by_day)
        folder, target = self._new_folder(table)
        if by_day is None:
            df.write.mode("append").parquet(target.path)
            entry["folders"].setdefault(_NULL_DAY_PARTITION, []).append(folder)
            return
        day = F.coalesce(
            F.col(by_day).cast("date").cast("string"), F.lit(_NULL_DAY_PARTITION)
        )
        df.withColumn(_DAY_COLUMN, day).write.parquet(
            target.path, "append", _DAY_COLUMN
        )
        for name in target.names():
            column, _, partition = name.partition("=")
            if column == _DAY_COLUMN:
                entry["folders"].setdefault(partition, []).append(f"{folder}/{name}")


class TableStore(StoreView):
    """A job's folder of tables, opened at the latest committed version.

    By default nothing is deleted. With `keep_versions=N`, a folder written by this instance is
    deleted once none of the last N commits references it. Readers must finish with it by then.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep_versions: int | None = None
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("At least the present version must be kept")
        root = Location(spark, folder)
        super().__init__(root, commit_log.read_latest(root / _COMMITS))
        self.spark = spark
        self.folder = root.path
        self.keep_versions = keep_versions
        self._last_used: dict[ManagedFolder, int] = {}

    def require_unchanged(self, **settings: Any) -> None:
        """Raise if settings differ from earlier runs. New settings are saved by the next commit."""
        for name, value in settings.items():
            if (stored_value := self.notes.setdefault(name, value)) != value:
                raise ValueError(
                    f"{self.folder} was built with {name}={stored_value}, not {value}"
                )

    def compact(self) -> None:
        """Rewrite day partitions and unpartitioned tables that span multiple folders."""
        with self.commit() as commit:
            for table, entry in self._contents["tables"].items():
                days = [
                    day
                    for day in self.days(table)
                    if len(entry["folders"][_label(day)]) > 1
                ]
                if days:
                    commit.replace(table, self.read(table, days), entry["by_day"], days)

    def unused_folders(self) -> list[str]:
        """List data folders that are no longer referenced by any table."""
        table_dirs = (self._root / table for table in self._contents["tables"])
        referenced = self._used()
        folders = (
            f"{table_dir.path}/{name}"
            for table_dir in table_dirs
            for name in table_dir.names()
        )
        return [folder for folder in folders if folder not in referenced]

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Open a transaction that commits data and metadata atomically if the block succeeds."""
        commit = Commit(self, notes)
        yield commit
        commit_log.publish(self._root / _COMMITS, self._contents, commit._contents)
        self._contents = commit._contents
        if self.keep_versions is not None:
            self._expire()

    def _used(self) -> set[str]:
        entries = self._contents["tables"].values()
        paths = (
            path
            for entry in entries
            for folders in entry["folders"].values()
            for path in folders
        )
        return {"/".join([self.folder, *path.split("/")[:2]]) for path in paths}

    def _expire(self) -> None:
        referenced = self._used()
        version = self._contents["number"]
        for folder, last_used in list(self._last_used.items()):
            if folder.path in referenced:
                self._last_used[folder] = version
            elif version - last_used >= self.keep_versions:
                folder.remove()
                del self._last_used[folder]


def collect_distinct_days(df: DataFrame, time_col: str) -> list[Day]:
    """Collect the distinct dates of a timestamp column. Only one row per day reaches the driver."""
    return [
        row[0] for row in df.select(F.col(time_col).cast("date")).distinct().collect()
    ]


def with_previous_days(days: Collection[Day]) -> set[Day]:
    """Return the given days plus the day before each."""
    return {*days, *(day - DAY for day in days if day not in (None, date.min))}


def _drop_superseded_rows(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Drop deleted and superseded rows. Updates and deletes are rare, so a lookup join is used."""
    changes = df.where(F.col(CHANGE).isin(UPDATE, DELETE))
    changes = changes.select(key, time_col, _VERSION).toDF(
        key, "_revised_time", "_revised_in"
    )
    is_superseded = F.zeroifnull(_VERSION) < F.col("_revised_in")
    is_superseded &= F.col(time_col).eqNullSafe(F.col("_revised_time"))
    upserts = df.where(~F.col(CHANGE).eqNullSafe(DELETE))
    return lookup_join(upserts, changes, [key], "left_anti", is_superseded).drop(
        CHANGE, _VERSION
    )


def _count_compactable(sizes: Iterable[int]) -> int:
    """Return the length of the longest prefix in which no size exceeds half the prefix total."""
    count = total = largest = 0
    for prefix_length, size in enumerate(sizes, start=1):
        total, largest = total + size, max(largest, size)
        count = prefix_length if 2 * largest <= total else count
    return count


def _repartition_by_day(
    df: DataFrame, time_col: str | None, days: Collection[Day] | None
) -> DataFrame:
    """Repartition data spanning many days to avoid writing one small file per task per day."""
    if time_col is None or (days is not None and len(days) <= _FEW_DAYS):
        return df
    # Rebalancing splits large buckets, but evenly sized tasks require several buckets per day.
    time_bucket = slot(time_col, DAY if is_small(df) else DAY / 4)
    return (
        df.withColumn("_period", time_bucket)
        .hint("rebalance", "_period")
        .drop("_period")
    )


def _label(day: Day) -> str:
    return _NULL_DAY_PARTITION if day is None else day.isoformat()


def _parse_day(partition: str) -> Day:
    return None if partition == _NULL_DAY_PARTITION else date.fromisoformat(partition)

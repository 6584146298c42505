"""Base class for streaming jobs: storage layout, exactly-once writes and end-of-input handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.files import Location
from tickloom.sources.scratch import materialize, scratch_folder, scratch_scope
from tickloom.sources.store import RESULTS, Commit, TableStore

# Defaults for a job's query. Settings configured on the session take precedence.
_STREAM_SETTINGS = {
    # Keep state on disk so that processing a backlog is not limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and tables in one folder.

    Each micro-batch updates the tables in a single commit that also records the batch ID. Batches
    that Spark replays after a restart are detected by ID, so no rows are lost or duplicated.

    The result at the end of input is independent of file order. Watermark-based jobs are most
    efficient when batches arrive in `received_at` order, within a tolerance of `slack`. Order
    within a batch does not matter, and `replay` delivers an archive of any size in arrival order.

    Small folders written by batches are compacted as they accumulate. `keep_versions` lets the
    store delete superseded folders, so storage grows with table size rather than job age.
    """

    feeds: ClassVar[tuple[str, ...]]
    """The standard source tables the job consumes, in the order their streams are passed."""
    output_mode: ClassVar[str] = "append"
    rereads_batch: ClassVar[bool] = True
    """Whether `_absorb` reads a batch multiple times, making it worth caching."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slack: timedelta = timedelta(minutes=5),
        keep_versions: int | None = None,
    ) -> None:
        self.store = TableStore(spark, folder, keep_versions)
        self.slack = slack

    @property
    def has_started(self) -> bool:
        """Whether a checkpoint exists, which ties the query to its original source folders."""
        return Location(self.store.spark, self._checkpoint).exists()

    @property
    def has_ended(self) -> bool:
        """Whether the input has been marked as ended and all pending output has been flushed."""
        return self.store.notes.get("has_ended", False)

    def start(
        self,
        *feeds: DataFrame,
        after_batch: Callable[[], object] | None = None,
        **trigger: Any,
    ) -> StreamingQuery:
        """Start or restart the query. Extra keyword arguments go to `DataStreamWriter.trigger`."""
        if self.has_ended:
            raise ValueError(
                f"The input of {self.store.folder} has been declared ended"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._commit_batch(batch, batch_id)
            if after_batch:
                after_batch()

        writer = (
            self._plan(*feeds)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(process_batch)
        )
        with _temporary_stream_settings(self.store.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *feeds: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*feeds, availableNow=True).awaitTermination()

    def run_to_end(self, *feeds: DataFrame) -> DataFrame:
        """Process the rest of a bounded input, flush pending rows, and return the result.

        Out-of-order files may cause a feed to be reread, so all its files must still be available.
        """
        if not self.has_ended:
            self.catch_up(*feeds)
            with scratch_scope(), self.store.commit(has_ended=True) as commit:
                if "batch" not in commit.notes:
                    # No batch runs without input files, but the tables must still be created.
                    schema = self._plan(*feeds).schema
                    self._absorb(commit, self.store.spark.createDataFrame([], schema))
                self._flush(commit, *feeds)
        return self.result()

    def result(self) -> DataFrame:
        """Return the output committed so far."""
        return self.store.read(RESULTS)

    @abstractmethod
    def _plan(self, *feeds: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def _absorb(self, commit: Commit, batch: DataFrame) -> None:
        """Apply one micro-batch from `_plan` to the tables."""

    def _flush(self, commit: Commit, *feeds: DataFrame) -> None:
        """Write any output still pending at the end of input."""

    @property
    def _checkpoint(self) -> str:
        return f"{self.store.folder}/checkpoint"

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == self.store.notes.get("batch"):
            # This batch is already committed, but must still run to advance Spark's state store.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id < self.store.notes.get("batch", 0):
            raise ValueError(
                f"The checkpoint in {self.store.folder} is older than its tables"
            )
        if self.rereads_batch:
            batch.persist()
        try:
            with scratch_scope(), self.store.commit(batch=batch_id) as commit:
                self._absorb(commit, batch)
                commit.merge_small_folders()
        finally:
            batch.unpersist()


def excerpt(feed: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `filter_fn` to an entire batch or streaming feed and materialize a scratch table."""
    if not feed.isStreaming:
        return materialize(filter_fn(feed), "excerpt")
    folder = scratch_folder(feed.sparkSession, "excerpt")
    writer = feed.writeStream.option(
        "checkpointLocation", f"{folder}/_checkpoint"
    ).foreachBatch(
        lambda batch, _: filter_fn(batch).write.mode("append").parquet(folder)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return feed.sparkSession.read.schema(feed.schema).parquet(folder)


@contextmanager
def _temporary_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for settings the session has not configured.

    A query copies the session config when it starts, so they can be unset immediately afterwards.
    """
    settings = dict(_STREAM_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Stateful shuffles are never coalesced, and 200 state stores are wasteful on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = settings.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

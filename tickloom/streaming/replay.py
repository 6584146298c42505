"""Replay an archive of any size through a streaming job, regardless of file order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROSECOND, slot
from tickloom.sources.files import Location
from tickloom.sources.readers import is_standard, read_table, stream_table, table_path
from tickloom.sources.sizes import input_bytes
from tickloom.streaming.job import StreamingJob

_BATCH_BYTES_PER_PARTITION = 64 * 1024 * 1024
_DELIVERY = "delivery"


def replay(
    job: StreamingJob, archive_path: str, deliveries: int | None = None
) -> DataFrame:
    """Run a streaming job to completion over the tables in a data folder and return its result.

    An archive that is too large for one micro-batch is first split by arrival time into
    `deliveries` chunks. The default count keeps the batch size proportional to the number of
    shuffle partitions. A single query processes the deliveries in order, so its state stays
    bounded. Files with a non-standard layout are converted during staging. Call this again to
    resume an interrupted replay.
    """
    spark = job.store.spark
    store_dir = Location(spark, job.store.folder)
    pending = store_dir / "pending"
    inbox = store_dir / "inbox"
    if not pending.exists():
        feeds = {table: read_table(spark, archive_path, table) for table in job.feeds}
        batch_bytes = _BATCH_BYTES_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        deliveries = deliveries or math.ceil(
            sum(map(input_bytes, feeds.values())) / batch_bytes
        )
        skip_staging = deliveries <= 1 and all(
            is_standard(spark, archive_path, table) for table in feeds
        )
        if skip_staging or job.has_started:
            return job.run_to_end(
                *(stream_table(spark, archive_path, table) for table in job.feeds)
            )
        with pending.drafted() as staging_dir:
            _split_by_arrival(feeds, deliveries, staging_dir)

    input_dirs = {
        table: Location(spark, table_path(inbox.path, table)) for table in job.feeds
    }
    for input_dir in input_dirs.values():
        input_dir.make_folder()
    streams = [stream_table(spark, inbox.path, table) for table in job.feeds]
    names = {name for table in job.feeds for name in (pending / table).names()}
    remaining = sorted(
        (name for name in names if name.startswith(_DELIVERY)), reverse=True
    )

    def deliver_next() -> None:
        if remaining:
            for table, input_dir in input_dirs.items():
                if (pending / table / remaining[-1]).exists():
                    (pending / table / remaining[-1]).move_to(input_dir / remaining[-1])
            remaining.pop()

    if remaining:
        # Move files only before the query starts or between batches, never during file listing.
        # On restart, either the next delivery is in place or the batch that moves it is retried.
        if not job.has_started:
            deliver_next()
        query = job.start(*streams, after_batch=deliver_next)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return job.run_to_end(*streams)


def _split_by_arrival(
    feeds: Mapping[str, DataFrame], deliveries: int, target: Location
) -> None:
    """Write the feeds to numbered partitions of similar size, with shared arrival-time bounds."""
    arrival = (
        F.zeroifnull(slot("received_at", MICROSECOND)).cast("double").alias("arrival")
    )
    arrivals = reduce(
        DataFrame.union, (feed.select(arrival) for feed in feeds.values())
    )
    probabilities = [i / deliveries for i in range(1, deliveries)]
    bounds = (
        probabilities
        and arrivals.approxQuantile("arrival", probabilities, 0.1 / deliveries)
    ) or [0.0]
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="arrival", outputCol="number")
    partition_col = F.format_string("%06.0f", "number").alias(_DELIVERY)
    for table, feed in feeds.items():
        bucketed = bucketizer.transform(feed.select("*", arrival)).select(
            *feed.columns, partition_col
        )
        writer = bucketed.hint("rebalance", _DELIVERY).write.partitionBy(_DELIVERY)
        writer.parquet((target / table).path)

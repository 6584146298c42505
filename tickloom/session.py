"""Build a SparkSession with the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window functions cost far more per byte than a shuffle, so run small partitions in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep a typical time slice in memory instead of moving it to a spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    "spark.sql.session.timeZone": "UTC",
    # pandas writes nanosecond timestamps, which Spark can only read as longs.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that loop over hours or days reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

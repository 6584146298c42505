"""Run the conversion job followed by the deviation job, and summarise their outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.grid import Grid
from tickloom.plans.conversion_job import ConversionFiles, run_conversion
from tickloom.plans.deviation_job import SNAPSHOT_FILE, run_deviations
from tickloom.plans.results import JobResult


@dataclass(frozen=True)
class Folders:
    """Input and output paths for a job."""

    input: str
    output: str


def run_jobs(
    spark: SparkSession,
    rates_paths: Folders,
    stdev_paths: Folders,
    hours: Grid,
    conversion_files: ConversionFiles = ConversionFiles(),
    snapshot_file: str = SNAPSHOT_FILE,
) -> DataFrame:
    """Run both jobs sequentially, read back their outputs, and return one summary row per job.

    If the first job fails, the second does not start.
    """
    conversion = run_conversion(
        spark, rates_paths.input, rates_paths.output, conversion_files
    )
    deviations = run_deviations(
        spark, stdev_paths.input, stdev_paths.output, hours, file=snapshot_file
    )
    rates_summary = _summarise_job_output(
        conversion, job="rates", run_order=1, time="ts"
    )
    stdev_summary = _summarise_job_output(
        deviations, job="stdev", run_order=2, time="snap_time"
    )
    return rates_summary.unionByName(stdev_summary)


def _summarise_job_output(
    result: JobResult, job: str, run_order: int, time: str
) -> DataFrame:
    return result.read_back().agg(
        F.lit(job).alias("job"),
        F.lit(run_order).alias("run_order"),
        F.lit(result.source.count()).cast("long").alias("input_rows"),
        F.count("*").alias("output_rows"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.lit(result.path).alias("output_path"),
    )

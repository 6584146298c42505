"""Mergeable quantile sketches stored as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose bounds grow geometrically, so every quantile is accurate to
within `RELATIVE_ERROR`, and 1,400 buckets cover six orders of magnitude. Merging sums the counts.
Unlike Spark's built-in sketches, the result is deterministic and independent of merge order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sentinel index far below every other bucket, so its value underflows to exactly zero.
_ZERO_BUCKET = -1_000_000


def sketch(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Sketch non-negative values per group, returning `group_cols`, `bucket` and `count`."""
    bucket = F.when(
        value > 0, F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.where(value.isNotNull()).groupBy(*group_cols, bucket.alias("bucket")).count()
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll sketches up to coarser groups, or merge sketches from multiple runs."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def compress_sketches(
    sketches: DataFrame, group_cols: Sequence[str], weight: float
) -> DataFrame:
    """Compress each sketch to its 100 percentiles, rescaling the counts to sum to `weight`."""
    window = Window.partitionBy(*group_cols)
    total = F.sum("count").over(window)
    cumulative = F.sum("count").over(window.orderBy("bucket"))
    percent = F.round(100 * cumulative / total) - F.round(
        100 * (cumulative - F.col("count")) / total
    )
    compressed_df = sketches.select(
        *group_cols, "bucket", (percent * weight / 100).alias("count")
    )
    return compressed_df.where("count > 0")


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and one quantile column per entry in `probabilities`.

    Each quantile is the smallest value whose cumulative fraction is at least that probability.
    """
    window = Window.partitionBy(*group_cols)
    cdf_df = sketches.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bucket"))
            / F.sum("count").over(window),
            "value": F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket")
            * (1 - RELATIVE_ERROR),
        }
    )
    quantile_exprs = (
        F.min(F.when(F.col("reached") >= probability, F.col("value"))).alias(name)
        for name, probability in probabilities.items()
    )
    return cdf_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *quantile_exprs
    )

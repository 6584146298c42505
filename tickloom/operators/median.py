"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ordered import OrderedGroups, running_sum
from tickloom.operators.series import drop_null_keys
from tickloom.operators.skew import detect_skew


def exact_median(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's median, ignoring nulls and averaging the middle two for an even count.

    The built-in aggregate holds a group's values in one task's memory. Skewed groups are instead
    counted by value, and the middle is found from cumulative counts in both directions.
    """
    non_null_df = drop_null_keys(df.select(*by, value_col), value_col)
    skew = detect_skew(non_null_df, by)
    median = F.median(value_col).alias(value_col)
    if not skew:
        return non_null_df.groupBy(*by).agg(median)
    unskewed, skewed = skew.split(non_null_df, by)
    value_counts = skewed.groupBy(*by, value_col).agg(F.count("*").alias("_equal"))
    ranked = (
        OrderedGroups.of(value_counts, by, [value_col], skew)
        .add(_at_most=running_sum("_equal"))
        .reversed()
        .add(_at_least=running_sum("_equal"))
    )
    middle = ranked.rows().where(
        F.abs(F.col("_at_most") - F.col("_at_least")) <= F.col("_equal")
    )
    return unskewed.unionByName(middle.select(*by, value_col)).groupBy(*by).agg(median)

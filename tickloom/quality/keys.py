"""Key uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ordered import OrderedGroups, running_min, running_sum
from tickloom.operators.series import keys_not_null
from tickloom.quality.verdicts import QualityError, enforce_check

_MAX_PAIRS_IN_MESSAGE = 1000


class RepeatedRules(QualityError):
    """Raised when a currency pair has more than one rule."""


def repeated_keys(
    df: DataFrame, key_columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return the duplicate keys with their `row_count`."""
    counts = df.groupBy(*key_columns).agg(F.count("*").alias("row_count"))
    return enforce_check(
        counts.where(F.col("row_count") > 1),
        f"Repeated {', '.join(key_columns)}",
        strict,
    )


def require_one_rule_per_pair(rules: DataFrame) -> None:
    """Raise an error listing any pairs with multiple rules, as a join would duplicate their prices."""
    if not (duplicates := repeated_keys(rules, ["ccy_pair"])).isEmpty():
        raise RepeatedRules(
            "Repeated ccy_pair", duplicates.orderBy("ccy_pair"), _MAX_PAIRS_IN_MESSAGE
        )


def repeated_rows(
    df: DataFrame,
    key_columns: Sequence[str],
    order_column: str,
    compare_columns: Sequence[str] = (),
) -> DataFrame:
    """Return every row after the first for each key, with `occurrence` numbered from 2.

    The `first` struct holds the first row's `order_column` and `compare_columns`.
    """
    numbered = OrderedGroups.of(df, key_columns, [order_column]).add(
        occurrence=running_sum(F.lit(1)),
        first=running_min(F.struct(order_column, *compare_columns)),
    )
    return numbered.rows().where(F.col("occurrence") > 1)


def profile_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row of exact counts: total rows, null-key rows, distinct keys and duplicate keys."""
    rows_per_key = F.col("rows")
    has_key = keys_not_null(*key_columns)
    profile = (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("rows"))
        .agg(
            F.zeroifnull(F.sum(rows_per_key)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(~has_key, rows_per_key))).alias("null_key_rows"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
        )
    )
    return profile.withColumn("is_unique", F.col("distinct_keys") == F.col("row_count"))

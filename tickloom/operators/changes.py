"""Change data capture (CDC) messages that upsert or delete the rows of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import holds
from tickloom.operators.series import keys_not_null

UPSERT, DELETE = "upsert", "delete"


def is_upsert() -> Column:
    """Return whether a change message is an upsert."""
    return F.col("change_kind") == UPSERT


def split_changes(
    changes: DataFrame, required_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid messages and the deduplicated rejects, with the reason in `problem`."""
    has_keys = keys_not_null(*required_cols)
    is_valid = has_keys & F.col("change_kind").isin(UPSERT, DELETE)
    reject_reason = F.when(has_keys, "unknown_kind").otherwise("no_key")
    rejected = (
        changes.where(~holds(is_valid)).distinct().withColumn("problem", reject_reason)
    )
    return changes.where(is_valid), rejected

"""Join a large, skewed fact table to a lookup table that is usually small."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tickloom.operators.skew import detect_skew
from tickloom.sources.scratch import materialize
from tickloom.sources.sizes import is_small

# Session config key: the maximum size, in bytes, of a table that may be broadcast.
BROADCAST_BYTES = "spark.tickloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
_FIELD_BYTES = 8
_SALT = "_salt"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Run a left, inner, semi or anti equi-join with an optional extra condition.

    The lookup is broadcast only if its estimated size is within the threshold. Otherwise both
    tables are shuffled, with hot keys salted across tasks. Small joins are left to Spark.
    """
    if is_small(facts):
        return _join(facts, lookup, on, how, where)
    if fits_broadcast(lookup):
        return _join(facts, F.broadcast(lookup), on, how, where)
    skew = detect_skew(facts, on)
    if not skew:
        return _join(facts, lookup, on, how, where)
    num_salts = F.when(skew.contains(on), skew.pieces).otherwise(1).cast("long")
    facts = facts.withColumn(_SALT, F.pmod(F.xxhash64("*"), num_salts))
    lookup = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _join(facts, lookup, [*on, _SALT], how, where).drop(_SALT)


def prune_unmatched(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Filter out unmatched fact rows, unless that would require an extra shuffle.

    This is only an optimisation. Use it where unmatched rows would not change the result.
    """
    if is_small(facts):
        return _join(facts, lookup, on, "left_semi", where)
    if fits_broadcast(lookup):
        return _join(facts, F.broadcast(lookup), on, "left_semi", where)
    return facts


def anti_join_by_keys(
    facts: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the fact rows whose keys are not in `other`, for large tables with little overlap.

    Only the join keys are shuffled, once, to find the shared keys, which then serve as a lookup.
    """
    shared_keys = other.select(*on).join(facts.select(*on), list(on), "left_semi")
    shared_keys = materialize(shared_keys, "shared-keys")
    return (
        facts
        if shared_keys.isEmpty()
        else lookup_join(facts, shared_keys, on, "left_anti")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = reduce(add, map(_field_bytes, df.schema), F.lit(_ROW_OVERHEAD_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _field_bytes(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, AtomicType):
        value = value.cast("string")
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(_FIELD_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)) + _FIELD_BYTES


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    condition = reduce(and_, conditions if where is None else [*conditions, where])
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )

"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, slot
from tickloom.functions.values import holds
from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordered import OrderedGroups, running_max
from tickloom.operators.series import drop_null_keys
from tickloom.operators.slices import (
    SLICE,
    SlicePlan,
    plan_slices,
    candidate_slice_widths,
)

_MATCH = "_match"
_IS_LEFT = "_is_left"
_MAX_LOOKUP_VERSIONS = 32


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    tolerance: timedelta | None = None,
    matched_time: str | None = None,
) -> DataFrame:
    """Add the value columns of the latest matching `right` row to every row of `left`.

    The match has the same `by` keys and the greatest `on` within `[on - tolerance, on]`. All values
    come from that one row, so nulls are not filled from older rows. Timestamp ties are broken by
    the greatest values, in column order with nulls lowest. Null keys and timestamps never match.
    `matched_time` names an optional output column for the matched row's timestamp.

    Both tables are shuffled once and scanned together in time order, which avoids join fan-out.
    Hot keys are split into time slices, each seeded with the last right row before it.
    """
    value_cols = _value_columns(left, right, [*by, on])
    right_rows = drop_null_keys(right, *by, on).select(
        *by, on, F.struct(on, *value_cols).alias(_MATCH)
    )
    plan = plan_slices(
        [left, right_rows], by, on, candidate_slice_widths(max(tolerance or HOUR, HOUR))
    )
    left_rows = plan.label(left, on)
    right_rows = plan.label(right_rows, on)

    candidates = _deduplicate_skewed_slices(right_rows, plan, on)
    if plan.width is not None:
        candidates = candidates.unionByName(
            _last_quote_before_slice(left_rows, right_rows, plan, on, tolerance)
        )
    combined = left_rows.withColumn(_IS_LEFT, F.lit(True)).unionByName(
        candidates.withColumn(_IS_LEFT, F.lit(False)), allowMissingColumns=True
    )
    groups = OrderedGroups.of(combined, plan.group, [on, _IS_LEFT], plan.crowding)
    matched = groups.add(**{_MATCH: running_max(_MATCH)}).rows().where(_IS_LEFT)

    match = F.col(_MATCH)
    if tolerance is not None:
        match = F.when(F.col(on) - match[on] <= F.lit(tolerance), match)
    new_cols = {name: match[name] for name in value_cols}
    if matched_time is not None:
        new_cols[matched_time] = match[on]
    return matched.withColumns(new_cols).drop(SLICE, _IS_LEFT, _MATCH)


def asof_lookup(
    left: DataFrame, right: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """As-of join, without a tolerance, to a slowly changing `right` such as effective-dated rules.

    If every key has only a few versions, they become validity periods that `left` looks up without
    a shuffle. With more versions that would be a range join, so this falls back to `asof_join`.
    """
    right = drop_null_keys(right, *by, on)
    if (
        not right.groupBy(*by)
        .count()
        .where(F.col("count") > _MAX_LOOKUP_VERSIONS)
        .isEmpty()
    ):
        return asof_join(left, right, by, on)
    window = Window.partitionBy(*by).orderBy(
        on, *_value_columns(left, right, [*by, on])
    )
    periods = right.withColumn("_until", F.lead(on).over(window)).withColumnRenamed(
        on, "_since"
    )
    is_effective = (F.col(on) >= F.col("_since")) & ~holds(F.col(on) >= F.col("_until"))
    return lookup_join(left, periods, by, where=is_effective).drop("_since", "_until")


def _value_columns(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[str]:
    """Return the non-key columns of `right`, raising if any also exist in `left`."""
    value_cols = [name for name in right.columns if name not in join_keys]
    conflicts = sorted(set(value_cols) & set(left.columns))
    if conflicts:
        raise ValueError(f"Both sides of the join have the columns {conflicts}")
    return value_cols


def _deduplicate_skewed_slices(
    right_rows: DataFrame, plan: SlicePlan, on: str
) -> DataFrame:
    """Keep one row per timestamp in skewed slices, as range partitioning can't split equal rows."""
    if not plan.crowding:
        return right_rows
    unskewed, skewed = plan.crowding.split(right_rows, plan.group)
    deduplicated = skewed.groupBy(*plan.group, on).agg(F.max(_MATCH).alias(_MATCH))
    return unskewed.unionByName(deduplicated)


def _last_quote_before_slice(
    left_rows: DataFrame,
    right_rows: DataFrame,
    plan: SlicePlan,
    on: str,
    tolerance: timedelta | None,
) -> DataFrame:
    """Return, for each slice, the last earlier right row that could still match."""
    latest_match = F.max(_MATCH).alias(_MATCH)
    if tolerance is not None and tolerance <= plan.width:
        valid_in_next_slice = slot(F.col(on) + F.lit(tolerance), plan.width) > F.col(
            SLICE
        )
        latest_per_slice = (
            right_rows.where(valid_in_next_slice).groupBy(*plan.group).agg(latest_match)
        )
        seed_rows = latest_per_slice.withColumn(SLICE, F.col(SLICE) + 1)
    else:
        # This window holds at most two rows per slice, however dense the ticks are.
        preceding_window = Window.partitionBy(*plan.by).orderBy(SLICE)
        preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
        left_slices = (
            drop_null_keys(left_rows, *plan.by, on).select(*plan.group).distinct()
        )
        seed_rows = (
            right_rows.groupBy(*plan.group)
            .agg(latest_match)
            .unionByName(
                left_slices.withColumn(_IS_LEFT, F.lit(True)), allowMissingColumns=True
            )
            .withColumn(_MATCH, F.max(_MATCH).over(preceding_window))
            .where(F.col(_IS_LEFT) & F.col(_MATCH).isNotNull())
        )
    return seed_rows.select(*plan.group, F.col(_MATCH)[on].alias(on), _MATCH)

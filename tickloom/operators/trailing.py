"""Aggregate ticks over a trailing time window without materializing the window for each row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import bucket_start
from tickloom.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    running_max,
    running_min,
    running_sum,
)
from tickloom.operators.series import drop_null_keys
from tickloom.operators.slices import SLICE, SlicePlan, subdivide_span, plan_slices

# Event order at equal timestamps: ticks entering the window, query rows, then ticks leaving it.
_ENTERS, _ASKS, _LEAVES = range(3)
_ROLE = "_role"


def with_trailing_summary(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    value: str,
    span: timedelta,
) -> DataFrame:
    """Add `summary`: the count, min, max and mean of `value` over `[on - span, on]` in `right`.

    Each window consists of a prefix of the row's own slice, a suffix of the slice one span earlier,
    and the full slices in between. Each tick is therefore emitted twice: as an entry event and as
    an exit event. Forward and backward running aggregates then give the prefix and suffix. The cost
    is linear in the row count regardless of tick density, and no subtraction is needed. Larger
    inputs use more tasks and narrower slices, which keeps the sort size per task constant.
    """
    ticks = drop_null_keys(right, *by, on, value)
    plan = plan_slices([left, ticks], by, on, subdivide_span(span))
    entry_events = ticks.select(
        *by, on, F.lit(_ENTERS).alias(_ROLE), F.col(value).alias("_new")
    )
    exit_events = ticks.select(
        *by,
        (F.col(on) + F.lit(span)).alias(on),
        F.lit(_LEAVES).alias(_ROLE),
        F.col(value).alias("_old"),
    )
    events = (
        left.withColumn(_ROLE, F.lit(_ASKS))
        .unionByName(entry_events, allowMissingColumns=True)
        .unionByName(exit_events, allowMissingColumns=True)
    )
    events, entry_stats = plan.label(events, on), _row_statistics("_new")
    if plan.width < span:
        full_slices = _aggregate_full_slices(left, ticks, plan, on, value, span)
        events = events.unionByName(full_slices, allowMissingColumns=True)
        entry_stats = {
            name: F.coalesce(F.col("_between")[name], expr)
            for name, expr in entry_stats.items()
        }

    # A burst's exit events skew a second slice, so skew detection has to run again to find it.
    skew_profile = None if plan.crowding else plan.crowding
    query_rows = (
        OrderedGroups.of(events, plan.group, [on, _ROLE], skew_profile)
        .add(**_running_aggregates("_new", entry_stats))
        .where(F.col(_ROLE) != _ENTERS)
        .reversed()
        .add(**_running_aggregates("_old", _row_statistics("_old")))
        .rows()
        .where(F.col(_ROLE) == _ASKS)
    )

    def get_total(statistic: str) -> Column:
        return F.zeroifnull(f"_new_{statistic}") + F.zeroifnull(f"_old_{statistic}")

    summary = F.struct(
        get_total("count").alias("count"),
        F.least("_new_min", "_old_min").alias("min"),
        F.greatest("_new_max", "_old_max").alias("max"),
        F.try_divide(get_total("sum"), get_total("count")).alias("mean"),
    )
    return query_rows.select(*left.columns, summary.alias("summary"))


def _row_statistics(column: str) -> dict[str, Column]:
    """Return the contribution of a single, possibly null, value to each statistic."""
    value = F.col(column)
    return {
        "count": value.isNotNull().cast("long"),
        "sum": value,
        "min": value,
        "max": value,
    }


def _running_aggregates(
    prefix: str, statistics: Mapping[str, Column]
) -> dict[str, RunningAggregate]:
    agg_fns = {
        "count": running_sum,
        "sum": running_sum,
        "min": running_min,
        "max": running_max,
    }
    return {
        f"{prefix}_{name}": agg_fns[name](expr) for name, expr in statistics.items()
    }


def _aggregate_full_slices(
    left: DataFrame,
    ticks: DataFrame,
    plan: SlicePlan,
    on: str,
    value: str,
    span: timedelta,
) -> DataFrame:
    """For each slice with a query row, aggregate the slices fully inside its trailing window.

    The totals are emitted as one entry event at the start of the slice, because a join would sort
    all query rows again.
    """
    slice_totals = (
        plan.label(ticks, on)
        .groupBy(*plan.group)
        .agg(
            F.count(value).alias("count"),
            F.sum(value).alias("sum"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )
    query_slices = (
        plan.label(drop_null_keys(left, *plan.by, on), on)
        .select(*plan.group)
        .distinct()
    )
    window = Window.partitionBy(*plan.by).orderBy(SLICE)
    window = window.rangeBetween(1 - span // plan.width, -1)
    agg_fns = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    window_totals = F.struct(
        *(fn(name).over(window).alias(name) for name, fn in agg_fns.items())
    )
    slice_start = bucket_start(SLICE, plan.width).alias(on)
    return (
        slice_totals.unionByName(
            query_slices.withColumn(_ROLE, F.lit(_ASKS)), allowMissingColumns=True
        )
        .withColumn("_between", window_totals)
        .where(F.col(_ROLE) == _ASKS)
        .select(*plan.group, slice_start, F.lit(_ENTERS).alias(_ROLE), "_between")
    )

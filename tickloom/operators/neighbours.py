"""Skew-safe lag and lead: find the ticks directly before and after each tick."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.series import drop_null_keys
from tickloom.operators.slices import (
    SLICE,
    SlicePlan,
    plan_slices,
    candidate_slice_widths,
)


def with_neighbours(
    df: DataFrame, by: Sequence[str], on: str, value_col: str, tolerance: timedelta
) -> DataFrame:
    """Return the max value per key and timestamp, with `previous` and `next` within `tolerance`.

    Hot keys are split into time slices, each padded with the nearest tick on either side.
    Deduplicating by timestamp bounds the size of a narrow slice, even during a burst.
    """
    ticks = drop_null_keys(df, *by, on, value_col)
    widths = candidate_slice_widths(tolerance)
    plan = plan_slices([ticks], by, on, widths)
    if plan.crowding:
        plan = replace(plan, width=widths[-1])
    by_timestamp = plan.label(ticks, on).groupBy(*plan.group, on)
    rows = by_timestamp.agg(F.max(value_col).alias(value_col), F.lit(True).alias("own"))
    tick = F.struct(on, value_col)
    if plan.width is not None:
        rows = rows.unionByName(
            _adjacent_slice_ticks(rows, plan, tick), allowMissingColumns=True
        )

    window = Window.partitionBy(*plan.group).orderBy(on)
    neighbours = {
        "previous": F.lag(tick).over(window),
        "next": F.lead(tick).over(window),
    }
    neighbour_values = [
        F.when(
            F.abs(F.col(name)[on] - F.col(on)) <= F.lit(tolerance),
            F.col(name)[value_col],
        ).alias(name)
        for name in neighbours
    ]
    return (
        rows.withColumns(neighbours)
        .where("own")
        .select(*by, on, value_col, *neighbour_values)
    )


def _adjacent_slice_ticks(ticks: DataFrame, plan: SlicePlan, tick: Column) -> DataFrame:
    boundaries = ticks.groupBy(*plan.group).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last")
    )
    window = Window.partitionBy(*plan.by).orderBy(SLICE)
    adjacent = F.array_compact(
        F.array(F.lag("last").over(window), F.lead("first").over(window))
    )
    return boundaries.withColumn("outer", adjacent).select(
        *plan.group, F.inline("outer")
    )

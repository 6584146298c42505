"""Partition tick series into time slices so that a few hot keys can use the whole cluster."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROSECOND, slot
from tickloom.operators.skew import Crowding, detect_skew_by_grouping
from tickloom.sources.sizes import is_small

SLICE = "_slice"
# Candidate slice counts per span. The narrowest slice of an hour is about 3.5 seconds.
_DIVISIONS = (1, 8, 64, 1024)
_WIDE_SLICE_SPANS = 16
# Hash partitioning balances tasks only if a partition fits several of even the largest slices.
_SLICES_PER_PARTITION = 8


@dataclass(frozen=True)
class SlicePlan:
    """A slice width and the (key, slice) groups that bursts leave skewed even at that width."""

    by: Sequence[str]
    width: timedelta | None
    """None if each key's full history fits in a single slice."""
    crowding: Crowding
    many_untimed: bool = False
    """Whether there are too many rows with a null timestamp for a single slice."""

    @property
    def group(self) -> list[str]:
        """The grouping columns that identify one slice of one key."""
        return [SLICE, *self.by]

    def label(self, df: DataFrame, on: str) -> DataFrame:
        """Add a column with each row's slice number."""
        slice_number = _slice_number(on, self.width)
        if self.many_untimed:
            # Rows with a null timestamp never match, so they can be hashed to any slice.
            slice_number = _fallback_if_null_time(on, slice_number, F.xxhash64("*"))
        return df.withColumn(SLICE, slice_number)


def subdivide_span(span: timedelta) -> list[timedelta]:
    """Return the span followed by progressively narrower widths that divide it evenly."""
    return [
        span / divisor for divisor in _DIVISIONS if (span // MICROSECOND) % divisor == 0
    ]


def candidate_slice_widths(span: timedelta) -> list[timedelta | None]:
    """Return widths, widest first: unsliced, a multiple of the span, the span and its fractions."""
    return [None, _WIDE_SLICE_SPANS * span, *subdivide_span(span)]


def plan_slices(
    dfs: Sequence[DataFrame],
    by: Sequence[str],
    on: str,
    widths: Sequence[timedelta | None],
) -> SlicePlan:
    """Choose the first of `widths`, ordered widest first, that keeps skew acceptably low."""
    ticks = reduce(DataFrame.unionByName, (df.select(*by, on) for df in dfs))
    if is_small(ticks):
        return SlicePlan(by, widths[0], Crowding())
    # Exclude a row from a grouping's skew counts by giving it a unique key.
    row_id = F.monotonically_increasing_id()
    groupings = [
        [_fallback_if_null_time(on, _slice_number(on, width), row_id), *by]
        for width in widths
    ]
    groupings.append([_fallback_if_null_time(on, row_id, F.lit(-1)), *by])
    *profiles, null_time_skew = detect_skew_by_grouping(
        ticks, groupings, _SLICES_PER_PARTITION
    )
    # A burst at a single timestamp is skewed at any width, so the last load is the lower bound.
    max_load = 1.5 * profiles[-1].load
    width, skew_profile = next(
        pair for pair in zip(widths, profiles) if pair[1].load <= max_load
    )
    return SlicePlan(by, width, skew_profile, many_untimed=bool(null_time_skew))


def _slice_number(on: str, width: timedelta | None) -> Column:
    return F.lit(0).cast("long") if width is None else slot(on, width)


def _fallback_if_null_time(on: str, value: Column, fallback: Column) -> Column:
    return F.when(F.col(on).isNull(), fallback).otherwise(value)

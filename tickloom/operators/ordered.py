"""Running aggregates over ordered groups of any size.

Unskewed groups use a plain window with one shuffle. Skewed groups are range-partitioned into
consecutive segments. Each segment is windowed separately and combined with a one-row summary of
the preceding segments, which gives exactly the same result as a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.values import as_column
from tickloom.operators.skew import Crowding, detect_skew
from tickloom.sources.scratch import materialize

_SEGMENT = "_segment"
_BEFORE = "_before"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per segment and then merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    """The aggregate function applied over the window."""
    summarize: Callable[[Column, Callable[[Column], Column]], Column]
    """Aggregates a whole segment, given a function that selects the segment's last value."""
    combine: Callable[[Column, Column], Column]
    """Merges the result within a segment with the result of the preceding segments."""
    include_current: bool = True


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the sum up to and including each row; null before the first non-null value."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: F.coalesce(a + b, a, b),
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Return the minimum up to and including each row."""
    return RunningAggregate(as_column(value), F.min, lambda v, _: F.min(v), F.least)


def running_max(value: Column | str) -> RunningAggregate:
    """Return the maximum up to and including each row."""
    return RunningAggregate(as_column(value), F.max, lambda v, _: F.max(v), F.greatest)


def last_known(value: Column | str) -> RunningAggregate:
    """Return the latest non-null value up to and including each row (forward fill)."""
    return RunningAggregate(
        as_column(value),
        lambda v: F.last(v, ignorenulls=True),
        lambda v, last: last(v),
        F.coalesce,
    )


def previous(value: Column | str) -> RunningAggregate:
    """Return the latest non-null value before each row; same as `lag` if there are no nulls."""
    return replace(last_known(value), include_current=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows to which running aggregates can be added by chained calls."""

    ordinary: DataFrame
    segmented: DataFrame | None
    by: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    tasks: int | None = None
    """Target partition count for the segments, or None if no repartition is pending."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        skew: Crowding | None = None,
    ) -> OrderedGroups:
        """Group and order rows. Pass `skew` if it can be detected on a cheaper table than `df`."""
        if skew is None:
            skew = detect_skew(df, by)
        unskewed, skewed = skew.split(df, by) if skew else (df, None)
        if skew.tasks:
            # A task sorts all its rows at once. This repartition replaces the window's shuffle.
            unskewed = unskewed.repartition(skew.tasks, *by)
        if skewed is None:
            return cls(unskewed, None, by, order)
        tiebreaker = F.xxhash64(*(f"`{name}`" for name in df.columns))
        partitioned = skewed.repartitionByRange(skew.pieces, *by, *order, tiebreaker)
        segment = F.struct(
            F.struct(*by).alias("group"), F.spark_partition_id().alias("number")
        )
        # Range bounds come from a random sample, so materialize the segments to keep them stable.
        segmented = materialize(partitioned.withColumn(_SEGMENT, segment), "segments")
        return cls(unskewed, segmented, by, order, tasks=skew.pieces)

    def reversed(self) -> OrderedGroups:
        """Reverse the sort order within each group. This needs no extra shuffle."""
        return replace(self, descending=not self.descending)

    def add(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add running aggregate columns, which later calls can reference."""
        window = self._window(self.by, self.order)
        unskewed = self.ordinary.withColumns(
            {name: _aggregate_over_window(agg, window) for name, agg in columns.items()}
        )
        segmented = None if self.segmented is None else self._add_to_segments(columns)
        return replace(self, ordinary=unskewed, segmented=segmented, tasks=None)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows passed to later calls, preserving the grouping."""
        segmented = None if self.segmented is None else self.segmented.where(condition)
        return replace(
            self, ordinary=self.ordinary.where(condition), segmented=segmented
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.segmented is None:
            return self.ordinary
        return self.ordinary.unionByName(self.segmented.drop(_SEGMENT))

    def _add_to_segments(self, columns: Mapping[str, RunningAggregate]) -> DataFrame:
        summaries = self.segmented.groupBy(_SEGMENT).agg(
            *(
                agg.summarize(agg.value, self._last_value).alias(name)
                for name, agg in columns.items()
            )
        )
        preceding_window = self._window(
            [f"{_SEGMENT}.group"], [f"{_SEGMENT}.number"]
        ).rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = [
            agg.aggregate(F.col(name)).over(preceding_window).alias(name)
            for name, agg in columns.items()
        ]
        prefix_df = summaries.select(_SEGMENT, F.struct(*prefix_aggs).alias(_BEFORE))
        window = self._window([_SEGMENT], self.order)
        combined = {
            name: agg.combine(_aggregate_over_window(agg, window), F.col(_BEFORE)[name])
            for name, agg in columns.items()
        }
        # Near-identical rows compress so well that Spark would otherwise coalesce the segments.
        df = (
            self.segmented.repartition(self.tasks, _SEGMENT)
            if self.tasks
            else self.segmented
        )
        return df.join(prefix_df, _SEGMENT).withColumns(combined).drop(_BEFORE)

    def _last_value(self, value: Column) -> Column:
        last_by = F.min_by if self.descending else F.max_by
        return last_by(value, F.when(value.isNotNull(), F.struct(*self.order)))

    def _window(self, by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        return Window.partitionBy(*by).orderBy(*map(direction, order))


def _aggregate_over_window(agg: RunningAggregate, window: WindowSpec) -> Column:
    frame_end = Window.currentRow if agg.include_current else -1
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return agg.aggregate(agg.value).over(frame)

"""Resample keyed time series onto a regular time grid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    HOUR,
    elapsed,
    floor_datetime,
    timestamp_literal,
    is_aligned,
)
from tickloom.functions.values import holds
from tickloom.operators.series import Series, top_n_per_group


@dataclass(frozen=True)
class Grid:
    """All step-aligned timestamps from `start` to `end`, inclusive."""

    start: datetime
    end: datetime
    step: timedelta = HOUR

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The range starts at {self.start}, after its end at {self.end}"
            )
        for bound in (self.start, self.end):
            if floor_datetime(bound, self.step) != bound:
                raise ValueError(f"{bound} is not on a whole step of {self.step}")

    @property
    def size(self) -> int:
        return (self.end - self.start) // self.step + 1

    @property
    def times(self) -> list[datetime]:
        return [self.start + index * self.step for index in range(self.size)]

    @property
    def days(self) -> list[date]:
        first_day = self.start.date()
        return [
            first_day + index * DAY
            for index in range((self.end.date() - first_day).days + 1)
        ]

    def between(self, since: datetime, before: datetime) -> Grid | None:
        """Return the subgrid in `[since, before)`, or None if empty. `since` must be aligned."""
        start = max(self.start, since)
        if before <= start or self.end < start:
            return None
        last_time = floor_datetime(before - timedelta.resolution, self.step)
        return Grid(start, min(self.end, last_time), self.step)

    def contains(self, time_col: str) -> Column:
        """Return whether a timestamp falls exactly on the grid."""
        in_range = F.col(time_col).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )
        return in_range & is_aligned(time_col, self.step)

    def time_at(self, index: Column) -> Column:
        return timestamp_literal(self.start) + F.lit(self.step) * index


def expand_to_grid(keys_df: DataFrame, time_col: str, grid: Grid) -> DataFrame:
    """Repeat every row for each grid timestamp."""
    exploded = keys_df.withColumn(
        time_col, F.explode(F.sequence(F.lit(0), F.lit(grid.size - 1)))
    )
    return exploded.withColumn(time_col, grid.time_at(F.col(time_col)))


def fill_grid(
    df: DataFrame, series: Series, columns: Sequence[str], grid: Grid
) -> DataFrame:
    """Return one row per key and grid timestamp, with the last non-null values as of its anchor.

    The anchor is the key's latest row at or before the timestamp that is on the grid or before its
    start. `observed` is true if the anchor has that exact timestamp. Each anchor is repeated up
    to the next, which avoids a join. The number of rows per key must be bounded.
    """
    time = F.col(series.time)
    start = timestamp_literal(grid.start)
    anchor_index = F.when(time < start, -1).when(
        grid.contains(series.time), elapsed(start, time, grid.step)
    )
    window = series.window
    cumulative_window = series.so_far
    # A key's first row also covers the grid timestamps before its first anchor.
    first_index = F.when(F.row_number().over(window) == 1, -1).otherwise(
        F.col("_anchor")
    )
    next_index = F.expr("lead(_anchor) IGNORE NULLS").over(window)
    spans = df.withColumn("_anchor", anchor_index).select(
        series.key,
        "_anchor",
        first_index.alias("_from"),
        F.coalesce(next_index, F.lit(grid.size)).alias("_until"),
        *(
            F.last(name, ignorenulls=True).over(cumulative_window).alias(name)
            for name in columns
        ),
    )
    span_start = F.greatest("_from", F.lit(0))
    span_end = F.col("_until")
    exploded = spans.where(
        F.col("_from").isNotNull() & (span_start < span_end)
    ).withColumn("_index", F.explode(F.sequence(span_start, span_end - 1)))
    index, anchor = F.col("_index"), F.col("_anchor")
    return exploded.select(
        series.key,
        grid.time_at(index).alias(series.time),
        *(F.when(index >= anchor, F.col(name)).alias(name) for name in columns),
        holds(index == anchor).alias("observed"),
    )


def resample(
    df: DataFrame, series: Series, columns: Sequence[str], grid: Grid
) -> DataFrame:
    """Resample a series, forward-filling from on-grid rows and the last row before the grid.

    Duplicate timestamps resolve to the last row. Other rows only ensure their key is in the output.
    """
    time = F.col(series.time)
    is_seed = time < timestamp_literal(grid.start)
    on_grid = grid.contains(series.time)
    candidates = df.select(
        series.key,
        *series.order,
        is_seed.alias("_is_seed"),
        F.when(on_grid, time).alias("_grid_time"),
        *(F.when(is_seed | on_grid, F.col(name)).alias(name) for name in columns),
    )
    latest_first = [F.desc(name) for name in series.order]
    anchors = top_n_per_group(
        candidates, [series.key, "_is_seed", "_grid_time"], latest_first
    )
    return fill_grid(anchors, series, columns, grid)

"""Row-level operations on keyed time series with a fixed interval."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MICROSECOND, elapsed, timestamp_literal
from tickloom.functions.values import holds
from tickloom.operators.ordered import OrderedGroups, last_known, previous, running_sum


@dataclass(frozen=True)
class Series:
    """The key column, time column and expected interval of a time series table.

    `tiebreak` uniquely orders rows that share a key and timestamp. It may be omitted only if
    (key, time) is unique.
    """

    key: str
    time: str
    tiebreak: str | None = None
    step: timedelta = HOUR

    @property
    def order(self) -> list[str]:
        return [self.time] if self.tiebreak is None else [self.time, self.tiebreak]

    @cached_property
    def window(self) -> WindowSpec:
        """Window partitioned by key in time order. Use only when rows per key are bounded."""
        return Window.partitionBy(self.key).orderBy(*self.order)

    @cached_property
    def so_far(self) -> WindowSpec:
        """Cumulative version of `window`, up to and including the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def keys_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def drop_null_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike `dropna`, allows predicate pushdown."""
    return df.where(keys_not_null(*columns))


def top_n_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in column `place` if given.

    Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed group shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    rank_col = place or "_place"
    top_rows = df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
    return top_rows if place else top_rows.drop(rank_col)


def get_latest_before(df: DataFrame, spec: Series, cutoff: datetime) -> DataFrame:
    """Return the latest row for each key strictly before the cutoff."""
    before_cutoff = df.where(F.col(spec.time) < timestamp_literal(cutoff))
    return top_n_per_group(
        before_cutoff, [spec.key], [F.desc(name) for name in spec.order]
    )


def mark_runs(df: DataFrame, spec: Series) -> DataFrame:
    """Add `gap_micros`, `contiguity_broken` and `sequence_id`, a zero-based run number per key.

    Any gap other than exactly one step starts a new run, whether it is longer, shorter or zero.
    """
    gap = elapsed("_previous_time", spec.time)
    starts_new_run = holds(gap != spec.step // MICROSECOND)
    return (
        OrderedGroups.of(df, [spec.key], spec.order)
        .add(_previous_time=previous(spec.time))
        .add(sequence_id=running_sum(starts_new_run.cast("long")))
        .rows()
        .select(
            *df.columns,
            gap.alias("gap_micros"),
            starts_new_run.alias("contiguity_broken"),
            "sequence_id",
        )
    )


def fill_forward(df: DataFrame, spec: Series, columns: Sequence[str]) -> DataFrame:
    """Forward-fill each column with the key's last non-null value, regardless of its age."""
    groups = OrderedGroups.of(df, [spec.key], spec.order)
    return groups.add(**{name: last_known(name) for name in columns}).rows()

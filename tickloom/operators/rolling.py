"""Rolling means and standard deviations over windows of contiguous rows.

A window is a fixed number of consecutive rows for one key, spaced exactly one step apart.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import elapsed, slot
from tickloom.functions.values import finite_or_null, holds
from tickloom.operators.series import Series, top_n_per_group
from tickloom.operators.skew import Crowding, detect_skew

RUN_ROWS = "run_rows"
# Approximate number of smaller blocks merged to build each window.
_BLOCKS_PER_MERGE = 5


def downsample(
    df: DataFrame, series: Series, skew: Crowding | None = None, keep_last: int = 0
) -> DataFrame:
    """Bound the number of rows per key without changing any run of two or more rows.

    Two adjacent rows one step apart are the last row of one time bucket and the first row of the
    next. Hot keys are therefore reduced, before the shuffle, to the first and last row of each
    bucket. Their size then depends only on the time range, so a plain window per key is safe.
    `keep_last` also retains that many of each key's latest rows.
    """
    if skew is None:
        skew = detect_skew(df, [series.key])
    if not skew:
        return df
    unskewed, skewed = skew.split(df, [series.key])
    downsampled = _step_boundary_rows(skewed, series)
    if keep_last:
        tail = top_n_per_group(
            skewed, [series.key], [F.desc(name) for name in series.order], keep_last
        )
        downsampled = downsampled.unionByName(tail).dropDuplicates(
            [series.key, *series.order]
        )
    return unskewed.unionByName(downsampled)


def is_consecutive(series: Series) -> Column:
    """Return whether the previous row is exactly one step earlier. Expects downsampled rows."""
    gap = F.col(series.time) - F.lag(series.time).over(series.window)
    return holds(gap == F.lit(series.step))


def run_start(series: Series, continues_run: Column | str) -> Column:
    """Return the latest time so far where `continues_run` is not true. Expects downsampled rows."""
    start = F.when(~holds(F.col(continues_run)), F.col(series.time))
    return F.max(start).over(series.so_far)


def rolling_moments(
    df: DataFrame, series: Series, columns: Sequence[str], lengths: Collection[int]
) -> DataFrame:
    """Add `<column>_mean_<length>` and the sample `<column>_stdev_<length>` to downsampled rows.

    Both are null unless a full window of that length ends on the row and all its values are finite.
    Also adds `run_rows`, the length of the run up to the current row.

    Spark would recompute a sliding frame for every row, whereas merging a few lagged blocks is
    O(log length). Sums are kept relative to the window's last value for numerical stability, so
    large, nearly flat series keep their precision and constant ones give exactly zero.
    """
    if min(lengths) < 2:
        raise ValueError("A window needs at least two rows")
    blocks = df.withColumns({f"_{name}_last": finite_or_null(name) for name in columns})
    blocks = blocks.withColumn("_follows", is_consecutive(series))
    first_merge, *remaining_merges = _plan_block_merges(lengths)
    # This order lets Spark compute run lengths in the window passes of the first two merges.
    blocks = _merge_blocks(blocks, series, columns, first_merge).withColumn(
        RUN_ROWS, elapsed(run_start(series, "_follows"), series.time, series.step) + 1
    )
    for part_sizes in remaining_merges:
        blocks = _merge_blocks(blocks, series, columns, part_sizes)

    moment_exprs = [
        f"IF({RUN_ROWS} >= {length}, {formula}, NULL) AS `{name}_{moment}_{length}`"
        for name in columns
        for length in lengths
        for moment, formula in _moment_formulas(name, length).items()
    ]
    input_cols = [f"`{name}`" for name in df.columns]
    return blocks.selectExpr(*input_cols, RUN_ROWS, *moment_exprs)


def with_rolling_moments(
    df: DataFrame, series: Series, columns: Sequence[str], lengths: Collection[int]
) -> DataFrame:
    """Add the `rolling_moments` columns to every input row, handling skewed keys."""
    skew = detect_skew(df, [series.key])
    moments_df = rolling_moments(downsample(df, series, skew), series, columns, lengths)
    if not skew:
        return moments_df
    _, skewed = skew.split(df, [series.key])
    interior_rows = skewed.join(
        _step_boundary_rows(skewed, series), [series.key, *series.order], "left_anti"
    )
    return moments_df.unionByName(
        interior_rows.withColumn(RUN_ROWS, F.lit(1)), allowMissingColumns=True
    )


def _step_boundary_rows(df: DataFrame, series: Series) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in (series.key, *series.order)
    ]
    row = F.struct(*series.order, *value_cols)
    boundaries = F.slice(
        F.array(F.min(row), F.max(row)), 1, F.least(F.count("*"), F.lit(2)).cast("int")
    )
    buckets = df.groupBy(slot(series.time, series.step), series.key).agg(
        boundaries.alias("_edges")
    )
    return buckets.select(series.key, F.inline("_edges"))


def _plan_block_merges(lengths: Collection[int]) -> list[list[int]]:
    """Return the part sizes of each block to build, e.g. 5 as 1+1+1+1+1, then 20 as 5+5+5+5."""
    sizes, plan = [1], []
    for length in sorted(set(lengths)):
        while sizes[-1] < length:
            fits_one_merge = length <= sizes[-1] * (_BLOCKS_PER_MERGE + 1)
            size = length if fits_one_merge else sizes[-1] * _BLOCKS_PER_MERGE
            plan.append(_decompose_length(size, sizes))
            sizes.append(size)
    return plan


def _decompose_length(length: int, sizes: Sequence[int]) -> list[int]:
    """Return block sizes that sum to `length`, largest first."""
    part_sizes = []
    for size in reversed(sizes):
        count, length = divmod(length, size)
        part_sizes += [size] * count
    return part_sizes


def _merge_blocks(
    df: DataFrame, series: Series, columns: Sequence[str], part_sizes: Sequence[int]
) -> DataFrame:
    """Add the sum and sum of squares of a merged block whose first part ends on the current row.

    An earlier part's sums are relative to its own last value, which is this row's plus `shift`.
    """
    over_clause = "OVER (PARTITION BY `{}` ORDER BY `{}`)".format(
        series.key, "`, `".join(series.order)
    )
    length = sum(part_sizes)
    lag_exprs = []
    merge_exprs = []

    def add_lag(source: str, offset: int) -> str:
        alias = f"_part_{len(lag_exprs)}_of_{length}"
        lag_exprs.append(f"lag({source}, {offset}) {over_clause} AS {alias}")
        return alias

    for name in columns:
        sums, squares = [], []
        if part_sizes[0] > 1:
            sums = [_sum_column(name, part_sizes[0])]
            squares = [_squares_column(name, part_sizes[0])]
        for size, offset in zip(part_sizes[1:], accumulate(part_sizes)):
            shift = f"({add_lag(_last(name), offset)} - {_last(name)})"
            sums.append(f"{size} * {shift}")
            squares.append(f"{size} * {shift} * {shift}")
            if size > 1:
                part_sum = add_lag(_sum_column(name, size), offset)
                sums.append(part_sum)
                squares += [
                    add_lag(_squares_column(name, size), offset),
                    f"2 * {shift} * {part_sum}",
                ]
        merge_exprs.append(f"{' + '.join(sums)} AS {_sum_column(name, length)}")
        merge_exprs.append(f"{' + '.join(squares)} AS {_squares_column(name, length)}")
    return df.selectExpr("*", *lag_exprs).selectExpr("*", *merge_exprs)


def _moment_formulas(name: str, length: int) -> dict[str, str]:
    total = _sum_column(name, length)
    squares = _squares_column(name, length)
    return {
        "mean": f"{_last(name)} + {total} / {length}",
        "stdev": f"sqrt(({squares} - {total} * {total} / {length}) / {length - 1})",
    }


def _last(name: str) -> str:
    return f"`_{name}_last`"


def _sum_column(name: str, length: int) -> str:
    return f"`_{name}_sum_{length}`"


def _squares_column(name: str, length: int) -> str:
    return f"`_{name}_squares_{length}`"

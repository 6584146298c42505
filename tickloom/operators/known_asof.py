"""Point-in-time as-of join: match each row using only the data available at its arrival time."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import keys_not_null, drop_null_keys
from tickloom.operators.skew import detect_skew
from tickloom.operators.slices import SLICE, SlicePlan, subdivide_span, plan_slices
from tickloom.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MATCH = "_match"
_IS_LEFT = "_is_left"
_LANE = "_lane"
_RESULT_COLUMNS = ("known", "final")


def known_asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    arrival: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add two matches with `asof_join` semantics, each as a struct of its timestamp and values.

    `known` considers only right rows whose `arrival` is at or before the left row's. `final`
    considers all right rows.

    Two inequalities cannot share one sort order, so no window function can express this, and a
    range join would pair each row with every right row within the tolerance. Instead Spark slices
    and sorts both tables, and each task runs a vectorised O(log n) search over its slices.
    """
    value_cols = [name for name in right.columns if name not in (*by, on, arrival)]
    can_match = keys_not_null(*by, on, arrival)
    left_rows = left.where(can_match)
    right_rows = right.where(can_match).select(
        *by, on, arrival, F.struct(on, *value_cols).alias(_MATCH)
    )
    plan = plan_slices([left_rows, right_rows], by, on, subdivide_span(tolerance))
    left_rows = plan.label(left_rows, on)
    right_rows = plan.label(right_rows, on)

    num_salts = F.lit(1)
    if plan.crowding:
        right_rows = right_rows.groupBy(*plan.group, on, _MATCH).agg(
            F.min(arrival).alias(arrival)
        )
        if left_skew := detect_skew(left_rows, plan.group):
            num_salts = F.when(
                left_skew.contains(plan.group), left_skew.pieces
            ).otherwise(1)
    candidates = _copy_to_later_slices(left_rows, right_rows, plan, arrival, tolerance)
    # Salt the left rows of skewed slices and replicate the right rows to every salt value.
    row_salt = F.array(F.pmod(F.hash("*"), num_salts))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    combined = (
        left_rows.withColumn(_IS_LEFT, F.lit(True))
        .unionByName(
            candidates.withColumn(_IS_LEFT, F.lit(False)), allowMissingColumns=True
        )
        .withColumn(
            _LANE, F.explode(F.when(F.col(_IS_LEFT), row_salt).otherwise(all_salts))
        )
    )

    group = [*plan.group, _LANE]
    output_schema = combined.select(
        *left.columns, *(F.col(_MATCH).alias(name) for name in _RESULT_COLUMNS)
    ).schema
    match_fn = partial(
        _match_partition, group=group, arrival=arrival, columns=left.columns
    )
    matched = (
        combined.repartition(*group)
        .sortWithinPartitions(*group, on, _IS_LEFT, _MATCH)
        .mapInArrow(match_fn, output_schema)
    )
    matches_in_tolerance = {
        name: F.when(F.col(on) - F.col(name)[on] <= F.lit(tolerance), F.col(name))
        for name in _RESULT_COLUMNS
    }
    return matched.withColumns(matches_in_tolerance).unionByName(
        left.where(~can_match), allowMissingColumns=True
    )


def _copy_to_later_slices(
    left_rows: DataFrame,
    right_rows: DataFrame,
    plan: SlicePlan,
    arrival: str,
    tolerance: timedelta,
) -> DataFrame:
    """Assign each right row to its own slice and to the later slices that may need it.

    A slice looks back to the nearest slice with a right row already known to all its left rows.
    """
    if plan.width == tolerance:
        return right_rows.withColumn(SLICE, F.explode(F.array(SLICE, F.col(SLICE) + 1)))
    first_left_arrival = left_rows.groupBy(*plan.group).agg(
        F.min(arrival).alias("asked")
    )
    first_right_arrival = right_rows.groupBy(*plan.group).agg(
        F.min(arrival).alias("known")
    )
    lookback_window = Window.partitionBy(*plan.by).orderBy(SLICE)
    lookback_window = lookback_window.rangeBetween(-(tolerance // plan.width), -1)
    right_slice = F.when(F.col("known").isNotNull(), F.struct(SLICE, "known"))
    slices = first_left_arrival.join(
        first_right_arrival, plan.group, "full"
    ).withColumn("earlier", F.collect_list(right_slice).over(lookback_window))
    known_slices = F.filter(
        "earlier", lambda earlier: earlier["known"] <= F.col("asked")
    )
    slices = drop_null_keys(slices, "asked").withColumn(
        "floor", F.array_max(known_slices[SLICE])
    )
    source_slices = F.filter(
        F.col("earlier")[SLICE], lambda slice_id: slice_id >= F.zeroifnull("floor")
    )
    slice_mapping = slices.select(
        *plan.by,
        F.col(SLICE).alias("_target"),
        F.explode(F.array_append(source_slices, F.col(SLICE))).alias("_source"),
    ).withColumnRenamed("_source", SLICE)
    replicated = lookup_join(
        right_rows, materialize(slice_mapping, "routes"), plan.group, "inner"
    )
    return replicated.drop(SLICE).withColumnRenamed("_target", SLICE)


def _match_partition(
    batches: Iterator[pa.RecordBatch],
    group: Sequence[str],
    arrival: str,
    columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Match a sorted partition in chunks, carrying over only the current group's candidates."""
    carryover, pending = [], []
    for batch in batches:
        pending.append(batch)
        # Buffer until new rows outnumber carried-over rows to keep the total work near linear.
        if sum(map(len, pending)) > sum(map(len, carryover)):
            matched, retained = _search(
                pa.Table.from_batches(carryover + pending), group, arrival, columns
            )
            yield from matched.to_batches()
            carryover, pending = retained.to_batches(), []
    if sum(map(len, pending)):
        matched, _ = _search(
            pa.Table.from_batches(carryover + pending), group, arrival, columns
        )
        yield from matched.to_batches()


def _search(
    table: pa.Table, group: Sequence[str], arrival: str, columns: Sequence[str]
) -> tuple[pa.Table, pa.Table]:
    """Return the left rows with their matches, and the right rows that later rows could match."""
    is_group_start = np.zeros(len(table), dtype=bool)
    for name in group:
        is_group_start[1:] |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    group_ids = np.cumsum(is_group_start)
    is_left = table[_IS_LEFT].to_numpy()
    left_idx = np.flatnonzero(is_left)
    right_idx = np.flatnonzero(~is_left)
    arrivals = table[arrival].to_numpy()

    starts = np.searchsorted(group_ids[right_idx], group_ids[left_idx])
    stops = np.searchsorted(right_idx, left_idx)
    known_stops = _skip_greater(arrivals[right_idx], arrivals[left_idx], starts, stops)
    matched = table.select(columns).take(left_idx)
    candidates = table[_MATCH].take(right_idx)
    for name, ends in zip(_RESULT_COLUMNS, (known_stops, stops)):
        matched = matched.append_column(
            name, candidates.take(pa.array(ends - 1, mask=ends <= starts))
        )

    # A right row is superseded by any row that sorts after it but arrived earlier.
    last_group_idx = right_idx[group_ids[right_idx] == group_ids[-1]]
    suffix_min_arrival = np.minimum.accumulate(arrivals[last_group_idx][::-1])[::-1]
    retained_idx = last_group_idx[arrivals[last_group_idx] == suffix_min_arrival]
    return matched, table.take(retained_idx)


def _skip_greater(
    values: np.ndarray, limits: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Move each stop index back past values that exceed its limit, but not before its start."""
    # Sparse table for range minimum queries: minima[k][i] is the minimum of values[i : i + 2**k].
    minima = [values]
    max_length = (stops - starts).max(initial=0)
    while (half := 1 << (len(minima) - 1)) * 2 <= max_length:
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    stops = stops.copy()
    for level in reversed(range(len(minima))):
        step = 1 << level
        eligible = np.flatnonzero(stops - step >= starts)
        stops[
            eligible[minima[level][stops[eligible] - step] > limits[eligible]]
        ] -= step
    return stops

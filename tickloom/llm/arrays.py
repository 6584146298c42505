"""Array expressions that scale near-linearly on very large arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark would otherwise re-evaluate it for every element when it is used inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Sorting must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(F.sort_array(items), keep_duplicates)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan. `combine` must be associative with identity 0.

    The stride doubles on each pass, which avoids copying a growing array for every element.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                F.coalesce(F.get(totals, i - stride), F.lit(0)), total
            ),
        )

    def scan(items: Column) -> Column:
        last_step = F.floor(F.log2(F.size(items) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return bind(values, scan)

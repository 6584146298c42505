"""Column expressions for handling null, NaN and infinite values.

Spark treats NaN as a value and sorts it above infinity, whereas feeds use it to mean "missing".
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Return a Column, given either a Column or a column name."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and greater than zero, or null for null input."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return F.when(is_positive(value), as_column(value))


def holds(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))

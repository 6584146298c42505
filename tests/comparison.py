"""Helpers for comparing Spark results with expected tables, ignoring row order."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from tickloom.sources.schemas import BY_TABLE


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the standard tables present in `folder`."""
    with duckdb.connect() as connection:
        for table in BY_TABLE:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that schemas and rows match, comparing floats within a relative tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} vs {_describe_columns(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                1e-12,
                equal_nan=True,
            )
            matches &= pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: got {actual.take(mismatches[:2]).to_pylist()}, "
            f"expected {expected.take(mismatches[:2]).to_pylist()}"
        )


def approx_values(values: Iterable[float | None]) -> list:
    """Wrap values in `pytest.approx` with 12-digit precision. Nulls and zeros match exactly."""
    return [None if x is None else pytest.approx(x, rel=1e-12, abs=0) for x in values]


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {[field.type.value_type] if pa.types.is_list(field.type) else field.type}"
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error cannot reorder rows."""
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])

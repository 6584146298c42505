"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.times import HOUR, MINUTE
from tickloom.sources.schemas import BY_TABLE


def at(hours: float | None) -> datetime | None:
    """Return the timestamp `hours` hours after the start of the reporting range."""
    return None if hours is None else datetime(2021, 11, 20) + hours * HOUR


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame, where `schema` is a standard table name or a DDL string."""
    spark_schema = BY_TABLE.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def write_table(folder: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to a standard table as one gzip-compressed Parquet file."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    file = path / f"{len(list(path.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(BY_TABLE[table], rows), file, compression="gzip")


def make_quadratic_series(hours_by_security: dict[str, Iterable[float]]) -> list[tuple]:
    """Build on-time snapshots with bid `(hour + 100)**2`, mid `2 * bid` and ask `3 * bid`.

    Every window has a different standard deviation, which exposes off-by-one-hour errors.
    """
    rows = [
        (security, hour)
        for security, hours in hours_by_security.items()
        for hour in hours
    ]
    return [
        (
            row_id,
            security,
            at(h),
            *(k * (h + 100.0) ** 2 for k in (1, 2, 3)),
            at(h) + MINUTE,
        )
        for row_id, (security, h) in enumerate(rows)
    ]


def squares_deviation(last_hour: float) -> float:
    """Return the closed-form bid standard deviation for `make_quadratic_series`.

    Covers the 20-hour window ending at `last_hour`.
    """
    return (140 * (last_hour + 90.5) ** 2 + 924) ** 0.5


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

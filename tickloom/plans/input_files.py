"""Per-file audit of a feed: row counts, missing columns and loaded rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.values import nan_to_null
from tickloom.sources.deliveries import FILE_NAME, Delivery
from tickloom.sources.schemas import BY_TABLE, COLUMN_ROLES


def load_and_audit_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load the files that have all columns required by `table`; return one audit row per `file`.

    `missing_columns` is empty unless the file is rejected, in which case none of its rows are
    loaded. A column counts as present even if all its values are null. `value_count` is the number
    of non-null, non-NaN prices or rates loaded, and `last_time` is the latest timestamp loaded.
    """
    delivery = Delivery.at(spark, path, BY_TABLE[table])
    roles = COLUMN_ROLES[table]
    rejected, files = delivery.refused, delivery.files
    schema_checks = pa.table(
        [
            [file.name for file in files],
            [",".join(rejected.get(f.address, ())) for f in files],
        ],
        schema=pa.schema({FILE_NAME: pa.string(), "missing_columns": pa.string()}),
    )
    row_counts = delivery.contents().select(FILE_NAME, F.col("rows").alias("file_rows"))
    load_stats = (
        delivery.complete()
        .read(named=True)
        .groupBy(FILE_NAME)
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count(nan_to_null(roles.value)).alias("value_count"),
            F.max(roles.time).alias("last_time"),
        )
    )
    audit = spark.createDataFrame(schema_checks).join(row_counts, FILE_NAME, "left")
    return (
        audit.join(load_stats, FILE_NAME, "left")
        .fillna(0)
        .withColumnRenamed(FILE_NAME, "file")
    )

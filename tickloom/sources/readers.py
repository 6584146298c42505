"""Batch and streaming readers with declared schemas."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickloom.sources import schemas
from tickloom.sources.csv_files import read_csv
from tickloom.sources.deliveries import (
    DAY_PARTITIONS,
    ROW_ID_COLUMNS,
    Delivery,
    IncompleteFiles,
    list_files,
    require_input,
)
from tickloom.sources.files import Location
from tickloom.sources.footers import group_by_schema, has_columns

# Per-type defaults that mark a column as missing from a streamed file. No feed sends these values.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "double": "-1.2345678901234567E-300D",
    "string": r"'\u0000absent\u0000'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1600-01-02 03:04:05.678901'",
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under `data_dir`. It may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, with_days: bool = False
) -> DataFrame:
    """Read a standard table from `data_dir`, after validating the footer of every file.

    Missing columns are never read as nulls: `IncompleteFiles` lists the affected files. Files
    with different column types or in non-partition subdirectories are also read.

    `with_days` keeps a standard table's `DAY_PARTITIONS` columns for partition pruning.
    """
    path = table_path(data_dir, table)
    schema = schemas.BY_TABLE[table]
    df = read_unchecked(spark, data_dir, table, with_days)
    if _matches_declared_schema(df, path, schema):
        return df
    delivery = Delivery.at(spark, path, schema)
    if missing_columns := delivery.lacking():
        raise IncompleteFiles(missing_columns)
    return delivery.read().select(schema.names)


def read_unchecked(
    spark: SparkSession, data_dir: str, table: str, with_days: bool = False
) -> DataFrame:
    """Like `read_table`, but skip footer validation for a table known to match its schema."""
    schema = schemas.BY_TABLE[table]
    df = spark.read.schema(schema).parquet(table_path(data_dir, table))
    expected_columns = {*schema.names, *(DAY_PARTITIONS.values() if with_days else ())}
    extra_columns = [name for name in df.columns if name not in expected_columns]
    return df.drop(*extra_columns) if extra_columns else df


def is_standard(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether all of a table's files can be read directly with its declared schema."""
    df = read_unchecked(spark, data_dir, table)
    return _matches_declared_schema(
        df, table_path(data_dir, table), schemas.BY_TABLE[table]
    )


def require_standard_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise unless every file has the table's declared columns and types, as streaming requires."""
    path = table_path(data_dir, table)
    schema = schemas.BY_TABLE[table]
    delivery = Delivery.at(spark, path, schema)
    if rejected := delivery.refused:
        raise IncompleteFiles(rejected)
    if not delivery.is_standard():
        raise ValueError(f"{path} must have {schema.toDDL()}; `land` it first")


def get_date_column(df: DataFrame, time_col: str) -> Column:
    """Return the date of `time_col`, using its partition column if present to allow pruning."""
    partition_col = DAY_PARTITIONS[time_col]
    return (
        F.col(partition_col)
        if partition_col in df.columns
        else F.col(time_col).cast("date")
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several standard tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_fx(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the FX conversion inputs: prices, rules and spot rates."""
    return read_tables(spark, data_dir, "fx_prices", "fx_rules", "fx_spots")


def read_snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly price snapshots."""
    return read_table(spark, data_dir, "price_snaps")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a standard feed as a stream that picks up new files.

    By default each micro-batch reads all pending files, so backlog order does not matter. A file
    with a missing column fails its batch with an error naming the file. To recover, replace it
    with a complete file and restart the query.
    """

    def with_sentinel_default(field: StructField) -> StructField:
        metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        }
        return StructField(field.name, field.dataType, metadata=metadata)

    def require_column(field: StructField) -> Column:
        value = F.col(field.name)
        sentinel = F.expr(_MISSING_COLUMN_SENTINELS[field.dataType.simpleString()])
        message = F.concat("_metadata.file_path", F.lit(f" has no column {field.name}"))
        return (
            F.when(value == sentinel, F.raise_error(message))
            .otherwise(value)
            .alias(field.name)
        )

    path = table_path(data_dir, table)
    if Location(spark, path).is_file():
        # The streaming file source accepts a single file only through a glob pattern.
        path = table_path(data_dir, f"{{{table}}}")
    schema = StructType(
        [with_sentinel_default(field) for field in schemas.BY_TABLE[table]]
    )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*map(require_column, schema))


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read conversion rules from CSV with a header if the path ends in `.csv`, else Parquet."""
    if str(path).lower().endswith(".csv"):
        return read_csv_columns(spark, path, schemas.RULES)
    return read_delivery(spark, path, schemas.RULES).select(schemas.RULES.names)


def read_csv_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a CSV by header name. Fails fast if any is missing."""
    require_input(spark, path)
    header = read_csv(spark, path, line_end=None).schema
    if missing_columns := sorted(set(schema.names) - set(header.names)):
        raise IncompleteFiles({str(path): missing_columns})
    read_schema = StructType(
        [schema[f.name] if f.name in schema.names else f for f in header]
    )
    return read_csv(spark, path, read_schema, line_end=None).select(schema.names)


def read_delivery(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read vendor Parquet files and conform them to the declared schema.

    Schemas may differ between files. Times may be strings, timestamps or epoch nanoseconds. Missing
    row IDs are generated from the file number and row index, `received_at` is optional, and extra
    columns are kept. Any other missing column raises `IncompleteFiles`, which lists the files.
    """
    delivery = Delivery.at(spark, path, schema)
    if not delivery.layouts:
        raise FileNotFoundError(f"Missing input: {path} holds no file")
    return delivery.read(
        next((name for name in schema.names if name in ROW_ID_COLUMNS), None)
    )


def _matches_declared_schema(df: DataFrame, path: str, schema: StructType) -> bool:
    spark = df.sparkSession
    files = [unquote(file) for file in df.inputFiles()]
    # Spark skips subdirectories that are not partitions.
    if not Location(spark, path).is_file() and len(list_files(spark, path)) > len(
        files
    ):
        return False
    return all(
        has_columns(file_schema, schema)
        for file_schema in group_by_schema(spark, files)
    )

"""Read vendor Parquet files with varying directory layouts, column names and types, and no IDs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickloom.functions.times import (
    from_epoch_micros,
    from_event_time,
    parse_time_strict,
)
from tickloom.operators.lookup import lookup_join
from tickloom.sources.files import Location, escape_glob
from tickloom.sources.footers import NOT_PARQUET, group_by_schema

# Columns added at ingestion, and therefore absent from raw vendor files.
ROW_ID_COLUMNS = ("price_id", "snap_id")
_INGEST_METADATA_COLUMNS = (*ROW_ID_COLUMNS, "received_at")
# Maps each timestamp column to the date column a table may be partitioned by.
DAY_PARTITIONS = {"received_at": "received_date", "snap_time": "snap_date"}
# Landed tables are also partitioned by load number.
LOAD_PARTITION = "load"
# Optional column holding each row's source file name.
FILE_NAME = "_file_name"
# Maps canonical column names to their vendor aliases.
_VENDOR_COLUMN_NAMES = {"ts": "timestamp"}
_ROW_BITS = 32
# If some files already have row IDs, the IDs generated for the rest start at 2^62.
_GENERATED_ID_OFFSET = 1 << 30
_MAX_FILES_IN_MESSAGE = 20


class IncompleteFiles(ValueError):
    """Files are missing required columns. The message lists the first few; `lacking` has all."""

    def __init__(self, missing_columns: Mapping[str, Sequence[str]]) -> None:
        self.lacking = missing_columns
        summary = "; ".join(islice(self.complaints(), _MAX_FILES_IN_MESSAGE))
        super().__init__(f"Incomplete files ({len(missing_columns)}): {summary}")

    def complaints(self) -> list[str]:
        return [
            f"{file} has no column {', '.join(names)}"
            for file, names in self.lacking.items()
        ]


@dataclass(frozen=True)
class DeliveredFile:
    address: str
    path: str
    """The file URI without its scheme and host."""
    name: str
    """The path relative to the feed's parent directory."""


@dataclass(frozen=True)
class SchemaGroup:
    """Files that share the same column names and types."""

    spark: SparkSession
    files: Sequence[DeliveredFile]
    partitioned_root: str | None
    """The base path for discovering partition columns from `column=value` subdirectories."""
    is_parquet: bool

    @cached_property
    def rows(self) -> DataFrame:
        """The raw rows, in their source schema."""
        options = {"basePath": self.partitioned_root} if self.partitioned_root else {}
        uris = (escape_glob(file.address) for file in self.files)
        raw_df = self.spark.read.options(**options).parquet(*uris)
        return (
            raw_df.drop(LOAD_PARTITION, *DAY_PARTITIONS.values()) if options else raw_df
        )

    def lacking(
        self, schema: StructType, optional: Collection[str] = _INGEST_METADATA_COLUMNS
    ) -> list[str]:
        """Return the required columns not found under their canonical name or vendor alias."""
        columns = set(self.rows.columns if self.is_parquet else ())
        required = (name for name in schema.names if name not in optional)
        return sorted(
            name
            for name in required
            if not {name, _VENDOR_COLUMN_NAMES.get(name)} & columns
        )


@dataclass(frozen=True)
class Delivery:
    """The files of one feed, each validated and read using its own schema."""

    spark: SparkSession
    schema: StructType
    layouts: Sequence[SchemaGroup]

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        ignored: Collection[str] = (),
    ) -> Delivery:
        """Group the files at or under `path` by schema, skipping names in `ignored`."""
        files_by_uri = {
            f.address: f for f in list_files(spark, path) if f.name not in ignored
        }
        groups = defaultdict(list)
        for file_schema, uris in group_by_schema(spark, list(files_by_uri)).items():
            for file in map(files_by_uri.get, uris):
                groups[file_schema, _partition_columns(file)].append(file)
        schema_groups = [
            SchemaGroup(
                spark,
                files,
                str(path) if partitions else None,
                file_schema != NOT_PARQUET,
            )
            for (file_schema, partitions), files in groups.items()
        ]
        return cls(spark, schema, schema_groups)

    @property
    def files(self) -> list[DeliveredFile]:
        """All files, sorted by path."""
        return sorted(
            (f for group in self.layouts for f in group.files), key=lambda f: f.path
        )

    @property
    def refused(self) -> dict[str, list[str]]:
        """The missing required vendor columns, by URI of the rejected file."""
        return self.lacking(optional=_INGEST_METADATA_COLUMNS)

    def lacking(self, optional: Collection[str] = ()) -> dict[str, list[str]]:
        """Return the missing declared columns by file URI. Corrupt files are missing them all."""
        missing = (
            (group, group.lacking(self.schema, optional)) for group in self.layouts
        )
        return {
            file.address: names
            for group, names in missing
            if names
            for file in group.files
        }

    def complete(self) -> Delivery:
        """Filter the delivery to files that have all required columns."""
        return replace(
            self, layouts=[g for g in self.layouts if not g.lacking(self.schema)]
        )

    def only(self, names: Collection[str]) -> Delivery:
        """Filter the delivery to files with the given names."""
        selected = (
            [file for file in g.files if file.name in names] for g in self.layouts
        )
        groups = [
            replace(g, files=files) for g, files in zip(self.layouts, selected) if files
        ]
        return replace(self, layouts=groups)

    def is_standard(self) -> bool:
        """Return whether every file has all declared columns with the declared types."""
        expected = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        return all(
            g.is_parquet and expected <= set(g.rows.dtypes) for g in self.layouts
        )

    def read(
        self, id_col: str | None = None, file_offset: int = 0, named: bool = False
    ) -> DataFrame:
        """Read all files into one DataFrame with the declared schema.

        Extra columns follow the declared ones, cast to string if their types conflict across
        files. A missing `id_col` is generated from the file number (starting at `file_offset`) and
        the row's index in that file. `named` adds the `FILE_NAME` column.

        Raises `IncompleteFiles` if any file is missing a required column.
        """
        if rejected := self.refused:
            raise IncompleteFiles(rejected)
        dfs = [group.rows for group in self.layouts]
        if not dfs:
            empty_df = self.spark.createDataFrame([], self.schema)
            return empty_df.withColumn(FILE_NAME, F.lit("")) if named else empty_df
        if any(id_col in df.columns for df in dfs):
            file_offset += _GENERATED_ID_OFFSET

        def normalize(df: DataFrame) -> DataFrame:
            needs_id = id_col is not None and id_col not in df.columns
            if needs_id or named:
                df = self._with_files(df)
            if needs_id:
                file_num = F.col("_file_number") + file_offset
                df = df.withColumn(
                    id_col, F.shiftleft(file_num, _ROW_BITS) + F.col("_row_index")
                )
            if needs_id or named:
                df = df.drop(
                    "_file_number", "_row_index", *(() if named else (FILE_NAME,))
                )
            return conform_to_schema(df, self.schema)

        return _union_parts([normalize(df) for df in dfs], self.schema)

    def contents(self) -> DataFrame:
        """Return the `FILE_NAME`, row count and 128-bit `digest` of each non-empty Parquet file.

        The digest covers column names and values and is order-sensitive. Large files are split
        across tasks.
        """
        stats_df = self.spark.range(0).selectExpr(
            f"'' AS {FILE_NAME}", "id AS rows", "id AS high", "id AS low"
        )
        # Exclude partition columns, since their inferred types depend on the other files.
        groups = (
            replace(g, partitioned_root=None) for g in self.layouts if g.is_parquet
        )
        for raw_df in (group.rows for group in groups):
            cols = ["_metadata.row_index"]
            for field in raw_df.schema:
                value = F.col(f"`{field.name}`")
                value = (
                    value
                    if isinstance(field.dataType, AtomicType)
                    else value.cast("string")
                )
                cols += [F.lit(field.name), value.isNull(), value]
            per_file_df = raw_df.groupBy(
                F.col("_metadata.file_path").alias("_path")
            ).agg(
                F.count("*").alias("rows"),
                *(
                    F.bit_xor(F.xxhash64(F.lit(half), *cols)).alias(half)
                    for half in ("high", "low")
                ),
            )
            stats_df = stats_df.union(
                self._identified(per_file_df).select(stats_df.columns)
            )
        digest = F.format_string("%016x%016x", "high", "low")
        return stats_df.select(FILE_NAME, "rows", digest.alias("digest"))

    def _with_files(self, df: DataFrame) -> DataFrame:
        """Add each row's source file name, file number and index within the file."""
        metadata_exprs = (
            "_metadata.file_path AS _path",
            "_metadata.row_index AS _row_index",
        )
        return self._identified(df.selectExpr("*", *metadata_exprs))

    def _identified(self, df: DataFrame) -> DataFrame:
        """Replace `_path`, the file URI reported by Spark, with the file's name and number."""
        paths, names = zip(*((file.path, file.name) for file in self.files))
        lookup = pa.table(
            {"_path": paths, FILE_NAME: names, "_file_number": range(len(paths))}
        )
        df = df.withColumn("_path", _normalize_path(F.col("_path")))
        return lookup_join(df, self.spark.createDataFrame(lookup), ["_path"]).drop(
            "_path"
        )


def list_files(spark: SparkSession, path: str) -> list[DeliveredFile]:
    """Recursively list the data files at or under `path`."""
    require_input(spark, path)
    df = (
        spark.read.schema("unread int")
        .option("recursiveFileLookup", True)
        .parquet(str(path))
    )
    prefix_len = len(Location(spark, path).absolute_path().rpartition("/")[0]) + 1
    paths = {
        unquote(uri): unquote(urlsplit(uri).path) for uri in sorted(df.inputFiles())
    }
    return [
        DeliveredFile(uri, abs_path, abs_path[prefix_len:])
        for uri, abs_path in paths.items()
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast one schema group's columns to match `schema`, keeping extra columns last."""
    remaining, conformed = list(df.columns), []
    for field in schema:
        names = [
            name
            for name in (field.name, _VENDOR_COLUMN_NAMES.get(field.name))
            if name in remaining
        ]
        if names:
            is_timestamp = isinstance(field.dataType, TimestampNTZType)
            cols = (
                to_naive_timestamp(df, name) if is_timestamp else F.col(name)
                for name in names
            )
            conformed.append(F.coalesce(*cols).cast(field.dataType).alias(field.name))
            remaining = [name for name in remaining if name not in names]
    return df.select(*conformed, *(F.col(f"`{name}`") for name in remaining))


def to_naive_timestamp(df: DataFrame, col_name: str) -> Column:
    """Convert a time column of any source type to `timestamp_ntz`. Invalid strings fail the job."""
    dtype = df.schema[col_name].dataType
    # An all-null column written without a type is read back as integers.
    if isinstance(dtype, (StringType, IntegerType)):
        return parse_time_strict(F.col(col_name).cast("string"))
    if isinstance(dtype, TimestampType):
        return from_event_time(col_name)
    if isinstance(dtype, LongType):
        floored_nanos = F.col(col_name) - F.pmod(col_name, F.lit(1000))
        return from_epoch_micros(F.call_function("div", floored_nanos, F.lit(1000)))
    return F.col(col_name).cast("timestamp_ntz")


def require_input(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if the path does not exist."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"Missing input: {path}")


def _normalize_path(uri: Column) -> Column:
    """Strip the scheme and host from a URI and percent-decode its path.

    ID generation runs this on every row, so it avoids regexes and decodes only when needed.
    """
    rest = F.substr(uri, F.locate("/", uri))
    path = F.when(
        rest.startswith("//"), F.substr(rest, F.locate("/", rest, 3))
    ).otherwise(rest)
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(path)


def _partition_columns(file: DeliveredFile) -> tuple[str, ...]:
    segments = [segment.partition("=") for segment in file.name.split("/")[1:-1]]
    return (
        tuple(name for name, _, _ in segments)
        if all(sep for _, sep, _ in segments)
        else ()
    )


def _union_parts(dfs: Sequence[DataFrame], schema: StructType) -> DataFrame:
    if len(dfs) == 1:
        return dfs[0]
    dtypes = defaultdict(set)
    for name, dtype in (column for df in dfs for column in df.dtypes):
        dtypes[name].add(dtype)

    def align_types(df: DataFrame) -> DataFrame:
        conflicting = (name for name in df.columns if len(dtypes[name]) > 1)
        return df.withColumns(
            {name: F.col(f"`{name}`").cast("string") for name in conflicting}
        )

    result = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), map(align_types, dfs)
    )
    names = dict.fromkeys(name for name in (*schema.names, *dtypes) if name in dtypes)
    return result.select(*(f"`{name}`" for name in names))

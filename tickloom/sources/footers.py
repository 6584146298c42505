"""Group Parquet files by schema, reading only their footers.

Spark infers a directory's schema from a single file. In the other files, missing columns are then
read as nulls and type mismatches fail the job. Files in the same group are safe to read together.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.files import escape_glob

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_PARQUET = "not Parquet"
_UNREACHABLE = "out of reach"
# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"
_TRAILER_BYTES = 8
# Spark error messages that indicate a corrupt footer rather than an I/O failure.
_CORRUPT_FILE_ERRORS = (
    "CANNOT_READ_FILE_FOOTER",
    "is not a Parquet file",
    "TProtocolException",
)
# Parquet physical and logical type prefixes for each Spark type used in the standard tables.
_PARQUET_TYPES = {
    "long": ("INT64 None", "INT64 Int(bitWidth=64, isSigned=true)"),
    "double": ("DOUBLE None",),
    "boolean": ("BOOLEAN None",),
    "string": ("BYTE_ARRAY String",),
    "timestamp_ntz": ("INT64 Timestamp(isAdjustedToUTC=false, timeUnit=microseconds",),
}


def group_by_schema(spark: SparkSession, files: Sequence[str]) -> dict[str, list[str]]:
    """Group files by serialized schema, with corrupt files under `NOT_PARQUET`.

    A single job reads all footers. If Arrow does not support or cannot access a file system, this
    falls back to Spark's reader, which runs one small job per file. A file that neither can fetch
    raises an error, so an outage is never mistaken for corruption.
    """
    listing = pa.record_batch(
        {"number": range(len(files)), "file": pa.array(files, pa.string())}
    )
    if len(files) > 1:
        files_df = spark.createDataFrame(pa.table(listing))
        schemas = files_df.mapInArrow(
            _read_footers, "schema string, numbers array<long>"
        ).toArrow()
    else:
        (schemas,) = _read_footers([listing])
    groups = defaultdict(list)
    for group in schemas.to_pylist():
        groups[group["schema"]] += [files[index] for index in group["numbers"]]

    def read_schema_with_spark(file: str) -> str:
        try:
            return json.dumps(spark.read.parquet(escape_glob(file)).dtypes)
        except (Py4JJavaError, PySparkException) as error:
            if any(message in str(error) for message in _CORRUPT_FILE_ERRORS):
                return NOT_PARQUET
            raise

    unreachable = groups.pop(_UNREACHABLE, [])
    with ThreadPoolExecutor() as pool:
        for file, schema in zip(
            unreachable, pool.map(read_schema_with_spark, unreachable)
        ):
            groups[schema].append(file)
    return dict(groups)


def has_columns(file_schema: str, expected_schema: StructType) -> bool:
    """Return whether a serialized file schema has all expected columns with matching types."""
    file_types = {} if file_schema == NOT_PARQUET else dict(json.loads(file_schema))
    type_pairs = (
        (file_types.get(field.name, ""), field.dataType) for field in expected_schema
    )
    return all(
        actual == expected.simpleString()
        or actual.startswith(_PARQUET_TYPES.get(expected.typeName(), ()))
        for actual, expected in type_pairs
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indices_by_schema = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            indices_by_schema[_read_file_schema(row["file"])].append(row["number"])
    yield pa.record_batch(
        [list(indices_by_schema), list(indices_by_schema.values())],
        schema=pa.schema({"schema": pa.string(), "numbers": pa.list_(pa.int64())}),
    )


def _read_file_schema(file: str) -> str:
    try:
        fs, path = FileSystem.from_uri(
            quote(file.replace("s3a://", "s3://"), safe="/:@")
        )
        stream = fs.open_input_file(path)
    except (OSError, pa.ArrowException):
        return _UNREACHABLE
    with stream:
        footer = _footer_bytes(stream)
    try:
        columns = pq.read_metadata(pa.BufferReader(footer)).schema
    except (OSError, pa.ArrowInvalid):
        return NOT_PARQUET
    return json.dumps(
        [(c.path, f"{c.physical_type} {c.logical_type} {c.length}") for c in columns]
    )


def _footer_bytes(stream: pa.NativeFile) -> bytes:
    """Return the footer and trailer, or empty bytes if the file has no valid Parquet trailer.

    Arrow raises the same error for I/O failures and corrupt footers, so parsing is a separate step.
    """
    size = stream.size()
    trailer = stream.read_at(_TRAILER_BYTES, max(size - _TRAILER_BYTES, 0))
    length = _TRAILER_BYTES + int.from_bytes(
        trailer.removesuffix(_PARQUET_MAGIC), "little"
    )
    is_parquet = trailer.endswith(_PARQUET_MAGIC) and length <= size
    return stream.read_at(length, size - length) if is_parquet else b""

"""Corpus table readers and document helpers shared by the operators in this package."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordered import OrderedGroups, running_sum
from tickloom.sources.readers import table_path
from tickloom.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table (one row per turn) from a data directory."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled embeddings table from a data directory."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace (space and U+0009 to U+000D)."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def is_held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` documents as held out by CRC-32 of `doc_id`, plus all with null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def row_key(*extra_cols: str) -> Column:
    """Hash `doc_id`, `text` and `extra_cols` into a 16-byte key for joining results back to rows.

    Unlike `doc_id`, the key is never null and distinguishes different rows that share an id.
    """
    return F.unhex(
        F.md5(F.concat(F.to_json(F.struct("doc_id", *extra_cols)), text_or_empty()))
    )


def pack_rows_with_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack each row into a `row` struct plus its `key`, avoiding column name collisions."""
    return docs.select(F.struct("*").alias("row"), row_key(*extra_cols).alias("key"))


def with_positions(docs: DataFrame) -> DataFrame:
    """Add a zero-based `position` column that follows the table's write order.

    Spark reads files in size order, so write order is recovered from file names and row indexes.
    DataFrames not read directly from files are materialized first, in their current order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_positions(materialize(docs, "in-order"))
    rows = docs.select(
        F.struct("*").alias("row"), metadata.file_path, metadata.row_index
    )
    rows = rows.toDF("row", "file", "line")
    files = rows.groupBy("file").agg((F.max("line") + 1).alias("lines"))
    files = files.withColumns({"table": F.lit(0), "digits": F.length("file")})
    files = OrderedGroups.of(materialize(files, "files"), ["table"], ["digits", "file"])
    offsets = (
        files.add(end=running_sum("lines"))
        .rows()
        .selectExpr("file", "end - lines AS start")
    )
    rows = lookup_join(rows, materialize(offsets, "file-starts"), ["file"])
    indexed_row = F.col("row").withField("position", F.col("start") + F.col("line"))
    return rows.select(indexed_row.alias("row")).select("row.*")

"""Corpus preprocessing pipeline: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last return only the five columns of `documents`. Empty input produces empty output,
and texts of any length are processed without truncation. See each operator's docstring for how
it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import encode_documents
from tickloom.llm.byte_pairs import BytePairCodec
from tickloom.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_documents,
    tokenizer_path,
    text_or_empty,
    with_positions,
)
from tickloom.llm.mixing import compute_damped_weights, mix_sources
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.pii import mask_pii
from tickloom.llm.quality_rules import drop_low_quality
from tickloom.llm.queries import BYTE_PAIR_FILE
from tickloom.sources.scratch import scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type label. No rows are dropped, and null texts stay null."""
    return mask_pii(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, including the null source, and downsample overrepresented ones."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, compute_damped_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token `ids` (empty for null text) and check that it round-trips.

    `position` numbers the rows in the order written by the preceding source mixing stage.
    """
    codec = BytePairCodec(tokenizer_path(BYTE_PAIR_FILE))
    keys = "doc_id", "lang", "source", "position"
    hashed_df = with_positions(docs).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    encoded_df = encode_documents(hashed_df, codec, (*keys, "text_sha256"), decode=True)
    round_trip = F.sha2("decoded", 256) == F.col("text_sha256")
    return encoded_df.select(*keys, "n_tokens", "ids", round_trip.alias("round_trip"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_identifiers),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written to shared storage, then its intermediate tables are released.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = f"{scratch_folder(spark, name)}/rows"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs

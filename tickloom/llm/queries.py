"""Predefined corpus reports. Each query takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import encode_documents
from tickloom.llm.byte_pairs import BytePairCodec
from tickloom.llm.chat import format_conversations
from tickloom.llm.conversation_repair import audit_conversations
from tickloom.llm.corpus import (
    is_held_out,
    read_conversations,
    read_documents,
    read_embeddings,
    tokenizer_path,
)
from tickloom.llm.hard_negatives import mine_hard_negatives
from tickloom.llm.jaccard_join import group_similar
from tickloom.llm.language_id import fit_language_model, identify_languages
from tickloom.llm.lattice import load_vocabulary
from tickloom.llm.lm_scoring import score_documents
from tickloom.llm.mixing import compute_damped_weights, schedule_sources
from tickloom.llm.near_duplicates import find_near_duplicates
from tickloom.llm.pii import DISCOVERED_KIND, find_pii
from tickloom.llm.pii_detectors import DETECTORS
from tickloom.llm.quality_rules import evaluate_quality
from tickloom.llm.repeated_passages import remove_repeated_passages
from tickloom.llm.simhash import fingerprints, with_neighbour_counts
from tickloom.sources.scratch import materialize

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SUBWORD_FILE = "piece_bpe_32k.model"
ROWS_PER_ANCHOR = 50


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language and source rules."""
    return evaluate_quality(read_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the number of other documents within Hamming distance 3."""
    return with_neighbour_counts(
        materialize(fingerprints(read_documents(spark, data_dir)), "fingerprints")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    codec = BytePairCodec(tokenizer_path(BYTE_PAIR_FILE))
    return encode_documents(
        read_documents(spark, data_dir), codec, packed=True, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as canonical JSON. With no tools declared, all calls are marked unknown."""
    return format_conversations(read_conversations(spark, data_dir), tools={})


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under subword and word models fit on a 90% split."""
    vocabulary = load_vocabulary(tokenizer_path(SUBWORD_FILE))
    return score_documents(read_documents(spark, data_dir), vocabulary)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicates(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detector span counts and digest, and all spans as `kind:start:end`."""
    kinds = [detector.kind for detector in DETECTORS]

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            rank = F.array_position(F.lit([*kinds, DISCOVERED_KIND]), span.kind).alias(
                "rank"
            )
            text = F.concat_ws(":", span.kind, span.start, span.end).alias("text")
            return F.struct(rank, span.start.alias("start"), text)

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct)).text, ","
        )

    def count_spans(kind: str) -> Column:
        spans = F.filter("base_spans", lambda span: span.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(serialize_spans(F.col("base_spans")), 256).alias("base_sha256"),
        serialize_spans(F.concat("base_spans", "added_spans")).alias("spans"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's chunks to slots in a data mix that downweights oversized sources."""
    docs = read_documents(spark, data_dir)
    return schedule_sources(docs, compute_damped_weights(docs))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated passages of at least 200 bytes."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model fit on an 80% split."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", is_held_out(5))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, keys=("doc_id", "held_out"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every 50th embedding."""
    is_anchor = F.col("vec_id") % ROWS_PER_ANCHOR == 0
    return mine_hard_negatives(read_embeddings(spark, data_dir), is_anchor)


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's validation errors and minimum-cost repair."""
    return audit_conversations(read_conversations(spark, data_dir))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents, linking pairs whose word 5-grams have a Jaccard similarity of at least 0.8."""
    return group_similar(read_documents(spark, data_dir))

"""Tests for the end-to-end corpus pipeline and for every report on empty input."""

from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import documents, edited, make_edge_case_rows, generate_text
from tickloom.llm import queries
from tickloom.llm.corpus import DOCUMENT_COLUMNS, tokenizer_path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_texts = {n: generate_text(rng, 400) for n in range(120)}
    dirty_texts = {
        200: "too short",
        201: generate_text(rng, 400).replace(" ", "### "),
        202: clean_texts[0],
        203: edited(rng, clean_texts[1], 3),
        # The email address is synthetic.
        204: f"{generate_text(rng, 200)} someone@example.org {generate_text(rng, 200)}",
    }
    rows = [
        (n, text, "en", "abc"[n % 3])
        for n, text in {**clean_texts, **dirty_texts}.items()
    ]
    rows += [(1000 + n, generate_text(rng, 400), "en", "hot") for n in range(280)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_PAIR_FILE))
    texts = {
        row.doc_id: tokenizer.decode(row.ids) for row in result if row.source != "hot"
    }
    assert texts == {
        **clean_texts,
        204: dirty_texts[204].replace("someone@example.org", "[EMAIL]"),
    }
    assert 150 < len(result) - len(texts) < 190
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in result)


def test_positions_preserve_mix_order_with_more_files_than_cores(spark, tmp_path):
    session, rng = spark.newSession(), Random(2)
    session.conf.set(
        "spark.sql.shuffle.partitions", 4 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (n, generate_text(rng, rng.randint(20, 600)), "en", "abc"[n % 3])
        for n in range(400)
    ]
    mixed_df = corpus_pipeline.mix_to_weights(
        session, documents(session, rows), "unused"
    )
    mixed_df.write.parquet(f"{tmp_path}/mixed")
    tokens_df = corpus_pipeline.encode_tokens(
        session, session.read.parquet(f"{tmp_path}/mixed"), ""
    )
    actual = tokens_df.select("position", "doc_id").collect()
    assert (
        actual
        != sorted(actual)
        == list(enumerate(row.doc_id for row in mixed_df.collect()))
    )


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("quality_rules", 7),
        ("minhash_near_dedup", 13),
        ("pii", 14),
        ("bpe_encoding", 14),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, name, rows_out):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, make_edge_case_rows()), "unused"
    )
    assert len(result.collect()) == rows_out
    assert name == "bpe_encoding" or tuple(result.columns) == DOCUMENT_COLUMNS


def test_mixing_keeps_all_edge_case_rows_from_small_sources(spark):
    result = corpus_pipeline.mix_to_weights(
        spark, documents(spark, make_edge_case_rows()), "unused"
    )
    assert tuple(result.columns) == DOCUMENT_COLUMNS
    assert sum(row.source != "web" for row in result.collect()) == 3


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_verdicts,
        queries.token_digests,
        queries.document_likelihoods,
        queries.near_duplicate_groups,
        queries.personal_data_spans,
        queries.source_schedule,
        queries.repeated_passage_report,
        queries.predicted_languages,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []

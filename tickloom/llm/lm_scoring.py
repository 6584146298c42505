"""Score documents by their marginal probability under a unigram subword model.

Pieces never span word boundaries, so a document's lattice is a chain of word lattices and its
probability is the product of the word probabilities. Spark therefore counts the distinct words,
runs the forward algorithm once per word, and joins the scores back. The most frequent words are
sent to each task in a fixed-size lookup table. Only rare words are shuffled, which avoids hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import BATCH_BYTES, map_batches, map_column, slice_batches
from tickloom.llm.corpus import is_held_out
from tickloom.llm.lattice import VocabularyTrie
from tickloom.sources.scratch import materialize

_COMMON_WORD_BYTES = 64
# Larger batches pre-aggregate more occurrences of each word before the shuffle.
_WORD_COUNT_BATCH_BYTES = BATCH_BYTES
_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: VocabularyTrie,
    held_out: Column | None = None,
    passes: int = 2,
    smoothing: float = 0.1,
    common_words: int = 1 << 18,
) -> DataFrame:
    """Score each document under the adapted subword model and a word-level baseline.

    Return `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.
    Tokens are the ASCII-lowercased words plus one end-of-document token. `score` is their log10
    probability over all segmentations, after `passes` iterations of `adapt_vocabulary` on the rows
    that are not held out (90% by default). `base_score` is the log10 probability under a word-level
    model with additive `smoothing`.

    Null or empty text has only the end-of-document token. Duplicate rows are each counted and
    scored. Rows with a null id are held out by default. Without training data, the vocabulary's
    original scores are used. Texts and words are never truncated. Other columns are ignored, and
    empty input yields no rows. `common_words` caps the lookup table size without affecting results.
    """
    held_out = (
        is_held_out(10) if held_out is None else F.coalesce(held_out, F.lit(True))
    )
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    counts = materialize(_count_words(texts), "word-counts")
    train_counts = counts.where("count > 0").select("word", "count")
    train_tokens, n_distinct = train_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    model = adapt_vocabulary(vocabulary, train_counts, passes)

    def score_words(words: pa.Array) -> Sequence[np.ndarray]:
        return [model.log_likelihoods(words.to_numpy(False)) / math.log(10)]

    base_score = F.log10(
        (F.col("count") + smoothing) / (train_tokens + smoothing * (n_distinct + 1))
    )
    scores = counts.withColumns(
        {
            "n_known": F.sign("count"),
            "base_score": base_score,
            "spelling": F.col("word"),
        }
    )
    scores = materialize(
        map_column(scores, "spelling", score_words, "score double"), "words"
    )
    short_words = scores.where(F.length("word") <= _COMMON_WORD_BYTES)
    partial_scores = _score_common_tokens(
        texts,
        _most_frequent_words(short_words, common_words)
        .select("word", *_SUM_COLUMNS)
        .toArrow(),
    )
    partial_scores = materialize(
        partial_scores.withColumn("number", F.monotonically_increasing_id()),
        "partial-scores",
    )

    rare_scores = partial_scores.select("number", F.explode("rare").alias("word")).join(
        scores, "word"
    )
    rare_sums = rare_scores.groupBy("number").agg(
        F.struct(*(F.sum(n).alias(n) for n in _SUM_COLUMNS)).alias("rest")
    )
    sums = {
        name: F.col(name) + F.coalesce(f"rest.{name}", F.lit(0.0))
        for name in _SUM_COLUMNS
    }
    return partial_scores.join(rare_sums, "number", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        sums["n_known"].cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        sums["base_score"].alias("base_score"),
        sums["score"].alias("score"),
    )


def adapt_vocabulary(
    vocabulary: VocabularyTrie,
    word_counts: DataFrame,
    passes: int = 2,
    prior_pieces: float = 10_000,
) -> VocabularyTrie:
    """Fit piece probabilities to a DataFrame of `word` and `count` by expectation-maximisation.

    The set of pieces is unchanged. The original scores initialise the model and act as a prior of
    `prior_pieces` pseudo-counts in every pass. Only one sum per piece is collected to the driver.
    """
    model = vocabulary
    for _ in range(passes):
        model = vocabulary.reweighted(
            _expected_counts(model, word_counts), prior_pieces
        )
    return model


def _expected_counts(model: VocabularyTrie, word_counts: DataFrame) -> np.ndarray:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.log_probs))
        for batch in slice_batches(batches, "word"):
            counts += model.expected_counts(
                batch["word"].to_numpy(False), batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = map_batches(word_counts, count_pieces, "piece long, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.log_probs)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return flattened tokens and their row indices, with the empty end-of-document tokens last."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = parts.flatten().cast(pa.binary())
    non_empty = pc.not_equal(words, b"")
    tokens = pa.concat_arrays([words.filter(non_empty), pa.repeat(b"", len(texts))])
    return tokens, np.append(
        pc.list_parent_indices(parts).filter(non_empty), np.arange(len(texts))
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each token's occurrences in the training rows (`count`) and in all rows (`seen`)."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _WORD_COUNT_BATCH_BYTES):
            tokens, row_indices = _tokenize(batch["text"])
            encoded = tokens.dictionary_encode()
            codes = encoded.indices.to_numpy()
            is_train = ~batch["held_out"].to_numpy(False)
            counts = np.bincount(codes)
            train_counts = np.bincount(
                codes[is_train[row_indices]], minlength=len(counts)
            )
            yield pa.record_batch(
                {"word": encoded.dictionary, "count": train_counts, "seen": counts}
            )

    partial_counts = map_batches(
        texts.drop("doc_id"), count_tokens, "word binary, count long, seen long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("seen").alias("seen")
    )


def _most_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent words, using a histogram to avoid a global sort."""
    frequency_bin = F.floor(8 * F.log2("seen"))
    histogram = sorted(words.groupBy(frequency_bin).count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in histogram])
    excluded_bins = [
        bin_id for (bin_id, _), size in zip(histogram, cumulative_sizes) if size > limit
    ]
    return words.where(frequency_bin > excluded_bins[0]) if excluded_bins else words


def _score_common_tokens(texts: DataFrame, common_scores: pa.Table) -> DataFrame:
    """Return each text's token count, score sums over common tokens and list of `rare` tokens."""
    common_words = common_scores["word"].combine_chunks()
    score_columns = [
        np.append(common_scores[name].to_numpy(), 0.0) for name in _SUM_COLUMNS
    ]

    def score_batch(batch: pa.Array) -> Iterator[Sequence]:
        tokens, row_indices = _tokenize(batch)
        codes = (
            pc.index_in(tokens, common_words).fill_null(len(common_words)).to_numpy()
        )
        yield np.bincount(row_indices)
        yield from (np.bincount(row_indices, column[codes]) for column in score_columns)
        rare_indices = np.flatnonzero(codes == len(common_words))
        rare_indices = rare_indices[
            np.argsort(row_indices[rare_indices], kind="stable")
        ]
        offsets = np.searchsorted(row_indices[rare_indices], np.arange(len(batch) + 1))
        yield pa.ListArray.from_arrays(offsets, tokens.take(rare_indices))

    schema = f"n_tokens long, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}, rare array<binary>"
    return map_column(texts, "text", score_batch, schema, _WORD_COUNT_BATCH_BYTES)

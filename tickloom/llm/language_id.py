"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Spark counts hashed byte n-grams per language over all training rows, producing a fixed-size model.
A document is modelled as a sequence of short monolingual segments. Expectation-maximisation (EM)
estimates the language proportions from the segments' n-gram likelihoods. Languages are then
selected greedily, in descending order of proportion, if they improve the document's log likelihood
by more than a penalty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_batches, map_column, slice_batches, to_utf8_bytes

UNDETERMINED = "und"
_ORDERS = (2, 4)
_SEGMENT_BYTES = 32
_BYTES_AT_ONCE = 256 * _SEGMENT_BYTES
# Fibonacci hashing multiplier (2^32 divided by the golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model. `log_probs` has one row per bucket and one column per language."""

    languages: list[str]
    log_probs: np.ndarray

    def segment_likelihoods(self, text: bytes) -> np.ndarray:
        """Return the per-language log likelihood of each segment of a lowercased text."""
        segment_sums = []
        for buckets in _ngram_buckets(text, len(self.log_probs)):
            per_byte = self.log_probs.take(buckets, axis=0).sum(axis=0)
            segment_sums.append(
                np.add.reduceat(per_byte, np.arange(0, len(per_byte), _SEGMENT_BYTES))
            )
        # Normalise for overlapping n-grams, which count each byte sum(_ORDERS) times.
        return np.concatenate(segment_sums, dtype=float) / sum(_ORDERS)


def fit_language_model(
    docs: DataFrame,
    smoothing: float = 0.01,
    buckets: int = 1 << 16,
    model_bytes: int = 1 << 29,
) -> LanguageModel:
    """Fit a model on all rows with a `lang` and non-empty `text`, including duplicate rows.

    `buckets` is the number of hash buckets per language, regardless of the number of languages, and
    must be a power of two. `smoothing` is the fraction of each language's probability mass spread
    uniformly over all buckets. The model is copied to every executor, so fitting fails fast if it
    would exceed `model_bytes`.
    """
    if buckets.bit_count() != 1 or not 2 <= buckets <= 1 << 32:
        raise ValueError(
            f"The buckets must be a power of two within 32 bits, not {buckets}"
        )
    labelled = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & (F.col("text") != "")
    )
    max_languages = model_bytes // (buckets * np.float32().nbytes)
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages need fewer buckets or more model_bytes"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), buckets), np.int64)
        counts_by_language = dict(zip(languages, counts))
        for batch in slice_batches(batches, "text"):
            for language, text in zip(
                batch["lang"].to_pylist(), _lowercase_utf8(batch["text"])
            ):
                for bucket_ids in _ngram_buckets(text, buckets):
                    np.add.at(counts_by_language[language], bucket_ids.ravel(), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(labelled, count_ngrams, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), buckets))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    probs = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / buckets
    return LanguageModel(languages, np.ascontiguousarray(np.log(probs).T, np.float32))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keys: Sequence[str] = ("doc_id",),
    penalty: float = 12.0,
) -> DataFrame:
    """Return each row's `keys`, `lang_pred`, `score` and detected `languages` with their shares.

    `lang_pred` is the language with the largest share, with ties broken by name. `score` is that
    share times the confidence of its segments. Each additional language must improve the log
    likelihood by more than `penalty` plus half the log of the segment count.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Rows are classified independently, so keys may be null or duplicated and no shuffle
    is needed. Texts are never truncated. Other columns are ignored, and empty input yields no rows.
    """

    def classify_text(text: bytes, has_letter: bool | None) -> tuple:
        if not has_letter or not model.languages:
            return UNDETERMINED, 0.0, []
        selected, shares, confidence = choose_mixture(
            model.segment_likelihoods(text), penalty
        )
        names = [model.languages[index] for index in selected]
        return names[0], min(1.0, shares[0] * confidence), list(zip(names, shares))

    def classify_batch(texts: pa.Array) -> Iterator[Sequence]:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return zip(*map(classify_text, _lowercase_utf8(texts), has_letters))

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    predictions = map_column(
        docs.select(F.struct(*keys).alias("keys"), "text"),
        "text",
        classify_batch,
        schema,
    )
    return predictions.select("keys.*", "lang_pred", "score", "languages")


def choose_mixture(
    log_likelihoods: np.ndarray, penalty: float
) -> tuple[list, list, float]:
    """Greedily select languages from a (segments, languages) log likelihood matrix.

    Return the selected column indices, their shares and the confidence in the top language.
    """
    log_ratios = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    likelihoods = np.exp(log_ratios)
    monolingual_scores = log_ratios.sum(axis=0)
    min_gain = penalty + math.log(len(log_ratios)) / 2
    selected = np.array([monolingual_scores.argmax()])
    shares = np.ones(1)
    score = monolingual_scores.max()
    # Each segment's best language scores 0 here, so `-score` bounds the gain of any mixture.
    if -score > min_gain:
        overall_shares, _ = estimate_shares(likelihoods)
        for candidate in np.argsort(-overall_shares, kind="stable"):
            if (
                -score > min_gain
                and overall_shares[candidate] > _TOLERANCE
                and candidate not in selected
            ):
                trial = np.append(selected, candidate)
                trial_shares, trial_score = estimate_shares(likelihoods[:, trial])
                if trial_score - score > min_gain:
                    selected = trial
                    shares = trial_shares
                    score = trial_score
    order = np.lexsort((selected, -shares))
    selected, shares = selected[order], shares[order]
    top_likelihoods = likelihoods[:, selected[0]]
    segment_weights = top_likelihoods / (likelihoods[:, selected] @ shares)
    confidence = (
        (top_likelihoods / likelihoods.sum(axis=1))
        @ segment_weights
        / segment_weights.sum()
    )
    return selected.tolist(), shares.tolist(), float(confidence)


def estimate_shares(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Estimate the columns' mixture proportions by EM and return them with the log likelihood."""
    n_segments, n_languages = likelihoods.shape
    shares = np.full(n_languages, 1 / n_languages)
    log_likelihood = -math.inf
    while True:
        marginals = likelihoods @ shares
        previous = log_likelihood
        log_likelihood = np.log(marginals).sum()
        if log_likelihood - previous < _TOLERANCE:
            return shares, log_likelihood
        shares = shares * ((1 / marginals) @ likelihoods) / n_segments


def _lowercase_utf8(texts: pa.Array) -> list[bytes]:
    return [
        text.decode(errors="replace").lower().encode() for text in to_utf8_bytes(texts)
    ]


def _ngram_buckets(text: bytes, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield an (orders, byte positions) array of n-gram hash buckets for each chunk of the text."""
    padded = b" " + text + b"   "
    four_grams = np.ndarray(len(text) + 1, "<u4", padded, strides=(1,))
    masks = np.array([[256**order - 1] for order in _ORDERS], np.uint32)
    shift = np.uint32(33 - n_buckets.bit_length())
    for start in range(0, len(four_grams), _BYTES_AT_ONCE):
        yield (
            four_grams[start : start + _BYTES_AT_ONCE].copy() & masks
        ) * _HASH_MULTIPLIER >> shift

"""Test language ID accuracy on held-out data and share estimates on synthetic language mixtures."""

import math
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, numbered, make_edge_case_rows, generate_text
from tickloom.llm.corpus import read_documents
from tickloom.llm.language_id import (
    estimate_shares,
    fit_language_model,
    identify_languages,
)
from tickloom.llm.queries import predicted_languages

LETTERS = {"aa": "aeioklmn", "bb": "aeiopqrs", "cc": "aeiotuvw"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, 500, LETTERS[lang]), lang)
        for n, lang in enumerate([*LETTERS] * 20)
    ]
    invalid_rows = [(None, None, "dd"), (None, "", "dd"), (None, "no label", None)]
    return fit_language_model(documents(spark, rows + invalid_rows))


def test_held_out_accuracy_meets_threshold(spark, sample_folder):
    docs = predicted_languages(spark, sample_folder).join(
        read_documents(spark, sample_folder), "doc_id"
    )
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    count, accuracy = (
        docs.where("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert count > 150 and accuracy >= 0.97


def test_detects_mixtures_without_spurious_languages(spark, model):
    rng = Random(2)
    mixtures = [{"bb": 600}, {"aa": 700, "cc": 300}, {"cc": 500, "aa": 300, "bb": 200}]
    texts = [
        " ".join(generate_text(rng, n, LETTERS[lang]) for lang, n in m.items())
        for m in mixtures
    ]
    noisy_text = f"{texts[0]} {generate_text(rng, 1, LETTERS['aa'])} {texts[0].upper()}"
    docs = documents(spark, numbered([*texts, noisy_text], lang="wrong"))
    rows = identify_languages(docs, model).orderBy("doc_id").collect()
    for row, mixture in zip(rows, [*mixtures, {"bb": 1}], strict=True):
        shares = {lang: n / sum(mixture.values()) for lang, n in mixture.items()}
        assert dict(row.languages) == pytest.approx(shares, abs=0.03)
        assert row.lang_pred == max(mixture, key=mixture.get)
        assert row.score == pytest.approx(max(shares.values()), abs=0.03)


def hashed_ngrams(text):
    """Return the 2-gram and 4-gram hash buckets at each byte offset of the padded text."""
    padded = f" {text.lower()}   ".encode()

    def hash_to_bucket(ngram):
        return int.from_bytes(ngram, "little") * 0x9E3779B9 % 2**32 >> 16

    return [
        [hash_to_bucket(padded[i : i + n]) for n in (2, 4)]
        for i in range(len(padded) - 3)
    ]


def reference_language_mixture(text, counts):
    """Find the best mixture by grid search over language subsets and whole-percent shares."""
    ngrams = hashed_ngrams(text)
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    def likelihood(segment, lang):
        probs = (
            0.99 * counts[lang][n] / totals[lang] + 0.01 / 2**16
            for n in sum(segment, [])
        )
        return math.exp(sum(map(math.log, probs)) / 6)

    segments = [ngrams[i : i + 32] for i in range(0, len(ngrams), 32)]
    likelihoods = [
        {lang: likelihood(segment, lang) for lang in counts} for segment in segments
    ]

    def penalised_log_likelihood(shares):
        log_likelihood = sum(
            math.log(sum(row[lang] * shares[lang] for lang in shares))
            for row in likelihoods
        )
        return log_likelihood - len(shares) * (12 + math.log(len(likelihoods)) / 2)

    subsets = (subset for size in (1, 2, 3) for subset in combinations(counts, size))
    mixtures = (
        {lang: percent / 100 for lang, percent in zip(subset, (100 - sum(rest), *rest))}
        for subset in subsets
        for rest in product(range(1, 100), repeat=len(subset) - 1)
        if sum(rest) < 100
    )
    return max(mixtures, key=penalised_log_likelihood)


def test_languages_and_shares_match_grid_search(spark):
    rng = Random(4)
    samples = {
        lang: generate_text(rng, 6000, letters) for lang, letters in LETTERS.items()
    }
    counts = {
        lang: Counter(np.ravel(hashed_ngrams(samples[lang])).tolist())
        for lang in samples
    }
    texts = [
        " ".join(
            generate_text(rng, n, letters)
            for n, letters in zip(lengths, LETTERS.values())
        )
        for lengths in (
            (40, 0, 0),
            (60, 1, 0),
            (50, 0, 6),
            (20, 70, 0),
            (30, 40, 50),
            (2, 45, 30),
        )
    ]
    model = fit_language_model(
        documents(spark, [(0, text, lang) for lang, text in samples.items()])
    )
    for row in identify_languages(documents(spark, numbered(texts)), model).collect():
        expected = reference_language_mixture(texts[row.doc_id], counts)
        assert dict(row.languages) == pytest.approx(expected, abs=0.011)


def test_log_probs_are_independent_of_language_count(spark):
    rng = Random(5)
    docs = documents(
        spark, [(n, generate_text(rng, 30), f"{n:03}") for n in range(200)]
    )
    small_model = fit_language_model(docs.where("doc_id < 2"))
    large_model = fit_language_model(docs)
    assert np.array_equal(small_model.log_probs, large_model.log_probs[:, :2])
    assert fit_language_model(docs, buckets=1024).log_probs.shape == (1024, 200)
    with pytest.raises(ValueError, match="model_bytes"):
        fit_language_model(docs, model_bytes=1 << 20)


def test_estimated_shares_maximise_likelihood():
    likelihoods = np.random.default_rng(3).random((200, 2)) ** [2, 3]
    grid = np.linspace(0, 1, 2001)
    grid_scores = np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0)
    shares, log_likelihood = estimate_shares(likelihoods)
    assert (shares[0], log_likelihood) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=0.005
    )


def test_edge_case_rows_get_a_language_unless_they_have_no_letters(spark, model):
    rows = make_edge_case_rows() + numbered(["12 + 3 = 15 ²", "ß", "ǅ"])
    actual = identify_languages(documents(spark, rows), model).collect()
    expected = Counter((n, any(map(str.isalpha, text or ""))) for n, text, *_ in rows)
    assert Counter((row.doc_id, row.lang_pred in LETTERS) for row in actual) == expected
    assert all(0 < row.score <= 1 or row[1:] == ("und", 0, []) for row in actual)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    for train_docs, expected in ((docs, ("yy", 0.5)), (docs.limit(0), ("und", 0))):
        assert (
            identify_languages(docs, fit_language_model(train_docs)).first()[1:3]
            == expected
        )

"""Test the lattice against brute-force segmentation and the scores against a Python reference."""

import math
import tracemalloc
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tickloom.llm import lattice
from tickloom.llm.corpus import tokenizer_path
from tickloom.llm.lattice import VocabularyTrie, load_vocabulary
from tickloom.llm.lm_scoring import score_documents
from tickloom.llm.queries import SUBWORD_FILE

WEIGHTS = {
    b"": 2,
    b" ": 1,
    b"a": 5,
    b"b": 4,
    b" a": 3,
    b"ab": 6,
    b"bab": 2,
    b" abba": 2,
}
WORDS = [word.encode() for word in generate_text(Random(1), 60, "ab").split()] + [
    b"abbaabababbabab"
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokenizer_path(SUBWORD_FILE))


@pytest.fixture(params=[1, 7, 1024])
def any_stretch(request, monkeypatch):
    """Split words into minimum-size chunks, into slightly larger chunks, or not at all."""
    monkeypatch.setattr(lattice, "_STRETCH_BYTES", request.param)
    monkeypatch.setattr(lattice, "_BYTES_AT_ONCE", 2 * request.param)


def segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece in filter(None, WEIGHTS):
        if word_bytes.startswith(piece):
            yield from (
                [piece, *rest] for rest in segmentations(word_bytes[len(piece) :])
            )


def probability(pieces):
    return math.prod(WEIGHTS[piece] / sum(WEIGHTS.values()) for piece in pieces)


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


def test_forward_algorithm_sums_over_all_segmentations(any_stretch):
    expected = [sum(map(probability, segmentations(b" " + word))) for word in WORDS]
    actual = VocabularyTrie.of(WEIGHTS).log_likelihoods([*WORDS, b""])
    assert actual == pytest.approx(np.log([*expected, probability([b""])]))


def test_expected_counts_weight_segmentations_by_probability(any_stretch):
    expected = Counter({b"": 100})
    for count, word in enumerate(WORDS):
        word_segmentations = list(segmentations(b" " + word))
        total = sum(map(probability, word_segmentations))
        for segmentation in word_segmentations:
            for piece in segmentation:
                expected[piece] += count * probability(segmentation) / total
    model = VocabularyTrie.of(WEIGHTS)
    actual = model.expected_counts([*WORDS, b""], np.array([*range(len(WORDS)), 100]))
    assert actual[model.log_probs > -np.inf] == pytest.approx(
        [expected[p] for p in sorted(WEIGHTS)]
    )


def test_five_megabyte_word_uses_bounded_memory(vocabulary):
    # No piece spans the control character, so each repetition adds the same log-likelihood.
    unit = generate_text(Random(4), 200).replace(" ", "").encode() + b"\x01"
    single_score, double_score = vocabulary.log_likelihoods([unit, 2 * unit])
    tracemalloc.start()
    try:
        (actual,) = vocabulary.log_likelihoods([5200 * unit])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual == pytest.approx(
        single_score + 5199 * (double_score - single_score), rel=1e-9
    )
    assert 5e6 < 5200 * len(unit) and peak_bytes < 64e6


@pytest.mark.parametrize("common_words", [0, 300, 1 << 18])
def test_scores_match_reference_for_any_common_words_limit(
    spark, vocabulary, common_words
):
    rng = Random(2)
    rows = (
        numbered(generate_text(rng, 40, "abC") for _ in range(60))
        + make_edge_case_rows()
    )
    doc_tokens = [(row[0], [*split_words(row[1], lower=True), ""]) for row in rows]
    counts = Counter(
        word
        for doc_id, tokens in doc_tokens
        if not is_held_out(doc_id)
        for word in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(word in counts for word in tokens),
            ),
            counts.total(),
            sum(math.log10((counts[word] + 0.1) / smoothed_total) for word in tokens),
            vocabulary.log_likelihoods([word.encode() for word in tokens]).sum()
            / math.log(10),
        )
        for doc_id, tokens in doc_tokens
    ]
    actual = score_documents(
        documents(spark, rows), vocabulary, passes=0, common_words=common_words
    )
    sorted_results = (
        sorted(t, key=lambda row: (row[0] or 0, row[-1]))
        for t in (actual.collect(), expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


def test_adaptation_improves_held_out_scores_without_leakage(spark, vocabulary):
    rng = Random(3)
    rows = numbered(generate_text(rng, 60, "xyzqo") for _ in range(80))
    swapped_rows = [
        (n, generate_text(rng, 60) if is_held_out(n) else text, *rest)
        for n, text, *rest in rows
    ]

    def score_splits(corpus, passes):
        scored = score_documents(documents(spark, corpus), vocabulary, passes=passes)
        return dict(scored.groupBy("held_out").sum("score").collect())

    baseline = score_splits(rows, 0)
    adapted = score_splits(rows, 2)
    out_of_domain = score_splits(swapped_rows, 2)
    assert adapted[True] > 0.7 * baseline[True] > out_of_domain[True]
    assert adapted[False] == pytest.approx(out_of_domain[False], rel=1e-9)


def test_uses_pretrained_scores_without_training_rows(spark, vocabulary):
    (row,) = score_documents(
        documents(spark, [(None, "Hello", None, None)]), vocabulary
    ).collect()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
        True,
        2,
        0,
        0,
    )
    assert row.score * math.log(10) == pytest.approx(
        vocabulary.log_likelihoods([b"hello", b""]).sum()
    )

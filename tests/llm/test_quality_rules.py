"""Test quality metrics and per-group thresholds against pure-Python reference implementations."""

import math
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    assert_columns_untouched,
    collect_multiset,
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tickloom.llm import quantile_sketch
from tickloom.llm.corpus import read_documents
from tickloom.llm.quality_rules import (
    RULES,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
    sketch_signals,
    compute_thresholds,
)
from tickloom.llm.queries import quality_verdicts

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    tokens = split_words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)}
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    n_chars = sum(map(len, tokens))
    return (
        len(tokens),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def reference_signals(text):
    n_words, n_chars, n_symbols, n_dup_lines, n_repeated, _ = reference_counts(text)
    n_lines = sum(bool(split_words(s)) for s in text.split("\n"))
    n_upper = sum(map(str.isupper, text))
    return (
        n_chars / n_words,
        n_symbols / n_words,
        n_upper / n_chars,
        n_dup_lines / n_lines,
        n_repeated / n_words,
    )


def reference_thresholds(rule, *signals_by_scope):
    """Compute a rule's thresholds from its signals at corpus, language and source scope."""
    gamma, percentiles = 1.005 / 0.995, []
    for signals in signals_by_scope:
        bucketed = [
            x and 0.995 * gamma ** math.ceil(math.log(x, gamma)) for x in signals
        ]
        values, weights = zip(
            *sorted([*((x, 2) for x in bucketed), *((x, 1) for x in percentiles)])
        )
        cum_weights = [200 * weight for weight in accumulate(weights)]
        quantiles = [
            values[bisect_left(cum_weights, i * sum(weights))] for i in range(200)
        ]
        percentiles = quantiles[1::2]
    margin = rule.reach * max(quantiles[150] - quantiles[50], rule.min_spread)
    return quantiles[50] - margin if rule.two_sided else 0, quantiles[150] + margin


def test_sample_thresholds_and_verdicts_match_reference(spark, sample_folder):
    docs = read_documents(spark, sample_folder)
    valid_signals = {
        r: reference_signals(r.text)
        for r in docs.collect()
        if not reference_counts(r.text)[-1]
    }
    thresholds = {
        tuple(r.scope): r.limits
        for r in compute_thresholds(
            sketch_signals(compute_quality_metrics(docs))
        ).collect()
    }
    expected_ids = {row.doc_id for row in valid_signals}
    for group in {(row.lang, row.source) for row in valid_signals}:
        scopes = [
            [r for r in valid_signals if (r.lang, r.source)[:n] == group[:n]]
            for n in range(3)
        ]
        for n, rule in enumerate(RULES):
            low, high = reference_thresholds(
                rule, *([valid_signals[r][n] for r in rows] for rows in scopes)
            )
            assert thresholds[group][n] == pytest.approx((low, high))
            expected_ids -= {
                row.doc_id
                for row in scopes[-1]
                if not low <= valid_signals[row][n] <= high
            }
    distinct_per_lang = Counter(
        lang for lang, _ in {(group[0], bounds) for group, bounds in thresholds.items()}
    )
    assert min(distinct_per_lang.values()) > 1
    assert {
        row.doc_id for row in evaluate_quality(docs).where("kept").collect()
    } == expected_ids


def test_thresholds_shift_smoothly_as_source_grows(spark):
    rng = Random(6)
    lengths = [rng.gauss(5.6, 0.4) for _ in range(400)]
    rows = [("usual", rng.gauss(5, 0.4)) for _ in range(40_000)]
    rows += [
        (f"{size:03}", x) for size in (1, *range(45, 56), 400) for x in lengths[:size]
    ]
    signals = spark.createDataFrame(rows, "source string, value double")
    signals = signals.withColumns({"lang": F.lit("en"), "rule": F.lit("word_length")})
    sketches = quantile_sketch.sketch(
        signals, ["lang", "source", "rule"], F.col("value")
    )
    thresholds = (
        compute_thresholds(sketches)
        .orderBy("scope")
        .select("limits.word_length.*")
        .collect()
    )
    single_row, *around_fifty, large, baseline = (
        (low + high) / 2 for low, high in thresholds
    )
    assert (single_row, large, baseline) == pytest.approx((5, 5.55, 5), abs=0.07)
    assert (
        around_fifty == pytest.approx([5.3] * 11, abs=0.1)
        and np.ptp(around_fifty) < 0.1
    )


def test_counts_match_reference(spark):
    rng = Random(1)
    phrase = generate_text(rng, 15)
    boundary_texts = [f"{phrase} {generate_text(rng, n)} {phrase}" for n in (29, 30)]
    boundary_texts += [
        generate_text(rng, 49),
        generate_text(rng, 50),
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \n<#>",
    ]
    random_texts = [
        "".join(rng.choices("ab# \n", k=rng.randrange(300))) for _ in range(100)
    ]
    rows = numbered(boundary_texts + random_texts) + make_edge_case_rows()
    expected = Counter((row[0], *reference_counts(row[1])) for row in rows)
    assert (
        collect_multiset(
            evaluate_quality(documents(spark, rows)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_verdict_depends_on_language_and_source(any_spark):
    rng = Random(2)

    def make_tabular_text():
        return generate_text(rng, 80).replace(" ", " | ")

    tabular_text = make_tabular_text()
    rows = [(n, generate_text(rng, 200), "en", "web") for n in range(200)]
    rows += [(200 + n, make_tabular_text(), "en", None) for n in range(50)]
    groups = [
        ("en", None),
        ("en", "web"),
        ("en", "small source"),
        ("rare language", "web"),
    ]
    rows += [(1000 + n, tabular_text, *group) for n, group in enumerate(groups)]
    rejected = evaluate_quality(documents(any_spark, rows)).where("NOT kept").collect()
    assert sorted(row.doc_id for row in rejected) == [1001, 1002, 1003]
    assert all("symbols" in row.failed_rules for row in rejected)


def test_filter_preserves_columns_and_evaluates_rows_individually(any_spark):
    docs = documents(any_spark, make_edge_case_rows())
    filtered_df = drop_low_quality(docs)
    expected = Counter(
        row[:2] for row in make_edge_case_rows() if not reference_counts(row[1])[-1]
    )
    assert collect_multiset(filtered_df, "doc_id", "text") == expected
    assert_columns_untouched(filtered_df, docs)


def test_verdicts_match_labels(spark, sample_folder):
    labels = spark.read.parquet(f"{sample_folder}/labels.parquet")
    labeled_df = (
        quality_verdicts(spark, sample_folder)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.02


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.zeros(1500), np.random.default_rng(3).lognormal(0, 3, 8500))
    rows = [(0, i % 7, value) for i, value in enumerate(values.tolist())]
    df = spark.createDataFrame(rows, "whole int, part int, x double")
    sketches = quantile_sketch.sketch(df, ["whole", "part"], F.col("x"))
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge_sketches(sketches, ["whole"]), ["whole"], quantiles
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert estimates.select(*quantiles).first() == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )

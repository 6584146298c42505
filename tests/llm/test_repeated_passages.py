"""Test suffix sorting and repeated-passage removal against brute-force window counting."""

import hashlib
import os
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    collect_multiset,
    documents,
    edited,
    numbered,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm import suffix_runs
from tickloom.llm.corpus import read_documents, row_key
from tickloom.llm.queries import repeated_passage_report
from tickloom.llm.repeated_passages import (
    _repartition_round_robin,
    _MergeSort,
    _plan_ranges,
    _span_widths,
    remove_repeated_passages,
)
from tickloom.llm.suffix_runs import merge_runs, pack_parts, pack_run, unpack_run
from tickloom.llm.suffix_windows import SlidingWindows

STRINGS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=8).map(bytes)


def reference_passage_dedup(rows, length):
    """Yield each row's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter(
        hash(t[i : i + length]) for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(text), spans, bytes(
            b for b, masked in zip(text, mask) if not masked
        )


def outcome(docs, *args):
    rows = remove_repeated_passages(docs, *args).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


def packed(keys):
    return unpack_run(pack_run([(key, key[::-1], b"at") for key in sorted(keys)]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(STRINGS, min_size=1), max_size=9))
def test_merged_runs_are_sorted_with_correct_lcp_lengths(runs):
    keys = sorted(key for run in runs for key in run)
    lcp_lengths = (len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys))
    expected = [
        (length, key, key[::-1], b"at") for length, key in zip(lcp_lengths, keys)
    ]
    assert list(merge_runs([packed(run) for run in runs])) == expected


@given(st.lists(STRINGS, min_size=3), st.randoms())
def test_pack_parts_matches_packing_each_part_from_scratch(keys, rng):
    merged = list(packed(keys))
    parts = [
        sorted(rng.sample(range(len(merged)), size)) for size in (1, 2, len(merged) - 1)
    ]
    expected = [pack_run([merged[i][1:] for i in part]) for part in parts]
    assert list(pack_parts(merged, parts)) == expected


@pytest.mark.parametrize("n_texts, n_levels", [(40, 2), (700, 3)])
def test_runs_do_not_fragment_when_range_count_far_exceeds_run_size(
    spark, n_texts, n_levels
):
    rng = Random(2)
    windows = SlidingWindows(200)
    run_suffixes = 64
    fan_out = 8
    docs = documents(spark, numbered(generate_text(rng, 500) for _ in range(n_texts)))
    texts = docs.select(row_key().alias("key"), F.col("text").cast("binary"))
    ranges = _plan_ranges(texts, windows, run_suffixes)
    merge_sort = _MergeSort(
        windows, ranges, run_suffixes, _span_widths(ranges.count, fan_out)
    )
    levels = merge_sort.levels(texts, wave=0)
    assert len(levels) == n_levels and ranges.count > 0.4 * n_texts
    for level_df in levels:
        lengths = [
            len(list(unpack_run(bytes(row.run))))
            for row in level_df.collect()
            if row.run
        ]
        assert sum(lengths) / len(lengths) >= 0.9 * run_suffixes / fan_out


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    original_compare = suffix_runs._compare
    matched_lengths = []

    def compare_spy(first, second, start):
        result = original_compare(first, second, start)
        matched_lengths.append(result[0] - start)
        return result

    monkeypatch.setattr(suffix_runs, "_compare", compare_spy)
    rng = Random(1)
    runs = [[b"p" * 150 + rng.randbytes(4) for _ in range(100)] for _ in range(7)]
    initial_lcp_sum = sum(suffix[0] for run in runs for suffix in packed(run))
    lcp_increase = (
        sum(suffix[0] for suffix in merge_runs([packed(run) for run in runs]))
        - initial_lcp_sum
    )
    assert sum(matched_lengths) == lcp_increase


@pytest.mark.parametrize("n_ranges, per_task", [(20, 1), (96, 3)])
def test_ranges_are_evenly_distributed_across_tasks(spark, n_ranges, per_task):
    ranges_df = spark.range(5 * n_ranges).select(
        (F.col("id") % n_ranges - 7).cast("int").alias("range")
    )
    merged_df = (
        _repartition_round_robin(ranges_df, n_ranges)
        .groupBy("range")
        .applyInArrow(lambda t: t[:1], "range int")
    )
    counts_by_task = collect_multiset(
        merged_df.withColumn("task", F.spark_partition_id()), "task"
    )
    assert list(counts_by_task.values()) == [per_task] * (n_ranges // per_task)


@pytest.mark.parametrize("run_suffixes, fan_out", [(80_000, 512), (60, 512), (60, 9)])
def test_passage_removal_matches_reference(any_spark, run_suffixes, fan_out):
    rng = Random(run_suffixes)
    boilerplate = generate_text(rng, 25)
    base_text = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, n % 9, 'ab')} {boilerplate} {generate_text(rng, 12, 'ab')}"
        for n in range(200)
    ]
    texts += [edited(rng, base_text, rng.randrange(8)) for _ in range(20)]
    for size in (199, 200, 201, 350):
        passage = generate_text(rng, 90)[:size]
        texts += [
            f"{generate_text(rng, 50)}<{passage}>",
            f"{passage}]{generate_text(rng, 50)}",
        ]
    repeated_text = generate_text(rng, 50)
    split_text = generate_text(rng, 50)
    accents = "é" * 120
    texts += [
        f"{repeated_text}|{repeated_text}",
        split_text,
        "." * 60 + split_text[:150],
        split_text[150:] + "," * 90,
    ]
    texts += ["z" * 200, "y" * 201, f"{accents}à", f"{accents}á"]
    rows = numbered(texts) + make_edge_case_rows()
    actual = outcome(documents(any_spark, rows), 200, run_suffixes, fan_out)
    assert actual == Counter(reference_passage_dedup(rows, 200))


@pytest.mark.parametrize("length", [8, 17])
def test_short_windows_over_binary_alphabet_match_reference(spark, length):
    rng = Random(length)
    rows = numbered(
        "".join(rng.choices("a\x00", k=size)) for size in range(2 + length**2 // 2)
    )
    assert outcome(documents(spark, rows), length, 50) == Counter(
        reference_passage_dedup(rows, length)
    )


def test_sample_passage_report_matches_reference(spark, sample_folder):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_passage_dedup(
            read_documents(spark, sample_folder).collect(), 200
        )
    )
    assert (
        collect_multiset(repeated_passage_report(spark, sample_folder), "*") == expected
    )

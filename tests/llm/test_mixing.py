"""Test the periodic schedule against a slot-by-slot simulation and check its fairness guarantee."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from tests.llm.texts import (
    assert_columns_untouched,
    collect_multiset,
    documents,
    make_edge_case_rows,
)
from tickloom.llm.corpus import read_documents
from tickloom.llm.mixing import (
    BLOCK_CHARS,
    Weights,
    compute_damped_weights,
    mix_pieces,
    mix_sources,
    schedule_sources,
)
from tickloom.llm.queries import source_schedule


def make_uniform_rows(sizes, text="0123456789"):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [(doc_id, text, "en", source) for doc_id, source in enumerate(sources)]


def simulate_edf_schedule(parts, sizes):
    """Simulate earliest-deadline-first scheduling slot by slot until a source is exhausted."""
    weights = {
        name: Fraction(n, sum(parts.values())) for name, n in sorted(parts.items())
    }
    block_counts, order = Counter(), []
    while True:
        released = [
            name for name, w in weights.items() if block_counts[name] // w <= len(order)
        ]
        name = min(
            released,
            key=lambda name: math.ceil((block_counts[name] + 1) / weights[name]),
        )
        if block_counts[name] == sizes[name]:
            return order
        block_counts[name] += 1
        order.append(name)


@pytest.mark.parametrize(
    "parts",
    [
        {"a": 1},
        {"a": 7, "b": 11, "c": 13},
        {"heavy": 12, **dict.fromkeys("stuvwxyz", 1)},
    ],
)
def test_every_prefix_is_within_one_block_of_target_shares(spark, parts):
    sizes = {name: 5 * share + len(name) for name, share in parts.items()}
    schedule = schedule_sources(
        documents(spark, make_uniform_rows(sizes)), Weights(parts), block_chars=10
    )
    rows = schedule.orderBy("slot").collect()
    assert len({row.slot for row in rows}) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    mixed = [row.source for row in rows if row.in_mix]
    assert mixed == simulate_edf_schedule(parts, sizes)
    for end in range(len(mixed) + 1):
        for name, share in parts.items():
            assert (
                abs(
                    mixed[:end].count(name) - Fraction(end * share, sum(parts.values()))
                )
                < 1
            )


def test_weights_apply_to_characters_and_order_is_independent_of_partitioning(
    spark, crowded_spark
):
    rng = Random(1)
    rows = [(n, "x" * rng.randint(1, 20), "en", "short") for n in range(1500)]
    rows += [(-n, "x" * rng.randint(50, 100), "en", "long") for n in range(1, 900)]
    weights = Weights({"short": 1, "long": 3})
    mixed = mix_sources(documents(spark, rows), weights, block_chars=200).collect()
    char_counts = Counter()
    for row in mixed:
        char_counts[row.source] += row.n_chars
        assert abs(char_counts["short"] - char_counts.total() / 4) < 200 + 100
    assert sum(row.source == "short" for row in mixed) == 1500
    repartitioned = documents(crowded_spark, rows[::-1]).repartition(5)
    assert mix_sources(repartitioned, weights, block_chars=200).collect() == mixed


def test_handles_unlisted_missing_and_zero_weight_sources(spark):
    docs = documents(
        spark, make_uniform_rows({"a": 6, "muted": 2, "unnamed": 1, None: 2})
    )
    weights = Weights({"a": 2, "absent": 1, "muted": 0}, others=1)
    actual = collect_multiset(
        schedule_sources(docs, weights, block_chars=10), "source", "weight", "in_mix"
    )
    expected_unlisted = {("unnamed", 0.25, True): 1, (None, 0.25, True): 2}
    assert actual == {
        ("a", 0.5, True): 6,
        ("muted", 0.0, False): 2,
        **expected_unlisted,
    }


def test_default_weights_downsample_only_oversized_source(spark):
    sizes = {"hot": 6400, "a": 800, "b": 797, "tiny": 2, None: 1}
    docs = documents(spark, make_uniform_rows(sizes))
    mixed = mix_sources(
        docs, compute_damped_weights(docs, block_chars=10), block_chars=10
    )
    source_counts = dict(mixed.groupBy("source").count().collect())
    assert source_counts == pytest.approx({**sizes, "hot": 3200}, rel=0.005)


def test_sources_below_mean_size_are_not_downsampled(spark):
    sizes = {f"site{n}": 10 + n % 41 for n in range(300)}
    docs = documents(spark, make_uniform_rows({**sizes, "hot": 9000}))
    mixed = mix_sources(
        docs, compute_damped_weights(docs, block_chars=10), block_chars=10
    )
    source_counts = Counter(row.source for row in mixed.select("source").collect())
    hot_count = source_counts.pop("hot")
    assert source_counts.total() == sum(sizes.values())
    assert source_counts == sizes
    assert hot_count == pytest.approx(math.sqrt(9000 * docs.count() / 301), abs=2)


@pytest.mark.parametrize("rare", ["rare", None])
def test_retains_single_document_source_in_large_corpus(spark, rare):
    docs = documents(spark, make_uniform_rows({"a": 3000, "b": 3000, rare: 1}))
    schedule = schedule_sources(
        docs, compute_damped_weights(docs, block_chars=10), block_chars=10
    )
    (row,) = schedule.where("doc_id = 6000").collect()
    damped_size = math.ceil(math.sqrt(3000 * 6001 / 3))
    assert row.in_mix and row.weight == 1 / (2 * damped_size + 1)
    assert row.release <= row.slot < row.deadline


def test_per_source_weights_and_slot_windows_with_thousands_of_sources(spark):
    sizes = {
        "hot": 3000,
        None: 2,
        "": 3,
        **{f"site{n}": 1 + n % 3 for n in range(4200)},
    }
    docs = documents(spark, make_uniform_rows(sizes))
    total = sum(sizes.values())
    weights = compute_damped_weights(docs, exponent=1, block_chars=10)
    rows = schedule_sources(docs, weights, block_chars=10).collect()
    assert (
        len({row.source for row in rows if row.weight != sizes[row.source] / total})
        == 0
    )
    assert sorted(row.slot for row in rows if row.in_mix) == list(range(total))
    for row in rows:
        share = Fraction(sizes[row.source], total)
        assert row.release == row.block // share <= row.slot
        assert row.deadline == math.ceil((row.block + 1) / share) > row.slot


def test_schedules_all_edge_case_rows(any_spark):
    docs = documents(any_spark, make_edge_case_rows())
    mixed = mix_sources(docs, compute_damped_weights(docs, exponent=1))
    assert collect_multiset(mixed, "doc_id", "text", "lang", "source") == Counter(
        make_edge_case_rows()
    )
    assert_columns_untouched(mixed, docs)


def test_sample_schedule_stays_within_one_block_of_target_shares(spark, sample_folder):
    rows = source_schedule(spark, sample_folder).collect()
    char_counts = Counter()
    source_by_slot = {}
    for row in rows:
        for slot, start, end in row.pieces:
            assert source_by_slot.setdefault(slot, row.source) == row.source
            char_counts[slot] += end - start
    weights = {row.source: row.weight for row in rows}
    block_counts = Counter()
    last_slots = {
        source: slot for slot, source in sorted(source_by_slot.items())
    }.values()
    assert max(len(row.pieces) for row in rows) > 3
    for slot in range(len(source_by_slot)):
        block_counts[source_by_slot[slot]] += 1
        assert char_counts[slot] == BLOCK_CHARS or slot in last_slots
        assert all(
            abs(block_counts[name] - (slot + 1) * weight) < 1
            for name, weight in weights.items()
        )


def test_long_documents_are_split_and_interleaved_losslessly(any_spark):
    texts = {"a": "aA𝒳" * 100, "b": "bé" * 25}
    docs = documents(
        any_spark, [(1, texts["a"], "en", "a"), *[(2, texts["b"], "en", "b")] * 2]
    )
    pieces = mix_pieces(docs, Weights({"a": 3, "b": 1}), block_chars=20).collect()
    block_sources = [piece.source for piece in pieces if piece.place == 0]
    assert block_sources == simulate_edf_schedule({"a": 3, "b": 1}, {"a": 15, "b": 5})
    reassembled = {
        name: "".join(piece.text for piece in pieces if piece.source == name)
        for name in texts
    }
    assert reassembled == {"a": texts["a"], "b": 2 * texts["b"]}


def test_plan_has_one_shuffle_and_no_window(spark, sample_folder):
    docs = read_documents(spark, sample_folder)
    mixed = mix_sources(docs, compute_damped_weights(docs))
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("- Exchange") == 1


def test_supports_highly_skewed_weights(spark):
    docs = documents(spark, make_uniform_rows({"a": 6000, "b": 9}))
    schedule = schedule_sources(docs, Weights({"a": 5000, "b": 1}), block_chars=10)
    assert collect_multiset(schedule.where("in_mix"), "source") == {
        ("a",): 6000,
        ("b",): 1,
    }


@pytest.mark.parametrize("parts", [{"a": 0.5}, {"a": -1}])
def test_rejects_fractional_or_negative_weights(parts):
    with pytest.raises(ValueError, match="whole parts"):
        Weights(parts)

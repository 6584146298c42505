"""Test hard negative mining against a brute-force reference, using synthetic vectors."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.all_pairs import run_corpus_sql
from tests.llm.texts import collect_multiset
from tickloom.llm import segment_search
from tickloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tickloom.llm.queries import hard_negatives
from tickloom.llm.segment_search import BandSearch, Vectors, score_bounds
from tickloom.llm.sql import HARD_NEGATIVES

CONFLICTING_COLUMNS = (
    "vector",
    "score",
    "rank",
    "band",
    "number",
    "row",
    "is_anchor",
    "anchor_id",
    "a.b",
)


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def reference_hard_negatives(rows, config):
    vectors = {}
    for vec_id, label, values in rows:
        if (
            None in (vec_id, label, values, *(values or ()))
            or not math.hypot(*values) < 1e9
        ):
            continue
        row = label, [math.floor(config.scale * x) for x in values]
        vectors[vec_id] = min(row, vectors.get(vec_id, row))
    for anchor, (anchor_label, anchor_vector) in vectors.items():
        scored = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in vectors.items()
            if vec_id != anchor and anchor % 5 == 0
        )
        positives = [(n, -score) for score, n, same_label in scored if same_label][
            : config.positives
        ]
        for positive, positive_score in positives:
            band = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            negatives = [
                (n, -s)
                for s, n, same_label in scored
                if not same_label and band[0] <= -100 * s <= band[1]
            ]
            for rank, (negative, score) in enumerate(negatives[: config.negatives], 1):
                yield anchor, positive, rank, negative, positive_score, score


def generate_edge_case_vectors(rng):
    """Generate rows with many score ties, one heavily duplicated vector and assorted edge cases."""

    def random_vector(size=12):
        return [rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(size)]

    common_vector = random_vector()
    rows = [
        (n, rng.randrange(4), common_vector if n % 3 == 0 else random_vector())
        for n in range(-20, 400)
    ]
    rows += [
        (500, None, random_vector()),
        (505, 1, None),
        (None, 1, random_vector()),
        (510, 1, [0.5, None]),
    ]
    rows += [
        (515, 1, [math.nan]),
        (520, 2, [-math.inf]),
        (525, 2, [3e38]),
        (530, 3, []),
    ]
    rows += [
        (535, 0, [0.0] * 12),
        (540, 1, random_vector(3)),
        (541, 2, random_vector(3000)),
    ]
    rows += [
        (545, 2, random_vector(70)),
        (550, 77, random_vector()),
        (555, 9, common_vector),
    ]
    rows += [(556, 9, [-x for x in common_vector])]
    rows += [(560 + n, n % 2, [4e6 - n * 3e5, 0.3]) for n in range(6)]
    rows += [rows[25], (10, -1, random_vector()), (2**40 * 5, 0, random_vector())]
    return rng.sample(rows, len(rows))


def make_record_batch(values, labels=None):
    labels = [0] * len(values) if labels is None else labels
    vectors = pa.array(list(values), pa.list_(pa.int64()))
    return pa.record_batch(
        {"vec_id": range(len(values)), "label": labels, "vector": vectors}
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-300, 300), max_size=70), min_size=1, max_size=6))
def test_finer_segments_give_nested_score_bounds(values):
    vectors = Vectors.of(make_record_batch(values), 70)
    inner_bounds = (vectors.values @ vectors.values.T,) * 2
    for level in reversed(vectors.summaries):
        lower, upper = score_bounds(level, level)
        assert (lower <= inner_bounds[0] + 1e-6).all() and (
            inner_bounds[1] <= upper + 1e-6
        ).all()
        inner_bounds = lower, upper


def test_summaries_prune_most_pairs_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(0)
    original_exact_scores = segment_search.exact_scores
    pair_counts = []
    values = rng.normal(0, 32, (40, 64))[np.arange(6000) % 40] + rng.normal(
        0, 12, (6000, 64)
    )
    batch = make_record_batch(values := values.astype(np.int64))

    def spy_exact_scores(anchors, anchor_indices, candidates, candidate_indices):
        pair_counts.append(len(anchor_indices))
        return original_exact_scores(
            anchors, anchor_indices, candidates, candidate_indices
        )

    monkeypatch.setattr(segment_search, "exact_scores", spy_exact_scores)
    limits = np.full((200, 1), 10**9)
    search = BandSearch(pa.table(batch[:200]), -limits, limits, 3, same_label=True)
    search.add(batch)
    scores = values[:200] @ values.T - 10**9 * np.eye(200, 6000, dtype=np.int64)
    assert (search.ids[:, 0] == np.argsort(-scores, kind="stable")[:, :3]).all()
    assert sum(pair_counts) < 0.05 * scores.size


@pytest.mark.parametrize(
    "session, mining, block_values",
    [
        ("spark", MiningConfig(), 1 << 21),
        ("crowded_spark", MiningConfig(2, 7, 0, 100, 10), 4500),
    ],
)
def test_triplets_match_brute_force(request, session, mining, block_values):
    rows = generate_edge_case_vectors(Random(block_values))
    df = embeddings(request.getfixturevalue(session), rows)
    actual = mine_hard_negatives(df, F.col("vec_id") % 5 == 0, mining, block_values)
    expected = Counter(reference_hard_negatives(rows, mining))
    assert len(expected) > 500 and collect_multiset(actual, "*") == expected


def test_sample_hard_negatives_match_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, HARD_NEGATIVES)
    assert_same_rows(hard_negatives(spark, sample_folder), expected)


@pytest.mark.parametrize("rows", [[], [(0, 1, [])], [(0, 1, [1.0]), (1, 1, [1.0])]])
def test_returns_no_rows_without_anchors_positives_or_negatives(spark, rows):
    actual = mine_hard_negatives(embeddings(spark, rows), F.lit(True))
    assert actual.collect() == [] and actual.columns[:3] == [
        "anchor_id",
        "positive_id",
        "rank",
    ]


def test_rejects_empty_score_band():
    with pytest.raises(ValueError, match="mined"):
        MiningConfig(min_percent=96)

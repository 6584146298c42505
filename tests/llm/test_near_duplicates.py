"""Test near-duplicate grouping against a brute-force all-pairs reference."""

from collections import Counter
from random import Random

import pytest

from tests.llm.all_pairs import (
    generate_templated_texts,
    cluster_rows,
    find_components,
    generate_near_duplicate_texts,
)
from tests.llm.texts import (
    assert_columns_untouched,
    collect_multiset,
    documents,
    edited,
    numbered,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm.blocks import BlockMatcher
from tickloom.llm.bottom_k import SimilarityConfig
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import read_documents
from tickloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tickloom.llm.queries import near_duplicate_groups

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def reference_near_duplicates(rows):
    return Counter(
        (doc_id, size, min_id, doc_id == min_id)
        for doc_id, size, min_id in cluster_rows(rows, 75)
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the number of shingle sets that each matching pass sends to its tasks."""
    original_run, counts = BlockMatcher.run, []

    def spy_run(matcher, members):
        counts.append(members.count())
        return original_run(matcher, members)

    monkeypatch.setattr(BlockMatcher, "run", spy_run)
    return counts


@pytest.mark.parametrize(
    "session, block_nodes", [("spark", 512), ("spark", 8), ("crowded_spark", 24)]
)
def test_groups_match_brute_force(request, session, block_nodes):
    rng = Random(block_nodes)
    rows = numbered(generate_near_duplicate_texts(rng) + generate_templated_texts(rng))
    docs = documents(request.getfixturevalue(session), rows)
    actual = find_near_duplicates(docs, block_nodes=block_nodes)
    assert collect_multiset(actual, *COLUMNS) == reference_near_duplicates(rows)


def test_work_is_linear_for_documents_sharing_a_template(spark, seats):
    rng = Random(3)
    template = generate_text(rng, 124)
    templated_texts = [
        f"{template} {generate_text(rng, 21 + i % 40)}" for i in range(800)
    ]
    rows = numbered(
        [
            *templated_texts,
            template,
            *(f"{template} {generate_text(rng, 20)}" for _ in range(2)),
        ]
    )
    actual = find_near_duplicates(documents(spark, rows), block_nodes=16)
    assert collect_multiset(actual, *COLUMNS) == reference_near_duplicates(rows)
    assert sum(seats) < 4 * len(rows)


def test_comparisons_scale_near_linearly_with_edited_copies(spark, seats):
    rng, set_counts = Random(4), []
    base_text = generate_text(rng, 80)
    rows = numbered(edited(rng, base_text, 2) for _ in range(6000))
    for size in (6000, 3000):
        seats.clear()
        actual = find_near_duplicates(documents(spark, rows[:size]), block_nodes=128)
        set_counts.append(sum(seats[1:]))
    assert collect_multiset(actual, *COLUMNS) == reference_near_duplicates(rows[:3000])
    assert set_counts[0] < 2.2 * set_counts[1]


def test_pivots_connect_star_shaped_cluster(spark, seats):
    rng = Random(5)
    base_text = generate_text(rng, 160)
    rows = numbered([*(edited(rng, base_text, 4) for _ in range(3000)), base_text])
    actual = find_near_duplicates(documents(spark, rows), block_nodes=16)
    assert collect_multiset(actual, "component_id") == {(0,): len(rows)}
    assert sum(seats) < 4 * len(rows)


def test_sample_groups_match_brute_force(spark, sample_folder):
    expected = reference_near_duplicates(read_documents(spark, sample_folder).collect())
    assert (
        collect_multiset(near_duplicate_groups(spark, sample_folder), *COLUMNS)
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = Random(1)
    mixed_id_text, null_id_text, same_id_text = (
        generate_text(rng, 100) for _ in range(3)
    )
    extra_rows = [
        (None, mixed_id_text),
        (7, mixed_id_text + " x"),
        (None, null_id_text),
        (None, null_id_text + " x"),
    ]
    extra_rows += [(8, same_id_text), (8, same_id_text + " x")]
    docs = documents(spark, make_edge_case_rows() + extra_rows)
    deduplicated = drop_near_duplicates(docs)
    expected = Counter((row[0],) for row in set(make_edge_case_rows())) + Counter(
        [(7,), (None,), (8,)]
    )
    assert collect_multiset(deduplicated, "doc_id") == expected
    assert_columns_untouched(deduplicated, docs)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = Random(2)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-5, n) for n in range(1000, 1200)]
        + [(777, 777)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), 40
    ).collect()
    actual = find_components([node for node, _ in labels], labels)
    assert actual == find_components({node for edge in edges for node in edge}, edges)
    assert len({component for _, component in labels}) == len(
        set(map(min, actual.values()))
    )


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="sketch"):
        SimilarityConfig(sketch_size=8)

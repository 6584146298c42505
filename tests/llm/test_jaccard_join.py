"""Test the signature-tree join against a brute-force reference, using synthetic texts."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.all_pairs import (
    run_corpus_sql,
    generate_templated_texts,
    cluster_rows,
    find_similar_pairs,
    get_shingles,
    generate_near_duplicate_texts,
)
from tests.llm.texts import collect_multiset, documents, numbered, make_edge_case_rows
from tickloom.llm import signature_tree
from tickloom.llm.jaccard_join import (
    JaccardThreshold,
    _filter_pairs_by_root_overlap,
    group_similar,
    join_similar,
)
from tickloom.llm.queries import similar_document_groups
from tickloom.llm.sql import SIMILAR_DOCUMENT_GROUPS

COLUMNS = "doc_id", "n_shingles", "component_id"


def find_pairs_with_tree(sets, blocks, min_percent):
    columns = {
        "component": range(len(sets)),
        "block": blocks,
        "n_shingles": [len(tokens) for tokens in sets],
        "shingles": [list(tokens) for tokens in sets],
    }
    pair_columns = (
        signature_tree.similar_pairs(pa.table(columns), min_percent)
        .to_pydict()
        .values()
    )
    return sorted(
        ((min(a, b), max(a, b)), tuple(sizes)) for a, b, *sizes in zip(*pair_columns)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=70),
    st.integers(1, 100),
    st.sampled_from([1, 2]),
)
def test_traversal_matches_brute_force_within_and_across_trees(
    sets, min_percent, n_trees
):
    sets = [
        {token + 10 * copy for token in tokens for copy in range(9)} for tokens in sets
    ]
    blocks = [i % n_trees for i in range(len(sets))]
    pairs = find_similar_pairs(dict(enumerate(sets)), min_percent).items()
    expected = [
        ((a, b), sizes)
        for (a, b), sizes in pairs
        if n_trees == 1 or blocks[a] != blocks[b]
    ]
    assert find_pairs_with_tree(sets, blocks, min_percent) == expected


def test_prunes_dissimilar_clusters_at_internal_nodes(monkeypatch):
    rng = Random(0)
    original_common_bits = signature_tree.common_bits
    comparison_counts = []
    base_sets = [set(rng.sample(range(10**9), 60)) for _ in range(128)]
    sets = [
        base_set | {rng.randrange(10**9)} for base_set in base_sets for _ in range(4)
    ]

    def spy_common_bits(left, left_indices, right, right_indices):
        comparison_counts.append(len(left_indices))
        return original_common_bits(left, left_indices, right, right_indices)

    monkeypatch.setattr(signature_tree, "common_bits", spy_common_bits)
    assert len(find_pairs_with_tree(sets, [0] * len(sets), 80)) == 6 * len(base_sets)
    assert sum(comparison_counts) < 6 * len(sets)


def test_root_filter_prunes_by_bitmap_and_size_and_tolerates_bit_collisions(spark):
    tokens_by_node = {
        0: range(100),
        1: range(10, 110),
        2: range(50, 150),
        3: range(200),
        4: range(0, 100 << 16, 1 << 16),
        5: range(0, 100 << 16, 1 << 16),
    }
    rows = [
        (node, len(tokens), list(tokens)) for node, tokens in tokens_by_node.items()
    ]
    sets = spark.createDataFrame(
        rows, "node long, n_shingles long, shingles array<long>"
    )
    pairs = spark.createDataFrame(
        [(0, 1), (0, 2), (0, 3), (4, 5)], "block long, other long"
    )
    filtered_pairs = _filter_pairs_by_root_overlap(
        pairs, sets.selectExpr("node", "node AS block"), sets, 80
    )
    assert sorted(filtered_pairs.collect()) == [(0, 1), (4, 5)]


@pytest.mark.parametrize(
    "session, block_nodes", [("spark", 512), ("spark", 6), ("crowded_spark", 24)]
)
def test_groups_match_brute_force(request, session, block_nodes):
    rng = Random(block_nodes)
    rows = numbered(
        generate_near_duplicate_texts(rng, 4, 5) + generate_templated_texts(rng)
    )
    docs = documents(request.getfixturevalue(session), rows)
    actual = group_similar(docs, block_nodes=block_nodes)
    assert collect_multiset(actual, *COLUMNS) == cluster_rows(rows, 80)


def test_pairs_and_link_counts_match_brute_force_at_custom_threshold(spark):
    rows = numbered(generate_near_duplicate_texts(Random(5), 3, 5))
    joined = join_similar(
        documents(spark, rows), JaccardThreshold(3, 60), block_nodes=40
    )
    sets = {doc_id: get_shingles(text, 3) for doc_id, text, *_ in rows}
    canonical_ids = {
        n: min(m for m in sets if sets[m] == sets[n]) if sets[n] else n for n in sets
    }
    links = find_similar_pairs(sets, 60)
    canonical_pairs = find_similar_pairs(
        {n: sets[n] for n in sorted(canonical_ids.values())}, 60
    ).items()
    assert collect_multiset(joined.pairs, "*") == Counter(
        (*pair, n, n / n_union) for pair, (n, n_union) in canonical_pairs
    )
    n_links = Counter(doc_id for pair in links for doc_id in pair)
    assert collect_multiset(joined.members, "*") == Counter(
        (n, len(sets[n]), canonical_ids[n], n_links[n]) for n in sets
    )


def test_sample_groups_match_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, SIMILAR_DOCUMENT_GROUPS)
    assert_same_rows(similar_document_groups(spark, sample_folder), expected)


def test_returns_one_result_per_edge_case_row(spark):
    longest_text = max((row[1] or "" for row in make_edge_case_rows()), key=len)
    rows = [
        *make_edge_case_rows(),
        (None, f"{longest_text} and more"),
        (5, f"At first {longest_text}"),
    ]
    expected = Counter(
        (
            doc_id,
            len(get_shingles(text)),
            -9008 if longest_text in (text or "") else doc_id,
        )
        for doc_id, text, *_ in rows
    )
    assert (
        collect_multiset(
            group_similar(documents(spark, rows), block_nodes=16), *COLUMNS
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar(documents(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="compared"):
        JaccardThreshold(min_percent=0)

"""Test SimHash against a reference implementation and block search against all-pairs search."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.texts import (
    collect_multiset,
    documents,
    edited,
    numbered,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tickloom.llm.corpus import read_documents
from tickloom.llm.queries import document_fingerprints
from tickloom.llm.simhash import (
    MAX_TERM_WEIGHT,
    find_pairs_within_radius,
    compare_versions,
    fingerprints,
    with_neighbour_counts,
)

SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


def vote_by_hand(text):
    weighted_hashes = [
        (
            xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED),
            min(len(term), MAX_TERM_WEIGHT),
        )
        for term in set(split_words((text or "").lower()))
    ]
    bit_sums = (
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def generate_clustered_fingerprints(rng):
    """Generate fingerprints with duplicates and a third of the values in a single cluster."""
    centres = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(600)
    )
    return [
        to_signed_int64(centres[n % 3 and n % 40] ^ mask)
        for n, mask in enumerate(flip_masks)
    ]


def test_fingerprints_match_reference(spark):
    rows = make_edge_case_rows() + numbered(["aa bb", "bb AA aa"])
    expected = Counter((doc_id, vote_by_hand(text)) for doc_id, text, *_ in set(rows))
    assert (
        collect_multiset(fingerprints(documents(spark, rows)), "doc_id", "fingerprint")
        == expected
    )


def test_compares_each_row_with_its_edited_version(spark):
    texts = [row[1] for row in make_edge_case_rows()]
    rows = [(doc_id, text, texts[doc_id - 1]) for doc_id, text in enumerate(texts)]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    hashes = ((doc_id, *map(vote_by_hand, text_pair)) for doc_id, *text_pair in rows)
    expected = [
        (doc_id, a, b, 1 - hamming_distance(a, b) / 64) for doc_id, a, b in hashes
    ]
    assert sorted(compare_versions(versions).collect()) == expected


def test_sample_neighbour_counts_match_brute_force(spark, sample_folder):
    rows = document_fingerprints(spark, sample_folder).collect()
    assert len(rows) == read_documents(spark, sample_folder).count()
    hashes = [row.fingerprint for row in rows]
    expected = [sum(hamming_distance(a, b) <= 3 for b in hashes) - 1 for a in hashes]
    assert [row.n_links for row in rows] == expected


def test_distance_increases_with_fraction_of_changed_words(spark):
    rng = Random(1)
    text = generate_text(rng, 1000)
    rows = numbered(edited(rng, text, n_edits) for n_edits in (0, 2, 200, 1000))
    hashes = dict(fingerprints(documents(spark, rows)).collect())
    minor_dist, major_dist, rewrite_dist = (
        hamming_distance(hashes[0], hashes[n]) for n in (1, 2, 3)
    )
    assert minor_dist <= 3 < major_dist < 22 < rewrite_dist


@pytest.mark.parametrize("radius, bucket_size", [(0, 256), (3, 256), (3, 24), (5, 64)])
def test_block_search_finds_all_pairs_within_radius(spark, radius, bucket_size):
    hashes = generate_clustered_fingerprints(Random(radius))
    df = spark.createDataFrame([(None,), *zip(hashes)], "fingerprint long")
    pairs = (
        (a, b, hamming_distance(a, b)) for a, b in combinations(sorted(set(hashes)), 2)
    )
    expected = Counter(pair for pair in pairs if pair[2] <= radius)
    assert (
        collect_multiset(
            find_pairs_within_radius(df, radius, bucket_size), "low", "high", "distance"
        )
        == expected
    )


def test_neighbours_are_counted_by_row_not_distinct_fingerprint(any_spark):
    hashes = generate_clustered_fingerprints(Random(7))
    rows = [(doc_id, value, "clash") for doc_id, value in enumerate(hashes)]
    df = any_spark.createDataFrame(
        rows, "doc_id long, fingerprint long, n_links string"
    )
    expected = Counter(
        (
            doc_id,
            hashes.index(value),
            sum(hamming_distance(value, other) <= 3 for other in hashes) - 1,
        )
        for doc_id, value in enumerate(hashes)
    )
    assert (
        collect_multiset(with_neighbour_counts(df), "doc_id", "class_id", "n_links")
        == expected
    )


def test_empty_input_returns_no_fingerprints_or_neighbours(spark):
    assert with_neighbour_counts(fingerprints(documents(spark, []))).isEmpty()

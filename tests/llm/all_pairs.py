"""Brute-force Jaccard similarity in pure Python, and synthetic texts that are hard to cluster."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa

from tests.llm.texts import edited, generate_text, split_words


def get_shingles(text, width=5):
    tokens = split_words(text, lower=True)
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def find_similar_pairs(sets, threshold_pct):
    """Return intersection and union sizes for each key pair that meets the Jaccard threshold."""
    intersections = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    pair_sizes = {
        (a, b): (n, len(sets[a]) + len(sets[b]) - n) for a, b, n in intersections if n
    }
    return {
        pair: sizes
        for pair, sizes in pair_sizes.items()
        if 100 * sizes[0] >= threshold_pct * sizes[1]
    }


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def cluster_rows(rows, threshold_pct, width=5):
    """Return a multiset of (document id, shingle count, lowest id in the cluster) tuples."""
    sets = {
        doc_id: set(map(hash, get_shingles(text, width))) for doc_id, text, *_ in rows
    }
    components = find_components(sets, find_similar_pairs(sets, threshold_pct))
    return Counter(
        (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets
    )


def generate_near_duplicate_texts(random, intersection_size=3, union_size=4):
    """Generate clusters around a threshold, chains, boilerplate, duplicates and short texts."""
    base_text = generate_text(random, 150)
    boilerplate = generate_text(random, 60)
    chain_tokens = generate_text(random, 500).split()
    texts = [edited(random, base_text, random.randrange(7)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_text(random, random.randint(5, 90))}"
        for _ in range(120)
    ]
    texts += [" ".join(chain_tokens[i : i + 100]) for i in range(0, 400, 10)]
    texts += [edited(random, base_text, 40)] * 30 + [
        base_text.upper(),
        base_text.replace(" ", "\n\t"),
    ]
    for scale in (1, 2, 10, 16, 17, 400):
        # One pair exactly at the similarity threshold, and one just below it.
        for extra in (0, 1):
            tokens = generate_text(random, union_size * scale + 4 + extra).split()
            texts += [
                " ".join(tokens),
                " ".join(tokens[: intersection_size * scale + 4]),
            ]
    texts += [
        None,
        None,
        "",
        " ",
        "a b",
        "A  b",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    return random.sample(texts, len(texts))


def generate_templated_texts(random):
    """Generate texts connected only through their unfilled template, when it is included.

    Some of the texts also have a near-duplicate.
    """
    texts = []
    for include_template in (True, False):
        template = generate_text(random, 104)
        filled = [
            f"{template} {generate_text(random, 18 + i % 20)}" for i in range(100)
        ]
        texts += [
            *filled,
            *(f"{text} too" for text in filled[:30]),
            *[template] * include_template,
        ]
    return texts


def run_corpus_sql(folder, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))

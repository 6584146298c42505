"""Exact Jaccard self-join on word n-grams, using dual traversal of signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root and prune nothing
there, so sets are first partitioned into a forest by prefix filtering (Chaudhuri, Ganti and
Kaushik, 2006):

1. Deduplicate identical sets into one node. Drop a node if too few of its smallest hashes also
   occur in another node's prefix.
2. Reduce the remaining sets to their shared shingles, rarest first. Two similar sets must have a
   prefix shingle in common, which determines the sets placed under each root.
3. Store the bitwise OR of the sets' bitmaps and their size range in each root. Spark pairs roots
   that share a prefix shingle and drops pairs whose upper bound on overlap is too small.
4. Traverse each tree against itself, and the trees of each remaining pair against each other.
   `signature_tree` applies the same pruning at every level and computes exact overlap at leaves.

There is no approximation, so no link is missed. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import BLOCK_NODES, LINK_FIELDS, BlockMatcher
from tickloom.llm.components import connected_components
from tickloom.llm.crowds import EquivalenceClasses, shared_parts
from tickloom.llm.shingle_sets import ShingleSets
from tickloom.llm.signature_tree import similar_pairs, spanning_links
from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize, shuffles_released

# Extend the prefix by one hash per this many shingles. Each extra hash requires one more match.
_SHINGLES_PER_SPARE = 25
_ROOT_BITS = 1 << 16


@dataclass(frozen=True)
class JaccardThreshold:
    """Link texts whose `shingle_words`-word shingles reach `min_percent` Jaccard similarity."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(f"No texts can be compared by {self}")

    def prefix_length(self, size: int) -> int:
        """Return the prefix length: the most hashes a match may lack, plus one, plus extras."""
        return size * (100 - self.min_percent) // 100 + 1 + size // _SHINGLES_PER_SPARE

    def least_overlap(self) -> Column:
        """Return the minimum overlap a set of size `n_shingles` must have with any match."""
        return F.expr(f"(n_shingles * {self.min_percent} + 99) div 100")


class SimilarityJoinResult(NamedTuple):
    """All links in a corpus. Texts with identical sets form one class, keyed by its smallest id."""

    pairs: DataFrame
    """One row per linked pair of classes: `left_id`, `right_id`, `n_shared` and `jaccard`."""
    members: DataFrame
    """Per row: `doc_id`, `n_shingles`, `class_id` and `n_links` (including links to duplicates)."""


def join_similar(
    docs: DataFrame,
    threshold: JaccardThreshold = JaccardThreshold(),
    block_nodes: int = BLOCK_NODES,
) -> SimilarityJoinResult:
    """Find all similar pairs of distinct texts. See `group_similar` for edge case handling.

    Output is quadratic in near-duplicate cluster size. Use `group_similar` if groups are enough.
    """
    sets = ShingleSets.of(docs, threshold.shingle_words, threshold.prefix_length)
    candidates = _find_candidates(sets, threshold)
    schema = f"{LINK_FIELDS}, n_shared long, n_united long"
    links = _build_matcher(
        candidates, similar_pairs, threshold, block_nodes, schema
    ).compare_all(candidates)

    members = sets.grouped().withColumnRenamed("component_id", "class_id")
    classes = members.where("node = number").join(
        candidates.select("node"), "node", "left_semi"
    )
    classes = materialize(classes.select("node", "class_id", "copies"), "classes")
    for side in "ab":
        links = lookup_join(
            links, classes.toDF(side, f"{side}_id", f"{side}_copies"), [side], "inner"
        )
    ids = F.sort_array(F.array("a_id", "b_id"))
    pairs = links.select(
        ids[0].alias("left_id"),
        ids[1].alias("right_id"),
        "n_shared",
        (F.col("n_shared") / F.col("n_united")).alias("jaccard"),
    )

    match_counts = links.selectExpr(
        "stack(2, a, b_copies, b, a_copies) AS (node, partners)"
    )
    match_counts = match_counts.groupBy("node").agg(F.sum("partners").alias("partners"))
    members = lookup_join(members, materialize(match_counts, "partners"), ["node"])
    n_links = (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links")
    return SimilarityJoinResult(
        pairs, members.select("doc_id", "n_shingles", "class_id", n_links)
    )


def group_similar(
    docs: DataFrame,
    threshold: JaccardThreshold = JaccardThreshold(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Each text becomes a set of distinct word n-grams, with A to Z lowercased. A text shorter than
    one n-gram becomes a single shingle, and long texts are never truncated. Null, empty and
    whitespace-only texts have an empty set and match nothing. The threshold is inclusive. Null ids
    sort last, and duplicate rows get identical results. Extra columns are ignored, and empty input
    returns no rows. `block_nodes` controls tree size and does not affect the result.
    """
    sets = ShingleSets.of(docs, threshold.shingle_words, threshold.prefix_length)
    candidates = _find_candidates(sets, threshold)
    classes = EquivalenceClasses.of(
        candidates.withColumn("is_alone", F.lit(True)), threshold.min_percent
    )
    links = _build_matcher(candidates, spanning_links, threshold, block_nodes).connect(
        classes.leaders
    )
    members = sets.grouped(connected_components(classes.extend(links)))
    return members.select("doc_id", "n_shingles", "component_id")


def _find_candidates(sets: ShingleSets, threshold: JaccardThreshold) -> DataFrame:
    """Return candidate nodes with their shared shingles and a rarest-first prefix in `lists`."""
    postings = sets.nodes.select("node", F.explode("least").alias("value"))
    hash_counts = postings.groupBy("value").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unmatched_counts = (
        hash_counts.where("n = 1").groupBy("node").agg(F.count("*").alias("unmatched"))
    )
    nodes = sets.nodes.select(
        "node", "key", "n_shingles", F.size("least").alias("retained")
    )
    n_matched = F.col("retained") - F.zeroifnull("unmatched")
    # Use the smallest possible matching set, since it has the fewest extra prefix hashes.
    min_matches = 1 + F.floor(threshold.least_overlap() / _SHINGLES_PER_SPARE)
    nodes = nodes.join(unmatched_counts, "node", "left").where(n_matched >= min_matches)
    with shuffles_released(nodes.sparkSession):
        nodes = sets.in_full(
            materialize(nodes.select("node", "key", "n_shingles"), "matched")
        )
        candidates = shared_parts(
            nodes.withColumn("component", F.col("node")), threshold.min_percent
        )
    prefix_length = (F.size("shared") - threshold.least_overlap() + 1).cast("int")
    return candidates.withColumn("lists", F.slice("shared", 1, prefix_length))


def _build_matcher(
    candidates: DataFrame,
    traversal: Callable[[pa.Table, int], pa.Table],
    threshold: JaccardThreshold,
    block_nodes: int,
    schema: str = LINK_FIELDS,
) -> BlockMatcher:
    sets = candidates.withColumnRenamed("shared", "shingles")
    min_percent = threshold.min_percent
    prefilter = partial(
        _filter_pairs_by_root_overlap, sets=sets, min_percent=min_percent
    )
    compare = partial(traversal, min_percent=min_percent)
    return BlockMatcher(sets, compare, min_percent, block_nodes, prefilter, schema)


def _filter_pairs_by_root_overlap(
    pairs: DataFrame, block_assignments: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the tree pairs whose root signatures allow enough overlap to meet the threshold."""
    roots = materialize(
        _build_root_signatures(lookup_join(sets, block_assignments, ["node"], "inner")),
        "roots",
    )
    pairs = lookup_join(pairs, roots.toDF("block", "x"), ["block"], "inner")
    pairs = lookup_join(pairs, roots.toDF("other", "y"), ["other"], "inner")
    popcounts = F.map_zip_with(
        "x.bitmap", "y.bitmap", lambda _, x, y: F.bit_count(x.bitwiseAND(y))
    )
    shared_bits = F.aggregate(
        F.array_compact(F.map_values(popcounts)), F.lit(0), lambda acc, x: acc + x
    )
    max_overlap = F.least(
        shared_bits + F.least("x.folded", "y.folded"), "x.largest", "y.largest"
    )
    min_total_size = F.col("x.smallest") + F.col("y.smallest")
    return pairs.where(
        (100 + min_percent) * max_overlap >= min_percent * min_total_size
    ).drop("x", "y")


def _build_root_signatures(sets: DataFrame) -> DataFrame:
    """Build the root of each `block`: a fixed-width bitmap (a map of words) and set size range.

    Tokens in a set may collide on one bit. `folded` is the maximum collision count of any set.
    """
    bits = F.array_distinct(
        F.transform("shingles", lambda token: F.pmod(token, F.lit(_ROOT_BITS)))
    )
    leaves = sets.withColumn("bits", bits).select(
        "block",
        "n_shingles",
        (F.size("shingles") - F.size("bits")).alias("folded"),
        F.explode("bits").alias("bit"),
    )
    bitmap_words = leaves.groupBy("block", F.shiftright("bit", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.max("folded").alias("folded"),
    )
    root = F.struct(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bitmap"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
        F.max("folded").alias("folded"),
    )
    return bitmap_words.groupBy("block").agg(root.alias("root"))

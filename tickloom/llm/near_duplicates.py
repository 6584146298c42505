"""Near-duplicate detection with bottom-k MinHash sketches from a single hash function.

1. Sketch each text by its k smallest shingle hashes. Identical sets collapse into one node.
2. Find overlapping nodes with an inverted index of sketch values. A pair that can pass the estimate
   shares many values, so at least one lies outside either node's most frequent values. Dropping
   those (prefix filtering) removes nodes that share only boilerplate without capping posting lists.
3. Compare nodes in blocks of bounded size. Estimate each pair's Jaccard similarity from the sketch
   of its union, then verify it on the full sets. Emit only edges that merge components.
4. Run a first pass over two posting lists per node to connect clusters of any size in linear work.
5. For posting lists that still span several components, `crowds` prunes nodes with too many unique
   shingles and picks one representative for nodes whose shared shingles are identical.
6. `blocks` compares the remaining nodes with central pivots, contracts them, and runs the
   comparisons that the triangle inequality cannot rule out.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import BLOCK_NODES, BlockMatcher, get_cross_component_postings
from tickloom.llm.bottom_k import SimilarityConfig, link_block
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import pack_rows_with_key
from tickloom.llm.crowds import EquivalenceClasses, shared_parts
from tickloom.llm.shingle_sets import ShingleSets
from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize

_FIRST_PASS_LISTS = 2


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Each text is represented by its distinct ASCII-lowercased five-word shingles. A shorter text is
    a single shingle, and long texts are never truncated. Texts that are null or have no words have
    an empty set and match nothing.

    `component_id` is the smallest id in the cluster, and that row is kept. Null ids sort last, and
    ties between different texts with the same id are broken by digest. Duplicate rows get identical
    results. Other columns are ignored, and empty input yields no rows. `block_nodes` controls task
    size without affecting results.
    """
    labels = _label_duplicates(docs, similarity, block_nodes)
    return labels.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each cluster's kept row with all its columns, deduplicated by id and text."""
    clustered = _label_duplicates(docs, similarity, block_nodes).where(
        F.col("group").isNotNull()
    )
    duplicates = clustered.groupBy("key", "kept").count().where("NOT kept OR count > 1")
    duplicates = materialize(duplicates, "surplus")
    rows = pack_rows_with_key(docs)
    retained_rows = lookup_join(rows, duplicates.select("key"), ["key"], "left_anti")
    exact_duplicate_keys = duplicates.where("kept").select("key")
    if not exact_duplicate_keys.isEmpty():
        deduplicated = lookup_join(
            rows, exact_duplicate_keys, ["key"], "left_semi"
        ).dropDuplicates(["key"])
        retained_rows = retained_rows.unionByName(deduplicated)
    return retained_rows.select("row.*")


def _label_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    shingle_sets = ShingleSets.of(
        docs, similarity.shingle_words, lambda _: similarity.sketch_size
    )
    candidates = shingle_sets.in_full(_find_candidates(shingle_sets.nodes, similarity))
    compare = partial(link_block, similarity=similarity)
    matcher = BlockMatcher(candidates, compare, similarity.min_percent, block_nodes)

    first_lists = F.explode(F.slice("lists", 1, _FIRST_PASS_LISTS))
    postings = candidates.withColumns(
        {"component": F.col("node"), "value": first_lists}
    )
    first_pass_edges = matcher.run(matcher.deal(postings, "value"))

    nodes = _filter_unresolved_candidates(
        candidates, connected_components(first_pass_edges)
    )
    shared_shingles = shared_parts(nodes, similarity.min_percent)
    shared_shingles = shared_shingles.join(
        nodes.select("node", "lists", "is_alone"), "node"
    )
    classes = EquivalenceClasses.of(shared_shingles, similarity.min_percent)
    second_pass_edges = classes.extend(matcher.connect(classes.leaders))
    return shingle_sets.grouped(
        connected_components(first_pass_edges.union(second_pass_edges))
    )


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return candidate nodes with their posting `lists`. Any match shares at least one list."""
    postings = nodes.select("node", F.explode("least").alias("value"))
    value_counts = materialize(
        postings.groupBy("value").count().where("count > 1"), "lists"
    )
    shared = lookup_join(postings, value_counts, ["value"], "inner").groupBy("node")
    shared = shared.agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("rarest")
    )
    sketch_length = F.least("n_shingles", F.lit(similarity.sketch_size))
    min_overlap = F.ceil(
        sketch_length * similarity.min_shared / similarity.sketch_size
    ).cast("int")
    slack = F.size("rarest") - min_overlap
    prefix_values = F.sort_array(F.slice("rarest.value", 1, slack + 1)).alias("lists")
    candidates = shared.join(nodes.select("node", "key", "n_shingles"), "node").where(
        slack >= 0
    )
    return materialize(
        candidates.select("node", "key", "n_shingles", prefix_values), "overlapping"
    )


def _filter_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return candidates that share a posting list with another component.

    Adds `component` and `is_alone`, which flags singleton nodes.
    """
    nodes = lookup_join(
        candidates.select("node", "lists"), components, ["node"]
    ).withColumns(
        {
            "is_alone": F.col("component").isNull(),
            "component": F.coalesce("component", "node"),
        }
    )
    unresolved = (
        get_cross_component_postings(nodes)
        .select("node", "component", "is_alone")
        .distinct()
    )
    return lookup_join(
        candidates, materialize(unresolved, "open-nodes"), ["node"], "inner"
    )

"""Blocking for set similarity joins: group candidate sets into tasks of bounded size.

Each set belongs to posting lists (`lists`) and must share at least one with every set it matches.
Components connected through these lists form a neighbourhood. A small neighbourhood fits in one
block and is resolved by a single task.

A large neighbourhood first goes through linear-cost rounds. Each round assigns its sets to random
blocks, replicates the same few central pivots to every block, and contracts the resulting edges.
Unresolved sets are then sorted into full blocks. Two blocks are compared only if they share a
posting list, contain different components, and cannot be pruned by the triangle inequality.

The cost is quadratic only for a large group of distinct sets that have few unique shingles, are
equidistant from their centre, and still do not match. That work is spread evenly over block pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordered import OrderedGroups, running_sum
from tickloom.sources.scratch import materialize

BLOCK_NODES = 512
LINK_FIELDS = "a long, b long"
# A set with more shingles than this counts as more than one node towards the block size.
_SHINGLES_PER_WEIGHT_UNIT = 512
_PIVOTS_PER_ROUND = 4


@dataclass(frozen=True)
class BlockMatcher:
    """Compares sets block by block.

    Its methods take one row per `node`, with `component`, `n_shingles`, `lists`, and the shingle
    frequencies (`holders`) computed by `crowds.shared_parts`.
    """

    sets: DataFrame
    """One row per `node`, with `n_shingles` and the `shingles` that `compare` needs."""
    compare: Callable[[pa.Table], pa.Table]
    """Finds edges within a `block` if the input has one block, or between blocks if it has two."""
    min_percent: int
    block_nodes: int = BLOCK_NODES
    screen: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    """Filters (`block`, `other`) pairs to those that may match, given each node's block."""
    fields: str = LINK_FIELDS

    def connect(self, nodes: DataFrame) -> DataFrame:
        """Return enough edges (`a`, `b`) between components to connect all matching nodes."""
        edges, prev_unresolved_count = [], math.inf
        while True:
            nodes = _get_unresolved_nodes(nodes)
            oversized = nodes.where(F.col("minor_places") > self.block_nodes)
            unresolved_count = oversized.where("is_minor").count()
            if not 0 < unresolved_count <= prev_unresolved_count / 2:
                return reduce(DataFrame.union, [*edges, self._compare_blocks(nodes)])
            edges.append(self.run(self._with_pivots(oversized, turn=len(edges))))
            merged = connected_components(edges[-1]).toDF("component", "merged")
            nodes = lookup_join(nodes, merged, ["component"])
            nodes = nodes.withColumn("component", F.coalesce("merged", "component"))
            prev_unresolved_count = unresolved_count

    def compare_all(self, nodes: DataFrame) -> DataFrame:
        """Return the output of `compare`, covering each candidate pair of nodes exactly once."""
        return self._compare_blocks(_get_unresolved_nodes(nodes))

    def deal(self, nodes: DataFrame, group_col: str, seed: int = 0) -> DataFrame:
        """Salt each group into roughly block-sized parts, adding their id as `block` and `task`."""
        part_counts = nodes.groupBy(group_col).agg(
            F.ceil(F.sum(_node_weight()) / self.block_nodes).alias("parts")
        )
        nodes = lookup_join(
            nodes, materialize(part_counts.where("parts > 1"), "piles"), [group_col]
        )
        salt = F.pmod(
            F.xxhash64("node", group_col, F.lit(seed)), F.coalesce("parts", F.lit(1))
        )
        return nodes.withColumns(
            dict.fromkeys(("block", "task"), F.xxhash64(group_col, salt))
        )

    def run(self, assignments: DataFrame) -> DataFrame:
        """Compare the sets assigned to each `task`, given by `node`, `component` and `block`."""
        assignments = materialize(
            assignments.select("task", "block", "node", "component"), "seats"
        )
        sets = self.sets.select("node", "n_shingles", "shingles")
        tasks = lookup_join(sets, assignments, ["node"], "inner").groupBy("task")
        compare = self.compare
        return materialize(
            tasks.applyInArrow(lambda rows: compare(rows), self.fields), "links"
        )

    def _with_pivots(self, nodes: DataFrame, turn: int) -> DataFrame:
        """Split each `home` into random blocks, adding its next most typical sets to every one."""
        assignments = self.deal(nodes, "home", seed=turn)
        typicality_window = Window.partitionBy("home").orderBy(
            F.desc("typicality"), "node"
        )
        pivots = (
            nodes.withColumn("rank", F.row_number().over(typicality_window))
            .where(F.col("rank") <= (turn + 1) * _PIVOTS_PER_ROUND)
            .where((F.col("rank") > turn * _PIVOTS_PER_ROUND) | (F.col("rank") == 1))
            .select("home", "node", "component")
        )
        blocks = (
            assignments.where("parts > 1").select("home", "task", "block").distinct()
        )
        return assignments.unionByName(
            blocks.join(pivots, "home"), allowMissingColumns=True
        )

    def _compare_blocks(self, nodes: DataFrame) -> DataFrame:
        """Sort each neighbourhood into full blocks, and compare within and between them."""
        assignments = self._seated(nodes)
        self_pairs = assignments.where("is_minor").select(
            "block", F.col("block").alias("other")
        )
        comparisons = self_pairs.distinct()
        if not (
            oversized := assignments.where(F.col("places") > self.block_nodes)
        ).isEmpty():
            comparisons = comparisons.union(self._block_pairs(oversized, nodes))
        comparisons = comparisons.select(
            F.array_distinct(F.array("block", "other")).alias("task")
        )
        comparisons = materialize(
            comparisons.withColumn("block", F.explode("task")), "meetings"
        )
        return self.run(lookup_join(assignments, comparisons, ["block"], "inner"))

    def _seated(self, nodes: DataFrame) -> DataFrame:
        """Assign each node a `block`, and compute its distances and match radius (`reach`).

        Two sets match if and only if the distance between their shared shingles is at most the sum
        of their radii. By the triangle inequality, that sum also bounds the difference in their
        distances from the empty set (`bulk`) and from the centre (`offset`). All three columns are
        scaled by 100 + `min_percent`.
        """
        n_shingles = F.col("n_shingles")
        n_shared = F.size("holders").cast("long")
        scale = 100 + self.min_percent
        n_central = F.size(
            F.filter("holders", lambda freq: 2 * freq > F.col("crowd_size"))
        )
        radius = (100 - self.min_percent) * n_shingles - scale * (n_shingles - n_shared)
        offset = scale * (n_shared - 2 * n_central)
        distances = nodes.select(
            *(
                "node",
                "component",
                "neighbourhood",
                "home",
                "is_minor",
                "places",
                "n_shingles",
            ),
            radius.alias("reach"),
            (scale * n_shared).alias("bulk"),
            offset.alias("offset"),
            (offset - radius).alias("remoteness"),
        )
        sort_cols = ["is_minor", "home", "remoteness", "node"]
        cumulative = OrderedGroups.of(distances, ["neighbourhood"], sort_cols).add(
            end=running_sum(_node_weight())
        )
        # Bucket by midpoint so that a set larger than two blocks gets a block of its own.
        block_index = F.floor((F.col("end") - _node_weight() / 2) / self.block_nodes)
        assignments = cumulative.rows().withColumn(
            "block", F.xxhash64("neighbourhood", block_index)
        )
        return materialize(assignments, "blocks")

    def _block_pairs(self, assignments: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the candidate (`block`, `other`) pairs that may produce a new edge."""
        postings = assignments.join(nodes.select("node", "lists"), "node")
        postings = postings.withColumn("value", F.explode("lists")).groupBy(
            "value", "block"
        )
        radius = F.col("reach")
        distance_cols = ("bulk", "offset")
        postings = postings.agg(
            F.max("is_minor").alias("is_minor"),
            F.max(radius).alias("reach"),
            *(
                F.min(F.col(name) - radius).alias(f"least_{name}")
                for name in distance_cols
            ),
            *(
                F.max(F.col(name) + radius).alias(f"most_{name}")
                for name in distance_cols
            ),
        )
        postings = materialize(postings, "list-entries")
        pairs = postings.alias("x").join(postings.where("is_minor").alias("y"), "value")
        pairs = pairs.where("x.block != y.block AND x.reach + y.reach >= 0")
        for name in distance_cols:
            pairs = pairs.where(f"x.least_{name} <= y.most_{name}")
            pairs = pairs.where(f"y.least_{name} <= x.most_{name}")
        block_cols = "x.block", "y.block"
        pairs = (
            pairs.select(F.least(*block_cols), F.greatest(*block_cols))
            .toDF("block", "other")
            .distinct()
        )
        return (
            pairs
            if self.screen is None
            else self.screen(pairs, assignments.select("node", "block"))
        )


def get_cross_component_postings(nodes: DataFrame) -> DataFrame:
    """Explode `lists`, keeping only the posting lists that span multiple components.

    `head` is the minimum component id in each list.
    """
    postings = nodes.withColumn("value", F.explode("lists")).drop("lists")
    component_ranges = postings.groupBy("value").agg(
        F.min("component").alias("head"), F.max("component").alias("tail")
    )
    shared_lists = materialize(
        component_ranges.where("head != tail").drop("tail"), "open-lists"
    )
    return lookup_join(postings, shared_lists, ["value"], "inner")


def _node_weight() -> Column:
    return F.greatest(F.col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT, F.lit(1.0))


def _get_unresolved_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes of components that share a posting list, labelled by `neighbourhood`.

    `home` is the minimum component id across a component's shared lists. `is_minor` is true for all
    but the largest component in a neighbourhood. `places` is the neighbourhood's total weight, and
    `minor_places` is the weight of its minor components.
    """
    nodes = nodes.select("node", "component", "n_shingles", "lists", "holders")
    candidate_edges = get_cross_component_postings(nodes.drop("holders")).select(
        "component", "head"
    )
    candidate_edges = materialize(candidate_edges.distinct(), "ties")
    neighbourhoods = connected_components(candidate_edges.toDF("a", "b")).toDF(
        "component", "neighbourhood"
    )

    median_freq = F.get("holders", F.shiftright(F.size("holders"), 1))
    components = nodes.groupBy("component").agg(
        F.sum(_node_weight()).alias("room"), F.max(median_freq).alias("copies")
    )
    min_neighbours = candidate_edges.groupBy("component").agg(
        F.min("head").alias("home")
    )
    components = materialize(
        components.join(min_neighbours, "component").join(neighbourhoods, "component"),
        "homes",
    )
    neighbourhood_stats = components.groupBy("neighbourhood").agg(
        F.sum("room").alias("places"),
        (F.sum("room") - F.max("room")).alias("minor_places"),
        F.max(F.struct("room", "component")).component.alias("major"),
        F.max("copies").alias("crowd_size"),
    )
    components = lookup_join(
        components.drop("room", "copies"), neighbourhood_stats, ["neighbourhood"]
    )
    nodes = lookup_join(
        nodes, materialize(components, "neighbourhoods"), ["component"], "inner"
    )
    total_freq = F.aggregate("holders", F.lit(0.0), lambda acc, freq: acc + freq)
    derived_cols = {
        "is_minor": F.col("component") != F.col("major"),
        "typicality": total_freq / F.col("n_shingles"),
    }
    return materialize(nodes.withColumns(derived_cols), "unsettled")

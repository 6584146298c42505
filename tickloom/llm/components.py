"""Connected components by local contractions (Lacki, Mirrokni and Wlodarczyk, 2018).

Each round merges every node into its neighbour with the lowest hash. This shrinks any graph,
including chains and stars, by a constant factor. Rounds repeat until the remaining edges fit within
a fixed per-task limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component`, a representative node id.

    `edges` is read several times, so it should be materialized.
    """
    return _label(edges, edges_per_task, depth=0)


def _label(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    if edges.count() <= edges_per_task:
        labels = edges.coalesce(1).mapInArrow(
            _label_remaining_edges, "node long, component long"
        )
        return materialize(labels, "components")

    rank_a, rank_b = (F.xxhash64(end, F.lit(depth)) for end in "ab")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    leaders = candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))
    leaders = materialize(leaders, "leaders")
    for end in "ab":
        edges = lookup_join(edges, leaders.toDF(end, f"leader_{end}"), [end], "inner")
    leader_cols = "leader_a", "leader_b"
    contracted = edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    contracted = materialize(contracted.where("a != b").distinct(), "contracted")

    leader_labels = _label(contracted, edges_per_task, depth + 1).withColumnRenamed(
        "node", "leader"
    )
    labels = lookup_join(leaders, leader_labels, ["leader"])
    component = F.coalesce("component", "leader").alias("component")
    return materialize(labels.select("node", component), "components")


def _label_remaining_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        nodes, roots = label_local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})


def label_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of in-memory edges, and the minimum id in each node's component."""
    nodes, edges = np.unique(np.stack([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]

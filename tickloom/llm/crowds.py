"""Prune clusters of near-duplicate sets in linear time while preserving connectivity.

A shingle is *shared* if it also occurs in a set from another component. Only shared shingles can
create a new link; the rest lower the set's similarity in every such pair. Sets with too many
unshared shingles can therefore be skipped, and sets with the same size and shared shingles need
only one representative to be compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize


def shared_parts(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the sets that could reach `min_percent` similarity with a set in another component.

    Expects `node`, `component`, `n_shingles` and `shingles` columns. The output replaces `shingles`
    with the `shared` shingles, rarest first, and their document frequencies in `holders`.
    """
    keys = "node", "component", "n_shingles"
    postings = sets.select(*keys, F.explode("shingles").alias("value"))
    shingle_stats = postings.groupBy("value").agg(
        F.count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("is_shared"),
    )
    shared = materialize(
        shingle_stats.where("is_shared").drop("is_shared"), "shared-shingles"
    )
    candidates = lookup_join(postings, shared, ["value"], "inner").groupBy(*keys)
    candidates = candidates.agg(
        F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("part")
    )
    candidates = candidates.where(
        100 * F.size("part").cast("long") >= min_percent * F.col("n_shingles")
    )
    candidates = candidates.select(
        *keys, F.col("part.value").alias("shared"), "part.holders"
    )
    return materialize(candidates, "shared-parts")


@dataclass(frozen=True)
class EquivalenceClasses:
    """Groups of sets with the same size and shared shingles, hence equal similarity to others."""

    leaders: DataFrame
    """One representative set (the leader) per class, with its shared shingles."""
    followers: DataFrame
    """The remaining sets, with their component `a`, leader's component `b` and `are_linked`."""

    @classmethod
    def of(cls, candidates: DataFrame, min_percent: int) -> EquivalenceClasses:
        """Group candidate sets into equivalence classes. `is_alone` marks sets with no links yet.

        Sets too dissimilar to link with each other form a class only if they are all isolated or
        all in one component. Otherwise the leader's existing links would mask followers' new ones.
        """
        n_shared = F.size("shared").cast("long")
        are_linked = (100 + min_percent) * n_shared >= 2 * min_percent * F.col(
            "n_shingles"
        )
        scope = F.when(~are_linked & ~F.col("is_alone"), F.col("component"))
        class_key = "n_shingles", scope.isNull(), scope, "shared"
        hash_cols = {
            half: F.xxhash64(F.lit(half), *class_key) for half in ("high", "low")
        }
        members = candidates.withColumns({**hash_cols, "are_linked": are_linked})
        classes = members.groupBy(*hash_cols).agg(
            F.min("node").alias("leader"),
            F.min_by("component", "node").alias("b"),
            F.count("*").alias("members"),
        )
        classes = materialize(classes.where("members > 1"), "classes")
        followers = lookup_join(members, classes, list(hash_cols), "inner").where(
            "node != leader"
        )
        followers = followers.select(
            "node", F.col("component").alias("a"), "b", "are_linked"
        )
        followers = materialize(followers, "followers")
        return cls(
            lookup_join(candidates, followers.select("node"), ["node"], "left_anti"),
            followers,
        )

    def extend(self, links: DataFrame) -> DataFrame:
        """Add implied follower links to materialized `a`, `b` links between leader components."""
        endpoints = links.select(F.explode(F.array("a", "b")).alias("b"))
        indirect_links = lookup_join(
            self.followers.where("NOT are_linked"), endpoints, ["b"], "left_semi"
        )
        implied_links = (
            self.followers.where("are_linked").union(indirect_links).select("a", "b")
        )
        return materialize(links.union(implied_links), "links")

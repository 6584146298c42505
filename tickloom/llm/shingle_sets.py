"""Convert texts to word shingle sets, and map groups of linked sets back to their documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_column, to_utf8_bytes
from tickloom.llm.corpus import row_key
from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's word shingles, in ascending order.

    Only ASCII letters are lower-cased. A text with fewer than `shingle_size` words is a single
    shingle, and a text with no words has none.
    """
    tokens = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(shingle_size, len(tokens))
    count = len(tokens) - width + 1
    hashes = tokens[:count]
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + tokens[offset : offset + count]
    hashes = np.sort(
        ((hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER).view(np.int64)
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus. Rows with the same non-empty set share one `node`."""

    texts: DataFrame
    rows: DataFrame
    """Each row's `key`, `doc_id`, `n_shingles`, `node` and smallest hashes (`least`)."""
    words: int

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_size: int, prefix_length: Callable[[int], int]
    ) -> ShingleSets:
        """Shingle each text and materialize its `prefix_length(n_shingles)` smallest hashes."""

        def compute(values: pa.Array) -> Sequence[Sequence]:
            sets = [
                shingle_hashes(text, shingle_size) for text in to_utf8_bytes(values)
            ]
            return (
                [len(hashes) for hashes in sets],
                [
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in sets
                ],
                [hashes[: prefix_length(len(hashes))] for hashes in sets],
            )

        texts = docs.select(row_key().alias("key"), "doc_id", "text")
        schema = "n_shingles long, digest binary, least array<long>"
        id_cols = {
            "digest": F.coalesce("digest", "key"),
            "number": F.monotonically_increasing_id(),
        }
        rows = materialize(
            map_column(texts, "text", compute, schema).withColumns(id_cols), "sets"
        )
        duplicates = rows.groupBy("digest").agg(
            F.min("number").alias("original"), F.count("*").alias("copies")
        )
        duplicates = materialize(duplicates.where("copies > 1"), "copies")
        rows = lookup_join(rows, duplicates, ["digest"]).fillna({"copies": 1})
        return cls(
            texts,
            rows.withColumn("node", F.coalesce("original", "number")),
            shingle_size,
        )

    @property
    def nodes(self) -> DataFrame:
        """One representative row per node, with the node's row count in `copies`."""
        return self.rows.where(F.col("node") == F.col("number"))

    def in_full(self, nodes: DataFrame) -> DataFrame:
        """Add the full `shingles` set to materialized nodes, re-shingling only their texts."""
        shingle_size = self.words

        def compute(values: pa.Array) -> Sequence[Sequence]:
            return [
                [shingle_hashes(text, shingle_size) for text in to_utf8_bytes(values)]
            ]

        node_texts = lookup_join(
            self.texts, nodes.select("key", "node"), ["key"], "inner"
        )
        node_texts = node_texts.select("node", "text").dropDuplicates(["node"])
        node_texts = node_texts.join(nodes.drop("key"), "node")
        return materialize(
            map_column(node_texts, "text", compute, "shingles array<long>"), "shingles"
        )

    def grouped(self, components: DataFrame | None = None) -> DataFrame:
        """Return the rows with their `group` (null for singletons), `component_id` and `kept` flag.

        Rows are grouped by connected component if provided, and otherwise by node. `component_id`
        is the group's smallest id. Null ids sort last, and ties between different texts with the
        same id are broken by digest.
        """
        rows = self.rows.drop("least").withColumn("group", F.col("original"))
        if components is not None:
            rows = lookup_join(rows, components, ["node"])
            rows = rows.withColumn("group", F.coalesce("component", "group"))
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
        canonical_rows = (
            rows.dropna(subset="group")
            .groupBy("group")
            .agg(F.min(sort_key).alias("first"))
        )
        rows = lookup_join(rows, materialize(canonical_rows, "firsts"), ["group"])
        canonical = F.coalesce("first", sort_key)
        return rows.withColumns(
            {"component_id": canonical.doc_id, "kept": canonical.key == F.col("key")}
        )

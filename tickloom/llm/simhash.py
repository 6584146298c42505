"""SimHash fingerprints and near-duplicate search within a Hamming radius.

The search follows Manku, Jain and Das Sarma (2007). If the bits are split into `radius + 1` blocks,
two fingerprints within the radius match exactly on at least one block. Each block therefore keys
its own table, and only fingerprints in the same bucket are compared. Oversized buckets are split
recursively on their remaining bits, which bounds bucket size for any corpus without missing pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import text_or_empty, words
from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize

BITS = 64
MAX_TERM_WEIGHT = 16
# A table is identified by its own mask and the masks of the preceding tables.
_BUCKET_COLUMNS = ["mask", "earlier", "block"]


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the `keys` and the 64-bit SimHash `fingerprint` of each text.

    Terms are the distinct lower-cased words. Each bit is a majority vote over the term hashes,
    weighted by term length because short words are the most common. Weights are capped at
    `MAX_TERM_WEIGHT` so that one long token, such as a URL, cannot dominate. Ties give 0, so null,
    empty and wordless texts have the fingerprint 0. Long texts are never truncated. Keys may be
    null. Rows with the same keys and text are deduplicated. Other columns are ignored, and empty
    input returns no rows. Votes are partially aggregated before the shuffle.
    """
    texts = docs.select(
        F.struct(*keys).alias("keys"),
        F.xxhash64(text_or_empty()).alias("content"),
        F.array_distinct(words(F.lower(text_or_empty()))).alias("terms"),
    )
    terms = texts.select("keys", "content", F.explode_outer("terms").alias("term"))
    weight = F.least(F.coalesce(F.length("term"), F.lit(0)), F.lit(MAX_TERM_WEIGHT))
    weighted_hashes = terms.select(
        "keys", "content", F.xxhash64("term").alias("hash"), weight.alias("weight")
    )
    signs = (
        f"(2 * (shiftright(hash, {bit}) & 1) - 1)" for bit in reversed(range(BITS))
    )
    votes = F.array(*(F.expr(f"sum(weight * {sign})") for sign in signs))
    fingerprint = F.aggregate(
        votes,
        F.lit(0).cast("long"),
        lambda bits, vote: F.shiftleft(bits, 1).bitwiseOR((vote > 0).cast("long")),
    )
    simhashes = weighted_hashes.groupBy("keys", "content").agg(
        fingerprint.alias("fingerprint")
    )
    return simhashes.select("keys.*", "fingerprint")


def compare_versions(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return `keys`, the fingerprints of `text` and `edited`, and their similarity (`near_edited`).

    The keys must uniquely identify each distinct row. In all other respects, the rules of
    `fingerprints` apply.
    """
    version = F.posexplode(F.array("text", "edited")).alias("edits", "text")
    simhashes = fingerprints(
        docs.select(F.struct(*keys).alias("row"), version), ["row", "edits"]
    )
    pairs = simhashes.groupBy("row").agg(
        F.min_by("fingerprint", "edits").alias("fingerprint"),
        F.max_by("fingerprint", "edits").alias("edited_fingerprint"),
    )
    similarity = hamming_similarity(
        F.col("fingerprint"), F.col("edited_fingerprint")
    ).alias("near_edited")
    return pairs.select("row.*", "fingerprint", "edited_fingerprint", similarity)


def distance(first: Column, second: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(first.bitwiseXOR(second))


def hamming_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - distance(first, second) / BITS


def find_pairs_within_radius(
    simhashes: DataFrame, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Return `low`, `high` and `distance` once per pair of distinct fingerprints within `radius`.

    Documents with the same fingerprint form an equivalence class and are not paired with each
    other. `bucket_size` bounds the work per bucket and does not affect the result.
    """
    classes = simhashes.groupBy("fingerprint").agg(F.count("*").alias("n"))
    neighbours = _find_neighbours(classes, radius, bucket_size)
    edges = neighbours.select("fingerprint", F.explode("near.fingerprint")).toDF(
        "low", "high"
    )
    return edges.where("low < high").withColumn(
        "distance", distance(F.col("low"), F.col("high"))
    )


def with_neighbour_counts(
    simhashes: DataFrame, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Add `class_id` and `n_links` to a materialized table of `doc_id` and `fingerprint`.

    `class_id` is the smallest id with the same fingerprint, and `n_links` is the number of other
    rows within `radius`. Links are counted without enumerating document pairs. Existing columns
    with these names are replaced.
    """
    aggregates = F.min("doc_id").alias("id"), F.count("*").alias("n")
    classes = materialize(
        simhashes.groupBy("fingerprint").agg(*aggregates), "fingerprint-classes"
    )
    n_neighbours = F.aggregate(
        "near.n", F.lit(0).cast("long"), lambda total, n: total + n
    )
    counts = _find_neighbours(classes, radius, bucket_size).select(
        "fingerprint", F.lit(None), n_neighbours
    )
    totals = (
        classes.union(counts).groupBy("fingerprint").agg(F.min("id"), F.sum("n") - 1)
    )
    linked = materialize(
        totals.toDF("fingerprint", "id", "n").where("n > 0"), "linked-classes"
    )
    rows = simhashes.drop("class_id", "n_links").select(
        F.struct("*").alias("row"), "fingerprint"
    )
    return lookup_join(rows, linked, ["fingerprint"]).select(
        "row.*",
        F.coalesce("id", "row.doc_id").alias("class_id"),
        F.coalesce("n", F.lit(0)).alias("n_links"),
    )


def _find_neighbours(classes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return each fingerprint's neighbours (`near`) per table, excluding earlier tables' matches."""
    member = F.struct("fingerprint", "n")
    buckets = _build_block_tables(classes, radius, bucket_size).groupBy(_BUCKET_COLUMNS)
    buckets = buckets.agg(F.collect_list(member).alias("members")).where(
        F.size("members") > 1
    )

    def with_neighbours(current: Column) -> Column:
        def is_new_neighbour(other: Column) -> Column:
            diff_bits = current.fingerprint.bitwiseXOR(other.fingerprint)
            unseen = F.forall("earlier", lambda mask: diff_bits.bitwiseAND(mask) != 0)
            return F.bit_count(diff_bits).between(1, radius) & unseen

        neighbours = F.filter("members", is_new_neighbour)
        return F.struct(
            current.fingerprint.alias("fingerprint"), neighbours.alias("near")
        )

    return buckets.select(F.inline(F.transform("members", with_neighbours)))


def _build_block_tables(classes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Assign each class to its buckets, splitting oversized buckets until none remain."""
    if not 0 <= radius < BITS // 2 or bucket_size < 1:
        raise ValueError(
            "The radius must lie between 0 and 31, and buckets must hold something"
        )
    # A bucket over this size has more unmasked bits than the radius, so it can be split.
    limit = max(bucket_size, 2**radius)
    masks = [_initial_mask(block_idx, radius) for block_idx in range(radius + 1)]
    entries = classes.where(F.col("fingerprint").isNotNull()).withColumns(
        {
            "masks": F.lit(masks).cast("array<long>"),
            "earlier": F.array().cast("array<long>"),
        }
    )
    finalized = []
    while True:
        entries = entries.select(
            "fingerprint",
            "n",
            "earlier",
            "masks",
            F.posexplode("masks").alias("number", "mask"),
        )
        earlier = F.concat("earlier", F.slice("masks", 1, F.col("number"))).alias(
            "earlier"
        )
        block = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block")
        entries = materialize(
            entries.select("fingerprint", "n", "mask", earlier, block), "blocks"
        )
        oversized = (
            entries.groupBy(_BUCKET_COLUMNS).count().where(F.col("count") > limit)
        )
        refined_masks = _refine_mask(F.col("mask"), radius).alias("masks")
        oversized = materialize(
            oversized.select(*_BUCKET_COLUMNS, refined_masks), "crowded-blocks"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(lookup_join(entries, oversized, _BUCKET_COLUMNS, "left_anti"))
        entries = lookup_join(entries, oversized, _BUCKET_COLUMNS, "inner")


def _initial_mask(block_idx: int, radius: int) -> int:
    mask = sum(1 << bit for bit in range(block_idx, BITS, radius + 1))
    return mask - (mask >> (BITS - 1) << BITS)


def _refine_mask(mask: Column, radius: int) -> Column:
    """Return `radius + 1` masks, each extending `mask` with one block of its unset bits."""
    unset = F.filter(
        F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: F.getbit(mask, bit) == 0
    )
    one = F.lit(1).cast("long")
    return F.transform(
        F.sequence(F.lit(0), F.lit(radius)),
        lambda block_idx: F.aggregate(
            F.filter(unset, lambda _, i: i % (radius + 1) == block_idx),
            mask.cast("long"),
            lambda acc, bit: acc.bitwiseOR(F.call_function("shiftleft", one, bit)),
        ),
    )

"""Exact hard negative mining for contrastive training.

An anchor's positives are the highest-scoring rows with the same label. A hard negative has a
different label and scores nearly as high as a positive, but not so high that it may be mislabelled.

Anchors are processed in fixed-size blocks. Each block is broadcast to every vector partition twice,
once for positives and once for negatives, so the vectors are never replicated or cross joined.
`segment_search` prunes each partition using segment summaries, and only the partition's top-k rows
per anchor are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import Batches, map_batches
from tickloom.llm.segment_search import SCORE_LIMIT, SEGMENT_LENGTHS, BandSearch
from tickloom.operators.sorting import number_rows
from tickloom.sources.scratch import materialize, scratch_folder

BLOCK_VALUES = 1 << 21
_TRIPLET_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining each anchor's positives and hard negatives."""

    positives: int = 5
    negatives: int = 3
    """Number of negatives per positive."""
    min_percent: int = 50
    max_percent: int = 95
    """Inclusive bounds on a negative's score, as percentages of its positive's score."""
    scale: int = 256
    """Each component x is quantised to floor(scale * x), so scores are exact integers."""

    def __post_init__(self) -> None:
        counts = self.positives, self.negatives, self.scale
        if min(counts) < 1 or not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(f"Nothing can be mined by {self}")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    values_per_block: int = BLOCK_VALUES,
) -> DataFrame:
    """Return (anchor, positive, negative) id triplets with the negative's `rank` and both scores.

    `embeddings` must have `vec_id`, an integer `label` and `embedding`. Other columns are used only
    by `is_anchor`. Candidates are ranked by descending score, then ascending id. If too few rows
    qualify, all qualifying rows are returned, so empty input returns no rows.

    A row is dropped if its id, label or vector is null, a component is null or not finite, or the
    vector's norm is so large that scores could exceed 62 bits. Short and empty vectors are treated
    as zero-padded. Rows are deduplicated by id, keeping the smallest by label and then vector.
    `values_per_block` limits the size of an anchor block and does not affect the result.
    """
    spark = embeddings.sparkSession
    vectors = materialize(
        _quantise_embeddings(embeddings, is_anchor, config.scale), "vectors"
    )
    # Sort by label so that only a few anchors at a time search the same rows for positives.
    anchors = number_rows(vectors.where("is_anchor"), ["label", "vec_id"], "number")
    n_anchors, max_dim = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_anchors:
        return spark.createDataFrame([], _TRIPLET_SCHEMA)

    values_per_anchor = (
        max_dim + SEGMENT_LENGTHS[0] + 2 * config.positives * (config.negatives + 1)
    )
    anchors_per_block = max(1, values_per_block // values_per_anchor)
    output_dir = scratch_folder(spark, "triplets")
    for start in range(1, n_anchors + 1, anchors_per_block):
        block = anchors.where(
            F.col("number").between(start, start + anchors_per_block - 1)
        )
        _mine_block(
            block.toArrow().sort_by("number"), vectors, config, f"{output_dir}/{start}"
        )
    return (
        spark.read.schema(_TRIPLET_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        scaled.alias("scaled"),
        is_anchor.alias("is_anchor"),
    )
    # A null component makes this null. NaN and infinity compare greater than any finite number.
    squared_norm = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    vectors = vectors.dropna(subset=["vec_id", "label"]).where(
        squared_norm < float(SCORE_LIMIT)
    )
    quantised = F.transform("scaled", lambda x: F.floor(x))
    row = F.struct("label", quantised.alias("vector"), "is_anchor")
    return (
        vectors.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")
    )


def _mine_block(
    anchors: pa.Table, vectors: DataFrame, config: MiningConfig, path: str
) -> None:
    """Mine triplets for one block of anchors and write them to `path`."""
    max_scores = np.full((len(anchors), 1), SCORE_LIMIT - 1)
    with _search(
        anchors, -max_scores, max_scores, vectors, config.positives, same_label=True
    ) as matches:
        positives = matches.toArrow()

    # Score bands start empty (lower > upper) and stay empty where an anchor has too few positives.
    lower_bounds = np.ones((len(anchors), config.positives), np.int64)
    upper_bounds = np.zeros_like(lower_bounds)
    id_order = np.argsort(ids := anchors["vec_id"].to_numpy())
    anchor_index = id_order[
        np.searchsorted(ids, positives["anchor_id"].to_numpy(), sorter=id_order)
    ]
    band_index = positives["rank"].to_numpy() - 1
    scores = positives["score"].to_numpy().astype(object)
    lower_bounds[anchor_index, band_index] = -(-scores * config.min_percent // 100)
    upper_bounds[anchor_index, band_index] = scores * config.max_percent // 100

    bands = vectors.sparkSession.createDataFrame(positives).selectExpr(
        "anchor_id",
        "rank - 1 AS band",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    with _search(
        anchors, lower_bounds, upper_bounds, vectors, config.negatives, same_label=False
    ) as matches:
        triplets = matches.withColumnsRenamed(
            {"vec_id": "negative_id", "score": "negative_score"}
        )
        triplets.join(F.broadcast(bands), ["anchor_id", "band"]).drop(
            "band"
        ).write.parquet(path)


@contextmanager
def _search(
    anchors: pa.Table,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    vectors: DataFrame,
    top_k: int,
    same_label: bool,
) -> Iterator[DataFrame]:
    """Yield ranked `BandSearch` matches over all vectors, valid only inside the `with` block."""
    broadcast_query = vectors.sparkSession.sparkContext.broadcast(
        (anchors, lower_bounds, upper_bounds)
    )

    def search_partition(batches: Batches) -> Batches:
        search = BandSearch(*broadcast_query.value, top_k, same_label)
        for batch in batches:
            search.add(batch)
        yield search.found()

    schema = "anchor_id long, band long, vec_id long, score long"
    matches = map_batches(vectors.drop("is_anchor"), search_partition, schema)
    rank_window = Window.partitionBy("anchor_id", "band").orderBy(
        F.desc("score"), "vec_id"
    )
    matches = matches.withColumn("rank", F.row_number().over(rank_window))
    try:
        yield matches.where(F.col("rank") <= top_k)
    finally:
        broadcast_query.destroy()

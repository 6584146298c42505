"""Bottom-k sketches of shingle sets, and near-duplicate matching within a bounded block."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 64
    miss_probability: float = 1e-7
    """Maximum probability that a pair exactly at `min_percent` is dropped before verification."""
    min_shared: int = field(init=False)
    """Minimum overlap among `sketch_size` sampled values, derived from the binomial tail."""

    def __post_init__(self) -> None:
        size = self.sketch_size
        threshold = self.min_percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        min_shared = sum(tail <= self.miss_probability for tail in accumulate(pmf))
        object.__setattr__(self, "min_shared", min_shared)
        if self.shingle_words < 1 or not 0 < threshold <= 1 or min_shared < 1:
            raise ValueError(f"No sketch of this size can find such pairs: {self}")


def link_block(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges between components with near-duplicates, within one block or across two.

    Each row has its current `component`, its `block` and its `shingles`. Rows that are already
    connected are skipped, so a block of near-duplicates costs one comparison per row.
    """
    sets = list(rows["shingles"].to_numpy())
    components = rows["component"].to_numpy().copy()
    block_ids = rows["block"].to_numpy()
    is_single_block = block_ids.min() == block_ids.max()
    block = _ShingleBlock(sets, similarity)
    edges = {"a": [], "b": []}
    for row in range(len(sets) - 1):
        is_candidate = (components != components[row]) & (
            is_single_block | (block_ids != block_ids[row])
        )
        candidates = row + np.flatnonzero(is_candidate[row:])
        for other in (
            block.verify(row, block.screen(row, candidates)) if len(candidates) else ()
        ):
            if components[other] != components[row]:
                edges["a"].append(components[row])
                edges["b"].append(components[other])
                components[components == components[other]] = components[row]
    return pa.table({name: pa.array(ids, pa.int64()) for name, ids in edges.items()})


class _ShingleBlock:
    """Shingle sets with hashes replaced by dense ranks, which index into a membership mask."""

    def __init__(self, sets: list[np.ndarray], similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        self.sizes = np.array([len(shingles) for shingles in sets])
        unique_hashes, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(ranks, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(unique_hashes) + 1, bool)
        self.sketches = np.full((len(sets), similarity.sketch_size), len(unique_hashes))
        for sketch, shingles in zip(self.sketches, self.sets):
            sketch[: len(shingles)] = shingles[: len(sketch)]
        # Each sketch contains every value of its set up to this rank.
        self.complete_to = np.minimum(self.sketches[:, -1], len(unique_hashes) - 1)

    def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Prefilter candidates by Jaccard similarity estimated from the sketch of the union."""
        candidate_sketches = self.sketches[candidates]
        overlap = self._among(
            self.sets[row][: candidate_sketches.shape[1]], candidate_sketches
        ).sum(axis=1)
        max_rank = np.minimum(self.complete_to[row], self.complete_to[candidates])
        sample_size = np.searchsorted(self.sketches[row], max_rank, "right")
        union = (
            sample_size
            + (candidate_sketches <= max_rank[:, None]).sum(axis=1)
            - overlap
        )
        return candidates[
            overlap * self.similarity.sketch_size >= self.similarity.min_shared * union
        ]

    def verify(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to `row` meets the threshold."""
        if not len(candidates):
            return candidates
        sizes = self.sizes[candidates]
        hits = self._among(
            self.sets[row], np.concatenate([self.sets[i] for i in candidates])
        )
        overlap = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        union = self.sizes[row] + sizes - overlap
        return candidates[100 * overlap >= self.similarity.min_percent * union]

    def _among(self, members: np.ndarray, values: np.ndarray) -> np.ndarray:
        self.marks[members] = True
        is_member = self.marks[values]
        self.marks[members] = False
        return is_member

"""Set similarity joins over bounded blocks, using dual-tree traversal of signature trees.

Each leaf is one set, encoded as a bitmap with one bit per token. Each internal node holds the OR of
its children's bitmaps and their minimum and maximum set sizes. The overlap of any two sets under a
pair of nodes is bounded by the overlap of the nodes' bitmaps and by the smaller of their maximum
sizes. If that bound is too low even for their smallest sets, the node pair is pruned along with all
its descendant pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.components import label_local_components

_FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of a signature tree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    first_component: np.ndarray
    last_component: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> TreeLevel:
        starts = np.arange(0, len(self), _FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.minimum.reduceat(self.first_component, starts),
            np.maximum.reduceat(self.last_component, starts),
        )


def similar_pairs(rows: pa.Table, min_percent: int) -> pa.Table:
    """Return the components `a`, `b` of all similar set pairs within one `block` or across two.

    Each input row has its `component`, `n_shingles`, and the `shingles` it may share with other
    rows. Pairs within the same component are excluded. Each output pair includes its intersection
    size (`n_shared`) and union size (`n_united`).
    """
    sizes = rows["n_shingles"].to_numpy()
    components = rows["component"].to_numpy()
    tokens = pc.list_flatten(rows["shingles"]).to_numpy()
    lengths = pc.list_value_length(rows["shingles"]).to_numpy()
    bitmaps = _build_bitmaps(tokens, lengths)
    # Similar sets usually share their min and max hash, so this order makes them siblings.
    starts = np.cumsum(lengths) - lengths
    order = np.lexsort(
        (sizes, *(op.reduceat(tokens, starts) for op in (np.maximum, np.minimum)))
    )
    blocks = rows["block"].to_numpy()[order]
    sides = [order[blocks == block] for block in np.unique(blocks)]
    leaves = [
        TreeLevel(bitmaps[s], sizes[s], sizes[s], components[s], components[s])
        for s in sides
    ]

    left, right, overlap = traverse(leaves[0], leaves[-1], min_percent)
    left, right = sides[0][left], sides[-1][right]
    return pa.table(
        {
            "a": components[left],
            "b": components[right],
            "n_shared": overlap,
            "n_united": sizes[left] + sizes[right] - overlap,
        }
    )


def spanning_links(rows: pa.Table, min_percent: int) -> pa.Table:
    """Return the edges `a`, `b` of a forest with the same connectivity as `similar_pairs`.

    There are always fewer edges than input rows.
    """
    pairs = similar_pairs(rows, min_percent)
    nodes, roots = label_local_components(pairs["a"].to_numpy(), pairs["b"].to_numpy())
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def traverse(
    left: TreeLevel, right: TreeLevel, min_percent: int
) -> tuple[np.ndarray, ...]:
    """Return the node pairs that may contain similar sets, with an upper bound on their overlap.

    The trees are built bottom-up from the given levels, then traversed top-down, visiting only the
    children of candidate pairs. The bound is exact for leaves. Pass the same level twice for a
    self-join.
    """
    if len(left) == len(right) == 1:
        left_idx, right_idx = np.zeros((2, 1), int)
    else:
        parents = left.parents()
        left_idx, right_idx, _ = traverse(
            parents, parents if right is left else right.parents(), min_percent
        )
        left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        left_idx = (_FAN_OUT * left_idx[:, None] + left_child).ravel()
        right_idx = (_FAN_OUT * right_idx[:, None] + right_child).ravel()
        is_mirrored = (left_idx > right_idx) & (right is left)
        is_valid = (left_idx < len(left)) & (right_idx < len(right)) & ~is_mirrored
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]

    min_component = np.minimum(
        left.first_component[left_idx], right.first_component[right_idx]
    )
    max_component = np.maximum(
        left.last_component[left_idx], right.last_component[right_idx]
    )
    min_overlap = -(
        -min_percent
        * (left.smallest[left_idx] + right.smallest[right_idx])
        // (100 + min_percent)
    )
    is_candidate = (min_component < max_component) & (
        np.minimum(left.largest[left_idx], right.largest[right_idx]) >= min_overlap
    )
    left_idx = left_idx[is_candidate]
    right_idx = right_idx[is_candidate]
    overlap = common_bits(left.bitmaps, left_idx, right.bitmaps, right_idx)
    meets_threshold = overlap >= min_overlap[is_candidate]
    return (
        left_idx[meets_threshold],
        right_idx[meets_threshold],
        overlap[meets_threshold],
    )


def common_bits(
    left: np.ndarray, ours: np.ndarray, right: np.ndarray, theirs: np.ndarray
) -> np.ndarray:
    """Count the bits set in both `left[ours[i]]` and `right[theirs[i]]` for each i."""
    counts = np.zeros(len(ours), np.int64)
    step = max(1, _WORDS_PER_BATCH // left.shape[1])
    for start in range(0, len(ours), step):
        chunk = slice(start, start + step)
        counts[chunk] = np.bitwise_count(left[ours[chunk]] & right[theirs[chunk]]).sum(
            axis=1
        )
    return counts


def _build_bitmaps(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, with a dedicated bit for each token found in multiple sets."""
    _, ranks, frequencies = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = frequencies > 1
    token_mask = is_shared[ranks]
    set_idx = np.repeat(np.arange(len(lengths)), lengths)[token_mask]
    words, bits = np.divmod((np.cumsum(is_shared) - 1)[ranks[token_mask]], 64)
    bitmaps = np.zeros((len(lengths), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (set_idx, words), np.uint64(1) << bits.astype(np.uint64))
    return bitmaps

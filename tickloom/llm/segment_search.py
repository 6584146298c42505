"""Top-k inner product search within score bands, pruned using segment summaries.

Over a segment of m components, the inner product is m * (product of the means + covariance), and
the covariance lies within plus or minus the product of the standard deviations. Summing over all
segments bounds the total score. Shorter segments give tighter bounds at a higher cost, so a pair is
refined only while it can still qualify, and is scored exactly only if it passes the finest level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Exclusive upper bound on the absolute value of a score.
SCORE_LIMIT = 1 << 62
SEGMENT_LENGTHS = (32, 8, 2)
# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_ANCHORS_PER_BATCH = 128
_ROWS_PER_BATCH = 1024
_VALUES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Vectors:
    """Labelled integer vectors of equal dimension, with their segment summaries."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    summaries: tuple[np.ndarray, ...]
    """Per level: segment means, then standard deviations, scaled by sqrt(segment length)."""

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> Vectors:
        """Read `vec_id`, `label` and `vector`, truncating or zero-padding vectors to `width`.

        `width` is first rounded up to a multiple of the longest segment length.
        """
        width += -width % SEGMENT_LENGTHS[0]
        sizes = pc.list_value_length(rows["vector"]).to_numpy()
        components = pc.list_flatten(pc.list_slice(rows["vector"], 0, width)).to_numpy()
        values = np.zeros((len(rows), width), np.int64)
        values[np.arange(width) < sizes[:, None]] = components
        summaries = []
        for length in SEGMENT_LENGTHS:
            segments = values.reshape(len(rows), width // length, length)
            summaries.append(
                np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * length**0.5
            )
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].to_numpy()
        return cls(
            ids, labels, values, np.linalg.norm(values, axis=1), tuple(summaries)
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, index: slice) -> Vectors:
        columns = self.ids, self.labels, self.values, self.lengths
        summaries = tuple(level[index] for level in self.summaries)
        return Vectors(*(column[index] for column in columns), summaries)


def score_bounds(ours: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise lower and upper score bounds from both sides' summaries at one level."""
    signs = np.repeat([1.0, -1.0], ours.shape[1] // 2)
    return (ours * signs) @ theirs.T, ours @ theirs.T


def exact_scores(
    anchors: Vectors, ours: np.ndarray, rows: Vectors, theirs: np.ndarray
) -> np.ndarray:
    """Compute the exact inner product of anchor `ours[i]` and row `theirs[i]` for each i."""
    scores = np.zeros(len(ours), np.int64)
    step = max(1, _VALUES_PER_BATCH // anchors.values.shape[1])
    for start in range(0, len(ours), step):
        chunk = slice(start, start + step)
        scores[chunk] = np.einsum(
            "ij,ij->i", anchors.values[ours[chunk]], rows.values[theirs[chunk]]
        )
    return scores


class BandSearch:
    """Tracks the top `count` rows for each anchor and score band.

    `lows` and `highs` are inclusive bounds, with one row per anchor and one column per band. Ties
    are broken by the smaller id. A row is eligible if it is not the anchor itself and its label
    matches the anchor's when `same_label` is true, or differs from it when false.
    """

    def __init__(
        self,
        anchors: pa.Table,
        lows: np.ndarray,
        highs: np.ndarray,
        count: int,
        same_label: bool,
    ) -> None:
        self.width = max(1, pc.max(pc.list_value_length(anchors["vector"])).as_py())
        self.anchors = Vectors.of(anchors, self.width)
        self.lows = lows
        self.highs = highs
        self.same_label = same_label
        self.scores = np.full((*lows.shape, count), -SCORE_LIMIT)
        self.ids = np.zeros_like(self.scores)
        self.rows_seen = 0

    def add(self, batch: pa.RecordBatch) -> None:
        """Update the top-k results with a batch of candidate rows."""
        max_rows = min(_ROWS_PER_BATCH, max(1, _VALUES_PER_BATCH // self.width))
        while len(batch):
            # Start small: the first rows raise the thresholds, which prunes most later rows.
            step = min(max_rows, max(self.rows_seen, _ROWS_PER_BATCH // 16))
            rows = Vectors.of(batch[:step], self.width)
            batch = batch[step:]
            for start in range(0, len(self.anchors), _ANCHORS_PER_BATCH):
                self._search(slice(start, start + _ANCHORS_PER_BATCH), rows)
            self.rows_seen += len(rows)

    def found(self) -> pa.RecordBatch:
        """Return the `vec_id` and `score` of the top rows for each `anchor_id` and `band`."""
        indices = anchor, band, _ = np.nonzero(self.scores > -SCORE_LIMIT)
        columns = (
            self.anchors.ids[anchor],
            band.copy(),
            self.ids[indices],
            self.scores[indices],
        )
        return pa.record_batch(list(columns), ["anchor_id", "band", "vec_id", "score"])

    def _search(self, chunk: slice, rows: Vectors) -> None:
        anchors = self.anchors[chunk]
        highs = self.highs[chunk]
        loses_ties = self.ids[chunk, :, -1] < rows.ids.min()
        thresholds = np.maximum(
            self.lows[chunk], self.scores[chunk, :, -1] + loses_ties
        )
        is_active = thresholds <= highs
        margin = _ROUNDING_TOLERANCE * anchors.lengths * rows.lengths.max()
        min_score = (
            thresholds.min(axis=1, initial=SCORE_LIMIT, where=is_active) - margin
        )
        max_score = highs.max(axis=1, initial=-SCORE_LIMIT, where=is_active) + margin

        candidates = (anchors.labels[:, None] == rows.labels) == self.same_label
        candidates &= anchors.ids[:, None] != rows.ids
        anchor_idx, row_idx = np.arange(len(anchors)), np.arange(len(rows))
        for anchor_summary, row_summary in zip(anchors.summaries, rows.summaries):
            anchor_mask = candidates.any(axis=1)
            row_mask = candidates.any(axis=0)
            if not (anchor_mask.all() and row_mask.all()):
                anchor_idx, row_idx, candidates = (
                    anchor_idx[anchor_mask],
                    row_idx[row_mask],
                    candidates[anchor_mask][:, row_mask],
                )
            lower, upper = score_bounds(
                anchor_summary[anchor_idx], row_summary[row_idx]
            )
            candidates &= (upper >= min_score[anchor_idx, None]) & (
                lower <= max_score[anchor_idx, None]
            )

        anchor_idx, row_idx = (
            side[idx]
            for side, idx in zip((anchor_idx, row_idx), np.nonzero(candidates))
        )
        scores = exact_scores(anchors, anchor_idx, rows, row_idx)
        in_range = np.flatnonzero(
            (scores >= min_score[anchor_idx]) & (scores <= max_score[anchor_idx])
        )
        anchor_idx, ids, scores = (
            anchor_idx[in_range],
            rows.ids[row_idx[in_range]],
            scores[in_range],
        )
        hit, band = np.nonzero(
            (scores[:, None] >= thresholds[anchor_idx])
            & (scores[:, None] <= highs[anchor_idx])
        )
        self._admit(
            (chunk.start + anchor_idx[hit]) * thresholds.shape[1] + band,
            scores[hit],
            ids[hit],
        )

    def _admit(self, list_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored rows into the top-k lists, indexed by flattened (anchor, band) position."""
        count = self.scores.shape[2]
        top_scores = self.scores.reshape(-1, count)
        top_ids = self.ids.reshape(-1, count)
        affected = np.unique(list_idx)
        list_idx = np.append(list_idx, np.repeat(affected, count))
        scores = np.append(scores, top_scores[affected])
        ids = np.append(ids, top_ids[affected])
        order = np.lexsort((ids, -scores, list_idx))
        best = order[
            np.searchsorted(list_idx[order], affected)[:, None] + np.arange(count)
        ]
        top_scores[affected], top_ids[affected] = scores[best], ids[best]

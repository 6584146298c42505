"""Subword segmentation lattices, vectorised over batches of words.

Very long words are split into chunks, which are batched in the same way as words. Each chunk
depends only on the probabilities of the previous chunk's last few prefixes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

# 256 byte values plus a padding symbol for shorter words, which never occurs in a piece.
_SYMBOLS = 257
_BYTES_AT_ONCE = 1 << 16
_STRETCH_BYTES = 1 << 10
_WORD_MARK = "▁"


@dataclass(frozen=True)
class VocabularyTrie:
    """Trie of subword pieces. Node 0 is end-of-document, and `steps[n]` leads to node n + 1."""

    steps: pd.Index
    log_probs: np.ndarray
    """Natural log probability of each node's piece, or -inf if the node is not a piece."""
    depth: int
    """Byte length of the longest piece, plus one."""

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> VocabularyTrie:
        """Build a trie from unnormalised piece weights.

        A space marks the start of a word, and the empty piece is the end-of-document token.
        """
        prefixes = sorted(
            {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        steps = pd.Index(
            [node_ids[prefix[:-1]] * _SYMBOLS + prefix[-1] for prefix in prefixes[1:]]
        )
        log_probs = _to_log_probs(
            np.array([weights.get(prefix, 0.0) for prefix in prefixes])
        )
        return cls(steps, log_probs, 1 + max(map(len, prefixes)))

    def reweighted(self, counts: np.ndarray, prior_weight: float) -> VocabularyTrie:
        """Return a copy fitted to `counts` plus `prior_weight` pseudo-counts from this model."""
        return replace(
            self,
            log_probs=_to_log_probs(counts + prior_weight * np.exp(self.log_probs)),
        )

    def log_likelihoods(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all segmentations.

        The empty word represents the end of a document.
        """
        totals = np.full(len(words), self.log_probs[0])
        for rows, lengths, nodes in self._lattices(words):
            totals[rows] = _forward(self._edge_weights(nodes))[
                _word_end_indices(nodes, lengths)
            ]
        for row in self._long_rows(words):
            totals[row] = self._between_stretches(words[row])[0][-1, -1]
        return totals

    def expected_counts(self, words: Sequence[bytes], counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighting each word by its count."""
        piece_counts = np.zeros(len(self.log_probs))
        piece_counts[0] = counts[[not word for word in words]].sum()
        for rows, lengths, nodes in self._lattices(words):
            weights = self._edge_weights(nodes)
            alpha = _forward(weights)
            ends = _word_end_indices(nodes, lengths)
            final_beta = np.full(alpha.shape, -np.inf)
            final_beta[ends] = -alpha[ends]
            piece_counts += self._uses(
                nodes, weights, alpha, _backward(weights, final_beta), counts[rows]
            )
        for row in self._long_rows(words):
            boundary_alpha, boundary_beta = self._between_stretches(words[row])
            for chunk_ids, nodes, weights in self._stretches(words[row]):
                alpha = _forward(
                    weights, boundary_alpha[chunk_ids, -nodes.shape[1] :].T
                )
                beta = _backward(
                    weights, boundary_beta[chunk_ids + 1].T - boundary_alpha[-1, -1]
                )
                piece_counts += self._uses(
                    nodes, weights, alpha, beta, counts[[row] * len(chunk_ids)]
                )
        return piece_counts

    def _uses(
        self,
        nodes: np.ndarray,
        weights: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Sum edge posteriors into expected piece counts.

        `before` and `after` are the forward and backward log probabilities. `after` must already
        be normalised by each word's probability.
        """
        last, lookback, word = edges = np.nonzero((weights > -np.inf) & (nodes > 0))
        end = nodes.shape[1] + last
        posteriors = np.exp(
            before[end - lookback - 1, word] + weights[edges] + after[end, word]
        )
        return np.bincount(nodes[edges], posteriors * counts[word], len(self.log_probs))

    @property
    def _stretch(self) -> int:
        return max(_STRETCH_BYTES, self.depth)

    def _long_rows(self, words: Sequence[bytes]) -> np.ndarray:
        return np.flatnonzero(
            np.fromiter(map(len, words), np.int64, len(words)) >= self._stretch
        )

    def _stretches(self, word: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of chunk ids, with the nodes and weights of edges ending in each chunk."""
        word_bytes = np.frombuffer(b" " + word, np.uint8)
        n_chunks = -(-len(word_bytes) // self._stretch)
        step = max(1, _BYTES_AT_ONCE // self._stretch)
        for first in range(0, n_chunks, step):
            chunk_ids = np.arange(first, min(first + step, n_chunks))
            positions = (
                np.arange(-self.depth, self._stretch)[:, None]
                + chunk_ids * self._stretch
            )
            symbols = word_bytes.take(positions, mode="clip").astype(np.int16)
            symbols[(positions < 0) | (positions >= len(word_bytes))] = _SYMBOLS - 1
            nodes = self._match(symbols)[self.depth :]
            weights = self._edge_weights(nodes)
            # Give trailing padding a log weight of 0 so it does not affect the word's probability.
            weights[:, 0][positions[self.depth :] >= len(word_bytes)] = 0
            yield chunk_ids, nodes, weights

    def _between_stretches(self, word: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return forward and backward log probabilities for each chunk boundary's last prefixes."""
        transfers = []
        for _, _, weights in self._stretches(word):
            log_identity = np.where(np.eye(weights.shape[1]), 0.0, -np.inf)[:, :, None]
            ends = _forward(weights[:, :, None], log_identity)[-self.depth :]
            transfers += list(ends.transpose(2, 0, 1).copy())
        alpha, beta = np.full((2, len(transfers) + 1, self.depth), -np.inf)
        alpha[0, -1] = beta[-1, -1] = 0
        for chunk, transfer in enumerate(transfers):
            incoming = alpha[chunk, -len(transfer.T) :]
            alpha[chunk + 1] = np.logaddexp.reduce(transfer + incoming, axis=1)
        for chunk, transfer in reversed(list(enumerate(transfers))):
            beta[chunk, -len(transfer.T) :] = np.logaddexp.reduce(
                transfer.T + beta[chunk + 1], axis=1
            )
        return alpha, beta

    def _lattices(self, words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Batch short words by similar length and yield their row indices, lengths and edges.

        `nodes[last, lookback, word]` is the trie node for bytes `last - lookback` to `last`, or 0.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        size_buckets = np.ceil(4 * np.log2(sizes)) * (sizes <= self._stretch)
        for bucket in np.unique(size_buckets[size_buckets > 0]):
            bucket_rows = np.flatnonzero(size_buckets == bucket)
            width = sizes[bucket_rows].max()
            for start in range(
                0, len(bucket_rows), step := max(1, _BYTES_AT_ONCE // width)
            ):
                rows = bucket_rows[start : start + step]
                symbols = np.full((len(rows), width), _SYMBOLS - 1, np.int16)
                word_bytes = b" " + b" ".join([words[row] for row in rows.tolist()])
                symbols[np.arange(width) < sizes[rows, None]] = np.frombuffer(
                    word_bytes, np.uint8
                )
                yield rows, sizes[rows], self._match(symbols.T)

    def _match(self, symbols: np.ndarray) -> np.ndarray:
        flat, layers = symbols.ravel(), []
        positions = np.arange(flat.size)
        node = np.zeros(flat.size, np.int64)
        while len(positions):
            node = self.steps.get_indexer(node * _SYMBOLS + flat[positions]) + 1
            layers.append(np.zeros(symbols.shape, np.int32))
            layers[-1].ravel()[positions] = node
            positions = positions + symbols.shape[1]
            active = (node > 0) & (positions < flat.size)
            positions, node = positions[active], node[active]
        return np.stack(layers, axis=1)

    def _edge_weights(self, nodes: np.ndarray) -> np.ndarray:
        return np.append(-np.inf, self.log_probs[1:])[nodes]


def load_vocabulary(path: str) -> VocabularyTrie:
    """Load the pieces and scores of a SentencePiece model.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they
    are converted to probabilities using Zipf's law. Single bytes and the end-of-document token get
    at least the weight of the rarest piece, so that any text can be segmented.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        n for n in range(len(model)) if not any(check(n) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log(pd.Series(-scores).rank().to_numpy())
    pieces = (
        model.id_to_piece(piece_id).replace(_WORD_MARK, " ").encode()
        for piece_id in ids
    )
    fallback = dict.fromkeys(
        [b"", *(bytes([n]) for n in range(256))], np.exp(scores.min())
    )
    return VocabularyTrie.of(fallback | dict(zip(pieces, np.exp(scores))))


def _forward(weights: np.ndarray, start: np.ndarray = np.zeros((1, 1))) -> np.ndarray:
    """Compute the forward log probability (alpha) of each prefix of each word.

    `start` holds the initial values for the prefixes immediately preceding the lattice. The prefix
    of n bytes is in row `depth - 1 + n`.
    """
    width, depth, *batch_shape = weights.shape
    alpha = np.full(
        (depth + width, *np.broadcast_shapes(batch_shape, start.shape[1:])), -np.inf
    )
    alpha[depth - len(start) : depth] = start
    for last in range(width):
        predecessors = alpha[last : last + depth][::-1]
        alpha[last + depth] = np.logaddexp.reduce(predecessors + weights[last])
    return alpha


def _backward(weights: np.ndarray, final_beta: np.ndarray) -> np.ndarray:
    """Compute each prefix's backward log probability (beta), given the terminal values."""
    width, depth, batch_size = weights.shape
    beta = np.full((depth + width, batch_size), -np.inf)
    beta[-len(final_beta) :] = final_beta
    for last in reversed(range(width)):
        predecessors = beta[last : last + depth][::-1]
        np.logaddexp(predecessors, weights[last] + beta[last + depth], out=predecessors)
    return beta


def _word_end_indices(
    nodes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each complete word in the forward table."""
    return nodes.shape[1] - 1 + lengths, np.arange(len(lengths))


def _to_log_probs(weights: np.ndarray) -> np.ndarray:
    return np.log(
        weights / weights.sum(), out=np.full(len(weights), -np.inf), where=weights > 0
    )

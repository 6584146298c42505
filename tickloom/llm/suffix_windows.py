"""Exact detection of duplicate windows in a corpus using a sparse set of suffixes.

A window's anchor is the start of its lowest-hash seed (its minimizer; Roberts et al., 2004). The
anchor depends only on the window's bytes, so identical windows have anchors at the same offset.
Adjacent windows usually share an anchor, so one suffix and its left context represent all of them.
Hashes are used only to sample suffixes; matches are always determined by comparing bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tickloom.llm.suffix_runs import LcpSuffix, Suffix, common_prefix_lengths

# A duplicate byte range: (document key, start offset, exclusive end offset).
Span = tuple[bytes, int, int]

# A suffix's position: document key and byte offset within the document.
_POSITION_FORMAT = "<16sI"
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 16
_OFFSET_MASK = np.uint64((1 << 20) - 1)
_SUFFIXES_PER_BATCH = 20_000


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of `length` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not _WORD_BYTES <= self.length < 1 << 16:
            raise ValueError(
                f"A repeat must be 8 to 65,535 bytes long, not {self.length}"
            )

    @property
    def seed(self) -> int:
        """Seed length in bytes: the minimum LCP of two suffixes that anchor identical windows."""
        return _WORD_BYTES * min(3, max(1, self.length // 64))

    def suffixes(self, key: bytes, text: bytes) -> Iterator[Suffix]:
        """Yield the suffix at each anchor, truncated to the windows it represents."""
        for chunk_start in range(0, len(text) - self.length + 1, _WINDOWS_PER_BATCH):
            chunk = text[
                chunk_start : chunk_start + _WINDOWS_PER_BATCH + self.length - 1
            ]
            anchors = self._anchors(chunk)
            starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
            stops = [*starts[1:], len(anchors)]
            for anchor, start, stop in zip(anchors[starts].tolist(), starts, stops):
                position = struct.pack(_POSITION_FORMAT, key, chunk_start + anchor)
                yield chunk[anchor : stop + self.length - 1], chunk[
                    start:anchor
                ], position

    def one_by_one(self, suffix: Suffix) -> Iterator[Suffix]:
        """Expand an anchor suffix into one suffix per window it represents."""
        key, start, _ = extent(suffix)
        text = suffix[1] + suffix[0]
        for offset in range(len(text) - self.length + 1):
            yield text[offset : offset + self.length], b"", struct.pack(
                _POSITION_FORMAT, key, start + offset
            )

    def repeats(self, merged: Iterable[LcpSuffix]) -> Iterator[Span]:
        """Yield the duplicate spans around the given suffixes, which must be sorted."""
        seed_length, batch, pending = self.seed, [], None
        for suffix in merged:
            if suffix[0] >= seed_length:
                batch += [suffix] if pending is None else [pending, suffix]
                pending = None
                continue
            pending = suffix
            if len(batch) >= _SUFFIXES_PER_BATCH:
                yield from self._match(batch)
                batch = []
        if batch:
            yield from self._match(batch)

    def _anchors(self, chunk: bytes) -> np.ndarray:
        """Return the offset of each window's anchor, breaking ties by the leftmost seed."""
        words = np.ndarray(
            len(chunk) - _WORD_BYTES + 1, "<u8", chunk, strides=(1,)
        ).copy()
        num_seeds = len(chunk) - self.seed + 1
        hashes = words[:num_seeds] * _HASH_MULTIPLIER
        for offset in range(_WORD_BYTES, self.seed, _WORD_BYTES):
            hashes = (hashes + words[offset : offset + num_seeds]) * _HASH_MULTIPLIER
        minimizers = (hashes & ~_OFFSET_MASK) | np.arange(num_seeds, dtype=np.uint64)
        seeds_covered = 1
        seeds_per_window = self.length - self.seed + 1
        while step := min(seeds_covered, seeds_per_window - seeds_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            seeds_covered += step
        return minimizers & _OFFSET_MASK

    def _match(self, suffixes: Sequence[LcpSuffix]) -> Iterator[Span]:
        """Yield spans of duplicate windows by matching the bytes on both sides of each anchor."""
        lcps, _, contexts, positions = zip(*suffixes)
        count, right_lcps = len(suffixes), np.array(lcps)
        rev_contexts = [context[::-1] for context in contexts]
        order = sorted(range(count), key=rev_contexts.__getitem__)
        left_lcps = common_prefix_lengths([rev_contexts[i] for i in order])
        rank = np.argsort(order)
        left_lens = np.zeros(count, int)
        right_lens = np.zeros(count, int)
        for left_len in range(self.length - right_lcps.max(), left_lcps.max() + 1):
            right_groups = np.cumsum(right_lcps < self.length - left_len)
            left_groups = np.cumsum(left_lcps < left_len)[rank]
            is_duplicate = pd.Index(right_groups * count + left_groups).duplicated(
                keep=False
            )
            left_lens[is_duplicate] = left_len
            right_lens[is_duplicate & (right_lens == 0)] = self.length - left_len
        for position, left_len, right_len in zip(
            positions, left_lens.tolist(), right_lens.tolist()
        ):
            if right_len:
                key, anchor = struct.unpack(_POSITION_FORMAT, position)
                yield key, anchor - left_len, anchor + right_len


def extent(suffix: Suffix) -> Span:
    """Return the span covering all windows that a suffix represents."""
    head, context, position = suffix
    key, anchor = struct.unpack(_POSITION_FORMAT, position)
    return key, anchor - len(context), anchor + len(head)

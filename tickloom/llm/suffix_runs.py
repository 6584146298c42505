"""Sorted suffix runs: front coding and k-way merging with an LCP-aware loser tree.

LCP is the longest common prefix. The merge follows Bingmann, Eberle and Sanders, "Engineering
Parallel String Sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

# (head, context, position): a suffix's leading bytes, preceding bytes and fixed-width position.
Suffix = tuple[bytes, bytes, bytes]
# (lcp, head, context, position), where lcp is the LCP length with the previous suffix.
LcpSuffix = tuple[int, bytes, bytes, bytes]

_SIZE_BYTES = 4
_EXHAUSTED: LcpSuffix = (-1, b"", b"", b"")


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP length of each string with the previous one, or 0 for the first."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    matrix = (
        np.array(strings, f"S{lengths.max() + 1}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    return np.append(
        0, np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    )


def pack_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code sorted suffixes, storing only the bytes after each common prefix."""
    heads, contexts, positions = zip(*suffixes)
    return _serialize_run(
        common_prefix_lengths(heads).tolist(), heads, contexts, positions
    )


def pack_parts(
    merged: Sequence[LcpSuffix], parts: Iterable[Sequence[int]]
) -> Iterator[bytes]:
    """Front-code partitions of a merged run, each given as a sequence of indices into the run.

    No bytes are compared: the LCP of two suffixes is the minimum of the adjacent LCPs between them.
    """
    merged_lcps = np.fromiter((suffix[0] for suffix in merged), np.int32, len(merged))
    for indices in parts:
        range_lcps = merged_lcps[indices[0] + 1 : indices[-1] + 1]
        lcps = np.minimum.reduceat(range_lcps, np.array(indices[:-1], int) - indices[0])
        _, *columns = zip(*map(merged.__getitem__, indices))
        yield _serialize_run([0, *lcps.tolist()], *columns)


def _serialize_run(
    lcps: list[int],
    heads: Sequence[bytes],
    contexts: Sequence[bytes],
    positions: Sequence[bytes],
) -> bytes:
    remainders = [head[lcp:] for head, lcp in zip(heads, lcps)]
    lengths = np.array([lcps, [*map(len, remainders)], [*map(len, contexts)]], "<u2")
    body = b"".join([lengths.tobytes(), *remainders, *contexts, *positions])
    header = np.array([len(heads), len(body)], f"<u{_SIZE_BYTES}").tobytes()
    return header + pa.compress(body, "zstd", asbytes=True)


def unpack_run(run: bytes) -> Iterator[LcpSuffix]:
    """Decode a packed run and yield its suffixes in order."""
    count, body_size = np.frombuffer(run, f"<u{_SIZE_BYTES}", 2).tolist()
    body = pa.decompress(run[2 * _SIZE_BYTES :], body_size, "zstd", asbytes=True)
    lengths = np.frombuffer(body, "<u2", 3 * count)
    offsets = list(accumulate(lengths[count:].tolist(), initial=lengths.nbytes))
    position_width = (body_size - offsets[-1]) // count
    head = b""
    for i, lcp in enumerate(lengths[:count].tolist()):
        head = head[:lcp] + body[offsets[i] : offsets[i + 1]]
        context = body[offsets[count + i] : offsets[count + i + 1]]
        position_offset = offsets[-1] + i * position_width
        yield lcp, head, context, body[
            position_offset : position_offset + position_width
        ]


def merge_runs(runs: Sequence[Iterator[LcpSuffix]]) -> Iterator[LcpSuffix]:
    """Merge sorted runs, yielding each suffix with its LCP length against the previous output.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner, so both
    candidates at a node have LCPs relative to the same string. The longer LCP wins without a byte
    comparison. Bytes are compared only on a tie, starting after the known common prefix.
    """
    if not runs:
        return
    current = [next(run, _EXHAUSTED) for run in runs]
    losers: list[int | None] = [None] * len(runs)
    loser_lcps = [0] * len(runs)

    def sift_up(candidate: int) -> tuple[int, int]:
        lcp = current[candidate][0]
        node = (candidate + len(runs)) // 2
        while node:
            other, other_lcp = losers[node], loser_lcps[node]
            if other is None:
                losers[node], loser_lcps[node] = candidate, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], candidate, lcp = (
                    candidate,
                    lcp,
                    other,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                loser_lcps[node], other_wins = _compare(
                    current[other][1], current[candidate][1], lcp
                )
                if other_wins:
                    losers[node], candidate = candidate, other
            node //= 2
        return candidate, lcp

    # Build the tree. Each candidate stops at the first empty node; only the last reaches the root.
    for run_index in range(len(runs)):
        winner, lcp = sift_up(run_index)
    while lcp >= 0:
        _, head, context, position = current[winner]
        yield lcp, head, context, position
        current[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)


def _compare(first: bytes, second: bytes, start: int) -> tuple[int, bool]:
    """Return the LCP length and whether `first < second`, assuming they match up to `start`."""
    end = min(len(first), len(second))
    if start < end and first[start] == second[start]:
        diff = int.from_bytes(first[start:end], "big") ^ int.from_bytes(
            second[start:end], "big"
        )
        start = end - (diff.bit_length() + 7) // 8
    return start, (
        first[start] < second[start] if start < end else len(first) < len(second)
    )

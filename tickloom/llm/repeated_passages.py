"""Remove repeated passages using a suffix array built by a distributed merge sort.

Each task sorts the suffixes of its texts into runs, partitions them at sampled splitters and
shuffles them front-coded. Each range of the suffix array is then merged by a loser tree, which also
yields the longest common prefix (LCP) of adjacent suffixes, and hence the repeats. `suffix_windows`
explains why about one suffix in ninety is enough for an exact result.

The fan-out of each run is capped, so runs stay long regardless of corpus size. When there are more
ranges than the fan-out, each part first covers a group of ranges. It is merged with other parts of
its group, and the result is split further at each level. Every level reshuffles all suffixes, so
the groups are processed in as many waves as there are levels to keep disk usage constant.

Frequent content cannot skew a range. Duplicate suffixes are resolved map-side, and only one copy is
shuffled. If a hot seed would still fill a range, its windows are hash-partitioned individually.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count, islice
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import bind, prefix_scan
from tickloom.llm.batches import Batches, map_batches, slice_batches, to_utf8_bytes
from tickloom.llm.corpus import row_key, text_or_empty
from tickloom.llm.suffix_runs import (
    LcpSuffix,
    Suffix,
    merge_runs,
    pack_parts,
    pack_run,
    unpack_run,
)
from tickloom.llm.suffix_windows import Span, SlidingWindows, extent
from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize, shuffles_released

_SAMPLES_PER_RANGE = 32
_MAX_SPLITTERS = 1 << 15
# Scan this many times more suffixes than are sampled, so that the sample covers many texts.
_SAMPLE_BREADTH = 64
# Packed runs are far more work per byte than plain rows, so they get more tasks.
_TASKS_PER_PARTITION = 4
_SPAN_SCHEMA = pa.schema({"key": pa.binary(), "start": pa.int32(), "end": pa.int32()})
_SPAN_DDL = "key binary, start int, end int"
# A row carries either a run for its range, or a span that needs no merging.
_SHUFFLE_SCHEMA = pa.schema(
    [("range", pa.int32()), ("run", pa.binary()), *_SPAN_SCHEMA]
)
_SHUFFLE_DDL = f"range int, run binary, {_SPAN_DDL}"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    run_suffixes: int = 80_000,
    fan_out: int = 512,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `removed` byte spans and `kept` bytes.

    A byte is removed if it lies in a `min_bytes`-byte window of UTF-8 that also occurs elsewhere,
    in the same row or another. All occurrences are removed, so duplicate rows are all emptied. A
    span boundary may split a character. Nothing is removed from null, empty or short texts, and
    long texts are never truncated. Ids may be null or duplicated, other columns are ignored, and
    empty input returns no rows. `run_suffixes` and `fan_out` size the runs and their parts, and do
    not affect the result.
    """
    windows = SlidingWindows(min_bytes)
    rows = docs.select(
        "doc_id", row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    texts = rows.select("key", "text").where(F.length("text") >= min_bytes)
    partitioner = _plan_ranges(texts, windows, run_suffixes)

    sorter = _MergeSort(
        windows, partitioner, run_suffixes, _span_widths(partitioner.count, fan_out)
    )
    spans = reduce(
        DataFrame.union, (sorter.repeats(texts, wave) for wave in sorter.waves)
    )
    grouped = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    removed = grouped.select(
        "key", bind(F.sort_array("spans"), _merge_sorted_spans).alias("removed")
    )

    rows = lookup_join(rows, materialize(removed, "repeats"), ["key"])
    removed = F.coalesce("removed", F.array())
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        bind(
            F.col("text"), lambda text: bind(removed, partial(_remove_spans, text))
        ).alias("kept"),
    )


@dataclass(frozen=True)
class _RangePartitioner:
    """Assigns suffixes to ranges for merging, co-locating suffixes with the same seed."""

    splitters: list[bytes]
    stripes: int
    """Number of hash sub-partitions per splitter interval, used to cap the number of splitters."""
    hot_seeds: frozenset[bytes]
    overflow: int
    """Number of extra ranges reserved for the individual windows of hot seeds."""

    @property
    def count(self) -> int:
        """Total number of ranges. Range ids are consecutive and start at `-overflow`."""
        return (len(self.splitters) + 1) * self.stripes + self.overflow

    def of_seed(self, seed: bytes) -> int:
        return (
            bisect_right(self.splitters, seed) * self.stripes
            + zlib.crc32(seed) % self.stripes
        )

    def of_window(self, window: bytes) -> int:
        return -1 - zlib.crc32(window) % self.overflow

    def anywhere(self, content: bytes) -> int:
        return zlib.crc32(content) % self.count - self.overflow

    def within(self, group_id: int, width: int, run: bytes) -> int:
        """Hash a run to one range of its group, where it is merged with other runs of the group."""
        start = max(group_id * width, -self.overflow)
        end = min((group_id + 1) * width, self.count - self.overflow)
        return start + zlib.crc32(run) % (end - start)


@dataclass(frozen=True)
class _MergeSort:
    """Multi-level distributed merge sort that shuffles suffixes to their target ranges."""

    windows: SlidingWindows
    ranges: _RangePartitioner
    run_suffixes: int
    widths: list[int]
    """Number of ranges a run may cover at each level, decreasing to one."""

    @property
    def waves(self) -> range:
        return range(len(self.widths))

    def repeats(self, texts: DataFrame, wave: int) -> DataFrame:
        """Find and materialize the repeated spans for one wave."""
        by_range = self.levels(texts, wave)[-1].groupBy("range")
        spans = by_range.applyInArrow(
            lambda runs: _merge_range(runs, self.windows), _SPAN_DDL
        )
        with shuffles_released(texts.sparkSession):
            return materialize(spans, "repeated-spans")

    def levels(self, texts: DataFrame, wave: int) -> list[DataFrame]:
        """Return the shuffled DataFrame at each level of one wave."""
        runs = map_batches(
            texts, lambda batches: self._sorted_runs(batches, wave), _SHUFFLE_DDL
        )
        first_level = _repartition_round_robin(runs, self.ranges.count)
        return list(accumulate(self.widths[1:], self._relayed, initial=first_level))

    def _sorted_runs(self, batches: Batches, wave: int) -> Batches:
        ranges = self.ranges
        seed_bytes = self.windows.seed
        width = self.widths[0]
        for chunk in _chunks(_iter_suffixes(batches, self.windows), self.run_suffixes):
            distinct, resolved = _sort_and_deduplicate(chunk)
            runs, hot_run = defaultdict(list), []
            for suffix in distinct:
                seed = suffix[0][:seed_bytes]
                run = (
                    hot_run
                    if seed in ranges.hot_seeds
                    else runs[ranges.of_seed(seed) // width]
                )
                run.append(suffix)
            yield self._to_send(runs, resolved, wave)

            hot_windows = (
                window
                for suffix in hot_run
                for window in self.windows.one_by_one(suffix)
            )
            for distinct, resolved in map(
                _sort_and_deduplicate, _chunks(hot_windows, self.run_suffixes)
            ):
                runs = defaultdict(list)
                for suffix in distinct:
                    runs[ranges.of_window(suffix[0]) // width].append(suffix)
                yield self._to_send(runs, resolved, wave)

    def _to_send(
        self, runs: dict[int, list[Suffix]], resolved: list[Span], wave: int
    ) -> pa.RecordBatch:
        packed = (
            (group, pack_run(runs[group]))
            for group in runs
            if group % len(self.waves) == wave
        )
        rows = self._addressed(packed, self.widths[0])
        if wave == 0:
            rows += [(self.ranges.anywhere(span[0]), None, *span) for span in resolved]
        return _to_record_batch(rows, _SHUFFLE_SCHEMA)

    def _relayed(self, shuffled: DataFrame, width: int) -> DataFrame:
        """Merge each range's runs, then split and reshuffle them into narrower range groups."""

        def merge_and_split(rows: pa.Table) -> pa.Table:
            merged = list(_merge_packed_runs(rows))
            parts = defaultdict(list)
            if rows["range"][0].as_py() < 0:
                range_ids = (self.ranges.of_window(suffix[1]) for suffix in merged)
            else:
                seed_bytes = self.windows.seed
                range_ids = (
                    self.ranges.of_seed(suffix[1][:seed_bytes]) for suffix in merged
                )
            for index, range_id in enumerate(range_ids):
                parts[range_id // width].append(index)
            runs = self._addressed(
                zip(parts, pack_parts(merged, parts.values())), width
            )
            resolved = rows.filter(rows["run"].is_null()).cast(_SHUFFLE_SCHEMA)
            return pa.Table.from_batches(
                [_to_record_batch(runs, _SHUFFLE_SCHEMA), *resolved.to_batches()]
            )

        return _repartition_round_robin(
            shuffled.groupBy("range").applyInArrow(merge_and_split, _SHUFFLE_DDL),
            self.ranges.count,
        )

    def _addressed(self, runs: Iterable[tuple[int, bytes]], width: int) -> list[tuple]:
        return [
            (self.ranges.within(group, width, run), run, None, None, None)
            for group, run in runs
        ]


def _span_widths(n_ranges: int, fan_out: int) -> list[int]:
    """Return the range group width per level, using the fewest levels and a balanced fan-out."""
    if fan_out < 2:
        raise ValueError("A run must be cut into at least two parts")
    levels = next(levels for levels in count(1) if fan_out**levels >= n_ranges)
    parts = next(parts for parts in count(1) if parts**levels >= n_ranges)
    return [parts**level for level in reversed(range(levels))]


def _repartition_round_robin(df: DataFrame, n_ranges: int) -> DataFrame:
    """Assign ranges to partitions round-robin. Hash partitioning would spread them unevenly."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(n_ranges, _TASKS_PER_PARTITION * partitions), "range")


def _plan_ranges(
    texts: DataFrame, windows: SlidingWindows, run_suffixes: int
) -> _RangePartitioner:
    """Choose splitters from at most about a million seeds. They only affect load balancing."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    windows_per_suffix = (windows.length - windows.seed + 2) / 2
    expected_suffixes = 1 + total_bytes / windows_per_suffix
    target_ranges = math.ceil(expected_suffixes / run_suffixes)
    stripes = math.ceil(target_ranges / _MAX_SPLITTERS)
    sample_size = _SAMPLES_PER_RANGE * math.ceil(target_ranges / stripes)
    text_fraction = min(1.0, _SAMPLE_BREADTH * sample_size / expected_suffixes)

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(_iter_suffixes(batches, windows), run_suffixes):
            rng = Random(chunk[0][2])
            seeds = [head[: windows.seed] for head, _, _ in chunk]
            yield pa.record_batch(
                {"seed": seeds, "draw": [rng.random() for _ in seeds]}
            )

    seeds_df = map_batches(
        texts.sample(text_fraction, seed=0), extract_seeds, "seed binary, draw double"
    )
    seeds_df = seeds_df.where(
        F.col("draw") < 2 * sample_size / (expected_suffixes * text_fraction)
    )
    sample = sorted(
        seeds_df.orderBy("draw").limit(sample_size).toArrow()["seed"].to_pylist()
    )
    hot_seeds = {
        seed: n for seed, n in Counter(sample).items() if n >= _SAMPLES_PER_RANGE
    }
    overflow = math.ceil(
        sum(hot_seeds.values()) / _SAMPLES_PER_RANGE * stripes * windows_per_suffix
    )
    splitters = sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    return _RangePartitioner(splitters, stripes, frozenset(hot_seeds), overflow)


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], windows: SlidingWindows
) -> Iterator[Suffix]:
    for rows in slice_batches(batches, "text"):
        for key, text in zip(rows["key"].to_pylist(), to_utf8_bytes(rows["text"])):
            yield from windows.suffixes(key, text)


def _chunks(suffixes: Iterator[Suffix], size: int) -> Iterator[list[Suffix]]:
    return iter(lambda: list(islice(suffixes, size)), [])


def _sort_and_deduplicate(suffixes: list[Suffix]) -> tuple[list[Suffix], list[Span]]:
    """Return the sorted distinct suffixes and the spans of duplicates, which repeat in full."""
    suffixes.sort()
    distinct, duplicates = suffixes[:1], set()
    for previous, suffix in zip(suffixes, islice(suffixes, 1, None)):
        if suffix[0] == previous[0] and suffix[1] == previous[1]:
            duplicates.update((previous, suffix))
        else:
            distinct.append(suffix)
    return distinct, _merge_overlapping_spans(map(extent, duplicates))


def _merge_overlapping_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans so that fewer rows are shuffled."""
    merged: list[Span] = []
    for key, start, end in sorted(spans):
        if merged and merged[-1][0] == key and merged[-1][2] >= start:
            _, start, previous_end = merged.pop()
            end = max(end, previous_end)
        merged.append((key, start, end))
    return merged


def _merge_packed_runs(rows: pa.Table) -> Iterator[LcpSuffix]:
    return merge_runs([unpack_run(run.as_py()) for run in rows["run"].drop_null()])


def _merge_range(rows: pa.Table, windows: SlidingWindows) -> pa.Table:
    repeats = _to_record_batch(
        _merge_overlapping_spans(windows.repeats(_merge_packed_runs(rows))),
        _SPAN_SCHEMA,
    )
    resolved = rows.select(_SPAN_SCHEMA.names).drop_null().cast(_SPAN_SCHEMA)
    return pa.Table.from_batches([repeats, *resolved.to_batches()])


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _merge_sorted_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array."""

    def merge(max_ends: Column) -> Column:
        starts = F.filter(
            spans.start, lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(F.get(spans, i + 1).start > end, F.lit(True)),
        )
        return F.zip_with(
            starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        )

    return bind(prefix_scan(spans.end, F.greatest), merge)


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1).end, F.lit(0))
        end = F.coalesce(F.get(spans, index).start, F.length(text))
        # `array_join` only accepts strings; the casts leave the bytes unchanged.
        return F.substring(text, start + 1, end - start).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), ""
    ).cast("binary")

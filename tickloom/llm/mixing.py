"""Mix sources to target weights using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's documents are shuffled and split into fixed-size blocks. For a source of weight w,
block j is released at slot floor(j / w) and due by slot ceil((j + 1) / w). Each slot is assigned to
the released block with the earliest deadline, so every source always deviates from its target share
by less than one block. Sorting by deadline alone would let a high-weight source exceed that bound.

Weights are integers (`parts`), so the schedule repeats with a period equal to their sum. One period
is precomputed as a lookup table of arbitrary length, from which every document's slot is derived.

A document that crosses a block boundary is split into pieces, each assigned its block's slot. The
one-block bound applies to these pieces. Only keys and sizes are scheduled; text is joined last.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import pack_rows_with_key, row_key, text_or_empty
from tickloom.llm.deadlines import earliest_deadline_first
from tickloom.operators.lookup import lookup_join
from tickloom.quality.keys import repeated_keys
from tickloom.sources.scratch import materialize

BLOCK_CHARS = 8192
_RANGES_PER_PARTITION = 8
_SLOTS_PER_ROW = 4096


@dataclass(frozen=True)
class Weights:
    """Manually specified source weights, as non-negative integers."""

    parts: Mapping[str, int]
    others: int = 0
    """Weight shared by all unlisted sources, including the null source."""

    def __post_init__(self) -> None:
        if not all(
            isinstance(n, int) and n >= 0 for n in (*self.parts.values(), self.others)
        ):
            raise ValueError("Weights must be whole parts")


def compute_damped_weights(
    docs: DataFrame, exponent: float = 0.5, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Compute weights proportional to source size, damping sources larger than the mean.

    A source k times the mean size (k > 1) has a target of k ** exponent times the mean. For every
    `source`, including null, `parts` is the target size in blocks, rounded up. No source is thus
    exhausted before all reach their targets, and sources up to the mean size are included in full.
    """
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(_doc_length()).alias("size")), "source-sizes"
    )
    mean = sizes.agg(F.avg("size")).first()[0] or 1.0
    target = F.least(F.col("size"), mean * F.pow(F.col("size") / mean, exponent))
    return sizes.select("source", F.ceil(target / block_chars).alias("parts"))


def schedule_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `weight`, first-block timing and `pieces`.

    The timing columns are `block`, `release`, `deadline`, `slot` and `in_mix`. The mix ends at the
    first slot whose source is exhausted. `pieces` lists the `slot` and the `start` and `end`
    character offsets of each piece before that cutoff, so a source's last included document may be
    truncated and later ones have no pieces.

    A weights DataFrame has one row per `source` with integer `parts`; missing sources have zero
    weight. Sources and parts are unbounded, and the cost grows with the sum of the parts. A source
    with zero weight gets no slots. A weighted source with no documents leaves its slots empty.

    Null or empty text counts as one character, and long text spans as many blocks as needed. Ids
    may be null. Duplicate rows are scheduled consecutively. Deadline ties are broken by source
    name. Other columns are ignored, and empty input yields no rows.
    """
    pieces = _schedule_pieces(
        docs.select("doc_id", "source", "text"), weights, block_chars, seed
    )
    included_pieces = F.collect_list(
        F.when(F.col("in_mix"), F.struct("slot", "start", "end"))
    )
    schedule = pieces.groupBy("lane", "offset", "doc_id", "source", "weight").agg(
        *(F.min(name).alias(name) for name in ("block", "release", "deadline", "slot")),
        F.max("in_mix").alias("in_mix"),
        F.sort_array(included_pieces).alias("pieces"),
    )
    return schedule.drop("lane", "offset")


def mix_pieces(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Return the pieces from `schedule_sources` with their `text`, ordered by `slot` and `place`.

    `place` is the piece's offset within its block. After any slot, every source is less than one
    block from its target share; only its final block may be partial. Sort by these two columns to
    restore the order after reading the rows back from storage.
    """
    docs = docs.select("doc_id", "source", "text")
    block_offset = ((F.col("offset") + F.col("start")) % block_chars).alias("place")
    spans = (
        _schedule_pieces(docs, weights, block_chars, seed)
        .where("in_mix")
        .groupBy("key", "offset")
    )
    spans = spans.agg(
        F.collect_list(F.struct("slot", block_offset, "start", "end")).alias("cuts")
    )
    pieces = _join_source_rows(docs, spans).select("row.*", F.inline("cuts"))
    text = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")).alias(
        "text"
    )
    pieces = pieces.select("slot", "place", "doc_id", "source", "start", "end", text)
    return pieces.orderBy("slot", "place")


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Return the complete documents in the mix, with all columns, ordered by their first piece.

    Documents are not split, so a source may additionally run ahead of its schedule by up to one
    document length. After the rows are written, `corpus.with_positions` numbers them in this order.
    """
    first_pieces = _schedule_pieces(docs, weights, block_chars, seed).where(
        "in_mix AND start = 0"
    )
    rows = _join_source_rows(docs, first_pieces.select("key", "slot", "offset"))
    return rows.orderBy("slot", "offset").select("row.*")


def _doc_length() -> Column:
    return F.greatest(F.length(text_or_empty()), F.lit(1)).cast("long")


def _other_columns(docs: DataFrame) -> list[str]:
    return [f"`{name}`" for name in docs.columns if name not in ("doc_id", "text")]


def _join_source_rows(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join each scheduled `key` to its `row`, deduplicating rows first to avoid join fan-out."""
    rows = pack_rows_with_key(docs, *_other_columns(docs))
    schedule = materialize(schedule, "placed")
    duplicate_keys = materialize(
        repeated_keys(rows, ["key"]).select("key"), "repeated-rows"
    )
    if not duplicate_keys.isEmpty():
        deduplicated = lookup_join(
            rows, duplicate_keys, ["key"], "left_semi"
        ).dropDuplicates(["key"])
        rows = lookup_join(rows, duplicate_keys, ["key"], "left_anti").unionByName(
            deduplicated
        )
    return lookup_join(rows, schedule, ["key"], "inner")


def _schedule_pieces(
    docs: DataFrame, weights: Weights | DataFrame, block_chars: int, seed: int
) -> DataFrame:
    """Return each piece's `start`, `end` and timing, with its row's `key`, `lane` and `offset`.

    A lane is the queue of documents for one weight entry; `offset` is relative to the lane.
    """
    if block_chars < 1:
        raise ValueError("A block must hold at least one character")
    spark = docs.sparkSession
    lane, lanes = _assign_lanes(spark, weights)
    period = _period(lanes)
    lanes = lanes.where("parts > 0").withColumn("parts", F.col("parts").cast("long"))
    rows = docs.select(
        row_key(*_other_columns(docs)).alias("key"),
        "doc_id",
        "source",
        lane.alias("lane"),
        _doc_length().alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"),
    )
    # Documents are ordered by hash. Its leading bits split sources into even ranges, avoiding skew.
    target_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows = materialize(rows, "sizes")
    rows = rows.withColumn(
        "range", F.shiftright("draw", 64 - target_ranges.bit_length())
    )

    sizes = materialize(
        rows.groupBy("lane", "range").agg(F.sum("size").alias("size")), "ranges"
    )
    range_offsets = sizes.select(
        "lane", "range", _exclusive_cumulative_size(["lane"], "range").alias("base")
    )
    range_offsets = range_offsets.join(lanes, "lane", "left")
    rows = rows.withColumn(
        "within", _exclusive_cumulative_size(["lane", "range"], "draw", "key")
    )
    rows = lookup_join(
        rows, materialize(range_offsets, "range-starts"), ["lane", "range"]
    )
    rows = rows.withColumn("offset", F.col("base") + F.col("within"))

    schedule = materialize(_build_period_schedule(lanes, period), "turns")
    block_size = F.lit(block_chars)
    offset = F.col("offset")
    size = F.col("size")
    first_empty_blocks = sizes.groupBy("lane").agg(
        _int_divide(F.sum(size) + block_size - 1, block_size).alias("block")
    )
    cutoff_slot = (
        _add_block_timing(first_empty_blocks.join(lanes, "lane"), schedule, period)
        .agg(F.min("slot"))
        .first()[0]
    )

    blocks = F.sequence(
        _int_divide(offset, block_size), _int_divide(offset + size - 1, block_size)
    )
    start = F.col("block") * block_size - offset
    piece_columns = {
        "start": F.greatest(start, F.lit(0)),
        "end": F.least(start + block_size, size),
        "in_mix": F.coalesce(F.col("slot") < (cutoff_slot or 0), F.lit(False)),
    }
    return _add_block_timing(
        rows.withColumn("block", F.explode(blocks)), schedule, period
    ).withColumns(piece_columns)


def _assign_lanes(
    spark: SparkSession, weights: Weights | DataFrame
) -> tuple[Column, DataFrame]:
    """Return the lane expression and a `lane`, `parts` table. Lanes sort by name, nulls last."""

    def to_lane_key(name: Column) -> Column:
        return F.coalesce(F.concat(F.lit("0"), name), F.lit("1"))

    source = F.col("source")
    if isinstance(weights, Weights):
        source = F.when(source.isin(list(weights.parts)), source)
        source_parts = [*weights.parts.items(), (None, weights.others)]
        rows = [{"source": name, "parts": parts} for name, parts in source_parts]
        weights_array = _array_literal(rows, "struct<source: string, parts: long>")
        weights = spark.range(1).select(F.inline(weights_array))
    return to_lane_key(source), weights.select(
        to_lane_key(F.col("source")).alias("lane"), "parts"
    )


def _period(lanes: DataFrame) -> int:
    parts = F.col("parts")
    n_valid_lanes = F.count_distinct(
        F.when((parts >= 0) & (parts % 1 == 0), F.col("lane"))
    )
    period, is_valid = lanes.agg(F.sum(parts), n_valid_lanes == F.count("*")).first()
    if not is_valid:
        raise ValueError("Weights must be whole parts, given once for each source")
    return int(period or 0)


def _exclusive_cumulative_size(partition_by: list[str], *order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _add_block_timing(rows: DataFrame, schedule: DataFrame, period: int) -> DataFrame:
    """Add `weight`, `release`, `deadline` and `slot`, derived from `block`, `lane` and `parts`."""
    block, parts = F.col("block"), F.col("parts")
    rows = lookup_join(
        rows.withColumn("turn", block % parts), schedule, ["lane", "turn"]
    )
    timing = {
        "weight": F.coalesce(parts / max(period, 1), F.lit(0.0)),
        **_window(block, parts, period),
        "slot": _int_divide(block, parts) * period + F.col("slot"),
    }
    return rows.withColumns(timing)


def _build_period_schedule(lanes: DataFrame, period: int) -> DataFrame:
    """Assign a `slot` to each `turn` in one period. Each `lane` has `parts` turns."""
    first, last = F.col("first"), F.col("parts") - 1
    # Explode in two stages so that no single task generates all the turns of a high-weight source.
    starts = lanes.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last, F.lit(_SLOTS_PER_ROW)))
    )
    turn = F.explode(F.sequence(first, F.least(first + _SLOTS_PER_ROW - 1, last)))
    turns = starts.repartition(lanes.sparkSession.sparkContext.defaultParallelism)
    turns = turns.select("lane", "parts", turn.alias("turn"))
    turns = turns.withColumns(_window(F.col("turn"), F.col("parts"), period))
    return earliest_deadline_first(turns, period, "lane").select("lane", "turn", "slot")


def _window(block: Column, parts: Column, period: int) -> dict[str, Column]:
    # Cast to decimal because block * period can overflow 64 bits on a large corpus.
    start = block.cast("decimal(38, 0)") * period
    return {
        "release": _int_divide(start, parts),
        "deadline": _int_divide(start + period + parts - 1, parts),
    }


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _array_literal(values: list, item_type: str) -> Column:
    """Build an array from one JSON literal, which plans much faster than one literal per item."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{item_type}>")

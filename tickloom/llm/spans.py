"""Text spans as arrays of `kind`, `start` and `end`, with end-exclusive code point offsets."""

from __future__ import annotations

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.arrays import bind, prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# Extracts the substring between a start and an end code point offset.
TextSlicer = Callable[[Column, Column], Column]


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def find_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping regex matches, filtered by `predicate`."""

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def to_span(match: Column, end: Column) -> Column:
            offsets = (end - F.length(match)).alias("start"), end.alias("end")
            return F.when(
                predicate(match), F.struct(F.lit(kind).alias("kind"), *offsets)
            )

        spans = F.array_compact(
            F.zip_with(matches, prefix_scan(deltas, operator.add), to_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(empty_spans())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def with_text_slicer(text: Column, body: Callable[[TextSlicer], Column]) -> Column:
    """Call `body` with a random-access text slicer, avoiding the linear scan of `substring`."""

    def apply_body(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            offset = F.greatest(start, F.lit(0))
            encoded = F.substring(
                utf32, 4 * offset + 1, 4 * F.greatest(end - offset, F.lit(0))
            )
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), encoded), "UTF-32")

        return body(slice_text)

    return bind(F.encode(F.make_valid_utf8(text), "UTF-32"), apply_body)


def replace_spans(
    text: Column, spans: Column, mask: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with `mask(kind, length)`. Overlaps are assigned to the earlier span."""
    sort_keys = F.transform(
        spans,
        lambda s: F.struct(
            s.start.alias("start"), (-s.end).alias("back"), s.kind.alias("kind")
        ),
    )

    def assemble(ordered: Column, max_ends: Column, slicer: TextSlicer) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            length = max_ends[index] - F.greatest(span.start, prev_end)
            return F.when(
                length > 0,
                F.concat(slicer(prev_end, span.start), mask(span.kind, length)),
            )

        tail = slicer(F.array_max(max_ends), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, render_segment), ""), tail)

    def replace(ordered: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(ordered, lambda span: -span.back), F.greatest
        )
        return bind(
            max_ends,
            lambda ends: with_text_slicer(
                text, lambda slicer: assemble(ordered, ends, slicer)
            ),
        )

    return F.when(F.size(spans) > 0, bind(F.sort_array(sort_keys), replace)).otherwise(
        text
    )

"""PII detection by bootstrapping context patterns (based on Agichtein and Gravano, 2000).

Detector matches are the seeds. Any other token containing a digit or an at sign is a candidate.
The tokens around each mention form its patterns, and patterns and values form a bipartite graph.
Each iteration scores a pattern from the confidence of the values in its slot, then scores a value
from its best pattern. Newly discovered values support further patterns in the next iteration.

Two safeguards limit false positives. Every occurrence of a pattern in the corpus is counted, so a
common word, whose slot mostly holds plain words, is never trusted. Confidence also applies per
mention: it propagates to other mentions only if the value is too distinctive and rare to recur by
chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import pack_rows_with_key, row_key
from tickloom.llm.pii_detectors import (
    UNSEPARATED_CARD_DETECTOR,
    Detector,
    detect_spans,
    may_hold_identifier,
)
from tickloom.llm.spans import TextSlicer, empty_spans, replace_spans, with_text_slicer
from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize

DISCOVERED_KIND = "id"
_CONTEXT_CHARS = 48
# Masks already detected spans while the remaining text is scanned. Matches no pattern.
_MASK_CHAR = "\x00"
# An alphanumeric token, possibly joined by separators; a masked span; or any other single symbol.
_CONTEXT_TOKEN = r"[\p{L}\p{N}]++(?:[._@/+-][\p{L}\p{N}]++)*+|\x00++|\S"
_PLAIN_WORD = r"\A\p{L}[^\p{N}@]*+\z"
# A year, count, price or date: at most three short groups of digits.
_ORDINARY_NUMBER = r"\A[0-9]{1,4}+(?:[./-][0-9]{1,4}+){0,2}\z"
# Values with at least six characters including a letter, or nine digits, rarely recur by chance.
_DISTINCTIVE_VALUE = r"\A(?:(?=.{6})\P{L}*+\p{L}|(?:\P{N}*+\p{N}){9})"
# Marks a pattern's slot. It cannot collide with a token, as no token consists of two symbols.
_PLACEHOLDER = "<>"
# The number of tokens (before, after) a mention in each of its patterns.
_PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
_MAX_CONTEXT_TOKENS = max(map(sum, _PATTERN_SHAPES))


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds and limits for pattern bootstrapping."""

    min_support: int = 5
    """Minimum number of distinct trusted values in a pattern's slot."""
    min_confidence: float = 0.7
    """Minimum trusted fraction of both a pattern's occurrences and its distinct values."""
    unknown_weight: float = 0.1
    """Penalty weight of a rare unknown code in a slot. Words and ordinary numbers have weight 1."""
    min_share: float = 0.1
    """Minimum fraction of a value's mentions a pattern must match to propagate to the others."""
    iterations: int = 3
    """Maximum pattern hops from a seed to a discovered value. Higher values risk semantic drift."""


def find_pii(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, detector `base_spans` and `added_spans`.

    `added_spans` is sorted by kind and start. It holds the discovered identifiers (kind `id`) and
    numbers the detectors initially missed because of an adjacent number. `known` can supply extra
    seeds in a `value` column, matched case-insensitively.

    Texts are scanned in full, regardless of length. A pattern has up to three tokens, taken from
    the 48 characters on either side of a mention. Null and empty texts have no spans. IDs may be
    null or duplicated. Duplicate rows get the same spans but do not increase confidence. The
    confidence threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    keyed_df = docs.select("doc_id", row_key().alias("key"))
    keyed_df = lookup_join(keyed_df, _find_pii_spans(docs, known, settings), ["key"])
    span_cols = (
        F.coalesce(name, empty_spans()).alias(name)
        for name in ("base_spans", "added_spans")
    )
    return keyed_df.select("doc_id", *span_cols)


def mask_pii(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each PII span with its kind, such as `[EMAIL]`, preserving all rows and columns.

    Texts without PII, including nulls, are unchanged. If present, `n_chars` is recomputed for
    masked texts.
    """
    spans = F.concat("base_spans", "added_spans").alias("spans")
    spans_df = _find_pii_spans(docs, known, settings).select("key", spans)
    joined_df = lookup_join(pack_rows_with_key(docs), spans_df, ["key"])
    masked_text = replace_spans(
        F.col("row.text"),
        F.col("spans"),
        lambda kind, _: F.format_string("[%s]", F.upper(kind)),
    )
    row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(
            F.length("masked")
        )
        row = row.withField("n_chars", length)
    return (
        joined_df.withColumn("masked", masked_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_pii_spans(
    docs: DataFrame, known: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """Return one row of spans per `key`, omitting rows without PII."""
    scanned_df = materialize(_scan(docs).dropDuplicates(["key"]), "mentions")
    mentions = scanned_df.select("key", F.inline("mentions"))
    is_candidate = F.col("span.kind") == DISCOVERED_KIND
    seeds = mentions.where(~is_candidate).select("value")
    if known is not None:
        seeds = seeds.union(known.select(F.lower("value")).dropna())
    seeds = materialize(seeds.distinct().withColumn("confidence", F.lit(1.0)), "seeds")
    edges = materialize(_build_pattern_value_graph(mentions, settings), "pattern-graph")
    # Plain words can only lower confidence, so count them only for patterns that pass without them.
    patterns, trusted_values = _bootstrap(edges, seeds, settings)
    if not patterns.isEmpty():
        plain_word_counts = materialize(
            _count_plain_word_matches(docs, patterns), "plain-uses"
        )
        edges = edges.unionByName(plain_word_counts, allowMissingColumns=True)
        patterns, trusted_values = _bootstrap(edges, seeds, settings)

    candidates = mentions.where(is_candidate)
    candidate_patterns = candidates.select(
        "key", "span", F.explode(_context_patterns()).alias("pattern")
    )
    pattern_matches = lookup_join(
        candidate_patterns, patterns, ["pattern"], "left_semi"
    ).select("key", "span")
    value_matches = lookup_join(
        candidates, trusted_values, ["value"], "left_semi"
    ).select("key", "span")
    discovered_df = (
        pattern_matches.union(value_matches)
        .groupBy("key")
        .agg(F.collect_set("span").alias("discovered"))
    )
    added_spans = F.sort_array(
        F.concat("hidden", F.coalesce("discovered", empty_spans()))
    )
    spans_df = scanned_df.join(discovered_df, "key", "left").withColumn(
        "added_spans", added_spans
    )
    spans_df = spans_df.where(F.size("base_spans") + F.size("added_spans") > 0)
    return materialize(
        spans_df.select("key", "base_spans", "added_spans"), "personal-data"
    )


def _build_pattern_value_graph(
    mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return one edge per (`pattern`, `value`) pair, with its occurrence count in `uses`.

    `is_code` flags values that are plausible identifiers. `vouches` flags edges where the pattern's
    confidence can propagate to all other mentions of the value.
    """
    # Append a null pattern to get each value's total mention count from the same aggregation.
    pattern_col = F.explode(F.array_append(_context_patterns(), F.lit(None))).alias(
        "pattern"
    )
    pair_counts = mentions.select("value", pattern_col).groupBy("value", "pattern")
    pair_counts = materialize(pair_counts.agg(F.count("*").alias("uses")), "uses")
    frequent_values = pair_counts.where(
        F.col("pattern").isNull() & (F.col("uses") * settings.min_share > 1)
    )
    frequent_values = frequent_values.select("value", F.col("uses").alias("mentions"))
    edges = lookup_join(
        pair_counts.dropna(subset="pattern"), frequent_values, ["value"]
    )
    is_rare = F.col("uses") >= settings.min_share * F.zeroifnull("mentions")
    is_code = (is_rare & ~F.col("value").rlike(_ORDINARY_NUMBER)).alias("is_code")
    can_propagate = (is_rare & F.col("value").rlike(_DISTINCTIVE_VALUE)).alias(
        "vouches"
    )
    return edges.select("pattern", "value", "uses", is_code, can_propagate)


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the values trusted in any context, including the seeds.

    An edge with a null value represents the plain words in its pattern's slot.
    """
    positive_score = F.zeroifnull("confidence")
    negative_score = (1 - positive_score) * F.when(
        F.col("is_code"), settings.unknown_weight
    ).otherwise(1.0)

    def weighted_confidence(weight: Column) -> Column:
        # Smooth with one negative pseudocount so that rare patterns cannot reach full confidence.
        return F.sum(weight * positive_score) / (
            F.sum(weight * (positive_score + negative_score)) + 1
        )

    scores = map(
        weighted_confidence, (F.col("uses"), F.col("value").isNotNull().cast("int"))
    )
    confidence = F.round(F.least(*scores), 9).alias("confidence")
    patterns = edges.select("pattern").limit(0)
    trusted_values = seeds
    total = 0.0
    for _ in range(settings.iterations):
        patterns = lookup_join(edges, trusted_values, ["value"]).groupBy("pattern")
        patterns = patterns.agg(F.count("confidence").alias("support"), confidence)
        patterns = patterns.where(F.col("support") >= settings.min_support).drop(
            "support"
        )
        patterns = patterns.where(F.col("confidence") >= settings.min_confidence)
        patterns = materialize(patterns, "patterns")
        # Confidences never decrease, so an unchanged total means the scores have converged.
        previous_total = total
        total = patterns.agg(F.round(F.sum("confidence"), 6)).first()[0] or 0.0
        if total == previous_total:
            break
        propagated_df = lookup_join(
            edges.where("vouches"), patterns, ["pattern"], "inner"
        )
        trusted_values = (
            propagated_df.select("value", "confidence").union(seeds).groupBy("value")
        )
        trusted_values = materialize(
            trusted_values.agg(F.max("confidence").alias("confidence")), "trusted"
        )
    return patterns, trusted_values


def _count_plain_word_matches(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the corpus-wide occurrences (`uses`) of each `pattern` with a plain word in its slot.

    Tokens are joined on each pattern's first word, so neighbouring tokens are compared only when
    that join key matches.
    """
    tokens = docs.select(_tokenize(F.col("text")).alias("tokens"))
    # Unlike posexplode, posexplode_outer does not make Spark add a filter that retokenizes each text.
    tokens = tokens.select("tokens", F.posexplode_outer("tokens").alias("at", "word"))
    context = (
        F.get("tokens", F.col("at") + offset)
        for offset in range(-_MAX_CONTEXT_TOKENS, _MAX_CONTEXT_TOKENS + 1)
    )
    tokens = tokens.select("word", F.array(*context).alias("around"))

    pattern_parts = patterns.select("pattern", F.split("pattern", " ").alias("parts"))
    pattern_parts = pattern_parts.withColumn(
        "word", F.filter("parts", lambda part: part.rlike(r"\p{L}"))[0]
    )
    start = _MAX_CONTEXT_TOKENS + 1 - F.array_position("parts", F.col("word"))
    positions = {
        "start": start,
        "slot": start + F.array_position("parts", _PLACEHOLDER) - 1,
    }
    pattern_parts = pattern_parts.withColumns(
        {name: pos.cast("int") for name, pos in positions.items()}
    )

    def matches_at(pos: int) -> Column:
        part = F.coalesce(F.get("parts", pos), F.lit(_PLACEHOLDER))
        return (part == _PLACEHOLDER) | (part == F.get("around", F.col("start") + pos))

    join_condition = reduce(and_, map(matches_at, range(_MAX_CONTEXT_TOKENS + 1)))
    join_condition &= F.get("around", "slot").rlike(_PLAIN_WORD)
    matches = lookup_join(tokens, pattern_parts, ["word"], "inner", join_condition)
    return matches.groupBy("pattern").agg(F.count("*").alias("uses"))


def _scan(docs: DataFrame) -> DataFrame:
    """Extract each text's detected spans, and its seed and candidate mentions with their context."""
    text = F.col("text")

    def mask_spans(spans_col: str) -> Column:
        return replace_spans(
            text,
            F.col(spans_col),
            lambda _, length: F.repeat(F.lit(_MASK_CHAR), length),
        )

    def extract_mentions(slice_value: TextSlicer, slice_context: TextSlicer) -> Column:
        def build_mention(span: Column) -> Column:
            left_context = slice_context(span.start - _CONTEXT_CHARS, span.start)
            return F.struct(
                span.alias("span"),
                F.lower(slice_value(span.start, span.end)).alias("value"),
                _context_tokens(left_context, backwards=True).alias("before"),
                _context_tokens(
                    slice_context(span.end, span.end + _CONTEXT_CHARS)
                ).alias("after"),
            )

        return F.transform(
            F.concat("seeds", detect_spans(F.col("rest"), [_CANDIDATE_DETECTOR])),
            build_mention,
        )

    mentions = with_text_slicer(
        text,
        lambda slicer: with_text_slicer(
            F.col("rest"), partial(extract_mentions, slicer)
        ),
    )
    # The regexes merge adjacent numbers, so mask the detected spans and rescan the remaining text.
    return (
        docs.where(may_hold_identifier(text))
        .select(row_key().alias("key"), text, detect_spans(text).alias("base_spans"))
        .withColumn("beside", mask_spans("base_spans"))
        .withColumn(
            "plain",
            F.concat(
                "base_spans", detect_spans(F.col("beside"), [UNSEPARATED_CARD_DETECTOR])
            ),
        )
        .withColumn("between", mask_spans("plain"))
        .withColumn("seeds", F.concat("plain", detect_spans(F.col("between"))))
        .withColumn("rest", mask_spans("seeds"))
        .select(
            "key",
            "base_spans",
            F.slice("seeds", F.size("base_spans") + 1, F.size("seeds")).alias("hidden"),
            mentions.alias("mentions"),
        )
    )


# The lookarounds skip plain words, which make up nearly all tokens, without producing a match.
_CANDIDATE_DETECTOR = Detector(
    DISCOVERED_KIND,
    r"(?<![\p{L}\p{N}])(?<![\p{L}\p{N}][._@/+-])(?=(?:\p{L}++[._/+-]?+)*+[\p{N}@])"
    r"[\p{L}\p{N}]++(?:[._@/+-][\p{L}\p{N}]++)*+",
    may_hold_identifier,
)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_CONTEXT_TOKEN), 0)


def _context_tokens(context: Column, backwards: bool = False) -> Column:
    """Return the context tokens available to a pattern, nearest to the mention first."""
    tokens = _tokenize(context)
    return F.slice(F.reverse(tokens) if backwards else tokens, 1, _MAX_CONTEXT_TOKENS)


def _context_patterns() -> Column:
    """Build a mention's patterns, such as `account no <>`, from its `before` and `after` tokens.

    A pattern must contain a letter and no detected span, since punctuation and other PII carry no
    signal.
    """

    def build_pattern(n_before: int, n_after: int) -> Column:
        sides = F.reverse(F.slice("before", 1, n_before)), F.slice("after", 1, n_after)
        has_enough_tokens = (F.size("before") >= n_before) & (
            F.size("after") >= n_after
        )
        return F.when(
            has_enough_tokens, F.concat_ws(" ", sides[0], F.lit(_PLACEHOLDER), sides[1])
        )

    patterns = F.array(*(build_pattern(*shape) for shape in _PATTERN_SHAPES))
    return F.filter(
        patterns,
        lambda pattern: pattern.rlike(r"\p{L}") & ~pattern.contains(_MASK_CHAR),
    )

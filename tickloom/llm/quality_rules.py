"""Quality rules with adaptive thresholds per language and source.

Texts are scanned once to build a narrow table of counts. Each signal gets a quantile sketch per
language and source, and a document is rejected if a signal lies far outside its group's quartiles.
Unlike a fixed percentile cutoff, these interquartile range (IQR) thresholds reject nothing from a
group without outliers.

Each group's sketch is merged with its language's sketch as a prior, weighted as a fixed number of
documents. Each language's sketch is merged with the corpus sketch in the same way. Small groups
therefore shrink towards the prior, and a group's own data dominates its thresholds as it grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import quantile_sketch
from tickloom.llm.arrays import bind, filter_duplicates
from tickloom.llm.corpus import pack_rows_with_key, row_key, text_or_empty, words
from tickloom.operators.lookup import lookup_join
from tickloom.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
PRIOR_DOCUMENTS = 50
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 31
_GROUP_COLUMNS = ("lang", "source")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """Limits the ratio of two counts to at most `reach` IQRs beyond the quartiles."""

    name: str
    count: str
    per: str
    min_spread: float
    """Lower bound on the IQR, so that a low-variance group does not reject minor deviations."""
    two_sided: bool = False
    reach: float = 3.0

    @property
    def signal(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", min_spread=0.3, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", min_spread=0.03),
    QualityRule("capitals", "n_capitals", "word_chars", min_spread=0.05),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.12),
    QualityRule("repeated_words", "n_repeat_words", "n_words", min_spread=0.14),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    prior_documents: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, counts, `base_failed`, `kept` and `failed_rules` (rule names).

    A text fails the base rule if it has fewer than 50 words (including null and empty texts), or if
    more than half of its words are in repeated trigrams. These texts are excluded when computing
    thresholds. A null language or source forms its own group. Duplicate rows and rows with a null
    ID are each counted and evaluated. Thresholds are inclusive. Texts are processed in full,
    regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    evaluated_df = _apply_quality_rules(docs, rules, prior_documents)
    return evaluated_df.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    prior_documents: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    rejected_keys = (
        _apply_quality_rules(docs, rules, prior_documents)
        .where("NOT kept")
        .select("key")
        .distinct()
    )
    rejected_keys = materialize(rejected_keys, "rejected")
    return lookup_join(
        pack_rows_with_key(docs, *_GROUP_COLUMNS), rejected_keys, ["key"], "left_anti"
    ).select("row.*")


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's key, ID, group columns and counts, and whether it fails the base rule."""
    text = text_or_empty()
    tokenized_df = docs.select(
        row_key(*_GROUP_COLUMNS).alias("key"),
        "doc_id",
        *_GROUP_COLUMNS,
        text.alias("text"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind(F.col("words"), _count_repeated_words),
    }
    metrics_df = tokenized_df.select(
        "key",
        "doc_id",
        *_GROUP_COLUMNS,
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a sketch per language, source and rule. Sketches from separate runs can be unioned."""
    signals = F.create_map(
        *(expr for rule in rules for expr in (F.lit(rule.name), rule.signal))
    )
    values_df = metrics_df.where(~F.col("base_failed")).select(
        *_GROUP_COLUMNS, F.explode(signals).alias("rule", "value")
    )
    return quantile_sketch.sketch(values_df, [*_GROUP_COLUMNS, "rule"], F.col("value"))


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    prior_documents: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Compute each rule's lower and upper `limits` per `scope` (a language and source pair).

    `sketches` is read several times, so it should be materialized.
    """
    group_cols = ["scope", "rule"]
    smoothed = quantile_sketch.merge_sketches(
        sketches.withColumn("scope", _scope_key(0)), group_cols
    )
    for depth in range(1, len(_GROUP_COLUMNS) + 1):
        prior = quantile_sketch.compress_sketches(smoothed, group_cols, prior_documents)
        observed = sketches.withColumns(
            {"scope": _scope_key(depth), "wider": _scope_key(depth - 1)}
        )
        child_scopes = observed.select("wider", *group_cols).distinct()
        inherited = child_scopes.join(
            prior.withColumnRenamed("scope", "wider"), ["wider", "rule"]
        )
        smoothed = quantile_sketch.merge_sketches(
            observed.unionByName(inherited, allowMissingColumns=True), group_cols
        )
    quartiles = quantile_sketch.estimate_quantiles(
        smoothed, group_cols, {"q1": 0.25, "q3": 0.75}
    )

    def compute_bounds(rule: QualityRule) -> Column:
        margin = rule.reach * F.greatest(
            F.col("q3") - F.col("q1"), F.lit(rule.min_spread)
        )
        low = F.col("q1") - margin if rule.two_sided else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (F.col("q3") + margin).alias("high"))
        return F.max(F.when(F.col("rule") == rule.name, bounds)).alias(rule.name)

    return quartiles.groupBy("scope").agg(
        F.struct(*map(compute_bounds, rules)).alias("limits")
    )


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule], prior_documents: int
) -> DataFrame:
    metrics_df = materialize(compute_quality_metrics(docs), "quality-counts")
    sketches = materialize(sketch_signals(metrics_df, rules), "quality-sketches")
    thresholds = materialize(
        compute_thresholds(sketches, rules, prior_documents), "fences"
    )
    metrics_df = lookup_join(
        metrics_df.withColumn("scope", _scope_key(len(_GROUP_COLUMNS))),
        thresholds,
        ["scope"],
    )
    limits = F.col("limits")
    failures = (
        F.when(
            ~rule.signal.between(limits[rule.name].low, limits[rule.name].high),
            rule.name,
        )
        for rule in rules
    )
    metrics_df = metrics_df.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    )
    return metrics_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _scope_key(depth: int) -> Column:
    return F.array(*_GROUP_COLUMNS[:depth]).cast("array<string>")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into a long, with its hash in the high bits and its position in the low
    bits, because longs sort much faster than n-grams. Only n-grams with duplicate hashes are then
    compared in full.
    """

    def ngram_at(pos: Column) -> list[Column]:
        return [tokens[pos + offset] for offset in range(_WINDOW_WORDS)]

    def resolve_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("words"), pos.alias("at")
        )

    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - _WINDOW_WORDS + 1, F.lit(0))
    )
    packed_keys = F.transform(
        start_tokens,
        lambda _, pos: F.shiftleft(F.xxhash64(*ngram_at(pos)), _POSITION_BITS) + pos,
    )
    candidates = filter_duplicates(
        packed_keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    duplicates = filter_duplicates(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram.words
    )
    positions = F.transform(
        duplicates.at, lambda pos: F.sequence(pos, pos + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))

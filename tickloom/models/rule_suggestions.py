"""Suggest conversion rules for currency pairs that have prices but no rule.

Each pair has two features. `scale` is the log ratio of its price magnitude to its spot rate: near
zero for outright prices, and near the log of the conversion factor plus a common offset for forward
points. `straying` measures how far individual prices deviate from the spot rate, which separates
the two types even where `scale` does not. The feature distributions are fitted on pairs that have
a rule, and a Gaussian naive Bayes classifier then scores the known rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.functions.values import is_positive
from tickloom.fx.conversion import normalise_rules
from tickloom.fx.outcomes import find_unsupported_pairs
from tickloom.operators.series import keys_not_null, drop_null_keys
from tickloom.sources.scratch import materialize

# Lower bound on a feature's standard deviation, however few training pairs there are.
_MIN_SPREAD = 0.02
_FEATURES = ("scale", "straying")


@dataclass(frozen=True)
class RuleProfile:
    """A conversion rule and the normal distributions fitted to the features of its pairs."""

    convert_price: bool
    conversion_factor: float | None
    pairs: int
    means: list[float]
    spreads: list[float]

    def log_weight(self) -> Column:
        """Return the unnormalised log posterior: log prior plus the features' log likelihood."""
        return math.log(self.pairs) - sum(
            math.log(stddev) + 0.5 * ((F.col(feature) - mean) / stddev) ** 2
            for feature, mean, stddev in zip(_FEATURES, self.means, self.spreads)
        )


def suggest_rules(prices: DataFrame, rules: DataFrame, spots: DataFrame) -> DataFrame:
    """Suggest a `convert_price` and `conversion_factor` for each priced pair without a rule.

    `basis` is 'misspelt' if the pair is a misspelling of a known pair, whose rule is suggested;
    'learned' for a prediction, with its probability as `confidence`; or otherwise 'no_evidence'.
    """
    features = materialize(compute_pair_features(prices, spots), "traits")
    known_rules = normalise_rules(rules).select(
        F.col("ccy_pair").alias("probable_pair"),
        _proposal_struct(
            F.col("convert_price"), F.col("conversion_factor"), F.lit(None)
        ).alias("meant"),
    )
    basis = F.when(keys_not_null("meant"), "misspelt").when(
        keys_not_null("learned"), "learned"
    )
    return (
        find_unsupported_pairs(prices, rules, spots)
        .where(~F.col("has_rule"))
        .join(features, "ccy_pair", "left")
        .join(known_rules, "probable_pair", "left")
        .withColumn("learned", _predict_rule(fit_rule_model(features, rules)))
        .withColumn("proposal", F.coalesce("meant", "learned"))
        .withColumn("basis", basis.otherwise("no_evidence"))
        .select("ccy_pair", "price_count", "proposal.*", "basis", "probable_pair")
    )


def compute_pair_features(prices: DataFrame, spots: DataFrame) -> DataFrame:
    """Compute each pair's `scale` and `straying` as medians over days, robust to outlier days."""

    def group_by_day(ticks: DataFrame, value_col: str) -> GroupedData:
        valid_ticks = drop_null_keys(ticks, "ccy_pair", "ts").where(
            is_positive(F.abs(value_col))
        )
        log_ticks = valid_ticks.withColumn("size", F.log(F.abs(value_col)))
        return log_ticks.groupBy("ccy_pair", F.col("ts").cast("date").alias("day"))

    scatter = F.stddev_pop("size") + F.avg((F.col("price") < 0).cast("double"))
    daily_prices = group_by_day(prices, "price").agg(
        F.avg("size").alias("own"), scatter.alias("scatter")
    )
    daily_spots = group_by_day(spots, "spot_mid_rate").agg(F.avg("size").alias("spot"))
    scale = F.col("own") - F.col("spot")
    log_deviation = F.log(F.abs(scale) + F.col("scatter") + _MIN_SPREAD)
    by_pair = daily_prices.join(daily_spots, ["ccy_pair", "day"]).groupBy("ccy_pair")
    return by_pair.agg(
        F.median(scale).alias("scale"), F.median(log_deviation).alias("straying")
    )


def fit_rule_model(features: DataFrame, rules: DataFrame) -> list[RuleProfile]:
    """Fit one profile for outright pairs and one per order of magnitude of the factor."""
    convert_price = F.col("convert_price")
    factor = F.when(convert_price, F.col("conversion_factor"))
    training_df = features.join(rules, "ccy_pair").where(
        ~convert_price | is_positive("conversion_factor")
    )
    pooled_features = [F.col("scale") - F.zeroifnull(F.log(factor)), F.col("straying")]
    stddevs = [
        F.greatest(F.stddev_samp(feature), F.lit(_MIN_SPREAD))
        for feature in pooled_features
    ]
    pooled_stats = training_df.groupBy(convert_price).agg(
        F.array(*map(F.avg, pooled_features)).alias("means"),
        F.array(*stddevs).alias("spreads"),
    )
    rule_classes = training_df.groupBy(convert_price, F.round(F.log10(factor))).agg(
        F.mode(factor, deterministic=True).alias("factor"), F.count("*").alias("pairs")
    )
    means = F.array(
        F.col("means")[0] + F.zeroifnull(F.log("factor")), F.col("means")[1]
    )
    class_stats = rule_classes.join(pooled_stats, "convert_price")
    model = class_stats.select(convert_price, "factor", "pairs", means, "spreads")
    return [RuleProfile(*row) for row in model.collect()]


def _predict_rule(model: list[RuleProfile]) -> Column:
    log_weights = F.array(*(rule.log_weight() for rule in model)).cast("array<double>")
    max_weight = F.array_max(log_weights)
    best_index = F.array_position(log_weights, max_weight).cast("int") - 1
    confidence = 1 / F.aggregate(
        log_weights, F.lit(0.0), lambda acc, w: acc + F.exp(w - max_weight)
    )
    proposal = _proposal_struct(
        F.get(F.array(*(F.lit(rule.convert_price) for rule in model)), best_index),
        F.get(F.array(*(F.lit(rule.conversion_factor) for rule in model)), best_index),
        confidence,
    )
    return F.when(max_weight.isNotNull(), proposal)


def _proposal_struct(
    convert_price: Column, factor: Column, confidence: Column
) -> Column:
    return F.struct(
        convert_price.cast("boolean").alias("convert_price"),
        factor.cast("double").alias("conversion_factor"),
        confidence.cast("double").alias("confidence"),
    )

"""Sensitivity of the price conversion to spot selection and late-arriving spots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROSECOND, MINUTE, elapsed
from tickloom.functions.values import is_finite, nan_to_null
from tickloom.fx.conversion import (
    SPOT_TOLERANCE,
    attach_rules,
    attach_spots,
    outright_price,
)
from tickloom.operators.known_asof import known_asof_join
from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import drop_null_keys
from tickloom.operators.trailing import with_trailing_summary

SWEEP_TOLERANCES_MINUTES = (1, 5, 15, 60, 240, 1440)


def spot_ages(
    prices: DataFrame, spots: DataFrame, tolerance: timedelta | None = None
) -> DataFrame:
    """Return each price with its latest spot's time, rate and age, with no age limit by default."""
    matched = attach_spots(
        prices.select("price_id", "ccy_pair", "ts"), spots, tolerance, "spot_ts"
    )
    age = elapsed("spot_ts", "ts").alias("age_micros")
    return matched.select("price_id", "ccy_pair", "ts", "spot_ts", "spot_mid_rate", age)


def spot_age_quantiles(
    prices: DataFrame, spots: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute the p50, p90, p99 and maximum age of the matched spots for each pair.

    Percentiles use a mergeable sketch with a relative rank error of at most `1 / accuracy`.
    """
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "age_micros", [p / 100 for p in percentiles], accuracy
    )
    ages = drop_null_keys(spot_ages(prices, spots, SPOT_TOLERANCE), "age_micros")
    return ages.groupBy("ccy_pair").agg(
        F.count("*").alias("matched_count"),
        F.max("age_micros").alias("max_age_micros"),
        *(
            quantiles[index].alias(f"p{p}_micros")
            for index, p in enumerate(percentiles)
        ),
    )


def tolerance_sweep(
    prices: DataFrame,
    rules: DataFrame,
    spots: DataFrame,
    tolerances_minutes: Sequence[int] = SWEEP_TOLERANCES_MINUTES,
) -> DataFrame:
    """Count the prices that match a rate at each tolerance, per pair that requires conversion.

    A single as-of join at the largest tolerance provides all the counts.
    """
    pairs = _get_converting_pairs(rules)
    ages = spot_ages(
        _filter_by_pairs(prices, pairs),
        _filter_by_pairs(spots, pairs),
        max(tolerances_minutes) * MINUTE,
    )
    rate_age = F.when(F.col("spot_mid_rate").isNotNull(), F.col("age_micros"))
    match_aggs = [
        F.count_if(rate_age <= limit * MINUTE // MICROSECOND)
        for limit in tolerances_minutes
    ]
    counts = ages.groupBy("ccy_pair").agg(
        F.count("*").alias("prices"), F.array(*match_aggs).alias("within")
    )
    matched_count = F.zeroifnull(F.col("within")[F.col("index")])
    return (
        pairs.join(counts, "ccy_pair", "left")
        .select(
            "*",
            F.posexplode(F.lit(list(tolerances_minutes))).alias(
                "index", "tolerance_minutes"
            ),
        )
        .select(
            "ccy_pair",
            "tolerance_minutes",
            F.zeroifnull("prices").alias("price_count"),
            matched_count.alias("matched"),
            F.try_divide(matched_count, "prices").alias("matched_share"),
        )
    )


def preceding_spots(
    prices: DataFrame, spots: DataFrame, span: timedelta = SPOT_TOLERANCE
) -> DataFrame:
    """Return count, min, max and mean of the pair's finite rates in the span before each price."""
    summarized = with_trailing_summary(
        prices.select("price_id", "ccy_pair", "ts"),
        spots.where(is_finite("spot_mid_rate")),
        by=["ccy_pair"],
        on="ts",
        value="spot_mid_rate",
        span=span,
    )
    rate_stats = [
        F.col(f"summary.{name}").alias(f"{name}_rate")
        for name in ("min", "max", "mean")
    ]
    return summarized.select(
        "price_id", F.col("summary.count").alias("spot_count"), *rate_stats
    )


def late_spot_restatements(
    prices: DataFrame, rules: DataFrame, spots: DataFrame
) -> DataFrame:
    """Return converted prices whose rate on arrival differs from the rate after late spots."""
    pairs = _get_converting_pairs(rules)
    rate = nan_to_null("spot_mid_rate").alias("rate")
    rates = spots.select("ccy_pair", "ts", "received_at", rate)
    joined = known_asof_join(
        _filter_by_pairs(prices, pairs),
        _filter_by_pairs(rates, pairs),
        by=["ccy_pair"],
        on="ts",
        arrival="received_at",
        tolerance=SPOT_TOLERANCE,
    ).withColumns(
        {"first_rate": F.col("known.rate"), "final_rate": F.col("final.rate")}
    )
    changed = joined.where(~F.col("first_rate").eqNullSafe(F.col("final_rate")))
    return attach_rules(changed, rules).select(
        "price_id",
        "ccy_pair",
        "ts",
        "first_rate",
        "final_rate",
        outright_price("first_rate").alias("first_price"),
        outright_price("final_rate").alias("final_price"),
    )


def _get_converting_pairs(rules: DataFrame) -> DataFrame:
    return rules.where("convert_price").select("ccy_pair")


def _filter_by_pairs(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    return lookup_join(ticks, pairs, ["ccy_pair"], "left_semi")

"""Reports on price conversion results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, slot, bucket_start
from tickloom.functions.values import holds, is_finite
from tickloom.fx.conversion import SPOT_TOLERANCE, convert_prices
from tickloom.operators.lookup import lookup_join, prune_unmatched
from tickloom.operators.rolling import rolling_moments
from tickloom.operators.series import Series, top_n_per_group, drop_null_keys
from tickloom.sources.scratch import materialize
from tickloom.volatility.snapshots import WINDOW_ROWS

OUTCOMES = ("converted", "passed_through", "no_spot", "bad_operand", "unsupported")


def summarise_outcomes(converted: DataFrame) -> DataFrame:
    """Count prices by conversion outcome per pair and day, with pair and grand totals."""
    has_valid_operands = F.col("price").isNotNull() & (F.col("conversion_factor") != 0)
    outcome = (
        F.when(F.col("convert_price").isNull(), "unsupported")
        .when(~F.col("convert_price"), "passed_through")
        .when(F.col("spot_mid_rate").isNull(), "no_spot")
        .when(has_valid_operands, "converted")
        .otherwise("bad_operand")
    )
    # Pre-aggregate so the rollup's 3x row expansion applies to groups, not individual prices.
    counts = converted.groupBy(
        "ccy_pair",
        F.col("ts").cast("date").alias("price_date"),
        outcome.alias("outcome"),
    ).agg(F.count("*").alias("prices"))
    # A rollup over empty input has no grand total row, so always add a zero-count placeholder.
    placeholder = converted.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("prices")
    )
    grain = (
        F.when(F.grouping("ccy_pair") == 1, "all")
        .when(F.grouping("price_date") == 1, "pair")
        .otherwise("pair_day")
    )
    outcome_aggs = [
        F.sum(F.when(F.col("outcome") == name, F.col("prices")).otherwise(0)).alias(
            name
        )
        for name in OUTCOMES
    ]
    return (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .rollup("ccy_pair", "price_date")
        .agg(grain.alias("grain"), F.sum("prices").alias("price_count"), *outcome_aggs)
        .where((F.col("price_count") > 0) | (F.col("grain") == "all"))
        .select("grain", "ccy_pair", "price_date", "price_count", *OUTCOMES)
    )


def find_unsupported_pairs(
    prices: DataFrame, rules: DataFrame, spots: DataFrame
) -> DataFrame:
    """Return raw pair codes that have prices but no usable rule, with any suggested match."""
    price_stats = (
        drop_null_keys(prices, "ccy_pair")
        .groupBy("ccy_pair")
        .agg(
            F.count("*").alias("price_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    rule_pairs = rules.select(
        "ccy_pair", "convert_price", F.lit(True).alias("has_rule")
    )
    spot_pairs = spots.select("ccy_pair", F.lit(True).alias("has_spots")).distinct()
    supported_pairs = drop_null_keys(rules, "convert_price").select(
        F.col("ccy_pair").alias("probable_pair")
    )
    normalised_pair = F.upper(F.regexp_replace("ccy_pair", "[^A-Za-z]", ""))
    return (
        price_stats.join(rule_pairs, "ccy_pair", "left")
        .where(F.col("convert_price").isNull())
        .join(spot_pairs, "ccy_pair", "left")
        .join(supported_pairs, normalised_pair == F.col("probable_pair"), "left")
        .withColumns({name: holds(F.col(name)) for name in ("has_rule", "has_spots")})
        .drop("convert_price")
    )


def build_hourly_bars(converted: DataFrame) -> DataFrame:
    """Aggregate finite `new_price` values into hourly OHLC bars for each supported pair."""
    tick = F.struct("ts", "price_id", "new_price")
    valid_prices = drop_null_keys(converted, "convert_price", "ts").where(
        is_finite("new_price")
    )
    hourly_groups = valid_prices.withColumn("hour", slot("ts", HOUR)).groupBy(
        "hour", "ccy_pair"
    )
    return hourly_groups.agg(
        bucket_start("hour", HOUR).alias("hour_start"),
        F.min(tick)["new_price"].alias("open_price"),
        F.max("new_price").alias("high_price"),
        F.min("new_price").alias("low_price"),
        F.max(tick)["new_price"].alias("close_price"),
        F.count("*").alias("price_count"),
    ).drop("hour")


def compute_close_deviations(
    bars: DataFrame, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Compute the rolling standard deviation of each pair's hourly closes.

    Windows must cover contiguous hours. After a gap, the last available value is forward-filled.
    """
    series = Series(key="ccy_pair", time="hour_start")
    moments = rolling_moments(bars, series, ["close_price"], [window_size])
    last_stdev = F.last(f"close_price_stdev_{window_size}", ignorenulls=True).over(
        series.so_far
    )
    return moments.select(
        "ccy_pair", "hour_start", "close_price", last_stdev.alias("close_stdev")
    )


def draw_audit_sample(
    prices: DataFrame,
    rules: DataFrame,
    spots: DataFrame,
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample converted prices uniformly for each pair with a rule.

    `pair_prices` is the pair's total price count. Prices are selected by a hash of their id, so the
    sample does not depend on partitioning. The conversion runs only on the sampled prices and
    nearby spots.
    """
    eligible_prices = lookup_join(
        prices, rules.select("ccy_pair"), ["ccy_pair"], "left_semi"
    )
    hash_order = [F.xxhash64(F.lit(seed), "price_id"), "price_id"]
    sample = materialize(
        top_n_per_group(eligible_prices, ["ccy_pair"], hash_order, sample_size),
        "sample",
    )
    totals = eligible_prices.groupBy("ccy_pair").agg(F.count("*").alias("pair_prices"))

    period = slot("ts", SPOT_TOLERANCE)
    spot_keys = sample.select(
        "ccy_pair", F.explode(F.array(period - 1, period)).alias("period")
    )
    nearby_spots = prune_unmatched(
        spots.withColumn("period", period), spot_keys, spot_keys.columns
    )
    return convert_prices(sample, rules, nearby_spots).join(totals, "ccy_pair")

"""Daily realised covariance and correlation matrices of spot rate returns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, is_aligned, slot, bucket_start
from tickloom.functions.values import positive_or_null
from tickloom.fx.conversion import SPOT_TOLERANCE, select_spot_rates
from tickloom.operators.lookup import lookup_join
from tickloom.operators.series import drop_null_keys

SAMPLING_INTERVAL = 5 * MINUTE


def compute_sampled_returns(
    spots: DataFrame, step: timedelta = SAMPLING_INTERVAL
) -> DataFrame:
    """Compute each pair's `log_return` between adjacent sample points with valid, non-stale rates.

    Each sample point (`mark`) needs only the latest spot, so ticks are pre-aggregated map-side.
    """
    first_mark = slot("ts", step) + (~is_aligned("ts", step)).cast("long")
    closing_spots = (
        drop_null_keys(select_spot_rates(spots), "ccy_pair", "ts")
        .groupBy("ccy_pair", first_mark.alias("first"))
        .agg(F.max(F.struct("ts", "spot_mid_rate")).alias("spot"))
    )
    pair_window = Window.partitionBy("ccy_pair")
    last_fresh_mark = slot(F.col("spot.ts") + F.lit(SPOT_TOLERANCE), step)
    last_mark = F.least(
        last_fresh_mark, F.lead("first").over(pair_window.orderBy("first")) - 1
    )
    samples = (
        closing_spots.withColumn("last", last_mark)
        .where("first <= last")
        .select(
            "ccy_pair",
            positive_or_null("spot.spot_mid_rate").alias("rate"),
            F.explode(F.sequence("first", "last")).alias("mark"),
        )
    )
    next_sample = F.lead(F.struct("mark", "rate")).over(pair_window.orderBy("mark"))
    log_return = F.when(
        next_sample.mark == F.col("mark") + 1, F.log(next_sample.rate / F.col("rate"))
    )
    return drop_null_keys(
        samples.select("ccy_pair", "mark", log_return.alias("log_return")), "log_return"
    )


def realised_covariances(
    spots: DataFrame, rules: DataFrame, step: timedelta = SAMPLING_INTERVAL
) -> DataFrame:
    """Compute daily realised covariance and correlation between currency pairs that have a rule.

    Covariance is the sum of products of returns at shared sample points. After the first
    aggregation, cost scales with the matrix size and date range rather than tick volume.
    """
    returns = compute_sampled_returns(
        lookup_join(spots, rules, ["ccy_pair"], "left_semi"), step
    )
    returns_a, returns_b = (returns.toDF(f"pair_{side}", "mark", side) for side in "ab")
    spot_date = bucket_start("mark", step).cast("date").alias("spot_date")
    a, b = F.col("a"), F.col("b")
    grouped = (
        returns_a.join(returns_b, "mark")
        .where("pair_a <= pair_b")
        .groupBy(spot_date, "pair_a", "pair_b")
    )
    return grouped.agg(
        F.count("*").alias("mark_count"),
        F.sum(a * b).alias("covariance"),
        F.try_divide(F.sum(a * b), F.sqrt(F.sum(a * a) * F.sum(b * b))).alias(
            "correlation"
        ),
    )

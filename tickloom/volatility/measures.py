"""Additional mid-price volatility measures, and the rankings and alerts derived from them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, elapsed, is_aligned
from tickloom.functions.values import finite_or_null
from tickloom.operators.rolling import RUN_ROWS, run_start, with_rolling_moments
from tickloom.operators.series import keys_not_null, top_n_per_group
from tickloom.volatility.snapshots import (
    SNAPSHOT_KEY,
    SNAPSHOTS,
    WINDOW_ROWS,
    select_keyed_snapshots,
    get_mid_series,
    mid_windows,
    with_log_returns,
)

# Upper bound on the natural log of a weight, so that summing weights cannot overflow a double.
_MAX_LOG_WEIGHT = 200


def sweep_window_lengths(
    snaps: DataFrame,
    lengths: Sequence[int] = (5, WINDOW_ROWS, 120),
    base_length: int = WINDOW_ROWS,
) -> DataFrame:
    """Compute the mid standard deviation at every snapshot for several window lengths.

    Also includes the mean and population standard deviation for `base_length`.
    """
    moments = with_rolling_moments(
        select_keyed_snapshots(snaps, ["mid"]),
        SNAPSHOTS,
        ["mid"],
        {*lengths, base_length},
    )
    population_stdev = F.col(f"mid_stdev_{base_length}") * math.sqrt(
        (base_length - 1) / base_length
    )
    return moments.select(
        "snap_id",
        *SNAPSHOT_KEY,
        *(F.col(f"mid_stdev_{length}").alias(f"stdev_{length}") for length in lengths),
        F.col(f"mid_mean_{base_length}").alias(f"mean_{base_length}"),
        population_stdev.alias(f"population_stdev_{base_length}"),
    )


def rank_most_volatile(snaps: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top securities by relative standard deviation of windows ending then."""
    candidates = _get_hour_aligned_windows(snaps).where(F.col("mid_mean") > 0)
    scored = candidates.select(
        *SNAPSHOT_KEY,
        "mid_stdev",
        F.try_divide("mid_stdev", "mid_mean").alias("relative_stdev"),
    )
    # Round to nine decimals so that floating-point noise does not break ties.
    sort_order = [F.round("relative_stdev", 9).desc(), "security_id"]
    ranked = top_n_per_group(scored, ["snap_time"], sort_order, top_n, place="place")
    return ranked.select(
        "snap_time", "place", "security_id", "mid_stdev", "relative_stdev"
    )


def estimate_deviation_quantiles(snaps: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of `mid_stdev` for windows ending each hour.

    Uses a mergeable sketch with a relative rank error of at most `1 / accuracy`.
    """
    percentiles = (5, 50, 95)
    quantiles = F.percentile_approx(
        "mid_stdev", [p / 100 for p in percentiles], accuracy
    )
    return (
        _get_hour_aligned_windows(snaps)
        .groupBy("snap_time")
        .agg(
            F.count("*").alias("security_count"),
            *(
                quantiles[index].alias(f"p{p:02d}_stdev")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_band_breaches(
    snaps: DataFrame, z_threshold: float = 3.0, length: int = WINDOW_ROWS
) -> DataFrame:
    """Find snapshots whose absolute mid z-score against the prior window exceeds `z_threshold`."""
    with_bands = mid_windows(snaps, length).withColumns(
        {
            "window_mean": F.lag("mid_mean").over(SNAPSHOTS.window),
            "window_stdev": F.lag("mid_stdev").over(SNAPSHOTS.window),
        }
    )
    z_score = F.try_divide(finite_or_null("mid") - F.col("window_mean"), "window_stdev")
    # Round to four decimals so that floating-point noise does not flag a mid exactly on the band.
    is_breach = F.round(F.abs("z_score"), 4) > z_threshold
    return (
        with_bands.where(F.col(RUN_ROWS) > length)
        .withColumn("z_score", z_score)
        .where(is_breach)
        .select(
            "snap_id", *SNAPSHOT_KEY, "mid", "window_mean", "window_stdev", "z_score"
        )
    )


def compute_ewma_volatility(snaps: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the exponentially weighted volatility of hourly log returns, resetting at each gap.

    The recurrence `v = decay * v + (1 - decay) * r**2` unrolls into a running sum with growing
    weights. Long runs are summed in blocks so that the weights cannot overflow, and the
    recurrence is then applied to the few block totals.
    """
    if not 0 < decay < 1:
        raise ValueError("The decay must lie strictly between 0 and 1")
    block_size = max(1, int(_MAX_LOG_WEIGHT / -math.log(decay)))
    count = F.col("return_count")
    offset = F.col("offset")
    returns = (
        with_log_returns(get_mid_series(snaps))
        .withColumn("has_return", keys_not_null("log_return"))
        .withColumn("restart", run_start(SNAPSHOTS, "has_return"))
        .where("has_return")
        .withColumn("return_count", elapsed("restart", "snap_time", HOUR))
        .withColumn("offset", (count - 1) % block_size)
        .withColumns({"block": count - offset, "fade": F.pow(decay, offset)})
    )

    block_window = Window.partitionBy("security_id", "restart", "block").orderBy(
        "offset"
    )
    run_window = Window.partitionBy("security_id", "restart").orderBy("block", "offset")
    shock = F.col("log_return") ** 2 * F.when(count == 1, 1.0).otherwise(1 - decay)
    block_variance = F.col("fade") * F.sum(shock / F.col("fade")).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_totals = F.collect_list(F.when(offset == block_size - 1, F.col("own"))).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_variance = F.aggregate(
        "totals", F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    volatility = F.sqrt(F.col("own") + prior_variance * decay * F.col("fade"))
    return (
        returns.withColumn("own", block_variance)
        .withColumn("totals", block_totals)
        .select(
            "snap_id", *SNAPSHOT_KEY, "return_count", volatility.alias("volatility")
        )
    )


def _get_hour_aligned_windows(snaps: DataFrame) -> DataFrame:
    return mid_windows(snaps).where(is_aligned("snap_time") & keys_not_null("mid_mean"))

"""Decompose a security's volatility into systematic and idiosyncratic components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import lookup_join
from tickloom.operators.median import exact_median
from tickloom.sources.scratch import materialize
from tickloom.volatility.snapshots import SNAPSHOT_KEY, WINDOW_ROWS, compute_log_returns


def compute_market_betas(
    snaps: DataFrame, min_securities: int = 5, min_returns: int = WINDOW_ROWS
) -> DataFrame:
    """Compute each security's `total_stdev`, market `beta` and residual volatility `own_stdev`.

    The market return at each timestamp is the median of at least `min_securities` returns. Each
    security has at most one return per hour, so the time range bounds its window partition size.
    """
    returns = materialize(
        compute_log_returns(snaps).select(*SNAPSHOT_KEY, "log_return"), "returns"
    )
    eligible_times = (
        returns.groupBy("snap_time").count().where(F.col("count") >= min_securities)
    )
    market = exact_median(returns, ["snap_time"], "log_return")
    market = market.join(eligible_times, "snap_time", "left_semi")
    market = materialize(market.withColumnRenamed("log_return", "market"), "market")

    log_return = F.col("log_return")
    market_return = F.col("market")
    window = Window.partitionBy("security_id")
    has_variance = [
        F.min(col).over(window) < F.max(col).over(window)
        for col in (log_return, market_return)
    ]
    slope = F.try_divide(
        F.covar_samp(log_return, market_return).over(window),
        F.var_samp(market_return).over(window),
    )
    return (
        lookup_join(returns, market, ["snap_time"], "inner")
        .withColumn(
            "beta", F.when(has_variance[0] & has_variance[1], slope).otherwise(0.0)
        )
        .groupBy("security_id")
        .agg(
            F.count("*").alias("return_count"),
            _stdev_or_zero(log_return).alias("total_stdev"),
            F.max("beta").alias("beta"),
            F.least(
                _stdev_or_zero(log_return - F.col("beta") * market_return),
                _stdev_or_zero(log_return),
            ).alias("own_stdev"),
        )
        .where(F.col("return_count") >= min_returns)
    )


def _stdev_or_zero(value: Column) -> Column:
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value)).otherwise(0.0)

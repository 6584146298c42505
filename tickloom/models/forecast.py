"""Forecast the standard deviation of a security's mid price one full window ahead.

A single linear model, shared by all securities, predicts the log ratio of the next standard
deviation to the current one. Features express other volatility measures relative to the current
standard deviation, so they are scale-invariant. Geometric means make them robust to isolated bad
quotes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MICROSECOND, timestamp_literal, slot
from tickloom.functions.values import is_positive, positive_or_null
from tickloom.operators.rolling import RUN_ROWS
from tickloom.operators.series import drop_null_keys
from tickloom.sources.scratch import materialize
from tickloom.volatility.snapshots import (
    SNAPSHOT_KEY,
    SNAPSHOTS,
    WINDOW_ROWS,
    mid_windows,
)

HORIZON = WINDOW_ROWS * HOUR
_FEATURES = ("recent_moves", "window_moves", "lifetime_moves", "lifetime_deviation")
_RECENT_ROWS = 6
_MAX_LOG_CHANGE = 20.0


def forecast_features(snaps: DataFrame) -> DataFrame:
    """Build features and the `actual_stdev` one horizon later for each window with positive stdev.

    Features have no look-ahead. The result is materialized for reuse in training and forecasting.
    """
    abs_change = F.abs(F.col("mid") - F.lag("mid").over(SNAPSHOTS.window))
    stats = mid_windows(snaps).withColumns(
        {
            "log_move": F.when(
                F.col(RUN_ROWS) > 1, F.log(positive_or_null(abs_change))
            ),
            "log_stdev": F.log(positive_or_null("mid_stdev")),
        }
    )

    def log_ratio_to_stdev(log_col: str, frame_start: int) -> Column:
        frame = SNAPSHOTS.window.rowsBetween(frame_start, Window.currentRow)
        return F.zeroifnull(F.avg(log_col).over(frame) - F.col("log_stdev"))

    feature_cols = (
        log_ratio_to_stdev("log_move", 1 - _RECENT_ROWS),
        log_ratio_to_stdev("log_move", 2 - WINDOW_ROWS),
        log_ratio_to_stdev("log_move", Window.unboundedPreceding),
        log_ratio_to_stdev("log_stdev", Window.unboundedPreceding),
    )
    features = drop_null_keys(
        stats.withColumns(dict(zip(_FEATURES, feature_cols))), "mid_stdev"
    )
    horizon_us = HORIZON // MICROSECOND
    window = Window.partitionBy("security_id").orderBy(slot("snap_time", MICROSECOND))
    labelled = features.select(
        *SNAPSHOT_KEY,
        F.col("mid_stdev").alias("current_stdev"),
        F.max("mid_stdev")
        .over(window.rangeBetween(horizon_us, horizon_us))
        .alias("actual_stdev"),
        *_FEATURES,
    )
    return materialize(
        labelled.where(is_positive("current_stdev")), "forecast-features"
    )


def train_forecaster(features: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train on the windows whose label was known before the cutoff, and save the model."""
    has_label = (
        F.col("snap_time") < timestamp_literal(cutoff - HORIZON)
    ) & is_positive("actual_stdev")
    label = (F.log("actual_stdev") - F.log("current_stdev")).alias("label")
    training_data = features.where(has_label).select(label, *_FEATURES)
    # Add a "no change" prior so the model can be fitted even with no training data.
    prior = features.sparkSession.range(1).select(
        *(F.lit(0.0) for _ in training_data.columns)
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3),
    ]
    Pipeline(stages=stages).fit(training_data.union(prior)).save(model_path)


def forecast_deviations(
    features: DataFrame, since: datetime, model_path: str
) -> DataFrame:
    """Add the saved model's `predicted_stdev` to the windows that end at or after `since`."""
    scoring_data = features.where(F.col("snap_time") >= timestamp_literal(since))
    log_change = F.greatest(
        F.least("prediction", F.lit(_MAX_LOG_CHANGE)), F.lit(-_MAX_LOG_CHANGE)
    )
    predicted = (F.col("current_stdev") * F.exp(log_change)).alias("predicted_stdev")
    scored = PipelineModel.load(model_path).transform(scoring_data)
    return scored.select(*SNAPSHOT_KEY, "current_stdev", "actual_stdev", predicted)

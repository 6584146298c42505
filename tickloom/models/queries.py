"""Entry points that run each model on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import TRAINING_CUTOFF
from tickloom.models import (
    correction_risk,
    forecast,
    garch,
    peer_groups,
    regimes,
    rule_suggestions,
)
from tickloom.sources.readers import read_fx, read_snaps, read_table
from tickloom.sources.scratch import scratch_folder


def stdev_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a forecaster, then predict the next mid stdev from the cutoff onwards."""
    features = forecast.forecast_features(read_snaps(spark, folder))
    model_path = f"{scratch_folder(spark, 'forecaster')}/model"
    forecast.train_forecaster(features, TRAINING_CUTOFF, model_path)
    return forecast.forecast_deviations(features, TRAINING_CUTOFF, model_path)


def garch_volatility_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model for every security with enough hourly history."""
    return garch.fit_garch_models(read_snaps(spark, folder))


def volatility_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster securities into four peer groups by volatility and spread, to set alert limits."""
    return peer_groups.assign_peer_groups(
        peer_groups.build_volatility_profiles(read_snaps(spark, folder))
    )


def snap_correction_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model on past corrections, then score the newer snapshots for review."""
    corrections = read_table(spark, folder, "snap_corrections")
    features = correction_risk.build_risk_features(
        read_snaps(spark, folder), corrections
    )
    model_path = f"{scratch_folder(spark, 'correction-risk')}/model"
    correction_risk.train_risk_model(features, TRAINING_CUTOFF, model_path)
    return correction_risk.score_risk(features, TRAINING_CUTOFF, model_path)


def suggest_missing_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a rule for each currency pair that has prices but no rule."""
    return rule_suggestions.suggest_rules(*read_fx(spark, folder))


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each security's hourly returns as calm or turbulent, and flag regime changes."""
    return regimes.volatility_regimes(read_snaps(spark, folder))

"""Predict which snapshots are likely to be incorrect, using past corrections as labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, timestamp_literal, is_aligned
from tickloom.functions.values import holds, is_positive, positive_or_null
from tickloom.operators.changes import split_changes
from tickloom.operators.lookup import lookup_join
from tickloom.operators.ordered import OrderedGroups, previous
from tickloom.sources.scratch import materialize
from tickloom.volatility.snapshots import (
    QUOTES,
    SNAPSHOT_KEY,
    SNAPSHOTS,
    select_keyed_snapshots,
)

_NON_FEATURE_COLUMNS = ("snap_id", *SNAPSHOT_KEY, "corrected")
# Price ratios above this are treated as a misplaced decimal point rather than a market move.
_SCALE_ERROR_THRESHOLD = 2.0


def build_risk_features(snaps: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each snapshot with boolean data quality features and a `corrected` label.

    Features use only the snapshot itself and earlier snapshots of the same security.
    """
    history = (
        OrderedGroups.of(
            select_keyed_snapshots(snaps), [SNAPSHOTS.key], SNAPSHOTS.order
        )
        .add(
            last_time=previous("snap_time"),
            **{f"last_{name}": previous(positive_or_null(name)) for name in QUOTES},
        )
        .add(older_mid=previous("last_mid"))
        .rows()
    )
    feature_cols = [
        holds(expr).alias(name) for name, expr in _feature_expressions().items()
    ]
    valid_corrections, _ = split_changes(corrections, SNAPSHOT_KEY)
    labels = valid_corrections.select(
        *SNAPSHOT_KEY, F.lit(True).alias("corrected")
    ).distinct()
    features = materialize(
        history.select("snap_id", *SNAPSHOT_KEY, *feature_cols), "symptoms"
    )
    return lookup_join(features, labels, SNAPSHOT_KEY).fillna({"corrected": False})


def train_risk_model(features: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Fit a logistic regression to the snapshots before the cutoff, and save it.

    Snapshots are pre-aggregated by features and label, with the counts used as sample weights.
    Each optimiser iteration then scans only a few rows, and the fit is the same as on all rows.
    """
    feature_names = [
        name for name in features.columns if name not in _NON_FEATURE_COLUMNS
    ]
    history = features.where(F.col("snap_time") < timestamp_literal(cutoff))
    counts = history.groupBy(
        F.col("corrected").cast("long").alias("label"), *feature_names
    ).count()
    # Add one all-false row per label so the model can be fitted even if a class is missing.
    prior = features.sparkSession.range(2).select(
        "id", *(F.lit(False) for _ in feature_names), F.lit(1)
    )
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4),
    ]
    training_data = materialize(
        counts.union(prior).hint("rebalance"), "symptom-patterns"
    )
    Pipeline(stages=stages).fit(training_data).save(model_path)


def score_risk(features: DataFrame, since: datetime, model_path: str) -> DataFrame:
    """Score snapshots at or after `since` with the saved model, giving a `risk` from 0 to 1."""
    scoring_data = features.where(F.col("snap_time") >= timestamp_literal(since))
    scored = PipelineModel.load(model_path).transform(scoring_data)
    return scored.select(
        *_NON_FEATURE_COLUMNS, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def _feature_expressions() -> dict[str, Column]:
    bid, mid, ask = (positive_or_null(name) for name in QUOTES)
    bid_became_invalid, mid_became_invalid, ask_became_invalid = (
        ~holds(is_positive(name)) & F.col(f"last_{name}").isNotNull() for name in QUOTES
    )
    gap = F.col("snap_time") - F.col("last_time")

    def has_scale_mismatch(*prices: Column | str) -> Column:
        return F.greatest(*prices) > _SCALE_ERROR_THRESHOLD * F.least(*prices)

    return {
        "lost_price": bid_became_invalid | mid_became_invalid | ask_became_invalid,
        "disordered": (bid > mid) | (mid > ask) | (bid > ask),
        "scales_differ": has_scale_mismatch(bid, mid, ask),
        "jumped": has_scale_mismatch(mid, "last_mid")
        & has_scale_mismatch(mid, "older_mid"),
        "unmoved": mid == F.col("last_mid"),
        "off_hour": ~is_aligned("snap_time"),
        "intrudes": ~is_aligned("snap_time") & (gap < F.lit(HOUR)),
        "repeats_time": F.col("snap_time") == F.col("last_time"),
    }

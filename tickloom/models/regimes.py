"""Detect calm and turbulent regimes with a two-state hidden Markov model per security.

Returns are normally distributed with one variance per regime. Each hour, the probability of the
turbulent regime reverts towards its stationary value, retaining a fraction `persistence` of the
difference. The transition is also applied once per missing hour, so the influence of earlier
observations decays over long gaps.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, slot
from tickloom.functions.values import holds
from tickloom.volatility.snapshots import build_return_histories

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A security's fit has converged once an iteration improves its log likelihood by less than this.
_MIN_GAIN = 0.01
# Securities are fitted in vectorised batches of about this many returns.
_RETURNS_PER_BATCH = 100_000
# Cap squared returns at this multiple of their 90th percentile. Otherwise the turbulent regime
# would be fitted to a single mis-scaled quote.
_OUTLIER_THRESHOLD = 9.0
# Variance floor per regime, as a fraction of the overall variance. Applies even to a stale feed.
_MIN_VARIANCE = 0.01
_PROBABILITY_BOUNDS = (1e-3, 1 - 1e-3)


def volatility_regimes(snaps: DataFrame) -> DataFrame:
    """Label each security's hourly returns with a regime, and flag regime changes.

    `regime_volatility` is the fitted hourly volatility of the row's regime. A security is labelled
    calm throughout if a single variance fits as well by the Bayesian information criterion (BIC).
    Labels use the full history, so they are not forecasts.
    """
    hours = F.transform("history", lambda entry: slot(entry["snap_time"], HOUR))
    fit_udf = F.pandas_udf(
        _fit_batch, "chances array<double>, calm double, turbulent double"
    )
    fitted = (
        build_return_histories(snaps)
        .withColumn("fit", fit_udf(F.col("history.log_return"), hours))
        .select("security_id", "history.snap_time", "fit.*")
        .withColumn("before", F.array_prepend("chances", F.lit(None).cast("double")))
        .withColumn("before", F.slice("before", 1, F.size("chances")))
    )
    exploded = fitted.select(
        "security_id",
        "calm",
        "turbulent",
        F.inline(F.arrays_zip("snap_time", "chances", "before")),
    )
    is_turbulent = F.col("chances") > 0.5
    was_turbulent = F.col("before") > 0.5
    volatility = F.when(is_turbulent, F.col("turbulent")).otherwise(F.col("calm"))
    return exploded.select(
        "security_id",
        "snap_time",
        F.when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
        F.col("chances").alias("turbulent_probability"),
        volatility.alias("regime_volatility"),
        holds(is_turbulent != was_turbulent).alias("regime_changed"),
    )


def _fit_batch(returns: pd.Series, hours: pd.Series) -> pd.DataFrame:
    """Fit series of similar length together, vectorising each time step across securities."""
    lengths = returns.map(len).sort_values(ascending=False)
    fits = {}
    while len(lengths):
        batch_lengths = lengths.iloc[: max(1, _RETURNS_PER_BATCH // lengths.iloc[0])]
        batch_lengths = batch_lengths[2 * batch_lengths > batch_lengths.iloc[0]]
        is_observed = (
            np.arange(batch_lengths.iloc[0])[:, None] < batch_lengths.to_numpy()
        )
        sq_returns = np.zeros(is_observed.shape)
        gaps = np.ones(is_observed.shape)
        for column, (row, length) in enumerate(batch_lengths.items()):
            squared = returns[row] ** 2
            p90 = np.quantile(squared[squared > 0], 0.9) if squared.any() else 0.0
            sq_returns[:length, column] = np.minimum(squared, _OUTLIER_THRESHOLD * p90)
            gaps[1:length, column] = np.diff(hours[row])
        posteriors, variances = _fit_em(sq_returns, gaps, is_observed)
        for column, (row, length) in enumerate(batch_lengths.items()):
            fits[row] = (
                posteriors[:length, column].copy(),
                *np.sqrt(variances[:, column]),
            )
        lengths = lengths.iloc[len(batch_lengths) :]
    ordered_fits = [fits[row] for row in returns.index]
    return pd.DataFrame(ordered_fits, columns=["chances", "calm", "turbulent"])


def _fit_em(
    sq_returns: np.ndarray, gaps: np.ndarray, is_observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on arrays of shape (time, security).

    Return the posterior probabilities of the turbulent regime and the two regime variances.
    """
    counts = is_observed.sum(axis=0)
    overall_var = sq_returns.sum(axis=0) / counts
    sq_returns = sq_returns / np.where(overall_var > 0, overall_var, 1.0)
    variances = np.array([[0.5], [2.0]]) * np.ones_like(overall_var)
    stationary = np.full_like(overall_var, 0.3)
    persistence = np.full_like(overall_var, 0.9)
    posteriors = np.zeros_like(sq_returns)
    log_lik = np.full_like(overall_var, -np.inf)

    # Check convergence per security so that its fit is independent of the others in the batch.
    active = np.flatnonzero(overall_var > 0)
    while len(active):
        prev_log_lik = log_lik[active]
        obs = (sq_returns[:, active], is_observed[:, active])
        active_gaps = gaps[:, active]
        decay = persistence[active] ** active_gaps
        smoothed, joint, log_lik[active] = _forward_backward(
            *obs, variances[:, active], stationary[active], decay
        )
        variances[:, active], stationary[active], persistence[active] = (
            _maximisation_step(*obs, active_gaps, smoothed, joint)
        )
        posteriors[:, active] = smoothed
        active = active[log_lik[active] - prev_log_lik >= _MIN_GAIN]

    single_regime_log_lik = -0.5 * sq_returns.sum(axis=0)
    # Add 1 to the count so the BIC penalty exceeds rounding error even for a single return.
    has_two_regimes = log_lik - single_regime_log_lik > 1.5 * np.log(counts + 1)
    return (
        posteriors * has_two_regimes,
        np.where(has_two_regimes, variances, 1.0) * overall_var,
    )


def _maximisation_step(
    sq_returns: np.ndarray,
    is_observed: np.ndarray,
    gaps: np.ndarray,
    posteriors: np.ndarray,
    joint_posteriors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-estimate the variances, stationary probability and persistence from the posteriors."""
    weights = (np.stack([1 - posteriors, posteriors]) + 1e-12) * is_observed
    variances = np.maximum(
        (weights * sq_returns).sum(axis=1) / weights.sum(axis=1), _MIN_VARIANCE
    )
    stationary = np.clip(
        weights[1].sum(axis=0) / is_observed.sum(axis=0), *_PROBABILITY_BOUNDS
    )
    is_consecutive = (is_observed & (gaps == 1))[1:]
    calm_weight, turbulent_weight = (weights[:, :-1] * is_consecutive).sum(
        axis=1
    ) + 1e-12
    p_stay = (joint_posteriors * is_consecutive).sum(axis=0) / turbulent_weight
    p_enter = ((posteriors[1:] - joint_posteriors) * is_consecutive).sum(
        axis=0
    ) / calm_weight
    # Enforce a minimum persistence so that fat tails alone are not mistaken for two regimes.
    return (
        np.sort(variances, axis=0),
        stationary,
        np.clip(p_stay - p_enter, 0.8, _PROBABILITY_BOUNDS[1]),
    )


def _forward_backward(
    sq_returns: np.ndarray,
    is_observed: np.ndarray,
    variances: np.ndarray,
    stationary: np.ndarray,
    decay: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return smoothed P(turbulent at t), P(turbulent at t and t + 1) and the log likelihood."""
    log_calm, log_turbulent = (
        -0.5 * (np.log(v) + sq_returns / v) * is_observed for v in variances
    )
    lik_ratio = np.exp(np.clip(log_turbulent - log_calm, -500, 500))
    predicted = np.empty_like(sq_returns)
    filtered = np.empty_like(sq_returns)
    p_turbulent = stationary
    for t in range(len(sq_returns)):
        predicted[t] = prior = stationary + (p_turbulent - stationary) * decay[t]
        filtered[t] = p_turbulent = (
            prior * lik_ratio[t] / (1 - prior + prior * lik_ratio[t])
        )

    p_stay = stationary + (1 - stationary) * decay[1:]
    given_next_turbulent = filtered[:-1] * p_stay / predicted[1:]
    given_next_calm = filtered[:-1] * (1 - p_stay) / (1 - predicted[1:])
    smoothed = filtered.copy()
    for t in reversed(range(len(sq_returns) - 1)):
        smoothed[t] = (
            given_next_calm[t]
            + (given_next_turbulent[t] - given_next_calm[t]) * smoothed[t + 1]
        )
    log_lik = log_turbulent + np.log(predicted + (1 - predicted) / lik_ratio)
    return smoothed.clip(0, 1), given_next_turbulent * smoothed[1:], log_lik.sum(axis=0)

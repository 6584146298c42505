"""GARCH(1,1) with variance targeting, fitted per security.

With `s` as the mean squared return, the conditional variance is
`(1 - alpha - beta) * s + alpha * previous_return**2 + beta * previous_variance`, starting at `s`.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.volatility.snapshots import build_return_histories

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PERSISTENCE = 0.999
# (step size, radius in steps) per grid. Each is centred on the best point so far, initially zero.
_SEARCH_GRIDS = ((0.05, 19), (0.0125, 3), (0.003125, 3))
_RETURNS_PER_BATCH = 256
_FIT_COLUMNS = ("long_run_variance", "alpha", "beta", "loss")


def fit_garch_models(snaps: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit GARCH parameters for each security with at least `min_returns` returns, not all zero.

    `loss` is the mean of `ln(variance / s) + return**2 / variance`; constant variance gives 1.
    """
    returns = F.col("history.log_return")
    fit_udf = F.pandas_udf(
        _fit_batch, ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    )
    return (
        build_return_histories(snaps)
        .withColumn("return_count", F.size(returns).cast("long"))
        .where(
            (F.col("return_count") >= min_returns) & F.exists(returns, lambda r: r != 0)
        )
        .withColumn("fit", fit_udf(returns))
        .select("security_id", "return_count", "fit.*")
    )


def _fit_batch(histories: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_fit_series(returns) for returns in histories],
        columns=_FIT_COLUMNS,
        dtype=float,
    )


def _fit_series(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit by coarse-to-fine grid search, starting over the full range to avoid local minima."""
    long_run_variance = np.mean(returns**2)
    sq_returns = returns**2 / long_run_variance
    alpha = beta = loss = 0.0
    for step, radius in _SEARCH_GRIDS:
        offsets = step * np.arange(-radius, radius + 1)
        alphas, betas = (
            axis.ravel() for axis in np.meshgrid(alpha + offsets, beta + offsets)
        )
        is_feasible = (alphas >= 0) & (betas >= 0) & (alphas + betas <= MAX_PERSISTENCE)
        alphas = alphas[is_feasible]
        betas = betas[is_feasible]
        losses = _compute_losses(sq_returns, alphas, betas)
        best = losses.argmin()
        alpha, beta, loss = alphas[best], betas[best], losses[best]
    return long_run_variance, alpha, beta, loss


def _compute_losses(
    sq_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute the loss, vectorised over (alpha, beta) pairs.

    Relative variance is 1 plus alpha times the beta-discounted sum of earlier shocks. The sum is
    computed with a recursive-doubling prefix scan to avoid looping over individual returns.
    """
    unique_betas, beta_indices = np.unique(betas, return_inverse=True)
    shock_sums = np.tile(
        np.concatenate([[0.0], sq_returns[:-1] - 1]), (len(unique_betas), 1)
    )
    discount, lag = unique_betas[:, None], 1
    while lag < len(sq_returns):
        shock_sums[:, lag:] += discount * shock_sums[:, :-lag]
        discount, lag = discount**2, 2 * lag
    total_loss = np.zeros(len(alphas))
    for start in range(0, len(sq_returns), _RETURNS_PER_BATCH):
        batch = slice(start, start + _RETURNS_PER_BATCH)
        variances = 1 + alphas[:, None] * shock_sums[beta_indices, batch]
        total_loss += (np.log(variances) + sq_returns[batch] / variances).sum(axis=1)
    return total_loss / len(sq_returns)

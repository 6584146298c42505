"""K-means clustering of securities into peer groups by median volatility and spread."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.values import finite_or_null, is_positive, positive_or_null
from tickloom.operators.median import exact_median
from tickloom.sources.scratch import materialize
from tickloom.volatility.snapshots import select_keyed_snapshots, mid_windows

_FEATURES = ("log_volatility", "log_spread")
_CELLS_PER_AXIS = 64
_RESTARTS = 32
_MAX_PASSES = 25
_CONVERGENCE_TOLERANCE = 0.01


def build_volatility_profiles(snaps: DataFrame) -> DataFrame:
    """Return the logs of each security's median relative stdev and median relative spread."""
    rel_stdev = F.col("mid_stdev") / positive_or_null("mid_mean")
    rel_spread = (finite_or_null("ask") - finite_or_null("bid")) / positive_or_null(
        "mid"
    )
    key = ["security_id"]
    # A security has at most one window per hour, but an unbounded number of snapshots.
    stdevs = (
        mid_windows(snaps).groupBy(*key).agg(F.median(rel_stdev).alias("deviation"))
    )
    spreads = exact_median(
        select_keyed_snapshots(snaps).withColumn("spread", rel_spread), key, "spread"
    )
    return (
        stdevs.join(spreads, key)
        .where(is_positive("deviation") & is_positive("spread"))
        .select(
            *key,
            F.log("deviation").alias(_FEATURES[0]),
            F.log("spread").alias(_FEATURES[1]),
        )
    )


def assign_peer_groups(profiles: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Add `cluster_id`, numbering up to `k` clusters in order of increasing volatility.

    A single k-means run often converges to a poor local optimum, so multiple restarts run on a
    fixed-size histogram. The best result is then refined by iterating over all securities.
    """
    points = materialize(profiles, "profiles")
    cells = _build_histogram(points)
    if not len(cells):
        return points.withColumn("cluster_id", F.lit(0))
    rng = np.random.default_rng(seed)
    fits = (
        _cluster_cells(cells[:, :-1], cells[:, -1], k, rng) for _ in range(_RESTARTS)
    )
    _, centroids = min(fits, key=lambda fit: fit[0])
    for _ in range(_MAX_PASSES):
        new_centroids = centroids.copy()
        for cluster, *mean in (
            points.groupBy(_nearest_centroid(centroids)).avg(*_FEATURES).collect()
        ):
            new_centroids[cluster] = mean
        centroids, shift = new_centroids, np.abs(new_centroids - centroids).max()
        if shift < _CONVERGENCE_TOLERANCE:
            break
    return points.withColumn(
        "cluster_id", _nearest_centroid(centroids[centroids[:, 0].argsort()])
    )


def _build_histogram(points: DataFrame) -> np.ndarray:
    """Bin the points into a grid and return the mean and count of each non-empty cell."""
    bounds = points.agg(
        *(F.array(F.min(axis), F.max(axis)) for axis in _FEATURES)
    ).first()
    bins = [
        F.width_bucket(
            axis, F.lit(low).cast("double"), F.lit(high).cast("double"), _CELLS_PER_AXIS
        )
        for axis, (low, high) in zip(_FEATURES, bounds)
    ]
    cells = points.groupBy(*bins).agg(
        F.array(*map(F.avg, _FEATURES), F.count("*")).alias("cell")
    )
    return np.array(sorted(row.cell for row in cells.collect()))


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialisation and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids) ** 2).sum(axis=2)

    centroids, init_weights = cells[:0], weights
    while len(centroids) < k and init_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=init_weights / init_weights.sum())]
        )
        init_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_PASSES):
        labels = squared_distances(centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                cells, axis=0, weights=weights * (labels == cluster)
            )
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    x, y = map(F.col, _FEATURES)
    candidates = [
        F.struct(
            F.hypot(x - cx, y - cy).alias("distance"), F.lit(cluster).alias("group")
        )
        for cluster, (cx, cy) in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(*candidates))["group"]

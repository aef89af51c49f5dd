"""Customer segmentation by k-means on recency, frequency and monetary value (RFM).

MLlib's k-means samples its initial centroids per partition, so its result depends on partitioning,
and one bad initialization can leave it in a poor local optimum. This module instead runs multiple
seeded restarts on a coarse, fixed-size histogram of the customers. The best result is then refined
by iterating over all customers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.functions.money import money_mean

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")
_FEATURE_COLUMNS = tuple(f"{name}_z" for name in _RFM_COLUMNS)

# Histogram cells are a quarter of a standard deviation wide, with at most 49 per feature.
_CELL_WIDTH = 0.25
_MAX_CELL = 24
_NUM_RESTARTS = 12

# Refinement has converged when at most this fraction of customers would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.005
_MAX_ITERATIONS = 100

# Squared distances below this are treated as floating-point noise around a single point.
_DISTANCE_EPSILON = 1e-20


def cluster_customers(
    customers: DataFrame, num_clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``cluster_id`` to the output of `compute_rfm_measures`.

    Clusters are numbered from 1 in descending order of mean monetary value. Each measure is
    log-transformed and standardized. Fewer than ``num_clusters`` clusters are returned only if
    there are fewer distinct points. Raises `ArithmeticError` if k-means does not converge.
    """
    if num_clusters < 1:
        raise ValueError("There must be at least one cluster")
    points = _add_standardized_features(customers)
    cells = _build_histogram(points)
    if not len(cells):
        return customers.withColumn("cluster_id", lit(None).cast("long"))
    initial_centroids = _initialize_centroids(
        cells[:, :-1], cells[:, -1], num_clusters, np.random.default_rng(seed)
    )
    centroids, mean_values = _refine_centroids(points, initial_centroids, num_clusters)
    ranked_clusters = sorted(
        mean_values, key=lambda cluster: (-mean_values[cluster], cluster)
    )
    cluster_id = array_position(lit(ranked_clusters), F.col("cluster")).alias(
        "cluster_id"
    )
    return _assign_clusters(points, centroids).select(*customers.columns, cluster_id)


def _add_standardized_features(customers: DataFrame) -> DataFrame:
    log_cols = [log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    z_scores = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    return customers.withColumns(dict(zip(_FEATURE_COLUMNS, z_scores)))


def _build_histogram(points: DataFrame) -> np.ndarray:
    """Return the mean point and customer count of each non-empty cell, in deterministic order."""
    cell_key = [
        least(
            greatest(rint(F.col(feature) / _CELL_WIDTH), lit(-_MAX_CELL)),
            lit(_MAX_CELL),
        )
        for feature in _FEATURE_COLUMNS
    ]
    cells = points.groupBy(*cell_key).agg(
        *(avg(feature) for feature in _FEATURE_COLUMNS), count("*")
    )
    # Round to nine decimals to remove floating-point noise caused by summation order.
    return np.array(
        [row[len(_FEATURE_COLUMNS) :] for row in sorted(cells.collect())]
    ).round(9)


def _initialize_centroids(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means++ runs on the histogram."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            membership = (labels == np.unique(labels)[:, None]) * weights
            centroids, prev_centroids = (
                membership @ cells / membership.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, prev_centroids):
                break
        return centroids

    runs = (run_kmeans() for _ in range(_NUM_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, dict[int, float]]:
    """Iterate to convergence and return the centroids and each cluster's mean monetary value."""
    stats = _group(points, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        new_centroids = np.array([row.mean for row in stats])
        new_stats = _group(points, new_centroids, centroids)
        if (
            len(stats) < num_clusters
            and max(row.radius for row in new_stats) > _DISTANCE_EPSILON
        ):
            farthest = (
                _assign_clusters(points, new_centroids)
                .orderBy(desc("distance"), *_FEATURE_COLUMNS)
                .first()
            )
            new_centroids = np.vstack(
                [new_centroids, [farthest[feature] for feature in _FEATURE_COLUMNS]]
            )
            new_stats = _group(points, new_centroids, centroids)
        elif sum(row.moved for row in new_stats) <= _REASSIGNMENT_TOLERANCE * sum(
            row.size for row in new_stats
        ):
            return centroids, {row.cluster: row.value for row in stats}
        centroids, stats = new_centroids, new_stats
    raise ArithmeticError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")


def _group(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> list[Row]:
    """Run one assignment pass and return a row of statistics for each non-empty cluster."""
    prev_assignments = _assign_clusters(points, prev_centroids).withColumnRenamed(
        "cluster", "before"
    )
    stats = (
        _assign_clusters(prev_assignments, centroids)
        .groupBy("cluster")
        .agg(
            array(*(avg(feature) for feature in _FEATURE_COLUMNS)).alias("mean"),
            F.max("distance").alias("radius"),
            count("*").alias("size"),
            count_if(F.col("before") != F.col("cluster")).alias("moved"),
            money_mean("monetary").alias("value"),
        )
    )
    return sorted(stats.collect())


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's 1-based index as ``cluster`` and the squared ``distance`` to it."""

    def squared_distance(centroid: list[float]) -> Column:
        diffs = (
            f"({feature} - ({coord!r}D))"
            for feature, coord in zip(_FEATURE_COLUMNS, centroid)
        )
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return (
        points.withColumn(
            "distances", array(*map(squared_distance, centroids.tolist()))
        )
        .withColumn("distance", array_min("distances"))
        .withColumn("cluster", array_position("distances", F.col("distance")))
    )

"""Deterministic k-means: results depend on the points and seed, not partitioning or row order."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count

# Centroid initialization samples the lowest-hash distinct points, up to this many values in total.
_SAMPLED_VALUES = 1_000_000

_RESTARTS = 5
_MAX_SAMPLE_ITERATIONS = 50
_MAX_FULL_ITERATIONS = 20
_CONVERGENCE_TOLERANCE = 1e-6


def k_means(points: DataFrame, features_col: str, k: int, seed: int) -> DataFrame:
    """Add each row's zero-based `cluster` and its `distance` to that cluster's centroid.

    `points` should be materialized, and `features_col` must hold equal-length arrays in [-1, 1].
    Identical points share a cluster. All `k` clusters are used given at least `k` distinct points.
    """
    num_features = points.agg(F.max(F.size(features_col))).first()[0]
    if num_features is None:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    counts = (
        points.groupBy(features_col)
        .count()
        .orderBy(F.xxhash64(F.lit(seed), features_col))
    )
    sample, weights = zip(
        *counts.limit(max(_SAMPLED_VALUES // num_features, k)).collect(), strict=True
    )
    centroids = _init_centroids(
        np.array(sample), np.array(weights), k, np.random.default_rng(seed)
    )

    means = _cluster_means(points, features_col, centroids)
    for _ in range(_MAX_FULL_ITERATIONS):
        if np.abs(means - centroids).max() < _CONVERGENCE_TOLERANCE:
            break
        new_means = _cluster_means(points, features_col, means)
        if np.isnan(new_means).any():
            break
        centroids, means = means, new_means
    clustered = points.withColumn("cluster", _nearest_centroid(features_col, centroids))
    return clustered.withColumn(
        "distance", F.sqrt(_squared_distances(features_col, means)[F.col("cluster")])
    )


def _squared_distances(features_col: str, centroids: np.ndarray) -> Column:
    """Return the squared Euclidean distance from a point to each centroid."""

    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            features_col, centroid, lambda value, mean: (value - mean) ** 2
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    centroid_array = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    return F.transform(centroid_array, squared_distance_to)


def _nearest_centroid(features_col: str, centroids: np.ndarray) -> Column:
    indexed = F.transform(
        _squared_distances(features_col, centroids),
        lambda d, i: F.struct(d, i.alias("at")),
    )
    return F.array_min(indexed)["at"]


def _cluster_means(
    points: DataFrame, features_col: str, centroids: np.ndarray
) -> np.ndarray:
    """Return each cluster's mean, or NaN if it is empty. Decimals make sums order-independent."""
    sums = (
        points.select(
            _nearest_centroid(features_col, centroids).alias("cluster"), features_col
        )
        .select("cluster", F.posexplode(features_col).alias("axis", "value"))
        .groupBy("cluster", "axis")
        .agg(F.sum(F.col("value").cast("decimal(18, 16)")), row_count())
    )
    means = np.full(centroids.shape, np.nan)
    for cluster, axis, axis_sum, count in sums.collect():
        means[cluster, axis] = axis_sum / count
    return means


def _init_centroids(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return centroids from the best of several k-means++ runs on `sample`. No cluster is empty."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(sample[:, None] - centroids).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids = sample[[rng.choice(len(sample), p=weights / weights.sum())]]
        while len(centroids) < min(k, len(sample)):
            costs = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, sample[rng.choice(len(sample), p=costs / costs.sum())]]
            )
        labels = squared_distances(centroids).argmin(axis=1)
        for _ in range(_MAX_SAMPLE_ITERATIONS):
            member_weights = (labels == np.arange(len(centroids))[:, None]) * weights
            new_centroids = (
                member_weights @ sample / member_weights.sum(axis=1, keepdims=True)
            )
            previous_labels = labels
            labels = squared_distances(new_centroids).argmin(axis=1)
            if len(set(labels)) < len(centroids):
                break
            centroids = new_centroids
            if (labels == previous_labels).all():
                break
        return centroids

    candidates = (fit_once() for _ in range(_RESTARTS))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )

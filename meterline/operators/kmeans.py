"""Deterministic k-means that never returns an empty cluster.

MLlib's k-means depends on the input partitioning and may return fewer clusters than requested. Here
initialisation depends only on the values, and every iteration uses all points. Only O(k) points are ever
collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from meterline.sources.scratch import materialise

_INIT_SAMPLING_ROUNDS = 5
_INIT_RESTARTS = 4
_INIT_MAX_ITERATIONS = 100
_MAX_ITERATIONS = 500
# Centres are rounded so that they do not depend on Spark's floating-point summation order.
_DECIMALS = 10


@dataclass(frozen=True)
class Cluster:
    centre: tuple[float, ...]
    size: int


def kmeans(
    df: DataFrame, features: Sequence[str], k: int, *, tolerance: float, seed: int = 0
) -> list[Cluster]:
    """Cluster rows by their finite `features` into `k` clusters, or fewer if there are fewer distinct points.

    Runs Lloyd's algorithm over all points, one aggregation per iteration, until every centre is within `tolerance`
    of the mean of its assigned points. Clusters are returned in descending order of size.
    """
    points = materialise(df.groupBy(*features).agg(count("*").alias("_weight")))
    centres = _init_centres(points, features, k, seed)
    if not len(centres):
        return []
    for _ in range(_MAX_ITERATIONS):
        sizes, means = _compute_cluster_stats(points, features, centres)
        if not sizes.all():
            centres[sizes.argmin()] = _farthest_point(points, features, centres)
        elif np.linalg.norm(means - centres, axis=1).max() > tolerance:
            centres = means.round(_DECIMALS)
        else:
            clusters = [
                Cluster(tuple(centre.tolist()), int(size))
                for centre, size in zip(centres, sizes)
            ]
            return sorted(clusters, key=lambda cluster: (-cluster.size, cluster.centre))
    raise RuntimeError(
        f"k-means did not settle to a tolerance of {tolerance} in {_MAX_ITERATIONS} passes"
    )


def nearest_centre(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the centre nearest to each row."""
    distances = _squared_distances(features, centres)
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distances(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    def squared_distance(centre: Sequence[float]) -> Column:
        diffs = [col(name) - float(x) for name, x in zip(features, centre)]
        return reduce(add, (diff * diff for diff in diffs))

    return array(*map(squared_distance, centres))


def _compute_cluster_stats(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and weighted mean of the points assigned to each centre."""
    weight = col("_weight")
    clusters = points.groupBy(nearest_centre(features, centres)).agg(
        F.sum(weight), *(F.sum(weight * col(name)) / F.sum(weight) for name in features)
    )
    sizes = np.zeros(len(centres), dtype=np.int64)
    means = centres.copy()
    for cluster_id, size, *mean in clusters.collect():
        sizes[cluster_id - 1], means[cluster_id - 1] = size, mean
    return sizes, means


def _farthest_point(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> Sequence[float]:
    distance = array_min(_squared_distances(features, centres))
    return points.orderBy(distance.desc(), *features).select(*features).first()


def _init_centres(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Choose initial centres with k-means|| (Bahmani et al., VLDB 2012), using point hashes as random numbers.

    Each round samples `k` more candidates from all points, favouring high-weight points far from existing candidates.
    The candidates are then weighted by their assigned points and reduced to `k` centres.
    """
    candidates = np.empty((0, len(features)))
    # The low-order bits of a computed feature depend on summation order and must not affect sampling.
    float_features = [col(name).cast("float") for name in features]
    for step in range(_INIT_SAMPLING_ROUNDS):
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), lit(step), *float_features), 11) + 1
        ) / float(2**53)
        distance = (
            array_min(_squared_distances(features, candidates)) if step else lit(1.0)
        )
        scored = points.select(
            *features, (col("_weight") * distance / uniform).alias("_priority")
        )
        sampled = [
            row[:-1]
            for row in scored.orderBy(desc("_priority"), *features).take(k)
            if row["_priority"] > 0
        ]
        candidates = np.vstack([candidates, *sampled])
        if len(sampled) < k:
            break
    if len(candidates) <= k:
        return candidates
    weights, means = _compute_cluster_stats(points, features, candidates)
    candidates, weights = means.round(_DECIMALS)[weights > 0], weights[weights > 0]
    rng = np.random.default_rng(seed)
    runs = [
        _weighted_kmeans_plus_plus(candidates, weights, k, rng)
        for _ in range(_INIT_RESTARTS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _weighted_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ on the candidate points; return the weighted sum of squared distances and the centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            (points[:, [axis]] - centres[:, axis]) ** 2
            for axis in range(points.shape[1])
        )

    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < k and sampling_weights.any():
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[centre_indices]).min(
            axis=1
        )
    centres, labels = points[centre_indices], None
    for _ in range(_INIT_MAX_ITERATIONS):
        previous_labels = labels
        labels = squared_distances(centres).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for label in np.unique(labels):
            centres[label] = np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
    return float(weights @ squared_distances(centres).min(axis=1)), centres

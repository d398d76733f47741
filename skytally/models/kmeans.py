"""Weighted k-means with multiple initializations run in parallel.

MLlib's k-means uses a single initialization that ignores weights, so it can converge to a poor
local optimum when a few points carry most of the weight. Here all runs share each pass over the
data, and only their centroids are collected to the driver.
"""

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]

_HASH_RANGE = 2**53


def nearest_centroid(point: Column, centroids: Centroids) -> Column:
    """Return the index of the centroid closest to ``point``."""
    return _argmin(
        _squared_distances(point, _array_literal(centroids, "array<array<double>>"))
    )


def fit_centroids(
    points: DataFrame, k: int, n_runs: int = 48, tolerance: float = 0.01
) -> Centroids:
    """Fit k-means on the ``point`` and ``weight`` columns and return the lowest-cost centroids.

    No cluster is empty, and there are fewer than ``k`` only if there are fewer distinct points. A
    run converges once an iteration's relative cost reduction falls below ``tolerance``.
    """
    active_runs = [
        (math.inf, centroids)
        for centroids in _init_centroids(points, k, n_runs)
        if centroids
    ]
    best: tuple[float, Centroids] = (math.inf, [])
    while active_runs:
        updates = _update_centroids(points, [centroids for _, centroids in active_runs])
        unconverged_runs = []
        for (prev_cost, centroids), (cost, new_centroids) in zip(active_runs, updates):
            if len(new_centroids) == len(centroids):
                best = min(best, (cost, centroids))
                if cost < prev_cost * (1 - tolerance):
                    unconverged_runs.append((cost, new_centroids))
        active_runs = unconverged_runs
    return best[1]


def _init_centroids(points: DataFrame, k: int, n_runs: int) -> list[Centroids]:
    """Initialize each run's centroids with weighted k-means++.

    Points are sampled in proportion to weight times squared distance to the nearest existing seed.
    """
    seeds: list[Centroids] = [[] for _ in range(n_runs)]
    for seed_index in range(k):
        sampling_weight = F.col("weight") * F.coalesce(
            F.array_min("distances"), F.lit(1.0)
        )
        hashed = F.pmod(
            F.xxhash64("point", "start", F.lit(seed_index)), F.lit(_HASH_RANGE)
        )
        # Weighted sampling: the minimum exponential variate picks a point in proportion to its rate.
        sampling_key = -F.log((hashed + 1) / _HASH_RANGE) / sampling_weight
        candidates = _with_distances(points, seeds).filter(sampling_weight > 0)
        for run, point in (
            candidates.groupBy("start").agg(F.min_by("point", sampling_key)).collect()
        ):
            seeds[run].append(point)
    return seeds


def _update_centroids(
    points: DataFrame, centroid_sets: list[Centroids]
) -> list[tuple[float, Centroids]]:
    """Perform one Lloyd iteration, returning each run's current cost and updated centroids."""
    weight = F.col("weight")
    dims = range(len(centroid_sets[0][0]))
    mean = F.array(
        *(F.sum(weight * F.col("point")[dim]) / F.sum(weight) for dim in dims)
    )
    clusters = (
        _with_distances(points, centroid_sets)
        .groupBy("start", _argmin(F.col("distances")).alias("group"))
        .agg(F.sum(weight * F.array_min("distances")).alias("cost"), mean.alias("mean"))
    )
    costs = defaultdict(float)
    means = defaultdict(list)
    for cluster in sorted(clusters.collect()):
        costs[cluster.start] += cluster.cost
        means[cluster.start].append(cluster.mean)
    return [(costs[run], means[run]) for run in range(len(centroid_sets))]


def _with_distances(points: DataFrame, centroid_sets: list[Centroids]) -> DataFrame:
    """Return one row per point and run (``start``), with squared ``distances`` to its centroids."""
    distances_per_run = F.transform(
        _array_literal(centroid_sets, "array<array<array<double>>>"),
        lambda centroids: _squared_distances(F.col("point"), centroids),
    )
    return points.select(
        "point", "weight", F.posexplode(distances_per_run).alias("start", "distances")
    )


def _squared_distances(point: Column, centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(centroids, squared_distance)


def _argmin(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _array_literal(values: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), data_type)

"""Deterministic k-means on coordinates, independent of partitioning and row order.

MLlib initializes k-means by sampling each partition, so its result changes with the partitioning. Here the
initial centroids come from a fixed-size grid, and every mean is computed from exact integer sums.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.functions.sphere import MICRODEGREES

Centroid = tuple[float, float]

# Half-degree cells: the globe has about 260,000, which bounds the rows collected during initialization.
SEED_CELL_SIZE = MICRODEGREES // 2
SEED_TRIALS = 8
SEED_ITERATIONS = 25
# Convergence threshold: stop when updating the centroids would reduce the cost by at most this fraction.
TOLERANCE = 0.001


def nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return struct(cost, 1-based number, latitude, longitude) of the centroid nearest `lat`, `lon` (microdegrees)."""
    candidates = [
        f"struct(pow(lat / {MICRODEGREES}D - ({latitude!r}D), 2) + pow(lon / {MICRODEGREES}D - ({longitude!r}D), 2) "
        f"AS cost, {cluster_id} AS number, {latitude!r}D AS latitude, {longitude!r}D AS longitude)"
        for cluster_id, (latitude, longitude) in enumerate(centroids, 1)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _run_seed_trial(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means++ and Lloyd iterations on the grid cells, returning the final cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (cells[:, :1] - centroids[:, 0]) ** 2 + (
            cells[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids, sampling_weights = np.empty((0, 2)), weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(SEED_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        sizes, *weighted_sums = (
            np.bincount(labels, weights * values) for values in (1, *cells.T)
        )
        centroids = np.column_stack(weighted_sums)[sizes > 0] / sizes[sizes > 0, None]
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids.tolist()


def _position_sums() -> list[Column]:
    # Sum as decimals, because the coordinates of many billions of points overflow a bigint.
    sums = [
        F.expr(f"sum(cast({axis} AS decimal(18))) AS {axis}") for axis in ("lat", "lon")
    ]
    return [F.count("*").alias("size"), *sums]


def _centroid_from_sums(sums: Row) -> Centroid:
    return int(sums.lat) / (sums.size * MICRODEGREES), int(sums.lon) / (
        sums.size * MICRODEGREES
    )


def _init_centroids(points: DataFrame, k: int, seed: int) -> list[Centroid]:
    cell_keys = (F.floor(F.col(axis) / SEED_CELL_SIZE) for axis in ("lat", "lon"))
    grid = sorted(points.groupBy(*cell_keys).agg(*_position_sums()).collect())
    if not grid:
        return []
    cells = np.array([_centroid_from_sums(sums) for sums in grid])
    weights = np.array([sums.size for sums in grid], dtype=float)
    rng = np.random.default_rng(seed)
    _, best_centroids = min(
        _run_seed_trial(cells, weights, k, rng) for _ in range(SEED_TRIALS)
    )
    return [tuple(centroid) for centroid in best_centroids]


def fit_centroids(points: DataFrame, k: int, seed: int) -> list[Centroid]:
    """Fit `k` centroids in degrees, or one per distinct position if there are fewer. No cluster is empty.

    Each iteration scans `points`, which should be materialized, and collects one row per centroid.
    """
    centroids = _init_centroids(points, k, seed)
    while centroids:
        clusters = sorted(
            points.withColumn("centre", nearest_centroid(centroids))
            .groupBy("centre.number")
            .agg(
                *_position_sums(),
                F.expr("sum(centre.cost) AS cost"),
                F.expr("max(struct(centre.cost, lat, lon)) AS farthest"),
            )
            .collect()
        )
        means = [_centroid_from_sums(row) for row in clusters]
        cost_reduction = sum(
            row.size * math.dist(mean, centroids[row.number - 1]) ** 2
            for row, mean in zip(clusters, means)
        )
        # Reseed missing or empty clusters with the points farthest from their centroids.
        farthest_points = sorted(
            (row.farthest for row in clusters if row.farthest.cost > 0), reverse=True
        )
        reseeded = [
            (point.lat / MICRODEGREES, point.lon / MICRODEGREES)
            for point in farthest_points[: k - len(clusters)]
        ]
        if (
            len(clusters) == len(centroids)
            and not reseeded
            and cost_reduction <= TOLERANCE * sum(row.cost for row in clusters)
        ):
            break
        centroids = means + reseeded
    return centroids

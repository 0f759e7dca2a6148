"""Price segmentation using k-means on USD price, discount and rating."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.sources.scratch import materialize

# Features are scaled to integers so that their sums, and therefore the segments, are deterministic.
_FEATURES = {
    "log_price": "bigint(round(ln(usd_price) * 10000))",
    "discount": "bigint(coalesce(discount_percentage, 0) * 100)",
    "stars": "bigint(rating * 100)",
}
# The initialization grid spans three standard deviations either side of the mean, giving at most 25**3 cells.
_CELLS_PER_STDDEV = 4
_MAX_CELL_INDEX = 12
_NUM_INITIALIZATIONS = 8
# K-means has converged once every centroid coordinate moves by less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def cluster_products(priced_products: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster products that have a positive ``usd_price`` and a rating; segment 1 is the cheapest.

    Initial centroids are fitted to a coarse grid of counts, then k-means iterates over all products
    until convergence. Each non-converged iteration reduces the error, so the loop terminates.
    """
    valid_products = priced_products.filter("usd_price > 0 AND rating IS NOT NULL")
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    products = materialize(
        valid_products.selectExpr("product_id", "usd_price", *feature_exprs)
    )
    if products.isEmpty():
        return products.selectExpr("product_id", "usd_price", "1 AS segment_no")

    points = _StandardizedPoints(products)
    grid = points.summarised(*points.grid_cell())
    means = _fit_initial_centroids(grid.means, grid.sizes, num_segments)
    while True:
        centroids = means
        clusters = points.summarised(points.nearest(centroids))
        cluster_ids = clusters.keys[:, 0]
        means = clusters.means
        if np.abs(means - centroids[cluster_ids]).max() < _CONVERGENCE_TOLERANCE:
            break

    ids_by_price = ", ".join(
        map(str, cluster_ids[np.argsort(means[:, 0], kind="stable")])
    )
    segment_no_sql = (
        f"int(array_position(array({ids_by_price}), {points.nearest(centroids)}))"
    )
    return products.selectExpr(
        "product_id", "usd_price", f"{segment_no_sql} AS segment_no"
    )


class _ClusterStats(NamedTuple):
    keys: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


class _StandardizedPoints:
    """Product features standardized to zero mean and unit variance. Constant features are only centred."""

    def __init__(self, products: DataFrame):
        sum_exprs = [
            f"sum(CAST({term} AS decimal(38,0)))"
            for name in _FEATURES
            for term in (name, f"{name} * {name}")
        ]
        count, *sums = map(int, products.selectExpr("count(*)", *sum_exprs).first())
        moments = list(zip(sums[::2], sums[1::2]))
        self._products = products
        self._mean = [total / count for total, _ in moments]
        self._deviation = [
            math.sqrt(count * sum_sq - total**2) / count or 1
            for total, sum_sq in moments
        ]
        self._axes = [
            f"({name} - {mean}D) / {std}D"
            for name, mean, std in zip(_FEATURES, self._mean, self._deviation)
        ]

    def grid_cell(self) -> list[str]:
        return [
            f"least(greatest(floor({axis} * {_CELLS_PER_STDDEV}), -{_MAX_CELL_INDEX}), {_MAX_CELL_INDEX})"
            for axis in self._axes
        ]

    def nearest(self, centroids: np.ndarray) -> str:
        """Return a SQL expression for the index of a point's nearest centroid."""
        distances = [
            " + ".join(
                f"pow({axis} - {coord}D, 2)" for axis, coord in zip(self._axes, c)
            )
            for c in centroids
        ]
        candidates = ", ".join(
            f"struct({distance} AS distance, {i} AS centre)"
            for i, distance in enumerate(distances)
        )
        return f"array_min(array({candidates})).centre"

    def summarised(self, *key_exprs: str) -> _ClusterStats:
        """Return the size and standardized mean of each group, sorted by group key."""
        groups = self._products.groupBy(*map(F.expr, key_exprs)).agg(
            F.count("*"), *map(F.sum, _FEATURES)
        )
        keys, sizes, sums = np.hsplit(
            np.array(sorted(groups.collect())), [len(key_exprs), len(key_exprs) + 1]
        )
        return _ClusterStats(
            keys, sizes[:, 0], (sums / sizes - self._mean) / self._deviation
        )


def _fit_initial_centroids(
    cells: np.ndarray, weights: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run weighted k-means++ on the grid several times and return the centroids with the lowest error."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit() -> np.ndarray:
        centroids = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        while len(centroids) < num_segments and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        while True:
            labels = squared_distances(centroids).argmin(axis=1)
            new_centroids = np.array(
                [
                    np.average(cells[labels == i], 0, weights[labels == i])
                    for i in np.unique(labels)
                ]
            )
            if new_centroids.shape == centroids.shape and np.allclose(
                new_centroids, centroids
            ):
                return centroids
            centroids = new_centroids

    return min(
        (fit() for _ in range(_NUM_INITIALIZATIONS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )

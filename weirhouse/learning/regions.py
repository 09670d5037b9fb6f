"""Cluster user locations into service regions with k-means.

Lloyd's algorithm is initialized from a uniform grid over the service area. No iteration increases
the squared error, so the result is never worse than that grid. Early iterations run on per-cell
aggregates, whose count is bounded by the area; the last few run on all points, with one aggregation
per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    struct,
)

from weirhouse.analytics.geography import valid_points
from weirhouse.operators.constants import create_local_dataframe
from weirhouse.schemas import LAT_RANGE, LNG_RANGE
from weirhouse.session import checkpoint
from weirhouse.sources.datasets import read_table
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

Point = tuple[float, float]

_CENTROID_SCHEMA = "region_no int, centre_lat double, centre_lng double"
_MAX_ITERATIONS = 300


def fit_centroids(
    points: DataFrame, grid: tuple[int, int] = (2, 4), tolerance: float = 0.05
) -> list[Point]:
    """Fit one centroid per ``grid`` cell, or one per distinct location if there are fewer.

    Each centroid is within ``tolerance`` degrees of the mean of its assigned points. ``points`` is
    scanned several times, so checkpoint it if it is expensive to compute.
    """
    centroids = _fit_coarse_centroids(points, grid)
    if not centroids:
        return []
    for _ in range(_MAX_ITERATIONS):
        by_region = with_region(points, centroids).groupBy("region_no")
        means = {
            region: (lat, lng)
            for region, lat, lng in by_region.avg("lat", "lng").collect()
        }
        num_missing = math.prod(grid) - len(means)
        seeds = _farthest_points(points, centroids)[:num_missing] if num_missing else []
        max_shift = max(
            math.dist(centroids[region], mean) for region, mean in means.items()
        )
        if max_shift <= tolerance and not seeds:
            return [centroids[region] for region in sorted(means)]
        centroids = [means[region] for region in sorted(means)] + seeds
    raise RuntimeError(f"The centres did not settle in {_MAX_ITERATIONS} steps.")


def _fit_coarse_centroids(points: DataFrame, grid: tuple[int, int]) -> list[Point]:
    """Run Lloyd's algorithm on points aggregated into half-degree cells (at most 7,381)."""
    cell_stats = points.groupBy(floor(col("lat") * 2), floor(col("lng") * 2)).agg(
        avg("lat").alias("lat"), avg("lng").alias("lng"), count("*").alias("points")
    )
    cells = np.array(sorted(cell_stats.select("lat", "lng", "points").collect()))
    if not len(cells):
        return []
    coords, weights = cells[:, :2], cells[:, 2]
    low, high = np.transpose([LAT_RANGE, LNG_RANGE])
    grid_indices = np.minimum(
        (coords - low) * grid // (high - low), np.subtract(grid, 1)
    )
    labels = grid_indices[:, 0] * grid[1] + grid_indices[:, 1]
    for _ in range(_MAX_ITERATIONS):
        masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(coords[mask], 0, weights[mask]) for mask in masks]
        )
        nearest = ((coords[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if (nearest == labels).all():
            break
        labels = nearest
    return [(lat, lng) for lat, lng in centroids.tolist()]


def _farthest_points(points: DataFrame, centroids: Sequence[Point]) -> list[Point]:
    """Return seeds for new centroids: the farthest point of each region with multiple locations."""
    location = struct("lat", "lng")
    by_region = with_region(points, centroids).groupBy("region_no")
    farthest = by_region.agg(
        F.max(struct("squared_distance", "lat", "lng")).alias("point"),
        (F.min(location) != F.max(location)).alias("divisible"),
    )
    candidates = farthest.where("divisible").select("point.*").collect()
    return [(lat, lng) for _, lat, lng in sorted(candidates, reverse=True)]


def with_region(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the nearest centroid's ``squared_distance``, ``region_no`` and coordinates."""
    lats, lngs = (
        lit([c[axis] for c in centroids]).cast("array<double>") for axis in (0, 1)
    )
    deltas = [(col("lat") - lat, col("lng") - lng) for lat, lng in centroids]
    distances = array([d_lat * d_lat + d_lng * d_lng for d_lat, d_lng in deltas])
    region_no = (array_position("_distances", col("squared_distance")) - 1).cast("int")
    return (
        points.withColumn("_distances", distances.cast("array<double>"))
        .withColumn("squared_distance", array_min("_distances"))
        .withColumn("region_no", region_no)
        .withColumns({"centre_lat": lats[region_no], "centre_lng": lngs[region_no]})
        .drop("_distances")
    )


def train_regions(points: DataFrame, model: Table) -> Table:
    """Fit centroids to ``points`` and overwrite the ``model`` table with them."""
    centroids = [
        (region, *centroid) for region, centroid in enumerate(fit_centroids(points))
    ]
    return model.replace(
        create_local_dataframe(model.spark, centroids, _CENTROID_SCHEMA)
    )


def assign_regions(points: DataFrame, model: Table) -> DataFrame:
    """Assign points, including ones not seen in training, to the nearest stored centroid."""
    centroids = [(lat, lng) for _, lat, lng in sorted(model.read().collect())]
    return with_region(points, centroids).drop("squared_distance")


def user_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store eight regions from ``user_records``, and assign each location to one."""
    points = checkpoint(
        valid_points(read_table(spark, data_dir, "user_records")).distinct()
    )
    model = train_regions(
        points, Warehouse.scratch(spark).marts.table("region_centres")
    )
    return assign_regions(points, model)

"""K-means clustering of 3D points, such as positions on the unit sphere."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from taplake.sources.scratch import materialize

AXES = ("x", "y", "z")

Point = tuple[float, float, float]


def fit_centroids(
    points: DataFrame,
    k: int,
    cell_size: float = 0.02,
    tolerance: float = 0.001,
    seed: int = 0,
) -> list[Point]:
    """Fit ``k`` centroids to the columns ``x``, ``y`` and ``z``, or one per point if there are fewer points.

    Most iterations run on points aggregated into grid cells of side ``cell_size``, a summary whose size
    does not grow with the data. Passes over the full dataset then continue until no cluster is empty and
    moving the centroids to their cluster means would reduce the cost by at most the fraction ``tolerance``.
    """
    centroids, previous_cost = _fit_grid_centroids(points, k, cell_size, seed), math.inf
    while centroids:
        clusters = _collect_cluster_stats(points, centroids)
        active_centroids = [centroids[cluster.cluster] for cluster in clusters]
        cost = sum(cluster.cost for cluster in clusters)
        gain = sum(
            cluster.points * math.dist(cluster.mean, c) ** 2
            for cluster, c in zip(clusters, active_centroids)
        )
        if len(active_centroids) < k and cost > 0:
            _, *farthest_point = max(cluster.farthest for cluster in clusters)
            centroids = [*active_centroids, tuple(farthest_point)]
        elif gain <= tolerance * cost or cost >= previous_cost:
            return active_centroids
        else:
            centroids, previous_cost = [
                tuple(cluster.mean) for cluster in clusters
            ], cost
    return []


def assign(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the index of each point's nearest centroid as ``cluster`` and the squared distance to it as ``cost``."""
    costs_sql = ", ".join(
        " + ".join(
            f"({axis} - {coord!r}D) * ({axis} - {coord!r}D)"
            for axis, coord in zip(AXES, c)
        )
        for c in centroids
    )
    return (
        points.withColumn(
            "_costs", F.expr(f"cast(array({costs_sql}) as array<double>)")
        )
        .withColumn("cost", F.array_min("_costs"))
        .withColumn(
            "cluster", (F.array_position("_costs", F.col("cost")) - 1).cast("int")
        )
        .drop("_costs")
    )


def _collect_cluster_stats(points: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Collect one row of statistics per non-empty cluster in a single pass over the points."""
    clusters = (
        assign(points, centroids)
        .groupBy("cluster")
        .agg(
            F.count("*").alias("points"),
            F.struct(*(F.avg(axis) for axis in AXES)).alias("mean"),
            F.sum("cost").alias("cost"),
            F.max(F.struct("cost", *AXES)).alias("farthest"),
        )
    )
    return sorted(clusters.collect())


def _fit_grid_centroids(
    points: DataFrame, k: int, cell_size: float, seed: int
) -> list[Point]:
    cells = points.groupBy(
        *(F.floor(F.col(axis) / cell_size).alias(f"cube_{axis}") for axis in AXES)
    ).agg(
        F.array(*(F.avg(axis) for axis in AXES)).alias("mean"),
        F.count("*").alias("weight"),
    )
    cells = materialize(
        cells.sortWithinPartitions(*(f"cube_{axis}" for axis in AXES)), "cubes"
    )
    first_cells = cells.take(k + 1)
    if len(first_cells) <= k or k == 1:
        return [tuple(cell.mean) for cell in first_cells[:k]]
    model = KMeans(k=k, weightCol="weight", seed=seed).fit(
        cells.withColumn("features", array_to_vector("mean"))
    )
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]

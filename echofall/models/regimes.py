"""Cluster volumes into rain regimes, from drizzle to storms, by intensity class distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    get,
    lit,
    struct,
    transform,
    zip_with,
)

from echofall.columns import CATEGORY, SWEEP_KEY, VOLUME_KEY
from echofall.functions.reflectivity import INTENSITY_CLASSES
from echofall.operators.surface import to_rain_points, aggregate_by_sweep
from echofall.settings import RainSettings
from echofall.storage.scratch import materialize

# Clustering has converged when every centroid is within this distance of its cluster mean. No
# volume is then closer to another cluster's mean than to its own by more than twice this value.
CONVERGENCE_TOLERANCE = 0.004

Centroid = Sequence[float]


def compute_class_shares(
    gates: DataFrame, selected_sweeps: DataFrame, settings: RainSettings
) -> DataFrame:
    """Compute each volume's ``shares`` of points per intensity class, driest class first."""
    shares = [
        count_if(col(CATEGORY) == name) / F.count("*") for name in INTENSITY_CLASSES
    ]
    shares_col = array(*shares).alias("shares")
    return aggregate_by_sweep(
        to_rain_points(gates, settings), selected_sweeps, SWEEP_KEY, shares_col
    ).drop("sweep_number")


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return ``struct(distance, index)`` of a volume's nearest centroid, using squared distance."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(
            "shares", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("distance"), index.alias("index"))

    return array_min(transform(_centroids_literal(centroids), distance_with_index))


def _centroids_literal(centroids: Sequence[Centroid]) -> Column:
    return lit([list(centroid) for centroid in centroids]).cast("array<array<double>>")


def _refine_centroids(
    volumes: DataFrame, centroids: list[Centroid], count: int
) -> list[tuple[Centroid, Centroid]]:
    """Iterate to convergence with no empty clusters and return (centroid, cluster mean) pairs.

    Spark's k-means may stop early or leave a cluster empty. An empty cluster is reseeded with the
    volume farthest from its centroid, unless every volume already coincides with a centroid.
    """
    while True:
        nearest = col("nearest")
        clusters = (
            volumes.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy(nearest["index"].alias("number"))
            .agg(
                array(*(avg(col("shares")[i]) for i in range(len(centroids[0])))).alias(
                    "mean"
                ),
                F.max(struct(nearest["distance"].alias("distance"), "shares")).alias(
                    "worst"
                ),
                (F.min("shares") != F.max("shares")).alias("is_mixed"),
            )
            .collect()
        )
        updates = [
            (centroids[cluster.number], cluster.mean) for cluster in sorted(clusters)
        ]
        farthest_points = [cluster.worst for cluster in clusters if cluster.is_mixed]
        if len(clusters) < count and farthest_points:
            centroids = [
                *(centroid for centroid, _ in updates),
                max(farthest_points).shares,
            ]
        elif all(math.dist(*update) <= CONVERGENCE_TOLERANCE for update in updates):
            return updates
        else:
            centroids = [mean for _, mean in updates]


def cluster_into_regimes(shares: DataFrame, count: int, seed: int) -> DataFrame:
    """Add each volume's ``regime``, numbered from the driest, and its cluster mean ``centre``."""
    volumes = materialize(shares, "class-shares")
    regimes = []
    if not volumes.isEmpty():
        model = KMeans(
            k=count, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE / 2
        ).fit(volumes.select(array_to_vector(col("shares")).alias("features")))
        regimes = _refine_centroids(
            volumes, [centroid.tolist() for centroid in model.clusterCenters()], count
        )
    means = [mean for _, mean in regimes]
    cluster_mean = get(
        _centroids_literal(means),
        _nearest_centroid([centroid for centroid, _ in regimes])["index"],
    )
    regime = (
        array_position(_centroids_literal(sorted(means, reverse=True)), col("centre"))
        - 1
    )
    return volumes.withColumn("centre", cluster_mean).select(
        *VOLUME_KEY, "shares", regime.cast("int").alias("regime"), "centre"
    )

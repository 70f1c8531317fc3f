"""Cluster source IP addresses by behaviour using k-means."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    get,
    lit,
    log1p,
)

from watchweir.analytics.threats import source_profiles
from watchweir.sources.tables import save_table
from watchweir.workspace import materialize, scratch_scope

FEATURE_COLUMNS = ("event_count", "critical_events", "targets", "ports", "attack_types")


class ClusteringResult(NamedTuple):
    """The sources with their ``cluster_id``, and each cluster's ``centre`` and ``size``."""

    sources: DataFrame
    centres: DataFrame


def cluster_sources(
    events: DataFrame, folder: str, k: int = 6, seed: int = 42
) -> ClusteringResult:
    """Fit at most ``k`` centroids to the log-transformed source features and save them under ``folder``."""
    profiles = save_table(
        source_profiles(events).select("ip_origen", *FEATURE_COLUMNS),
        folder,
        "profiles",
    )
    with scratch_scope():
        # Most sources have identical features, so fit on the distinct points weighted by count.
        centroids = _fit_centroids(
            materialize(profiles.groupBy(*FEATURE_COLUMNS).count()), k, seed
        )
    sources = profiles.withColumn("cluster_id", nearest_centroid(centroids))
    cluster_sizes = sources.groupBy("cluster_id").agg(count("*").alias("size"))
    clusters = cluster_sizes.withColumn("centre", get(lit(centroids), "cluster_id"))
    return ClusteringResult(sources, save_table(clusters, folder, "centres"))


def nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to a source's log-transformed features."""
    squared_distances = array(
        *[
            sum(
                (log1p(name) - coordinate) ** 2
                for name, coordinate in zip(FEATURE_COLUMNS, centroid)
            )
            for centroid in centroids
        ]
    )
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return centroids by ascending event count; with at most ``k`` distinct points, each is its own centroid."""
    log_features = array(*[log1p(name) for name in FEATURE_COLUMNS])
    first_points = [
        coordinates for (coordinates,) in points.select(log_features).take(k + 1)
    ]
    if len(first_points) <= k:
        return sorted(first_points) or [[0.0] * len(FEATURE_COLUMNS)]
    vectors = points.withColumn("features", array_to_vector(log_features))
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=50).fit(vectors)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())

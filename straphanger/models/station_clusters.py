"""K-means clustering of stations by hourly demand profile."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straphanger.operators.entries import explode_entries
from straphanger.scratch import materialise

HOURS = range(24)


@dataclass(frozen=True)
class ClusteringResult:
    """``stations`` with their ``cluster`` and ``distance``, and ``clusters`` with their centroid."""

    stations: DataFrame
    clusters: DataFrame


def build_demand_profiles(trips: DataFrame, min_calls: int = 20) -> DataFrame:
    """Build each station's ``profile``: the fraction of its ``total_load`` in each hour."""
    hourly_loads = [
        F.sum(F.when(F.col("hour") == hour, F.col("load")).otherwise(0))
        for hour in HOURS
    ]
    return (
        explode_entries(trips, "stop", "call_time", "load")
        .dropna(subset=["stop", "call_time", "load"])
        .withColumn("hour", F.hour("call_time"))
        .groupBy(F.col("stop").alias("station"))
        .agg(
            F.count("*").alias("calls"),
            F.sum("load").alias("total_load"),
            F.array(*hourly_loads).alias("loads"),
        )
        .filter((F.col("calls") >= min_calls) & (F.col("total_load") > 0))
        .select(
            "station",
            "total_load",
            (F.array_position("loads", F.array_max("loads")) - 1)
            .cast("int")
            .alias("busiest_hour"),
            F.transform("loads", lambda load: load / F.col("total_load")).alias(
                "profile"
            ),
        )
    )


def _compute_centroids_and_distances(assignments: DataFrame) -> ClusteringResult:
    """Compute cluster centroids and each station's Euclidean distance to its own centroid."""
    centroid = F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS]).alias(
        "mean_profile"
    )
    clusters = assignments.groupBy("cluster").agg(
        F.count("*").alias("stations"), centroid
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: one row per cluster, regardless of the number of stations.
    stations = assignments.join(F.broadcast(clusters), "cluster")
    return ClusteringResult(
        stations.select(*assignments.columns, distance.alias("distance")), clusters
    )


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each cluster that k-means left empty with the profile farthest from its centroid."""
    non_empty_clusters = {
        row.cluster for row in assignments.select("cluster").distinct().collect()
    }
    for cluster in sorted(set(range(num_clusters)) - non_empty_clusters):
        outlier = (
            _compute_centroids_and_distances(assignments)
            .stations.orderBy(F.desc("distance"), "station")
            .first()
        )
        new_cluster = F.when(F.col("profile") == F.lit(outlier.profile), cluster)
        assignments = assignments.withColumn(
            "cluster", new_cluster.otherwise(F.col("cluster"))
        )
    return assignments


def cluster_stations(
    profiles: DataFrame, max_clusters: int = 6, seed: int = 1
) -> ClusteringResult:
    """Group stations into ``max_clusters`` clusters, capped at the number of distinct profiles."""
    profiles = materialise(profiles)
    num_clusters = min(max_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return _compute_centroids_and_distances(
            profiles.withColumn("cluster", F.lit(0))
        )
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster").fit(
        features
    )
    assignments = materialise(model.transform(features).drop("features"))
    return _compute_centroids_and_distances(
        _fill_empty_clusters(assignments, num_clusters)
    )

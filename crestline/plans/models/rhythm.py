"""Cluster items by their hour-of-day view distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.functions.predicates import is_item_view
from crestline.functions.times import event_ms, hour_of_day
from crestline.sources.folders import output_path
from crestline.sources.scratch import cached, materialize
from crestline.sources.tables import write_table

_HOURS = range(24)

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_KMEANS_SEEDS = (1, 2, 3)


def cluster_day_shapes(
    events: DataFrame, output: str, *, clusters: int = 4, min_views: int = 20
) -> DataFrame:
    """Cluster items with at least ``min_views`` views by their share of views in each UTC hour.

    Each cluster's size and mean ``profile`` are written to the ``centres`` table.
    """
    hour = hour_of_day(event_ms()).alias("hour")
    hourly_views = [
        F.sum(F.when(F.col("hour") == h, F.col("count")).otherwise(0)) for h in _HOURS
    ]
    peak_hour = F.array_position("per_hour", F.array_max("per_hour")) - 1
    item_profiles = materialize(
        events.filter(is_item_view())
        .groupBy("item_id", hour)
        .count()
        .groupBy("item_id")
        .agg(F.sum("count").alias("views"), F.array(*hourly_views).alias("per_hour"))
        .filter(F.col("views") >= min_views)
        .select(
            "item_id",
            "views",
            peak_hour.cast("int").alias("peak_hour"),
            F.transform("per_hour", lambda count: count / F.col("views")).alias(
                "profile"
            ),
        )
    )
    clustered = _assign_clusters(item_profiles, clusters)
    centroid = F.array(*(F.avg(F.col("profile")[h]) for h in _HOURS)).alias("profile")
    centroids = clustered.groupBy("cluster").agg(F.count("*").alias("items"), centroid)
    write_table(centroids, output_path(centroids, output, "centres"))
    return clustered.select("item_id", "views", "peak_hour", "cluster")


def _assign_clusters(item_profiles: DataFrame, clusters: int) -> DataFrame:
    # Spark's k-means fails on fewer than two distinct points.
    if item_profiles.select("profile").distinct().limit(2).count() < 2:
        return item_profiles.withColumn("cluster", F.lit(0))
    features = item_profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=clusters, maxIter=100, tol=1e-3, predictionCol="cluster")
    with cached(features.select("features")) as training:
        models = [kmeans.setSeed(seed).fit(training) for seed in _KMEANS_SEEDS]
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)

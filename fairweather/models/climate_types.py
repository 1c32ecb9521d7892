"""Cluster cities into climate types by their monthly temperature profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    desc,
    expr,
    get,
    lit,
    when,
)

from fairweather.execution import materialize
from fairweather.operators.joins import lookup_join

MONTHS = range(1, 13)


def build_temperature_profiles(seasonal_df: DataFrame) -> DataFrame:
    """Build each city's ``profile`` of twelve monthly mean temperatures. Cities with a missing month are dropped."""
    monthly_means = [
        F.max(when(col("month") == month, col("avg_temperature_celsius")))
        for month in MONTHS
    ]
    profiles_df = seasonal_df.groupBy("city").agg(
        array_compact(array(*monthly_means)).alias("profile")
    )
    return profiles_df.filter(F.size("profile") == len(MONTHS))


def _euclidean_distance(left: str, right: str) -> Column:
    return expr(
        "sqrt({})".format(
            " + ".join(f"pow({left}[{m - 1}] - {right}[{m - 1}], 2)" for m in MONTHS)
        )
    )


def _with_centroid_distance(clustered_df: DataFrame) -> DataFrame:
    centroids_df = clustered_df.groupBy("cluster").agg(
        array(*[avg(get("profile", m - 1)) for m in MONTHS]).alias("mean")
    )
    return lookup_join(clustered_df, centroids_df, ["cluster"]).withColumn(
        "distance", _euclidean_distance("profile", "mean")
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each city's zero-based k-means ``cluster`` and its ``distance`` to the cluster centroid.

    No cluster is empty, unless there are fewer distinct profiles than clusters.
    """
    profiles_df = materialize(profiles_df)
    num_clusters = profiles_df.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles_df.select(
            "city", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster").fit(
        features_df
    )
    clustered_df = model.transform(features_df).drop("features")

    for cluster, size in enumerate(model.summary.clusterSizes):
        if not size:
            farthest_profile = (
                _with_centroid_distance(clustered_df)
                .orderBy(desc("distance"), "city")
                .first()
                .profile
            )
            is_reassigned = col("profile") == lit(farthest_profile)
            clustered_df = clustered_df.withColumn(
                "cluster", when(is_reassigned, cluster).otherwise(col("cluster"))
            )
    return _with_centroid_distance(clustered_df).select("city", "cluster", "distance")

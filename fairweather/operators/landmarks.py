"""Clustering of map objects into landmarks by great-circle distance and name prefix matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    substring_index,
    trim,
)

from fairweather.execution import materialize
from fairweather.functions.names import leading_words
from fairweather.operators.joins import lookup_join
from fairweather.operators.proximity import cluster_by_proximity, mark_isolated


def best_rated_value(value: Column | str) -> Column:
    """Aggregate to the ``value`` of the highest-rated place, with null rates last and ties broken by minimum xid."""
    return min_by(
        value, struct(col("rate").isNull(), -col("rate").cast("bigint"), "xid")
    )


def cluster_landmarks(places: DataFrame, link_m: float = 100) -> DataFrame:
    """Return each distinct place with its cluster ID, the cluster size, and whether it is the best-rated member.

    Places are linked if they are within ``link_m`` and their names are equal or one is a word prefix of the other.
    Each cluster is a connected component of these links, identified by its minimum xid.
    """
    label = nullif(lower(trim("name")), lit("")).alias("label")
    deduplicated = materialize(
        places.select("xid", "rate", "lat", "lon", label).distinct()
    )
    # Use the first word as the blocking key, since linked names always share it.
    points = materialize(
        mark_isolated(
            deduplicated, link_m, substring_index("label", " ", 1), width_in_radii=16
        )
    )

    def explode_name_prefixes(df: DataFrame) -> DataFrame:
        return df.withColumn("related", explode(leading_words("label")))

    members = cluster_by_proximity(
        points.filter("NOT isolated"), link_m, explode_name_prefixes
    )
    clusters = members.groupBy("component").agg(
        F.min("xid").alias("cluster_id"),
        count("*").alias("cluster_size"),
        best_rated_value("xid").alias("best"),
    )
    clustered = lookup_join(
        members.select("component", "xid"), clusters, ["component"]
    ).select(
        "xid",
        "cluster_id",
        "cluster_size",
        (col("xid") == col("best")).alias("is_best"),
    )
    return clustered.union(
        points.filter("isolated").select("xid", "xid", lit(1), lit(True))
    )

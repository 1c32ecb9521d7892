"""Pairwise overlap between the points of interest returned by each city's search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, ceil, col, count, expr, lit, pmod, xxhash64

from fairweather.execution import materialize
from fairweather.operators.joins import broadcast_if_small, lookup_join

CITIES_PER_SLICE = 256


def compute_city_overlap(
    features: DataFrame, cities_per_slice: int = CITIES_PER_SLICE
) -> DataFrame:
    """Return the shared id count and Jaccard similarity for each pair of cities with ids in common.

    Neighbouring cities share many points, so a self-join per point would generate the same pairs many times.
    Instead, points with an identical set of cities are joined once and weighted by their count.
    """
    listings = materialize(features.select("id", "city").dropna().distinct())
    members = listings.join(
        broadcast_if_small(_distinct_city_sets(listings, cities_per_slice)), "id"
    )

    # Salt large city sets to spread their self-join across tasks.
    left = members.select(
        "id",
        pmod(xxhash64("city"), "slices").alias("slice"),
        col("city").alias("city_a"),
    )
    right = members.select(
        "id",
        expr("explode(sequence(0, slices - 1))").alias("slice"),
        col("city").alias("city_b"),
        "points",
    )
    pairs = left.join(right.hint("merge"), ["id", "slice"]).filter(
        col("city_a") < col("city_b")
    )
    shared_counts = pairs.groupBy("city_a", "city_b").agg(
        F.sum("points").alias("shared_count")
    )

    listing_counts = listings.groupBy("city").count()
    for side in ("a", "b"):
        shared_counts = lookup_join(
            shared_counts,
            listing_counts.toDF(f"city_{side}", f"size_{side}"),
            [f"city_{side}"],
        )
    jaccard = expr("shared_count / (size_a + size_b - shared_count)")
    return shared_counts.select(
        "city_a", "city_b", "shared_count", jaccard.alias("overlap")
    )


def _distinct_city_sets(listings: DataFrame, cities_per_slice: int) -> DataFrame:
    """Return a representative ``id`` per set of two or more cities, with the count of ``points`` having exactly that set.

    Sets are compared by size and a 128-bit fingerprint, which avoids collecting their members.
    """
    fingerprint = [
        bit_xor(xxhash64(lit(seed), "city")).alias(f"fingerprint_{seed}")
        for seed in (0, 1)
    ]
    city_sets = (
        listings.groupBy("id")
        .agg(count("*").alias("cities"), *fingerprint)
        .filter(col("cities") > 1)
    )
    distinct_sets = city_sets.groupBy("cities", "fingerprint_0", "fingerprint_1").agg(
        F.min("id").alias("id"), count("*").alias("points")
    )
    return distinct_sets.select(
        "id", "points", ceil(col("cities") / cities_per_slice).alias("slices")
    )

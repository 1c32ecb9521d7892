"""Spatial joins of points of interest to cities and to each other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairweather.execution import materialize
from fairweather.functions.geo import is_valid_coordinate
from fairweather.operators.catalogue import get_city_centres
from fairweather.operators.nearest import prefilter_near_origins, nearest
from fairweather.operators.ranking import top_n_per_group

SEARCH_RADIUS_M = 10_000
SEARCH_MIN_RATE = 2
SEARCH_LIMIT = 50
TOP_RATE = 7


def search_around_cities(
    cities: DataFrame,
    places: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    min_rate: int = SEARCH_MIN_RATE,
    limit: int = SEARCH_LIMIT,
) -> DataFrame:
    """Return the ``limit`` nearest rated places within ``radius_m`` of each city centre. A place may match several cities."""
    centres = get_city_centres(cities)
    rated_places = prefilter_near_origins(
        places.filter(col("rate") >= min_rate), centres, radius_m
    ).distinct()
    matches = nearest(
        centres,
        rated_places,
        origin_key=["city_id"],
        target_key="xid",
        k=limit,
        radius_m=radius_m,
    )
    return matches.select(
        "city_id", "xid", "position", "dist", "name", "rate", "kinds", "lat", "lon"
    )


def assign_nearest_city(
    places: DataFrame, cities: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Return each distinct place with its nearest city, or with nulls if none is within ``radius_m``."""
    points = materialize(places.select("xid", "lat", "lon").distinct())
    matches = nearest(
        points,
        get_city_centres(cities),
        origin_key=["xid"],
        target_key="city_id",
        radius_m=radius_m,
    )
    return points.select("xid").join(
        matches.select("xid", "city_id", "dist"), "xid", "left"
    )


def find_sight_neighbours(
    places: DataFrame,
    radius_m: float = 500,
    limit: int = 5,
    sight_rate: int = TOP_RATE,
    min_rate: int = SEARCH_MIN_RATE,
) -> DataFrame:
    """For each place rated ``sight_rate``, return the ``limit`` nearest other rated places within ``radius_m``."""
    rate = col("rate")
    eligible_places = places.filter(
        is_valid_coordinate() & ((rate >= min_rate) | (rate == sight_rate))
    )
    points = materialize(eligible_places.select("xid", "rate", "lat", "lon").distinct())
    sights = points.filter(rate == sight_rate).drop("rate")
    candidates = points.filter(rate >= min_rate).select(
        col("xid").alias("neighbour_xid"), "lat", "lon"
    )

    # Request one extra neighbour because a sight may match itself.
    matches = nearest(
        sights,
        candidates,
        origin_key=["xid"],
        target_key="neighbour_xid",
        k=limit + 1,
        radius_m=radius_m,
    )
    ranked = top_n_per_group(
        matches.filter("xid != neighbour_xid"),
        ["xid"],
        ["dist", "neighbour_xid"],
        limit,
    )
    return ranked.select("xid", "position", "neighbour_xid", "dist")

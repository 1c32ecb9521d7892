"""Geocoding of city names against a gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fairweather.execution import materialize
from fairweather.functions.geo import haversine_distance_m, is_valid_coordinate
from fairweather.functions.keys import city_slug
from fairweather.operators.catalogue import get_named_cities
from fairweather.operators.joins import lookup_join
from fairweather.operators.nearest import nearest
from fairweather.operators.ranking import first_per_group
from fairweather.operators.spelling import find_similar_names

SAME_PLACE_THRESHOLD_M = 10_000


def _with_slug(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.withColumn("slug", city_slug("name"))


def _as_points(gazetteer: DataFrame) -> DataFrame:
    return _with_slug(gazetteer).select(
        "slug",
        "place_id",
        "name",
        col("latitude").alias("lat"),
        col("longitude").alias("lon"),
    )


def _cities_with_coordinates(catalogue: DataFrame) -> DataFrame:
    cities = get_named_cities(catalogue).select(
        "city_id", "city", "slug", "lat", col("lng").alias("lon")
    )
    return cities.filter(is_valid_coordinate())


def _filter_unresolved(cities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return lookup_join(
        cities, _with_slug(gazetteer).select("slug").distinct(), ["slug"], "left_anti"
    )


def resolve_places_by_slug(gazetteer: DataFrame) -> DataFrame:
    """Return the most populous place for each ``slug``."""
    return first_per_group(
        _with_slug(gazetteer), ["slug"], ["-population", "place_id"]
    ).drop("population")


def geocode(catalogue: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Inner join cities to their resolved place by slug. The city's own country and coordinates are ignored."""
    places = resolve_places_by_slug(gazetteer)
    matched = lookup_join(
        get_named_cities(catalogue).select("city_id", "city", "slug"), places, ["slug"]
    )
    return matched.select("city_id", "city", "slug", *places.drop("slug").columns)


def find_unresolved_names(catalogue: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each name with no gazetteer match, with its catalogue row count and maximum population."""
    names = (
        get_named_cities(catalogue)
        .groupBy("city", "slug")
        .agg(
            count("*").alias("catalogue_rows"),
            F.max("population").alias("max_population"),
        )
    )
    return _filter_unresolved(names, gazetteer).select(*names.columns)


def find_fallback_matches(
    catalogue: DataFrame,
    gazetteer: DataFrame,
    max_edits: int = 3,
    radius_m: float = SAME_PLACE_THRESHOLD_M,
) -> DataFrame:
    """Fuzzy match each unresolved city to a nearby place, ranking by slug edit distance, then geographic distance."""
    cities = materialize(
        _filter_unresolved(_cities_with_coordinates(catalogue), gazetteer)
    )
    places = _as_points(gazetteer).filter(is_valid_coordinate())

    similar_names = find_similar_names(
        *(
            df.select(col("slug").alias("name"), "lat", "lon")
            for df in (cities, places)
        ),
        max_edits,
        radius_m,
    )
    city_variants = lookup_join(
        cities, similar_names.withColumnRenamed("name", "slug"), ["slug"]
    )
    candidates = nearest(
        materialize(city_variants),
        places.withColumnRenamed("slug", "similar_name"),
        origin_key=["city_id", "edits"],
        target_key="place_id",
        radius_m=radius_m,
        on=["similar_name"],
    )
    best_matches = first_per_group(candidates, ["city_id"], ["edits"])
    return best_matches.select("city_id", "city", "place_id", "name", "edits", "dist")


def find_distant_matches(
    catalogue: DataFrame, gazetteer: DataFrame, limit_m: float = SAME_PLACE_THRESHOLD_M
) -> DataFrame:
    """Return cities geocoded more than ``limit_m`` from their own coordinates, with the nearest place of the same slug.

    Weather is loaded for the resolved place and attractions for the catalogue's coordinates, so for these
    cities the two datasets describe different places.
    """
    resolved = lookup_join(
        _cities_with_coordinates(catalogue), resolve_places_by_slug(gazetteer), ["slug"]
    ).select(
        "city_id",
        "city",
        "slug",
        "lat",
        "lon",
        col("place_id").alias("chosen_place_id"),
        haversine_distance_m("lat", "lon", "latitude", "longitude").alias(
            "chosen_dist"
        ),
    )
    distant_matches = materialize(resolved.filter(col("chosen_dist") > limit_m))
    closest = nearest(
        distant_matches,
        _as_points(gazetteer),
        origin_key=["city_id"],
        target_key="place_id",
        on=["slug"],
    )
    return closest.select(
        "city_id",
        "city",
        "chosen_place_id",
        "chosen_dist",
        col("place_id").alias("nearest_place_id"),
        col("dist").alias("nearest_dist"),
    )

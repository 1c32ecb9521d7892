"""Activity jobs: search around cities, flatten the results and publish the attraction facts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fairweather.execution import materialize
from fairweather.functions.geo import is_valid_coordinate
from fairweather.functions.keys import ACTIVITIES_SOURCE, city_slug, object_key
from fairweather.operators import activity_documents, attractions, entity_resolution
from fairweather.operators.bronze import get_file_statuses
from fairweather.operators.catalogue import POPULATION_ORDER, get_named_cities
from fairweather.operators.joins import sparse_join
from fairweather.operators.places import (
    SEARCH_LIMIT,
    SEARCH_MIN_RATE,
    SEARCH_RADIUS_M,
    search_around_cities,
)
from fairweather.operators.profiling import require_unique
from fairweather.operators.ranking import first_per_group
from fairweather.plans.reporting import record_files, side_by_side, store_outcomes
from fairweather.sources import tables
from fairweather.sources.warehouse import Report, Warehouse

LOAD_STATUSES = (
    "no_name",
    "no_coordinates",
    "same_slug",
    "already_landed",
    "unstorable",
    "landed",
)
ACTIVITY_FACTS = (
    tables.ATTRACTIONS,
    tables.ACTIVITIES_BY_CATEGORY,
    tables.ACTIVITY_COUNTS,
)


def land(
    warehouse: Warehouse,
    places: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    min_rate: int = SEARCH_MIN_RATE,
    limit: int = SEARCH_LIMIT,
) -> Report:
    """Land one feature collection per selected city, and report the cities that are skipped and why."""
    cities = warehouse.read(tables.SILVER_CITIES)
    has_valid_coordinates = is_valid_coordinate("lat", "lng")
    searches = first_per_group(
        get_named_cities(cities).filter(has_valid_coordinates),
        ["slug"],
        POPULATION_ORDER,
    ).select(
        object_key(ACTIVITIES_SOURCE, "slug", lit("activities")).alias("object_key"),
        "city_id",
        "lat",
        "lng",
    )

    def fetch_documents(pending_searches: DataFrame) -> DataFrame:
        return activity_documents.assemble(
            pending_searches,
            search_around_cities(pending_searches, places, radius_m, min_rate, limit),
        )

    landed = warehouse.activity_documents.land(searches, fetch_documents).select(
        "city_id", "outcome", "feature_count"
    )
    status = (
        when(col("city").isNull(), "no_name")
        .when(~has_valid_coordinates, "no_coordinates")
        .otherwise(coalesce("outcome", lit("same_slug")))
    )
    outcomes = cities.join(landed, "city_id", "left").withColumns(
        {"status": status, "city": city_slug("city")}
    )
    return store_outcomes(
        warehouse, tables.ACTIVITY_LOAD_OUTCOMES, outcomes, LOAD_STATUSES
    )


def build_silver(warehouse: Warehouse, *next_steps: Callable[[], Report]) -> Report:
    """Rebuild the silver features and attractions from all of bronze. An unreadable document leaves them unchanged.

    Refreshes rely on the file status table, so it is written last, concurrently with any ``next_steps``.
    """
    documents = warehouse.activity_documents.read()
    report = warehouse.replace(
        tables.SILVER_ACTIVITIES,
        activity_documents.flatten_features_with_source(documents),
    )
    report |= store_attractions(warehouse, warehouse.read(tables.SILVER_ACTIVITIES))
    record_statuses = partial(
        record_files, warehouse, tables.ACTIVITY_FILES, get_file_statuses(documents)
    )
    return report | side_by_side(warehouse, record_statuses, *next_steps)


def store_attractions(warehouse: Warehouse, features: DataFrame) -> Report:
    """Deduplicate silver features and overwrite the silver attractions table, the source of the activity facts."""
    return warehouse.replace(
        tables.SILVER_ATTRACTIONS, attractions.deduplicate(features)
    )


def publish_attractions(warehouse: Warehouse) -> Report:
    """Validate that the silver attractions are unique by city and name, then publish them."""
    silver_attractions = warehouse.read(tables.SILVER_ATTRACTIONS)
    require_unique(silver_attractions, ["city", "name"])
    return warehouse.replace(tables.ATTRACTIONS, silver_attractions)


def publish_by_category(warehouse: Warehouse) -> Report:
    """Publish one row per attraction and category, to support filtering by category."""
    by_category = attractions.explode_by_category(
        warehouse.read(tables.SILVER_ATTRACTIONS)
    )
    return warehouse.replace(tables.ACTIVITIES_BY_CATEGORY, by_category)


def publish_counts(warehouse: Warehouse) -> Report:
    """Publish attraction counts per city and category."""
    counts = attractions.count_by_category(warehouse.read(tables.SILVER_ATTRACTIONS))
    return warehouse.replace(tables.ACTIVITY_COUNTS, counts)


def publish_facts(warehouse: Warehouse) -> Report:
    """Rebuild the three activity fact tables from the silver attractions."""
    steps = (publish_attractions, publish_by_category, publish_counts)
    return side_by_side(warehouse, *[partial(step, warehouse) for step in steps])


def rebuild(warehouse: Warehouse) -> Report:
    """Reprocess all feature collections into silver and the three fact tables."""
    return build_silver(warehouse, partial(publish_facts, warehouse))


def publish_for_catalogue(
    warehouse: Warehouse, catalogue: DataFrame, places: DataFrame
) -> Report:
    """Publish the three activity fact tables for every catalogue city, keyed by city_id, without landing documents."""
    search_results = attractions.nullify_empty_strings(
        search_around_cities(catalogue, places).withColumnRenamed("xid", "id")
    )
    report = warehouse.replace(
        tables.CATALOGUE_ATTRACTIONS, attractions.deduplicate(search_results, "city_id")
    )
    catalogue_attractions = warehouse.read(tables.CATALOGUE_ATTRACTIONS)
    return report | side_by_side(
        warehouse,
        partial(
            warehouse.replace,
            tables.CATALOGUE_ACTIVITIES_BY_CATEGORY,
            attractions.explode_by_category(catalogue_attractions, "city_id"),
        ),
        partial(
            warehouse.replace,
            tables.CATALOGUE_ACTIVITY_COUNTS,
            attractions.count_by_category(catalogue_attractions, "city_id"),
        ),
    )


def publish_landmarks(warehouse: Warehouse, places: DataFrame) -> Report:
    """Overwrite the merged landmark records and the mapping table from map objects to landmarks."""
    members = materialize(entity_resolution.resolve_landmarks(places))
    landmark_ids = members.groupBy("component").agg(
        F.min("xid").alias("landmark_id"), count("*").alias("objects")
    )
    object_mapping = sparse_join(
        members, landmark_ids.filter("objects > 1"), "component"
    )
    object_mapping = object_mapping.withColumn(
        "landmark_id", coalesce("landmark_id", "xid")
    )
    return side_by_side(
        warehouse,
        partial(
            warehouse.replace,
            tables.LANDMARKS,
            entity_resolution.merge_landmarks(members),
        ),
        partial(warehouse.replace, tables.LANDMARK_OBJECTS, object_mapping),
    )

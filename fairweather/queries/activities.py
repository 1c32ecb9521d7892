"""Queries that transform per-city place search results into the published attraction tables."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.operators import attractions, overlap, sketches
from fairweather.operators.ranking import top_n_rows
from fairweather.plans import activities
from fairweather.queries.common import (
    create_empty_warehouse,
    read_features,
    restore_documents,
)
from fairweather.sources import tables
from fairweather.sources.csv_files import add_record_positions
from fairweather.sources.inputs import read_input, read_inputs
from fairweather.sources.warehouse import Warehouse


def activities_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the feature collections to a bronze folder and build the silver features from its files."""
    warehouse = create_empty_warehouse(spark)
    restore_documents(
        warehouse.activity_documents, read_input(spark, data_dir, "activity_files")
    )
    activities.build_silver(warehouse)
    return warehouse.read(tables.SILVER_ACTIVITIES).drop("source_file")


def _create_warehouse_with_attractions(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    activities.store_attractions(warehouse, read_features(spark, data_dir))
    return warehouse


def fact_city_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each city's attractions, deduplicated by location and then by name, keeping the highest rated."""
    warehouse = _create_warehouse_with_attractions(spark, data_dir)
    activities.publish_attractions(warehouse)
    return warehouse.read(tables.ATTRACTIONS)


def fact_city_activities_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the attractions exploded by top-level category."""
    warehouse = _create_warehouse_with_attractions(spark, data_dir)
    activities.publish_by_category(warehouse)
    return warehouse.read(tables.ACTIVITIES_BY_CATEGORY)


def fact_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three activity fact tables and return the attraction count per city and category."""
    warehouse = _create_warehouse_with_attractions(spark, data_dir)
    activities.publish_facts(warehouse)
    return warehouse.read(tables.ACTIVITY_COUNTS)


def attractions_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the attractions as sorted CSV files and read them back with each record's position."""
    return add_record_positions(fact_city_attractions(spark, data_dir))


def attractions_for_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the activity fact tables for the full catalogue and return the attractions."""
    warehouse = create_empty_warehouse(spark)
    activities.publish_for_catalogue(
        warehouse, *read_inputs(spark, data_dir, "city_catalogue", "poi_places")
    )
    return warehouse.read(tables.CATALOGUE_ATTRACTIONS)


def attraction_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's deduplication outcome and, if dropped, the pass and the feature that superseded it."""
    return attractions.audit_deduplication(read_features(spark, data_dir))


def attractions_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's features before and after deduplication."""
    return attractions.count_deduplication_rows(read_features(spark, data_dir))


def top_activity_rows(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Return the top ``n`` features ordered by city and rating, for manual review of near-duplicates."""
    sort_keys = [
        "-city",
        "-rate",
        "dist",
        "id",
        "name",
        "kinds",
        "lat",
        "lon",
        "feature",
    ]
    return top_n_rows(read_features(spark, data_dir), sort_keys, n)


def city_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot attraction counts to one row per city and one column per category."""
    return attractions.pivot_category_counts(
        attractions.deduplicate(read_features(spark, data_dir))
    )


def shared_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city pairs with places in common. These places are double-counted when summing across cities."""
    return overlap.compute_city_overlap(read_features(spark, data_dir))


def approx_distinct_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of places and names per tag, across all cities."""
    return sketches.estimate_distinct_per_tag(read_features(spark, data_dir))

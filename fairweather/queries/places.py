"""Point of interest (POI) queries: spatial joins, clustering and tag statistics."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.operators import areas, landmarks, places, sketches, tags
from fairweather.plans import activities
from fairweather.queries.common import create_empty_warehouse
from fairweather.sources import tables
from fairweather.sources.inputs import read_input, read_inputs


def pois_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 nearest rated POIs within 10 km of each catalogue city."""
    return places.search_around_cities(
        *read_inputs(spark, data_dir, "city_catalogue", "poi_places")
    )


def poi_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each POI to the nearest city within 10 km, if any."""
    return places.assign_nearest_city(
        *read_inputs(spark, data_dir, "poi_places", "city_catalogue")
    )


def nearby_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest rated POIs within 500 m of each top-rated POI."""
    return places.find_sight_neighbours(read_input(spark, data_dir, "poi_places"))


def metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group large cities into metro areas: connected components of overlapping search radii."""
    return areas.find_metro_areas(read_input(spark, data_dir, "city_catalogue"))


def sightseeing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with high POI density."""
    return areas.find_sightseeing_districts(read_input(spark, data_dir, "poi_places"))


def landmark_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each POI to a cluster based on proximity and exact or prefix name matches."""
    return landmarks.cluster_landmarks(read_input(spark, data_dir, "poi_places"))


def landmark_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve POIs to one published record per landmark, handling misspelt, reworded and missing names."""
    warehouse = create_empty_warehouse(spark)
    activities.publish_landmarks(warehouse, read_input(spark, data_dir, "poi_places"))
    return warehouse.read(tables.LANDMARKS)


def poi_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tags into one row per POI and tag, flagging top-level categories."""
    return tags.explode_tags(read_input(spark, data_dir, "poi_places"))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of POI tags."""
    return tags.count_tag_pairs(read_input(spark, data_dir, "poi_places"))


def tag_hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct and rolled-up POI counts for each node in the tag hierarchy."""
    return tags.rollup_tag_counts(
        *read_inputs(spark, data_dir, "poi_places", "poi_kinds")
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent names, for which deduplication by name would merge unrelated POIs."""
    return sketches.estimate_frequent_names(read_input(spark, data_dir, "poi_places"))

"""Queries over the city catalogue and the gazetteer."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.execution import new_scratch_path
from fairweather.operators import catalogue, geocoding
from fairweather.operators.profiling import value_counts
from fairweather.plans import cities
from fairweather.queries.common import (
    create_empty_warehouse,
    create_warehouse_with_cities,
)
from fairweather.sources import tables
from fairweather.sources.csv_files import write_csv
from fairweather.sources.inputs import read_catalogue, read_input, read_inputs
from fairweather.sources.upserts import read_changes


def cities_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalogue CSV files and load all records into the typed bronze cities table."""
    warehouse = create_empty_warehouse(spark)
    cities.load_bronze(
        warehouse,
        catalogue.parse_catalogue_files(read_input(spark, data_dir, "catalogue_files")),
    )
    return warehouse.read(tables.BRONZE_CITIES)


def cities_silver_top50(
    spark: SparkSession, data_dir: str, n: int = catalogue.DEFAULT_CITY_COUNT
) -> DataFrame:
    """Write the ``n`` most populous cities to silver. Weather and activities are loaded for these cities."""
    warehouse = create_empty_warehouse(spark)
    cities.select_cities(warehouse, read_input(spark, data_dir, "city_catalogue"), n)
    return warehouse.read(tables.SILVER_CITIES)


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cities and publish them as the star schema's dimension table."""
    warehouse = create_warehouse_with_cities(spark, data_dir)
    cities.publish_dimension(warehouse)
    return warehouse.read(tables.DIM_CITY)


def cities_in_country(
    spark: SparkSession, data_dir: str, country: str = "Veldrunia"
) -> DataFrame:
    """Return the catalogue rows for the given country."""
    return catalogue.filter_by_country(
        read_input(spark, data_dir, "city_catalogue"), country
    )


def cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue rows per country, sorted by descending count."""
    return value_counts(read_input(spark, data_dir, "city_catalogue"), "country")


def catalogue_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full catalogue as CSV and read it back with the same reader the jobs use."""
    path = f"{new_scratch_path(spark, 'export')}/cities.csv"
    write_csv(read_input(spark, data_dir, "city_catalogue"), path)
    return read_catalogue(spark, path)


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue, upsert the update files into it and return each city with its change type."""
    warehouse = create_empty_warehouse(spark)
    cities.store_catalogue(warehouse, read_input(spark, data_dir, "city_catalogue"))
    updates = catalogue.parse_catalogue_files(
        read_input(spark, data_dir, "catalogue_files")
    )
    return read_changes(
        warehouse, tables.CATALOGUE, cities.revise_catalogue(warehouse, updates)
    )


def city_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's SCD Type 2 history, with validity intervals, from the catalogue and its update files."""
    warehouse = create_empty_warehouse(spark)
    initial_catalogue, update_files = read_inputs(
        spark, data_dir, "city_catalogue", "catalogue_files"
    )
    cities.store_versions(
        warehouse, initial_catalogue, catalogue.parse_catalogue_files(update_files)
    )
    return warehouse.read(tables.CITY_VERSIONS)


def city_selection_changes(
    spark: SparkSession, data_dir: str, n: int = catalogue.DEFAULT_CITY_COUNT
) -> DataFrame:
    """Diff the top ``n`` cities before and after the catalogue updates, to identify which need a backfill."""
    before, update_files = read_inputs(
        spark, data_dir, "city_catalogue", "catalogue_files"
    )
    after = catalogue.apply_revisions(
        before,
        catalogue.get_latest_records(catalogue.parse_catalogue_files(update_files)),
    )
    return catalogue.diff_top_cities(before, after, n)


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each city name to a gazetteer place."""
    return geocoding.geocode(
        *read_inputs(spark, data_dir, "city_catalogue", "gazetteer")
    )


def unresolved_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city names with no gazetteer match. Weather cannot be loaded for these cities."""
    return geocoding.find_unresolved_names(
        *read_inputs(spark, data_dir, "city_catalogue", "gazetteer")
    )


def geocode_fallback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unresolved city to a place within 10 km whose name has an edit distance of at most 3."""
    return geocoding.find_fallback_matches(
        *read_inputs(spark, data_dir, "city_catalogue", "gazetteer")
    )


def geocode_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities that resolve to a same-named place more than 10 km away and would get the wrong weather."""
    return geocoding.find_distant_matches(
        *read_inputs(spark, data_dir, "city_catalogue", "gazetteer")
    )

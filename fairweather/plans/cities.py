"""City jobs: ingest catalogue records, select cities and publish the city dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fairweather.execution import materialize
from fairweather.operators.catalogue import (
    DEFAULT_CITY_COUNT,
    apply_revisions,
    build_city_dimension,
    conform_city_schema,
    get_latest_records,
    get_top_cities,
)
from fairweather.operators.versions import build_city_versions
from fairweather.sources import tables
from fairweather.sources.upserts import UpsertResult, upsert
from fairweather.sources.warehouse import Report, Warehouse


def load_bronze(warehouse: Warehouse, deliveries: DataFrame) -> Report:
    """Write the typed records of delivered catalogue files to bronze unchanged, including duplicates."""
    return warehouse.replace(tables.BRONZE_CITIES, deliveries)


def select_cities(
    warehouse: Warehouse, catalogue: DataFrame, city_count: int = DEFAULT_CITY_COUNT
) -> Report:
    """Write the most populous cities to silver. Weather and activities are loaded for these cities."""
    return warehouse.replace(
        tables.SILVER_CITIES, get_top_cities(catalogue, city_count)
    )


def publish_dimension(warehouse: Warehouse) -> Report:
    """Publish the selected cities as the dimension table of the star schema."""
    return warehouse.replace(
        tables.DIM_CITY, build_city_dimension(warehouse.read(tables.SILVER_CITIES))
    )


def refresh_dimension(
    warehouse: Warehouse, city_count: int = DEFAULT_CITY_COUNT
) -> Report:
    """Select and publish cities from the catalogue table, falling back to bronze if it does not exist."""
    if warehouse.has(tables.CATALOGUE):
        cities = warehouse.read(tables.CATALOGUE).drop("change")
    else:
        cities = conform_city_schema(
            warehouse.read(tables.BRONZE_CITIES).drop("object_key")
        )
    return select_cities(warehouse, cities, city_count) | publish_dimension(warehouse)


def store_versions(
    warehouse: Warehouse, catalogue: DataFrame, deliveries: DataFrame
) -> Report:
    """Write every version of each city with its validity period (SCD Type 2), and quarantine records without an id."""
    records = materialize(deliveries)
    return _quarantine_missing_ids(warehouse, records) | warehouse.replace(
        tables.CITY_VERSIONS, build_city_versions(catalogue, records)
    )


def store_catalogue(warehouse: Warehouse, catalogue: DataFrame) -> Report:
    """Write the full catalogue as the target table for upserts from later deliveries."""
    return warehouse.replace(
        tables.CATALOGUE, catalogue.withColumn("change", lit("inserted"))
    )


def revise_catalogue(warehouse: Warehouse, deliveries: DataFrame) -> UpsertResult:
    """Upsert the records of delivered files by city_id, and quarantine records without an id."""
    records = materialize(deliveries)
    quarantine_report = _quarantine_missing_ids(warehouse, records)
    revisions = materialize(get_latest_records(records))
    upsert_result = upsert(
        warehouse, tables.CATALOGUE, revisions, apply_revisions, scope=["city_id"]
    )
    return UpsertResult(upsert_result.touched, quarantine_report | upsert_result.report)


def _quarantine_missing_ids(warehouse: Warehouse, records: DataFrame) -> Report:
    return warehouse.replace(
        tables.CITIES_WITHOUT_ID, records.filter(col("city_id").isNull())
    )

"""Queries that plan weather loads and land raw documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairweather.execution import materialize
from fairweather.operators import (
    activity_documents,
    places,
    weather_documents,
    weather_loads,
)
from fairweather.plans import activities, cities, weather
from fairweather.queries.common import (
    BACKFILL_END,
    LAST_COMPLETE_DAY,
    RUN_DATE,
    create_warehouse_with_cities,
    create_warehouse_with_documents,
)
from fairweather.sources import tables
from fairweather.sources.inputs import read_input, read_inputs


def load_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's date range and target document, and whether that document already exists."""
    requests, documents = read_inputs(spark, data_dir, "load_requests", "weather_files")
    return weather_loads.mark_landed(weather_loads.plan_requests(requests), documents)


def extract_requested_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rows matching each request."""
    requests, hourly = read_inputs(spark, data_dir, "load_requests", "weather_hourly")
    loads = materialize(weather_loads.plan_requests(requests))
    return weather_loads.extract_periods(hourly, loads, "request_id").drop("slice")


def weather_backfill_load(
    spark: SparkSession,
    data_dir: str,
    start: date = weather_loads.HISTORY_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Land historical weather for the selected cities and return the documents flattened to hourly rows."""
    warehouse = create_warehouse_with_cities(spark, data_dir)
    weather.backfill(
        warehouse,
        *read_inputs(spark, data_dir, "gazetteer", "weather_hourly"),
        start,
        end
    )
    return weather_documents.flatten_hours_with_location(
        warehouse.weather_documents.read()
    )


def weather_monthly_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land the previous month's weather for the selected cities and return the status of each load."""
    warehouse = create_warehouse_with_cities(spark, data_dir)
    weather.load_previous_month(
        warehouse,
        *read_inputs(spark, data_dir, "gazetteer", "weather_hourly"),
        run_date
    )
    return warehouse.read(tables.MONTHLY_LOAD_OUTCOMES).drop("object_key")


def bronze_append_only_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the requested documents that are missing from bronze and return the status of each load."""
    warehouse = create_warehouse_with_documents(spark, data_dir)
    weather.serve_requests(
        warehouse,
        *read_inputs(spark, data_dir, "load_requests", "gazetteer", "weather_hourly")
    )
    return warehouse.read(tables.REQUESTED_LOAD_OUTCOMES).select(
        "object_key", "city", "status", "hours"
    )


def weather_catchup_run(
    spark: SparkSession,
    data_dir: str,
    start: date = weather_loads.HISTORY_START,
    end: date = LAST_COMPLETE_DAY,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Backfill missing dates for the selected cities, republish, and return the backfill status of each gap."""
    warehouse = create_warehouse_with_documents(spark, data_dir)
    cities.select_cities(warehouse, read_input(spark, data_dir, "city_catalogue"))
    weather.catch_up(
        warehouse,
        *read_inputs(spark, data_dir, "gazetteer", "weather_hourly"),
        start,
        end,
        as_of
    )
    return warehouse.read(tables.FILLED_GAPS)


def activities_bronze_load(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = places.SEARCH_RADIUS_M,
    min_rate: int = places.SEARCH_MIN_RATE,
    limit: int = places.SEARCH_LIMIT,
) -> DataFrame:
    """Land the nearest rated places for each selected city and return the documents flattened to one row per feature."""
    warehouse = create_warehouse_with_cities(spark, data_dir)
    activities.land(
        warehouse, read_input(spark, data_dir, "poi_places"), radius_m, min_rate, limit
    )
    return activity_documents.extract_raw_features(
        warehouse.activity_documents.read()
    ).drop("feature", "source_file")

"""Jobs that build the full star schema: one dimension table and five fact tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from fairweather.operators.catalogue import DEFAULT_CITY_COUNT
from fairweather.operators.weather_loads import (
    HISTORY_START,
    plan_backfill,
    plan_previous_month,
)
from fairweather.plans import activities, cities, weather
from fairweather.plans.reporting import side_by_side
from fairweather.sources import tables
from fairweather.sources.warehouse import Report, Warehouse


def first_run(
    warehouse: Warehouse,
    catalogue: DataFrame,
    gazetteer: DataFrame,
    hourly: DataFrame,
    places: DataFrame,
    *,
    run_date: date,
    backfill_end: date,
    backfill_start: date = HISTORY_START,
    city_count: int = DEFAULT_CITY_COUNT,
) -> Report:
    """Run the initial load of an empty warehouse. A rerun after an interruption lands only the missing documents."""
    report = cities.select_cities(warehouse, catalogue, city_count)
    selected_cities = warehouse.read(tables.SILVER_CITIES)

    def run_weather_pipeline() -> Report:
        # Land the backfill and the first monthly load together to halve the scans of the hourly data.
        backfill_loads = plan_backfill(selected_cities, backfill_start, backfill_end)
        loads = backfill_loads.unionByName(
            plan_previous_month(selected_cities, run_date)
        )
        landing_report = weather.land(
            warehouse, loads, gazetteer, hourly, tables.BACKFILL_OUTCOMES
        )
        return landing_report | weather.rebuild(warehouse, run_date)

    def run_activities_pipeline() -> Report:
        return activities.land(warehouse, places) | activities.rebuild(warehouse)

    def run_city_pipeline() -> Report:
        return cities.store_catalogue(warehouse, catalogue) | cities.publish_dimension(
            warehouse
        )

    return report | side_by_side(
        warehouse, run_city_pipeline, run_weather_pipeline, run_activities_pipeline
    )


def rebuild(
    warehouse: Warehouse,
    catalogue: DataFrame,
    as_of: date,
    city_count: int = DEFAULT_CITY_COUNT,
) -> Report:
    """Reprocess the catalogue and all raw documents into silver and gold without modifying bronze."""

    def run_city_pipeline() -> Report:
        return cities.store_catalogue(warehouse, catalogue) | cities.refresh_dimension(
            warehouse, city_count
        )

    return side_by_side(
        warehouse,
        run_city_pipeline,
        partial(weather.rebuild, warehouse, as_of),
        partial(activities.rebuild, warehouse),
    )


def read_published_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the six published tables into a dict keyed by table name."""
    return {table.name: warehouse.read(table) for table in tables.STAR_SCHEMA}


def register_views(warehouse: Warehouse) -> None:
    """Register each published table as a temporary view of the same name for use in ``spark.sql``."""
    for name, df in read_published_tables(warehouse).items():
        df.createOrReplaceTempView(name)

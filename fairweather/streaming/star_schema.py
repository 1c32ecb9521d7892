"""Incremental refresh of the whole star schema."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from fairweather.operators.catalogue import DEFAULT_CITY_COUNT
from fairweather.plans import cities
from fairweather.plans.reporting import side_by_side
from fairweather.sources.warehouse import Report, Warehouse
from fairweather.streaming.activities import refresh_attractions
from fairweather.streaming.weather import refresh_from_documents


def refresh(
    warehouse: Warehouse,
    deliveries: DataFrame,
    as_of: date,
    city_count: int = DEFAULT_CITY_COUNT,
) -> Report:
    """Ingest catalogue deliveries and unprocessed documents, producing the same result as a full rebuild."""

    def refresh_cities() -> Report:
        return cities.revise_catalogue(
            warehouse, deliveries
        ).report | cities.refresh_dimension(warehouse, city_count)

    refresh_weather = partial(refresh_from_documents, warehouse, as_of)
    return side_by_side(
        warehouse,
        refresh_cities,
        refresh_weather,
        partial(refresh_attractions, warehouse),
    )

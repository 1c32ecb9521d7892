"""Queries that replay an input table through a streaming job in several micro-batches and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairweather import schemas
from fairweather.execution import new_scratch_path
from fairweather.operators.weather_facts import union_facts
from fairweather.plans.weather import WEATHER_FACTS
from fairweather.queries.common import RUN_DATE, create_empty_warehouse
from fairweather.sources import tables
from fairweather.sources.inputs import input_path, stream_hours
from fairweather.sources.warehouse import Warehouse
from fairweather.streaming import activities, weather
from fairweather.streaming.replay import prepare_replay_source


def _hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source = prepare_replay_source(
        spark, input_path(data_dir, "weather_hourly"), schemas.HOURLY_SCHEMA
    )
    return stream_hours(spark, source.folder, source.bytes_per_batch)


def stream_weather_refresh(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Incrementally merge weather documents into silver and return the union of both fact tables."""
    source = prepare_replay_source(
        spark, input_path(data_dir, "weather_files"), schemas.DOCUMENT_SCHEMA
    )
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), weather_archives=[source.folder]
    )
    weather.refresh_from_documents(warehouse, as_of, source.bytes_per_batch)
    return union_facts(*map(warehouse.read, WEATHER_FACTS))


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather from hourly records that may arrive late or span several micro-batches."""
    warehouse = create_empty_warehouse(spark)
    weather.maintain_days(warehouse, _hourly_stream(spark, data_dir))
    return warehouse.read(tables.RUNNING_DAYS).drop("temperature_count", "batch_id")


def stream_latest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest revision for each city and hour as revisions arrive."""
    warehouse = create_empty_warehouse(spark)
    weather.maintain_latest_hours(warehouse, _hourly_stream(spark, data_dir))
    return warehouse.read(tables.LATEST_HOURS)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily row and load counts, including rows that arrived too late for their monthly run."""
    warehouse = create_empty_warehouse(spark)
    weather.monitor_loads(warehouse, _hourly_stream(spark, data_dir))
    return warehouse.read(tables.DAILY_ARRIVALS)


def stream_attractions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the deduplicated attractions table as GeoJSON feature collections arrive."""
    source = prepare_replay_source(
        spark, input_path(data_dir, "activity_files"), schemas.DOCUMENT_SCHEMA
    )
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), activity_archives=[source.folder]
    )
    activities.refresh_attractions(warehouse, source.bytes_per_batch)
    return warehouse.read(tables.ATTRACTIONS)

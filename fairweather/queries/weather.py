"""Queries that transform raw weather documents or hourly records into daily aggregates and fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairweather.execution import materialize
from fairweather.functions.dates import to_local_date
from fairweather.operators import weather_days, weather_documents, weather_facts
from fairweather.plans import cities, weather
from fairweather.queries.common import (
    FIRST_DAY_AFTER_BACKFILL,
    RUN_DATE,
    create_empty_warehouse,
    read_daily_weather,
    restore_documents,
    create_warehouse_with_documents,
)
from fairweather.sources import tables
from fairweather.sources.inputs import read_input, read_inputs
from fairweather.sources.tables import Table
from fairweather.sources.upserts import read_changes


def weather_units_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the units of measure that the raw documents declare for each field."""
    warehouse = create_warehouse_with_documents(spark, data_dir)
    weather.load_units(warehouse)
    return warehouse.read(tables.WEATHER_UNITS)


def weather_rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw documents and list them with their rejection reason."""
    warehouse = create_warehouse_with_documents(spark, data_dir)
    weather.quarantine(warehouse)
    return warehouse.read(tables.QUARANTINED_WEATHER).drop("body")


def weather_hours_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the arrays in valid documents into typed hourly rows."""
    return weather_documents.flatten_hours(read_input(spark, data_dir, "weather_files"))


def weather_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw documents to a bronze directory and build the daily silver table from those files."""
    warehouse = create_empty_warehouse(spark)
    restore_documents(
        warehouse.weather_documents, read_input(spark, data_dir, "weather_files")
    )
    weather.build_silver(warehouse)
    return warehouse.read(tables.SILVER_WEATHER).drop("source_file")


def daily_weather_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates for each load, without deduplicating across loads."""
    return weather_days.aggregate_daily_per_load(
        read_input(spark, data_dir, "weather_hourly")
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city and date, from the load whose file name sorts last."""
    return read_daily_weather(spark, data_dir)


def daily_weather_upsert(
    spark: SparkSession, data_dir: str, new_from: date = FIRST_DAY_AFTER_BACKFILL
) -> DataFrame:
    """Write daily rows from earlier loads, upsert the later loads, and return each row with its change type."""
    warehouse = create_empty_warehouse(spark)
    daily_df = materialize(
        weather_days.aggregate_daily_with_load_time(
            read_input(spark, data_dir, "weather_hourly")
        )
    )
    is_new = to_local_date("load_time") >= new_from
    weather.store_latest_days(warehouse, daily_df.filter(~is_new))
    merge_result = weather.upsert_latest_days(warehouse, daily_df.filter(is_new))
    return read_changes(warehouse, tables.LATEST_DAYS, merge_result).drop("load_time")


def _publish_fact_from_hourly(
    spark: SparkSession, data_dir: str, fact: Table, as_of: date
) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    weather.build_silver_from_hours(
        warehouse, read_input(spark, data_dir, "weather_hourly")
    )
    weather.publish_facts(warehouse, as_of, [fact])
    return warehouse.read(fact)


def fact_weather_monthly_by_year(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Publish weather aggregates by city, year and month for the last three years."""
    return _publish_fact_from_hourly(spark, data_dir, tables.MONTHLY_FACT, as_of)


def fact_weather_l3y_avg(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Publish weather aggregates by city and calendar month across the last three years."""
    return _publish_fact_from_hourly(spark, data_dir, tables.SEASONAL_FACT, as_of)


def weather_rebuild(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Rebuild silver and both weather fact tables from all raw documents, and return the union of the facts."""
    warehouse = create_warehouse_with_documents(spark, data_dir)
    weather.rebuild(warehouse, as_of)
    return weather_facts.union_facts(*map(warehouse.read, weather.WEATHER_FACTS))


def weather_monthly_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest the previous month, rebuild from all raw documents, and return the monthly fact table."""
    warehouse = create_warehouse_with_documents(spark, data_dir)
    cities.select_cities(warehouse, read_input(spark, data_dir, "city_catalogue"))
    weather.monthly_run(
        warehouse,
        *read_inputs(spark, data_dir, "gazetteer", "weather_hourly"),
        run_date
    )
    return warehouse.read(tables.MONTHLY_FACT)

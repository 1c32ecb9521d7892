"""Date constants and warehouse helpers shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairweather.execution import new_scratch_path, repartition_if_needed
from fairweather.operators.activity_documents import flatten_features
from fairweather.operators.weather_days import aggregate_daily_weather
from fairweather.plans.cities import select_cities
from fairweather.sources.documents import DocumentStore
from fairweather.sources.inputs import input_path, read_input
from fairweather.sources.warehouse import Warehouse

RUN_DATE = date(2027, 1, 5)
BACKFILL_END = date(2026, 6, 30)
FIRST_DAY_AFTER_BACKFILL = date(2026, 7, 1)
LAST_COMPLETE_DAY = date(2026, 12, 31)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse under the shared directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_with_documents(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose bronze layer is seeded by the document tables in ``data_dir``, read in place."""
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        weather_archives=[input_path(data_dir, "weather_files")],
        activity_archives=[input_path(data_dir, "activity_files")],
    )


def restore_documents(store: DocumentStore, documents: DataFrame) -> None:
    """Write all rows of a document table to ``store``, raising ``ValueError`` if any fails to land."""
    if (
        failed_rows := store.add(repartition_if_needed(documents, "object_key"))
        .filter("outcome != 'landed'")
        .take(1)
    ):
        raise ValueError(
            f"Cannot store {failed_rows[0].object_key!r}: {failed_rows[0].outcome}."
        )


def create_warehouse_with_cities(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse containing only the selected cities."""
    warehouse = create_empty_warehouse(spark)
    select_cities(warehouse, read_input(spark, data_dir, "city_catalogue"))
    return warehouse


def read_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly weather in ``data_dir`` and aggregate it to one row per city and date."""
    return aggregate_daily_weather(read_input(spark, data_dir, "weather_hourly"))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity documents in ``data_dir`` and flatten them to one row per feature."""
    return flatten_features(read_input(spark, data_dir, "activity_files"))

"""Data profiling and data quality queries that validate the jobs' assumptions about their inputs."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairweather.execution import run_concurrently, materialize
from fairweather.operators import (
    activity_documents,
    bronze,
    profiling,
    star,
    weather_documents,
    weather_facts,
    weather_quality,
)
from fairweather.operators.attractions import deduplicate
from fairweather.operators.joins import union_all
from fairweather.operators.profiling import prepend_labels
from fairweather.operators.weather_days import last_load_wins
from fairweather.operators.weather_loads import HISTORY_START
from fairweather.plans import activities, audit, weather
from fairweather.queries.common import (
    LAST_COMPLETE_DAY,
    RUN_DATE,
    create_empty_warehouse,
    read_features,
    restore_documents,
)
from fairweather.schemas import MEASURES
from fairweather.sources.inputs import read_input, read_inputs
from fairweather.sources.tables import RECONCILIATION

NUMERIC_COLUMNS = {
    "city_catalogue": ("lat", "lng", "population"),
    "poi_places": ("rate", "lat", "lon"),
    "weather_hourly": MEASURES,
}
IDENTIFIER_COLUMNS = (
    ("city_catalogue", "city"),
    ("gazetteer", "name"),
    ("poi_places", "xid"),
    ("poi_places", "name"),
    ("weather_hourly", "city"),
)
CATEGORICAL_COLUMNS = (
    ("city_catalogue", "country"),
    ("city_catalogue", "city"),
    ("weather_hourly", "city"),
)


def _profile_each_column(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[tuple[str, str]],
    profile: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    return union_all(
        prepend_labels(
            profile(read_input(spark, data_dir, table), column),
            table_name=table,
            column_name=column,
        )
        for table, column in columns
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the populated and missing value counts for each column of the main inputs."""
    return union_all(
        prepend_labels(
            profiling.profile_columns(read_input(spark, data_dir, table)),
            table_name=table,
        )
        for table in NUMERIC_COLUMNS
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the numeric columns of the main inputs."""
    inputs = {
        table: read_input(spark, data_dir, table).select(*columns)
        for table, columns in NUMERIC_COLUMNS.items()
    }
    return profiling.describe_numeric(inputs)


def duplicate_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and duplicate values in the name and ID columns."""
    return _profile_each_column(
        spark, data_dir, IDENTIFIER_COLUMNS, profiling.repeated_values
    )


def distinct_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct countries and cities in the catalogue and the weather data."""
    return _profile_each_column(
        spark, data_dir, CATEGORICAL_COLUMNS, profiling.distinct_values
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in the activity and weather data, before and after deduplication."""
    features = materialize(read_features(spark, data_dir))
    daily_hour_counts = materialize(
        weather_quality.count_hours_per_load_day(
            read_input(spark, data_dir, "weather_hourly")
        )
    )
    checks = {
        "silver_activities": profiling.measure_key_uniqueness(
            features, ["city", "name"]
        ),
        "gold_attractions": profiling.measure_key_uniqueness(
            deduplicate(features), ["city", "name"]
        ),
        "hourly_by_city": weather_quality.measure_hour_uniqueness(
            daily_hour_counts, ["city"]
        ),
        "hourly_by_load": weather_quality.measure_hour_uniqueness(
            daily_hour_counts, ["city", "source_file"]
        ),
        "daily_by_city": profiling.measure_key_uniqueness(
            last_load_wins(daily_hour_counts), ["city", "date"]
        ),
    }
    return union_all(
        prepend_labels(result, check_name=name) for name, result in checks.items()
    )


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each bronze file with its source, city, size, date range and whether the silver jobs skip it."""
    return bronze.build_file_inventory(
        union_all(read_inputs(spark, data_dir, "weather_files", "activity_files"))
    )


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze and reconcile input and output row counts for each file."""
    warehouse = create_empty_warehouse(spark)

    def build_weather_silver() -> None:
        restore_documents(
            warehouse.weather_documents, read_input(spark, data_dir, "weather_files")
        )
        weather.build_silver(warehouse)

    def build_activities_silver() -> None:
        restore_documents(
            warehouse.activity_documents, read_input(spark, data_dir, "activity_files")
        )
        activities.build_silver(warehouse)

    run_concurrently(spark, build_weather_silver, build_activities_silver)
    audit.reconcile(warehouse)
    return warehouse.read(RECONCILIATION).drop("stored_rows", "status")


def weather_document_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the contents of each well-formed weather document."""
    return weather_documents.summarise(read_input(spark, data_dir, "weather_files"))


def activity_document_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature collection and flag searches that hit the result limit."""
    return activity_documents.summarise_documents(
        read_input(spark, data_dir, "activity_files")
    )


def load_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each weather load over its time range."""
    return weather_quality.time_coverage(read_input(spark, data_dir, "weather_hourly"))


def hourly_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings outside the physically valid range, which the fact tables would report as extremes."""
    return weather_quality.find_out_of_range_values(
        read_input(spark, data_dir, "weather_hourly")
    )


def impossible_value_impact(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the monthly fact values distorted by out-of-range readings, alongside their cleaned values."""
    return weather_facts.impossible_value_impact(
        read_input(spark, data_dir, "weather_hourly"), as_of
    )


def weather_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with unexpected units and count the daily silver rows sourced from each."""
    return weather_documents.find_unit_conflicts(
        read_input(spark, data_dir, "weather_files")
    )


def weather_gap_ranges(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = LAST_COMPLETE_DAY,
) -> DataFrame:
    """Find the missing date ranges in each city's history, each with its backfill label."""
    return weather_quality.find_missing_ranges(
        read_input(spark, data_dir, "weather_hourly"), start, end
    )


def load_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days covered by multiple loads, with the spread in values and whether the latest load takes precedence."""
    return weather_quality.find_overlap_conflicts(
        read_input(spark, data_dir, "weather_hourly")
    )


def city_slug_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the slug as a join key, flagging slugs shared by multiple cities or missing from the catalogue."""
    catalogue, hourly, documents = read_inputs(
        spark, data_dir, "city_catalogue", "weather_hourly", "activity_files"
    )
    return star.slug_coverage(
        catalogue, hourly, activity_documents.summarise_documents(documents)
    )

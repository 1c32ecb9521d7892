"""Queries that fit and apply statistical and ML models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairweather.models import (
    categories,
    climate_types,
    similar_climates,
    temperature_cycle,
    uv_imputation,
)
from fairweather.operators.weather_facts import seasonal_fact
from fairweather.queries.common import (
    FIRST_DAY_AFTER_BACKFILL,
    LAST_COMPLETE_DAY,
    RUN_DATE,
    read_daily_weather,
)
from fairweather.sources.inputs import read_input, read_inputs


def _load_temperature_profiles(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return climate_types.build_temperature_profiles(
        seasonal_fact(read_daily_weather(spark, data_dir), as_of)
    )


def similar_climate_cities(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find each city's five nearest neighbours by annual temperature profile."""
    return similar_climates.find_similar_profiles(
        _load_temperature_profiles(spark, data_dir, as_of)
    )


def climate_clusters(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Cluster cities into five climate types by annual temperature profile."""
    return climate_types.cluster_profiles(
        _load_temperature_profiles(spark, data_dir, as_of)
    )


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each city's temperature series into level, annual seasonality and trend."""
    return temperature_cycle.fit_cycle_and_trend(read_daily_weather(spark, data_dir))


def temperature_outlook(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DAY_AFTER_BACKFILL,
    end: date = LAST_COMPLETE_DAY,
) -> DataFrame:
    """Return daily temperature forecasts and actuals from `start` to `end`, training on earlier data."""
    return temperature_cycle.forecast_temperature(
        read_daily_weather(spark, data_dir), start, end
    )


def uv_index_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing UV readings and predict a holdout set for evaluation."""
    return uv_imputation.impute_uv(read_input(spark, data_dir, "weather_hourly"))


def poi_category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of uncategorised POIs from their names, and evaluate on a holdout set."""
    places, kinds = read_inputs(spark, data_dir, "poi_places", "poi_kinds")
    return categories.categorise_by_name(places, categories.get_root_kinds(kinds))

"""Queries that analyse the weather history of each city."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairweather.operators import sketches, weather_facts, weather_series
from fairweather.queries.common import RUN_DATE, read_daily_weather
from fairweather.sources.inputs import read_input

PAST_RUN_DATES = (*[date(2026, month, 5) for month in range(8, 13)], RUN_DATE)


def weather_monthly_typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly averages for each geocoded city, including its country and mean daily high and low."""
    return weather_facts.typical_months(
        read_daily_weather(spark, data_dir), read_input(spark, data_dir, "gazetteer")
    )


def seasonal_fact_history(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = PAST_RUN_DATES
) -> DataFrame:
    """Return point-in-time seasonal metrics for each run date, showing the effect of late-arriving data."""
    return weather_facts.seasonal_history(
        read_input(spark, data_dir, "weather_hourly"), run_dates
    )


def monthly_weather_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each month's temperature and rainfall deviations from the seasonal average and year-over-year changes."""
    return weather_facts.monthly_anomalies(read_daily_weather(spark, data_dir), as_of)


def rolling_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 30-day metrics for each city and date."""
    return weather_series.compute_rolling_metrics(read_daily_weather(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of three or more consecutive dry days."""
    return weather_series.find_dry_spells(read_input(spark, data_dir, "weather_hourly"))


def hour_of_day_profile(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Aggregate weather metrics by city, calendar month and hour of day."""
    return weather_series.hour_of_day_profile(
        read_input(spark, data_dir, "weather_hourly"), as_of
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interpolated temperatures for gaps of up to six hours."""
    return weather_series.interpolate_short_gaps(
        read_input(spark, data_dir, "weather_hourly")
    )


def approx_weather_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of the four hourly measures for each city."""
    return sketches.estimate_weather_quartiles(
        read_input(spark, data_dir, "weather_hourly")
    )

"""Aggregate daily weather into the published monthly and seasonal fact tables and their variants."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    format_string,
    inline,
    isnull,
    lit,
    month,
    struct,
    when,
    year,
)

from fairweather.functions.dates import to_local_date, subtract_years
from fairweather.functions.numbers import weighted_mean, snap_to_zero
from fairweather.functions.weather import null_if_implausible
from fairweather.operators.geocoding import resolve_places_by_slug
from fairweather.operators.ranking import first_per_group
from fairweather.operators.weather_days import (
    DAY_KEY,
    to_silver_schema,
    aggregate_daily_per_load,
    aggregate_partial_days,
)
from fairweather.schemas import FACT_MEASURES, MEASURES

TRAILING_YEARS = 3


def filter_trailing_years(
    days: DataFrame, as_of: date, years: int = TRAILING_YEARS
) -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``years``. There is no upper bound."""
    return days.filter(col("date") >= subtract_years(as_of, years))


def _fact_measures() -> list[Column]:
    return [
        avg("daily_sunshine_hours").alias("avg_daily_sunshine_hours"),
        avg("daily_avg_temperature").alias("avg_temperature_celsius"),
        F.max("daily_max_temperature").alias("max_temperature_celsius"),
        F.min("daily_min_temperature").alias("min_temperature_celsius"),
        avg("daily_rain").alias("avg_daily_rainfall_mm"),
        avg("daily_max_uv").alias("avg_peak_uv_index"),
    ]


def monthly_fact(
    days: DataFrame, as_of: date, years: int = TRAILING_YEARS
) -> DataFrame:
    """Aggregate daily weather by city and ``month_year`` over the trailing years."""
    return (
        filter_trailing_years(days, as_of, years)
        .groupBy("city", "month_year")
        .agg(*_fact_measures())
    )


def seasonal_fact(
    days: DataFrame, as_of: date, years: int = TRAILING_YEARS
) -> DataFrame:
    """Aggregate by city and calendar month. Days are weighted equally, so this is not a mean of monthly means."""
    return (
        filter_trailing_years(days, as_of, years)
        .groupBy("city", "month")
        .agg(*_fact_measures())
    )


def union_facts(monthly: DataFrame, seasonal: DataFrame) -> DataFrame:
    """Union the monthly and seasonal facts, labelled by ``fact``, with periods like ``03_2024`` and ``03``."""

    def to_common_schema(df: DataFrame, fact_name: str, period: Column) -> DataFrame:
        return df.select(
            lit(fact_name).alias("fact"), "city", period.alias("period"), *FACT_MEASURES
        )

    return to_common_schema(monthly, "monthly", col("month_year")).union(
        to_common_schema(seasonal, "seasonal", format_string("%02d", "month"))
    )


def typical_months(days: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Aggregate all months for each geocoded city, using the mean daily high and low instead of the extremes."""
    months = days.groupBy("city", "month_year", "month").agg(
        avg("daily_sunshine_hours").alias("avg_daily_sunshine_hours"),
        avg("daily_avg_temperature").alias("avg_temperature"),
        avg("daily_max_temperature").alias("avg_max_temperature"),
        avg("daily_min_temperature").alias("avg_min_temperature"),
        avg("daily_rain").alias("avg_daily_rain"),
        avg("daily_max_uv").alias("avg_uv_index"),
    )
    countries = resolve_places_by_slug(gazetteer).select(
        col("slug").alias("city"), "country", "country_code"
    )
    return countries.join(months, "city")


def monthly_anomalies(days: DataFrame, as_of: date) -> DataFrame:
    """Compute each month's temperature and rain deviation from the seasonal fact, and their year-over-year change."""
    months = (
        filter_trailing_years(days, as_of)
        .groupBy("city", "month", "month_year", year("date").alias("year"))
        .agg(
            avg("daily_avg_temperature").alias("temperature"),
            count("daily_avg_temperature").alias("temperature_days"),
            avg("daily_rain").alias("rain"),
            count("daily_rain").alias("rain_days"),
        )
    )
    seasonal_window = Window.partitionBy("city", "month")
    prior_year_window = seasonal_window.orderBy("year").rangeBetween(-1, -1)

    def compute_anomaly(measure: str) -> Column:
        seasonal_mean = weighted_mean(measure, f"{measure}_days", over=seasonal_window)
        return snap_to_zero(col(measure) - seasonal_mean).alias(f"{measure}_anomaly")

    def compute_yoy_change(measure: str) -> Column:
        return snap_to_zero(
            col(measure) - F.max(measure).over(prior_year_window)
        ).alias(f"{measure}_change")

    return months.select(
        "city",
        "month_year",
        col("temperature").alias("avg_temperature_celsius"),
        col("rain").alias("avg_daily_rainfall_mm"),
        compute_anomaly("temperature"),
        compute_anomaly("rain"),
        compute_yoy_change("temperature"),
        compute_yoy_change("rain"),
    )


def impossible_value_impact(hourly: DataFrame, as_of: date) -> DataFrame:
    """Return the published and cleaned value of each monthly fact measure affected by out-of-range readings."""
    raw_readings = struct(lit(False).alias("cleaned"), *MEASURES)
    cleaned_readings = struct(
        lit(True).alias("cleaned"),
        *[null_if_implausible(measure).alias(measure) for measure in MEASURES],
    )
    versions = hourly.select(
        "city", "source_file", "ts", inline(array(raw_readings, cleaned_readings))
    )
    days = first_per_group(
        aggregate_daily_per_load(versions, carry=["cleaned"]),
        [*DAY_KEY, "cleaned"],
        ["-source_file"],
    )
    silver = filter_trailing_years(to_silver_schema(days, carry=["cleaned"]), as_of)

    month_keys = ["city", "month_year"]
    facts = silver.groupBy(*month_keys, "cleaned").agg(*_fact_measures())
    unpivoted = facts.unpivot(
        [*month_keys, "cleaned"], list(FACT_MEASURES), "measure", "value"
    )
    comparison = unpivoted.groupBy(*month_keys, "measure").agg(
        F.max(when(~col("cleaned"), col("value"))).alias("published_value"),
        F.max(when(col("cleaned"), col("value"))).alias("cleaned_value"),
    )
    published = col("published_value")
    cleaned = col("cleaned_value")
    return comparison.filter(
        coalesce(snap_to_zero(published - cleaned) != 0, published.isNotNull())
    )


def seasonal_history(hourly: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute point-in-time seasonal temperature and rain for each run date, using only the rows loaded by then.

    The hourly data is scanned once and reduced to versions of each day. Versions are exploded by run date only just
    before the monthly aggregation, so no task buffers or sorts one row per day and run.
    """
    sorted_run_dates = sorted(set(run_dates))
    first_run = coalesce(
        *[when(to_local_date("loaded_at") <= run, run) for run in sorted_run_dates]
    )
    loaded_hours = hourly.withColumn("first_run", first_run).filter(
        (to_local_date("loaded_at") <= sorted_run_dates[-1])
        & (to_local_date("ts") >= subtract_years(sorted_run_dates[0], TRAILING_YEARS))
    )
    # A partial day superseded within the same run is never published. Deduplicating leaves at most one row per day
    # and run, so each (city, month) group is small and the remaining steps need no shuffle after the repartition.
    deduplicated = first_per_group(
        aggregate_partial_days(loaded_hours, carry=["first_run"]),
        [*DAY_KEY, "first_run"],
        ["-source_file"],
    )
    partial_days = deduplicated.withColumn("month", month("date")).repartition(
        "city", "month"
    )

    # Each partial day starts a version that is valid until more rows arrive from the same load or one that sorts later.
    day_keys = ("city", "month", "date")
    cumulative_window = Window.partitionBy(*day_keys, "source_file").orderBy(
        "first_run"
    )
    successor_window = (
        Window.partitionBy(*day_keys)
        .orderBy("source_file", "first_run")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    versions = partial_days.withColumns(
        {
            "temperature": weighted_mean(
                "daily_avg_temperature", "temperature_count", over=cumulative_window
            ),
            "rain": F.sum("daily_rain").over(cumulative_window),
            "replaced_on": F.min("first_run").over(successor_window),
        }
    )

    run_date = col("run_date")
    days = versions.withColumn("run_date", explode(lit(sorted_run_dates))).filter(
        (run_date >= col("first_run"))
        & (isnull("replaced_on") | (run_date < col("replaced_on")))
        & (col("date") >= subtract_years(run_date, TRAILING_YEARS))
    )
    return days.groupBy("run_date", "city", "month").agg(
        count("*").alias("day_count"),
        avg("temperature").alias("avg_temperature_celsius"),
        avg("rain").alias("avg_daily_rainfall_mm"),
    )

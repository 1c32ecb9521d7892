"""Queries across the star schema. The city slug is the only join key between fact tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, when

from fairweather.functions.dates import to_local_date
from fairweather.functions.geo import is_valid_coordinate
from fairweather.functions.keys import city_slug
from fairweather.functions.numbers import weighted_mean, snap_to_zero
from fairweather.functions.weather import is_pleasant
from fairweather.operators.catalogue import (
    deduplicate_by_slug,
    get_city_centres,
    get_named_cities,
)
from fairweather.operators.joins import lookup_join, union_all
from fairweather.operators.nearest import nearest
from fairweather.operators.profiling import prepend_labels
from fairweather.operators.ranking import top_n_per_group
from fairweather.operators.weather_facts import filter_trailing_years

CITY_ATTRIBUTES = ("city_name", "lat", "lon", "country", "country_code", "population")


def join_city_dimension(
    fact: DataFrame, cities: DataFrame, attributes: tuple[str, ...] = CITY_ATTRIBUTES
) -> DataFrame:
    """Join catalogue city attributes to a fact table on the city slug, dropping unmatched fact rows."""
    return lookup_join(
        fact, deduplicate_by_slug(cities).select("city", *attributes), ["city"]
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct cities in each table."""
    by_table = _rows_per_city(tables).groupBy("table_name")
    return by_table.agg(
        F.sum("row_count").alias("row_count"), count("city").alias("city_count")
    )


def city_totals(
    tables: Mapping[str, DataFrame], sum_columns: Mapping[str, str]
) -> DataFrame:
    """Return, per table and city, the number of ``rows`` and the ``total`` of the table's column in ``sum_columns``."""
    values = union_all(
        prepend_labels(
            table.select("city", col(sum_columns[name]).cast("double").alias("value")),
            table_name=name,
        )
        for name, table in tables.items()
    )
    aggregates = count("*").alias("rows"), snap_to_zero(F.sum("value")).alias("total")
    return values.groupBy("table_name", "city").agg(*aggregates)


def compare_city_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``city_totals`` results side by side. A city missing from one side gets 0 rows and a null total there."""
    combined = prepend_labels(before, moment="before").union(
        prepend_labels(after, moment="after")
    )

    def pivot_metric(metric: str, snapshot: str) -> Column:
        return F.max(when(col("moment") == snapshot, col(metric))).alias(
            f"{metric}_{snapshot}"
        )

    aggregates = [
        pivot_metric(metric, snapshot)
        for metric in ("rows", "total")
        for snapshot in ("before", "after")
    ]
    return (
        combined.groupBy("table_name", "city")
        .agg(*aggregates)
        .fillna({"rows_before": 0, "rows_after": 0})
    )


def join_coverage(dimension: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and cities in each fact table, and how many of each match a city slug in the dimension."""
    slugs = dimension.select(
        city_slug("city").alias("city"), lit(True).alias("joins")
    ).distinct()
    return (
        _rows_per_city(facts)
        .join(slugs, "city", "left")
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(col("joins"), col("row_count")).otherwise(0)).alias(
                "joined_rows"
            ),
            count("city").alias("city_count"),
            count("joins").alias("joined_cities"),
        )
    )


def _rows_per_city(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, city, row_count). Every table gets a null-city row so that empty tables are included."""
    rows = union_all(
        prepend_labels(table.select("city", lit(1)), table_name=name)
        for name, table in tables.items()
    )
    placeholders = rows.sparkSession.range(1).select(
        explode(lit(list(tables))), lit(None), lit(0)
    )
    weighted = rows.union(placeholders).toDF("table_name", "city", "weight")
    return weighted.groupBy("table_name", "city").agg(
        F.sum("weight").alias("row_count")
    )


def slug_coverage(
    catalogue: DataFrame, hourly: DataFrame, activity_summaries: DataFrame
) -> DataFrame:
    """Count catalogue rows, weather days and features per slug, and classify it as matched, ambiguous or orphan."""
    metrics = {
        "catalogue_rows": get_named_cities(catalogue).select(
            col("slug").alias("city"), lit(1).alias("amount")
        ),
        "weather_days": hourly.select("city", to_local_date("ts"))
        .distinct()
        .select("city", lit(1).alias("amount")),
        "feature_count": activity_summaries.select(
            "city", col("feature_count").alias("amount")
        ),
    }
    combined = union_all(
        df.withColumn("what", lit(metric)) for metric, df in metrics.items()
    )
    totals = combined.groupBy("city").agg(
        *[
            F.sum(when(col("what") == metric, col("amount")).otherwise(0)).alias(metric)
            for metric in metrics
        ]
    )
    match_count = col("catalogue_rows")
    return totals.withColumn(
        "status",
        when(match_count == 0, "orphan")
        .when(match_count > 1, "ambiguous")
        .otherwise("matched"),
    )


def climate_by_country(seasonal: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roll up the seasonal fact table to population-weighted monthly averages at country and world level."""
    facts = join_city_dimension(seasonal, catalogue, ("country", "population")).filter(
        "country IS NOT NULL AND population > 0"
    )
    rollup = facts.groupingSets(
        [["country", "month"], ["month"]], "country", "month"
    ).agg(
        count("*").alias("city_count"),
        F.sum("population").alias("population"),
        weighted_mean("avg_temperature_celsius", "population").alias(
            "avg_temperature_celsius"
        ),
        weighted_mean("avg_daily_rainfall_mm", "population").alias(
            "avg_daily_rainfall_mm"
        ),
    )
    return rollup.select(
        when(col("country").isNull(), "world").otherwise("country").alias("level"), "*"
    )


def pleasant_day_shares(days: DataFrame, as_of: date) -> DataFrame:
    """Compute the share of mild, dry days per city and calendar month over the trailing years."""
    by_month = filter_trailing_years(days, as_of).groupBy("city", "month")
    return by_month.agg(
        count("*").alias("day_count"),
        avg(is_pleasant().cast("double")).alias("pleasant_share"),
    )


def rank_best_months(shares: DataFrame, n: int = 3) -> DataFrame:
    """Return each city's ``n`` most pleasant months, breaking ties in favour of more observed days."""
    ranked = top_n_per_group(
        shares, ["city"], ["-pleasant_share", "-day_count", "month"], n
    )
    return ranked.select("city", "position", "month", "day_count", "pleasant_share")


def rank_best_cities(
    shares: DataFrame,
    category_counts: DataFrame,
    catalogue: DataFrame,
    min_attractions: int = 3,
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` most pleasant cities per month and category, given at least ``min_attractions`` in the category."""
    eligible = category_counts.filter(col("attraction_count") >= min_attractions)
    # The join fan-out is bounded: a city has at most twelve months and twelve categories.
    candidates = join_city_dimension(
        eligible, catalogue, ("city_name", "country")
    ).join(shares, "city")
    ranked = top_n_per_group(
        candidates,
        ["month", "kind"],
        ["-pleasant_share", "-attraction_count", "city"],
        n,
    )
    return ranked.select(
        "month",
        "kind",
        "position",
        "city",
        "city_name",
        "country",
        "pleasant_share",
        "attraction_count",
    )


def rank_attractions_by_country(
    attractions_by_category: DataFrame, catalogue: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` highest-rated named attractions per country and category."""
    rated = (
        attractions_by_category.dropna(subset=["name", "rate"])
        .select("city", "name", "kind", "rate", "dist")
        .distinct()
    )
    with_country = join_city_dimension(rated, catalogue, ("country",)).dropna(
        subset="country"
    )
    ranked = top_n_per_group(
        with_country, ["country", "kind"], ["-rate", "dist", "city", "name"], n
    )
    return ranked.select("country", "kind", "position", "city", "name", "rate", "dist")


def find_nearest_weather_city(catalogue: DataFrame, hourly: DataFrame) -> DataFrame:
    """Match each city with valid coordinates to the nearest city that has weather data, with no distance limit."""
    weather_cities = join_city_dimension(
        hourly.select("city").distinct(), catalogue, ("lat", "lon")
    )
    targets = weather_cities.withColumnRenamed("city", "weather_city")
    centres = get_city_centres(catalogue).filter(is_valid_coordinate())
    matches = nearest(
        centres, targets, origin_key=["city_id"], target_key="weather_city"
    )
    return centres.select("city_id").join(
        matches.select("city_id", "weather_city", "dist"), "city_id", "left"
    )

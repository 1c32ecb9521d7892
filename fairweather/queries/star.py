"""Queries that build the star schema or join its fact tables to the city dimension."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fairweather.execution import run_concurrently, materialize, new_scratch_path
from fairweather.functions.dates import to_local_date
from fairweather.operators import attractions, star
from fairweather.operators.catalogue import (
    get_named_cities,
    parse_catalogue_files,
    get_top_cities,
)
from fairweather.operators.joins import prefilter_by_keys, union_all
from fairweather.operators.profiling import profile_columns, prepend_labels
from fairweather.operators.weather_facts import seasonal_fact
from fairweather.plans import audit, star_schema
from fairweather.queries.common import (
    BACKFILL_END,
    RUN_DATE,
    create_empty_warehouse,
    read_daily_weather,
    read_features,
    create_warehouse_with_documents,
)
from fairweather.schemas import FACT_MEASURES
from fairweather.sources import tables
from fairweather.sources.inputs import read_input, read_inputs
from fairweather.sources.warehouse import Warehouse
from fairweather.streaming.star_schema import refresh

EARLIER_RUN_DATE = date(2026, 10, 5)

# Column summed as a control total for each published table, to detect values changed by a refresh.
_SUMMED_COLUMNS = {
    tables.DIM_CITY.name: "population",
    tables.MONTHLY_FACT.name: "avg_temperature_celsius",
    tables.SEASONAL_FACT.name: "avg_temperature_celsius",
    tables.ATTRACTIONS.name: "dist",
    tables.ACTIVITIES_BY_CATEGORY.name: "dist",
    tables.ACTIVITY_COUNTS.name: "attraction_count",
}

# Maps each table path to the name of the query that returns the table.
_QUERY_NAMES = {
    tables.SILVER_CITIES.path: "cities_silver_top50",
    tables.SILVER_WEATHER.path: "weather_silver",
    tables.SILVER_ACTIVITIES.path: "activities_silver",
    **{table.path: table.name for table in tables.STAR_SCHEMA},
}


def star_schema_first_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the initial load into an empty warehouse and return the size of each published table."""
    warehouse = create_empty_warehouse(spark)
    sources = read_inputs(
        spark, data_dir, "city_catalogue", "gazetteer", "weather_hourly", "poi_places"
    )
    star_schema.first_run(
        warehouse, *sources, run_date=run_date, backfill_end=BACKFILL_END
    )
    return star.table_sizes(star_schema.read_published_tables(warehouse))


def _rebuild_star_schema(
    spark: SparkSession, data_dir: str, as_of: date
) -> dict[str, DataFrame]:
    warehouse = create_warehouse_with_documents(spark, data_dir)
    star_schema.rebuild(warehouse, read_input(spark, data_dir, "city_catalogue"), as_of)
    return star_schema.read_published_tables(warehouse)


def star_schema_rebuild(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Rebuild silver and gold from bronze and return the size of each published table."""
    return star.table_sizes(_rebuild_star_schema(spark, data_dir, as_of))


def star_schema_refresh(
    spark: SparkSession,
    data_dir: str,
    built_on: date = EARLIER_RUN_DATE,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Build from files landed before `built_on`, refresh with the rest, and compare each table's per-city totals."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), pack_documents=True
    )
    stores = {
        "weather_files": warehouse.weather_documents,
        "activity_files": warehouse.activity_documents,
    }

    def land_documents(predicate: Column) -> None:
        tasks = [
            partial(store.add, read_input(spark, data_dir, name).filter(predicate))
            for name, store in stores.items()
        ]
        run_concurrently(spark, *tasks)

    land_documents(to_local_date("landed_at") < built_on)
    star_schema.rebuild(
        warehouse, read_input(spark, data_dir, "city_catalogue"), built_on
    )
    totals_before = materialize(
        star.city_totals(star_schema.read_published_tables(warehouse), _SUMMED_COLUMNS)
    )
    land_documents(to_local_date("landed_at") >= built_on)
    refresh(
        warehouse,
        parse_catalogue_files(read_input(spark, data_dir, "catalogue_files")),
        as_of,
    )
    return star.compare_city_totals(
        totals_before,
        star.city_totals(star_schema.read_published_tables(warehouse), _SUMMED_COLUMNS),
    )


def warehouse_profile(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, preview_rows: int = 5
) -> DataFrame:
    """Rebuild the star schema and profile the columns of the stored silver and gold tables."""
    warehouse = create_warehouse_with_documents(spark, data_dir)
    star_schema.rebuild(warehouse, read_input(spark, data_dir, "city_catalogue"), as_of)
    audit.profile(warehouse, ",".join(_QUERY_NAMES), preview_rows)
    profiles = warehouse.read(tables.TABLE_PROFILES).filter(
        "column_name != 'source_file'"
    )
    return profiles.replace(_QUERY_NAMES, subset="table_name")


def star_schema_column_profile(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Rebuild the star schema and count the populated and missing values in each published column."""
    published_tables = _rebuild_star_schema(spark, data_dir, as_of)
    return union_all(
        prepend_labels(profile_columns(df), table_name=name)
        for name, df in published_tables.items()
    )


def star_schema_join_coverage(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Rebuild the star schema and measure each fact table's join coverage against the city dimension."""
    facts = _rebuild_star_schema(spark, data_dir, as_of)
    return star.join_coverage(facts.pop(tables.DIM_CITY.name), facts)


def city_seasonal_profile(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return monthly weather averages for each selected city, enriched with city attributes."""
    top_cities = get_top_cities(read_input(spark, data_dir, "city_catalogue"))
    daily_weather = prefilter_by_keys(
        read_daily_weather(spark, data_dir),
        col("city"),
        get_named_cities(top_cities).select("slug"),
    )
    profile = star.join_city_dimension(seasonal_fact(daily_weather, as_of), top_cities)
    return profile.select("city", "month", *star.CITY_ATTRIBUTES, *FACT_MEASURES)


def country_climate_rollup(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute population-weighted monthly climate averages per country and worldwide."""
    seasonal = seasonal_fact(read_daily_weather(spark, data_dir), as_of)
    return star.climate_by_country(
        seasonal, read_input(spark, data_dir, "city_catalogue")
    )


def best_travel_months(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the top three months for each city, ranked by share of mild, dry days."""
    return star.rank_best_months(
        star.pleasant_day_shares(read_daily_weather(spark, data_dir), as_of)
    )


def cities_by_month_and_interest(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the top ten cities per month and attraction category, ranked by share of mild, dry days."""
    pleasant_shares = star.pleasant_day_shares(
        read_daily_weather(spark, data_dir), as_of
    )
    attraction_counts = attractions.count_by_category(
        attractions.deduplicate(read_features(spark, data_dir))
    )
    return star.rank_best_cities(
        pleasant_shares,
        attraction_counts,
        read_input(spark, data_dir, "city_catalogue"),
    )


def top_attractions_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated attractions per country and category."""
    attractions_by_category = attractions.explode_by_category(
        attractions.deduplicate(read_features(spark, data_dir))
    )
    return star.rank_attractions_by_country(
        attractions_by_category, read_input(spark, data_dir, "city_catalogue")
    )


def nearest_weather_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalogue city to the nearest city with weather data, for use as a proxy."""
    return star.find_nearest_weather_city(
        *read_inputs(spark, data_dir, "city_catalogue", "weather_hourly")
    )

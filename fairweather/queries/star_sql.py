"""DuckDB reference SQL for the star schema queries."""

from collections.abc import Iterable

from pyspark.sql.types import StructField

from fairweather.queries.activities_sql import (
    ACTIVITY_COUNTS_SQL,
    ATTRACTIONS_BY_CATEGORY_SQL,
    SILVER_FEATURES_SQL,
    attractions_sql,
    categorised_attractions_sql,
)
from fairweather.queries.cities_sql import CITY_DIMENSION_SQL, REVISED_CATALOGUE_SQL
from fairweather.queries.common_sql import (
    CITIES_BY_SLUG_SQL,
    LOCATED_CITIES_SQL,
    TOP_CITIES_SQL,
    valid_coordinates_sql,
    haversine_sql,
    column_profile_sql,
    round_sql,
    slug_sql,
)
from fairweather.queries.loads_sql import (
    BACKFILLED_HOURS_SQL,
    LANDED_FEATURES_SQL,
    LAST_MONTH_HOURS_SQL,
)
from fairweather.queries.weather_sql import (
    DAILY_WEATHER_SQL,
    SEASONAL_FACT_SQL,
    SILVER_DAYS_SQL,
    silver_days_sql,
    weather_fact_sql,
)
from fairweather.sources.tables import (
    DIM_CITY,
    SILVER_ACTIVITIES,
    SILVER_CITIES,
    SILVER_WEATHER,
    STAR_SCHEMA,
)


def _published_tables_sql(
    daily_sql: str,
    features_sql: str,
    queries: Iterable[str],
    start_date: str = "2024-01-05",
) -> str:
    """Build SQL that defines the six published tables as CTEs and unions `queries` over them."""
    return f"""
    WITH days AS MATERIALIZED ({daily_sql}),
    dim_city AS ({CITY_DIMENSION_SQL}),
    fact_weather_monthly_by_year AS ({weather_fact_sql("FROM days", "month_year", start_date)}),
    fact_weather_l3y_avg AS ({weather_fact_sql("FROM days", "month", start_date)}),
    fact_city_attractions AS MATERIALIZED ({attractions_sql(features_sql)}),
    fact_city_activities_by_category AS ({categorised_attractions_sql("FROM fact_city_attractions")}),
    fact_activity_counts AS (
        SELECT city, kind, count(DISTINCT id) AS attraction_count FROM fact_city_activities_by_category GROUP BY ALL
    )
    {" UNION ALL ".join(queries)}
    """


_TABLE_SIZE_QUERIES = [
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count, count(DISTINCT city) AS city_count FROM {table.name}"
    for table in STAR_SCHEMA
]

SIZES_AFTER_FIRST_RUN_SQL = _published_tables_sql(
    silver_days_sql(
        f"SELECT *, file_name AS source_file FROM (({BACKFILLED_HOURS_SQL}) UNION ALL ({LAST_MONTH_HOURS_SQL}))"
    ),
    f"SELECT * REPLACE (nullif(name, '') AS name), 'Feature' AS feature FROM ({LANDED_FEATURES_SQL})",
    _TABLE_SIZE_QUERIES,
)

SIZES_AFTER_REBUILD_SQL = _published_tables_sql(
    SILVER_DAYS_SQL, SILVER_FEATURES_SQL, _TABLE_SIZE_QUERIES
)

_SUMMED_COLUMNS = (
    "population",
    "avg_temperature_celsius",
    "avg_temperature_celsius",
    "dist",
    "dist",
    "attraction_count",
)
_CITY_TOTAL_QUERIES = [
    f"SELECT '{table.name}' AS table_name, city, count(*) AS n, sum({column})::DOUBLE AS total "
    f"FROM {table.name} GROUP BY city"
    for table, column in zip(STAR_SCHEMA, _SUMMED_COLUMNS)
]

TOTALS_AROUND_REFRESH_SQL = f"""
WITH early_weather AS (FROM weather_files WHERE landed_at < '2026-10-05'),
early_activities AS (FROM activity_files WHERE landed_at < '2026-10-05'),
revised AS ({REVISED_CATALOGUE_SQL}),
earlier AS (
    WITH weather_files AS (FROM early_weather), activity_files AS (FROM early_activities)
    FROM ({_published_tables_sql(SILVER_DAYS_SQL, SILVER_FEATURES_SQL, _CITY_TOTAL_QUERIES, "2023-10-05")})
),
later AS (
    WITH city_catalogue AS (FROM revised) FROM ({_published_tables_sql(SILVER_DAYS_SQL, SILVER_FEATURES_SQL, _CITY_TOTAL_QUERIES)})
)
SELECT coalesce(e.table_name, l.table_name) AS table_name, coalesce(e.city, l.city) AS city,
    coalesce(e.n, 0) AS rows_before, coalesce(l.n, 0) AS rows_after, e.total AS total_before, l.total AS total_after
FROM earlier AS e FULL JOIN later AS l ON e.table_name = l.table_name AND e.city IS NOT DISTINCT FROM l.city
"""


def _describe_column_sql(table: str, field: StructField) -> str:
    data_type = field.dataType.simpleString()
    is_exact = data_type != "double"
    numeric_expr = (
        field.name
        if data_type in ("int", "bigint", "double") and field.name != "city_id"
        else "NULL"
    )
    return f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, count(v) AS value_count,
        if({is_exact}, count(DISTINCT v), NULL) AS distinct_count,
        if({is_exact}, count(*) - count(DISTINCT [v]), NULL) AS duplicate_count,
        avg(n) AS mean_value, stddev_samp(n) AS std_dev, min(n) AS min_value, quantile_cont(n, 0.25) AS p25,
        quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n) AS max_value
    FROM (SELECT {field.name} AS v, {numeric_expr}::DOUBLE AS n FROM {table})
    """


_STORED_TABLES = {
    "cities_silver_top50": SILVER_CITIES,
    "weather_silver": SILVER_WEATHER,
    "activities_silver": SILVER_ACTIVITIES,
    **{table.name: table for table in STAR_SCHEMA},
}
_COLUMN_STATS_QUERIES = [
    _describe_column_sql(name, field)
    for name, table in _STORED_TABLES.items()
    for field in table.schema
    if field.name != "source_file"
]

STORED_TABLE_PROFILE_SQL = f"""
WITH cities_silver_top50 AS ({TOP_CITIES_SQL}),
weather_silver AS MATERIALIZED ({SILVER_DAYS_SQL}),
activities_silver AS MATERIALIZED ({SILVER_FEATURES_SQL})
FROM ({_published_tables_sql("FROM weather_silver", "FROM activities_silver", _COLUMN_STATS_QUERIES)})
"""

PUBLISHED_COLUMN_PROFILE_SQL = _published_tables_sql(
    SILVER_DAYS_SQL,
    SILVER_FEATURES_SQL,
    (column_profile_sql(table.name, table.schema) for table in STAR_SCHEMA),
)

JOIN_COVERAGE_SQL = _published_tables_sql(
    SILVER_DAYS_SQL,
    SILVER_FEATURES_SQL,
    (f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count, count(*) FILTER (joins) AS joined_rows,
            count(DISTINCT city) AS city_count, count(DISTINCT city) FILTER (joins) AS joined_cities
        FROM (SELECT city, city IN (SELECT {slug_sql("city")} FROM dim_city) AS joins FROM {table.name})
        """ for table in STAR_SCHEMA if table != DIM_CITY),
)

CITY_SEASONAL_PROFILE_SQL = f"""
SELECT f.city, month, c.city AS city_name, lat, lng AS lon, country, iso2 AS country_code, population,
    f.* EXCLUDE (city, month)
FROM ({SEASONAL_FACT_SQL}) AS f JOIN ({CITIES_BY_SLUG_SQL}) AS c ON slug = f.city
WHERE city_id IN (SELECT city_id FROM ({TOP_CITIES_SQL}))
"""

COUNTRY_CLIMATE_SQL = f"""
SELECT if(grouping(country) = 1, 'world', 'country') AS level, country, month, count(*) AS city_count,
    sum(c.population)::BIGINT AS population,
    sum(f.avg_temperature_celsius * c.population)
        / sum(c.population) FILTER (f.avg_temperature_celsius IS NOT NULL) AS avg_temperature_celsius,
    sum(f.avg_daily_rainfall_mm * c.population) / sum(c.population) AS avg_daily_rainfall_mm
FROM ({SEASONAL_FACT_SQL}) AS f JOIN ({CITIES_BY_SLUG_SQL}) AS c ON slug = f.city
WHERE country IS NOT NULL AND c.population > 0 GROUP BY month, ROLLUP (country)
"""

_PLEASANT_SHARES_SQL = f"""
SELECT city, month, count(*) AS day_count,
    count(*) FILTER (daily_max_temperature BETWEEN 18 AND 28 AND {round_sql("daily_rain", 2)} < 1) / count(*)
        AS pleasant_share
FROM ({DAILY_WEATHER_SQL}) WHERE date >= '2024-01-05' GROUP BY city, month
"""

BEST_MONTHS_SQL = f"""
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY pleasant_share DESC, day_count DESC, month))::INTEGER AS position,
    month, day_count, pleasant_share
FROM ({_PLEASANT_SHARES_SQL}) QUALIFY position <= 3
"""

BEST_CITIES_SQL = f"""
SELECT month, kind,
    (row_number() OVER (PARTITION BY month, kind ORDER BY pleasant_share DESC, attraction_count DESC, slug))::INTEGER
        AS position,
    slug AS city, c.city AS city_name, country, pleasant_share, attraction_count
FROM ({CITIES_BY_SLUG_SQL}) AS c
JOIN ({_PLEASANT_SHARES_SQL}) AS w ON w.city = slug
JOIN ({ACTIVITY_COUNTS_SQL}) AS a ON a.city = slug
WHERE attraction_count >= 3 QUALIFY position <= 10
"""

BEST_ATTRACTIONS_BY_COUNTRY_SQL = f"""
SELECT country, kind,
    (row_number() OVER (PARTITION BY country, kind ORDER BY rate DESC, dist, slug, name))::INTEGER AS position,
    slug AS city, name, rate, dist
FROM (SELECT DISTINCT * FROM ({ATTRACTIONS_BY_CATEGORY_SQL})) AS a JOIN ({CITIES_BY_SLUG_SQL}) ON slug = a.city
WHERE name IS NOT NULL AND rate IS NOT NULL AND country IS NOT NULL QUALIFY position <= 10
"""

NEAREST_WEATHER_CITY_SQL = f"""
WITH donors AS (
    SELECT * FROM ({CITIES_BY_SLUG_SQL}) WHERE slug IN (SELECT city FROM weather_hourly) AND {valid_coordinates_sql("lat", "lng")}
)
SELECT c.city_id, slug AS weather_city, if(slug IS NULL, NULL, {haversine_sql("c.lat", "c.lng", "d.lat", "d.lng")}) AS dist
FROM ({LOCATED_CITIES_SQL}) AS c LEFT JOIN donors AS d ON true
QUALIFY row_number() OVER (PARTITION BY c.city_id ORDER BY dist, slug) = 1
"""

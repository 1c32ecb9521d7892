"""DuckDB reference SQL for the weather queries."""

from fairweather.queries.common_sql import (
    DAILY_MEASURE_LIST,
    MEASURE_LIST,
    TOP_CITIES_SQL,
    WINNING_HOURS_SQL,
    slug_sql,
)
from fairweather.queries.loads_sql import LAST_MONTH_HOURS_SQL


def silver_days_sql(hourly_sql: str) -> str:
    """Build SQL for daily silver rows from a query that returns city, source_file, ts and the measures."""
    return f"""
    SELECT city, date, month(date)::INTEGER AS month, strftime(date, '%m_%Y') AS month_year, {DAILY_MEASURE_LIST},
        daily_sunshine_seconds / 3600 AS daily_sunshine_hours, source_file
    FROM (SELECT city, source_file, ts::DATE AS date, {MEASURE_LIST} FROM ({hourly_sql}))
    GROUP BY city, date, source_file QUALIFY source_file = max(source_file) OVER (PARTITION BY city, date)
    """


def weather_fact_sql(
    daily_sql: str, period_col: str, start_date: str = "2024-01-05"
) -> str:
    """Build SQL that aggregates daily silver rows into a weather fact by city and ``month_year`` or ``month``."""
    return f"""
    SELECT city, {period_col}, avg(daily_sunshine_hours) AS avg_daily_sunshine_hours,
        avg(daily_avg_temperature) AS avg_temperature_celsius, max(daily_max_temperature) AS max_temperature_celsius,
        min(daily_min_temperature) AS min_temperature_celsius, avg(daily_rain) AS avg_daily_rainfall_mm,
        avg(daily_max_uv) AS avg_peak_uv_index
    FROM ({daily_sql}) WHERE date >= '{start_date}' GROUP BY city, {period_col}
    """


WEATHER_OBJECTS_SQL = """
SELECT object_key, split_part(object_key, '/', 3) AS city,
    CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS content
FROM weather_files WHERE ends_with(object_key, '.json')
"""

VALIDATED_DOCUMENTS_SQL = f"""
SELECT object_key, city,
    content ->> '$.hourly.time[*]' AS times,
    (content -> '$.hourly.temperature_2m')::DOUBLE[] AS temperatures,
    (content -> '$.hourly.rain')::DOUBLE[] AS rains,
    (content -> '$.hourly.uv_index')::DOUBLE[] AS uvs,
    (content -> '$.hourly.sunshine_duration')::DOUBLE[] AS sunshines,
    [len((content -> '$.hourly.time')::JSON[]), len(temperatures), len(rains), len(uvs), len(sunshines)] AS lengths,
    CASE WHEN content IS NULL THEN 'bad_json'
        WHEN list_count(lengths) < 5 THEN 'missing_array'
        WHEN list_min(lengths) < list_max(lengths) THEN 'unequal_lengths'
        WHEN times != list_transform(times, lambda t: strftime(try_strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M'))
            THEN 'bad_time' END AS reason
FROM ({WEATHER_OBJECTS_SQL})
"""

DECLARED_UNITS_SQL = f"""
SELECT object_key, city, entry.key AS field, entry.value AS unit
FROM (
    SELECT object_key, city, unnest(map_entries((content -> '$.hourly_units')::MAP(VARCHAR, VARCHAR))) AS entry
    FROM ({WEATHER_OBJECTS_SQL})
)
"""

WEATHER_UNITS_SQL = (
    f"SELECT DISTINCT field, nullif(unit, '') AS unit FROM ({DECLARED_UNITS_SQL})"
)

REJECTED_DOCUMENTS_SQL = f"SELECT object_key, city, reason FROM ({VALIDATED_DOCUMENTS_SQL}) WHERE reason IS NOT NULL"

DOCUMENT_HOURS_SQL = f"""
SELECT object_key, position, city, ts, ts::DATE AS date, month(ts)::INTEGER AS month,
    strftime(ts, '%m_%Y') AS month_year, {MEASURE_LIST}
FROM (
    SELECT object_key, city, generate_subscripts(times, 1)::INTEGER AS position,
        try_strptime(unnest(times), '%Y-%m-%dT%H:%M') AS ts, unnest(temperatures) AS temperature_2m,
        unnest(rains) AS rain, unnest(uvs) AS uv_index, unnest(sunshines) AS sunshine_duration
    FROM ({VALIDATED_DOCUMENTS_SQL}) WHERE reason IS NULL
)
WHERE ts IS NOT NULL
"""

_HOURS_BY_OBJECT_KEY_SQL = f"SELECT city, object_key AS source_file, ts, {MEASURE_LIST} FROM ({DOCUMENT_HOURS_SQL})"

DOCUMENT_DAYS_SQL = silver_days_sql(_HOURS_BY_OBJECT_KEY_SQL)

SILVER_DAYS_SQL = f"SELECT * EXCLUDE (source_file) FROM ({DOCUMENT_DAYS_SQL})"

DAYS_PER_LOAD_SQL = f"""
SELECT city, source_file, ts::DATE AS date, count(*) AS hour_count, {DAILY_MEASURE_LIST}
FROM weather_hourly GROUP BY city, source_file, date
"""

DAILY_WEATHER_SQL = silver_days_sql("SELECT * FROM weather_hourly")

NEWEST_DAYS_SQL = f"""
WITH loads AS (SELECT city, source_file, max(loaded_at) AS load_time FROM weather_hourly GROUP BY ALL)
SELECT city, date, source_file, COLUMNS('^daily_'),
    CASE WHEN max(load_time) OVER day < '2026-07-01' THEN 'kept'
        WHEN min(load_time) OVER day < '2026-07-01' THEN 'updated' ELSE 'inserted' END AS change
FROM ({DAYS_PER_LOAD_SQL}) JOIN loads USING (city, source_file)
WINDOW day AS (PARTITION BY city, date)
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY load_time DESC, source_file DESC) = 1
"""

MONTHLY_FACT_SQL = weather_fact_sql(DAILY_WEATHER_SQL, "month_year")
SEASONAL_FACT_SQL = weather_fact_sql(DAILY_WEATHER_SQL, "month")

STACKED_FACTS_SQL = f"""
WITH days AS MATERIALIZED ({SILVER_DAYS_SQL})
SELECT 'monthly' AS fact, * RENAME (month_year AS period) FROM ({weather_fact_sql("FROM days", "month_year")})
UNION ALL
SELECT 'seasonal', * REPLACE (printf('%02d', month) AS month) FROM ({weather_fact_sql("FROM days", "month")})
"""

_HOURS_AFTER_MONTHLY_LOAD_SQL = f"""
{_HOURS_BY_OBJECT_KEY_SQL}
UNION ALL
SELECT city, 'bronze/weather/' || city || '/' || file_name AS source_file, ts, {MEASURE_LIST}
FROM ({LAST_MONTH_HOURS_SQL}) WHERE source_file NOT IN (SELECT object_key FROM weather_files)
"""

MONTHLY_FACT_AFTER_LOAD_SQL = weather_fact_sql(
    silver_days_sql(_HOURS_AFTER_MONTHLY_LOAD_SQL), "month_year"
)

CAUGHT_UP_GAPS_SQL = f"""
WITH missing AS (
    SELECT {slug_sql("city")} AS city,
        unnest(generate_series(DATE '2023-06-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM ({TOP_CITIES_SQL}) WHERE city IS NOT NULL
    EXCEPT SELECT city, date FROM ({SILVER_DAYS_SQL})
),
gaps AS (
    SELECT city, min(date) AS start_date, max(date) AS end_date, count(ts) AS hour_count,
        count(DISTINCT ts::DATE) AS day_count,
        'bronze/weather/' || city || '/' || city || '_backfill_' || start_date || '_to_' || end_date || '.json' AS key
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS run FROM missing)
    LEFT JOIN ({WINNING_HOURS_SQL}) USING (city, date) GROUP BY city, run
)
SELECT city, start_date, end_date, key AS object_key, status,
    if(status = 'landed', hour_count, 0) AS hours, if(status = 'landed', day_count, 0) AS filled_days
FROM (
    SELECT *,
        CASE WHEN key IN (SELECT object_key FROM weather_files) THEN 'already_landed'
            WHEN city NOT IN (SELECT {slug_sql("name")} FROM gazetteer) THEN 'unresolved'
            WHEN hour_count = 0 THEN 'no_data' ELSE 'landed' END AS status
    FROM gaps
)
"""

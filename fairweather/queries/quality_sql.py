"""DuckDB reference SQL for the data quality queries."""

from collections.abc import Iterable

from fairweather.queries.activities_sql import ATTRACTIONS_SQL, SILVER_FEATURES_SQL
from fairweather.queries.common_sql import (
    MEASURE_LIST,
    column_profile_sql,
    slug_sql,
    snap_to_zero_sql,
)
from fairweather.queries.quality import (
    IDENTIFIER_COLUMNS,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
)
from fairweather.queries.weather_sql import (
    DAILY_WEATHER_SQL,
    DECLARED_UNITS_SQL,
    DOCUMENT_DAYS_SQL,
    DOCUMENT_HOURS_SQL,
    MONTHLY_FACT_SQL,
    VALIDATED_DOCUMENTS_SQL,
    WEATHER_OBJECTS_SQL,
    silver_days_sql,
    weather_fact_sql,
)
from fairweather.schemas import FACT_MEASURES
from fairweather.sources.inputs import INPUT_SCHEMAS


def _union_all_sql(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


COLUMN_PROFILE_SQL = _union_all_sql(
    column_profile_sql(table, INPUT_SCHEMAS[table]) for table in NUMERIC_COLUMNS
)

NUMERIC_SUMMARY_SQL = _union_all_sql(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(v) AS value_count, avg(v) AS mean_value,
        stddev_samp(v) AS std_dev, min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
        quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {column}::DOUBLE AS v FROM {table})
    """ for table, columns in NUMERIC_COLUMNS.items() for column in columns)

REPEATED_VALUES_SQL = _union_all_sql(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(DISTINCT {column}) AS distinct_count, count(*) - count(DISTINCT [{column}]) AS duplicate_count
    FROM {table}
    """ for table, column in IDENTIFIER_COLUMNS)

DISTINCT_VALUES_SQL = _union_all_sql(
    f"SELECT DISTINCT '{table}' AS table_name, '{column}' AS column_name, {column} AS value FROM {table}"
    for table, column in CATEGORICAL_COLUMNS
)

KEY_UNIQUENESS_SQL = _union_all_sql(
    f"""
    SELECT '{name}' AS check_name, count(*) AS row_count, count(DISTINCT ({keys})) AS distinct_keys,
        row_count = distinct_keys AS is_unique
    FROM ({source_sql})
    """
    for name, source_sql, keys in (
        ("silver_activities", SILVER_FEATURES_SQL, "city, name"),
        ("gold_attractions", ATTRACTIONS_SQL, "city, name"),
        ("hourly_by_city", "FROM weather_hourly", "city, ts"),
        ("hourly_by_load", "FROM weather_hourly", "city, source_file, ts"),
        ("daily_by_city", DAILY_WEATHER_SQL, "city, date"),
    )
)

FILE_INVENTORY_SQL = """
WITH files AS (
    SELECT object_key, split_part(object_key, '/', 2) AS source, split_part(object_key, '/', 3) AS city,
        NOT ends_with(object_key, '.json') AS skipped, strlen(body) AS size_bytes,
        'bronze/weather/' || city || '/' || city || '_' AS stem,
        try_cast(object_key[-12:-6] || '-01' AS DATE) AS month_start,
        try_cast(object_key[-29:-20] AS DATE) AS first_day, try_cast(object_key[-15:-6] AS DATE) AS final_day
    FROM (FROM weather_files UNION ALL FROM activity_files)
)
SELECT object_key, source, city, skipped, size_bytes,
    CASE object_key WHEN stem || strftime(month_start, '%Y-%m') || '.json' THEN 'monthly'
        WHEN stem || 'backfill_' || first_day || '_to_' || final_day || '.json' THEN 'backfill' END AS load_type,
    CASE load_type WHEN 'monthly' THEN month_start WHEN 'backfill' THEN first_day END AS start_date,
    CASE load_type WHEN 'monthly' THEN last_day(month_start) WHEN 'backfill' THEN final_day END AS end_date
FROM files
"""

WEATHER_DOCUMENT_SUMMARY_SQL = f"""
SELECT object_key, coalesce(array_to_string(list_sort(json_keys(content)), ','), '') AS top_keys,
    (content ->> '$.latitude')::DOUBLE AS latitude, (content ->> '$.longitude')::DOUBLE AS longitude,
    content ->> '$.hourly_units.temperature_2m' AS temperature_unit,
    len(times)::INTEGER AS hours, list_min(times) AS first_time, list_max(times) AS last_time
FROM (SELECT *, (content -> '$.hourly.time')::VARCHAR[] AS times FROM ({WEATHER_OBJECTS_SQL}) WHERE content IS NOT NULL)
"""

ACTIVITY_DOCUMENT_SUMMARY_SQL = """
WITH documents AS MATERIALIZED (SELECT * FROM activity_files WHERE ends_with(object_key, '.json'))
SELECT object_key, split_part(object_key, '/', 3) AS city, array_to_string(list_sort(json_keys(body)), ',') AS top_keys,
    json_array_length(body, '$.features')::INTEGER AS feature_count, feature_count >= 50 AS at_limit,
    body ->> '$.features[0].properties.xid' AS first_id, body ->> '$.features[0].properties.name' AS first_name,
    (body ->> '$.features[0].properties.rate')::INTEGER AS first_rate
FROM documents
"""

TIME_COVERAGE_SQL = """
SELECT city, source_file, count(*) AS row_count, count(DISTINCT ts) AS distinct_hours, min(ts) AS first_ts,
    max(ts) AS last_ts, date_diff('hour', first_ts, last_ts) + 1 - distinct_hours AS missing_hours,
    row_count - count(temperature_2m) AS null_temperature, row_count - count(rain) AS null_rain,
    row_count - count(uv_index) AS null_uv, row_count - count(sunshine_duration) AS null_sunshine
FROM weather_hourly GROUP BY city, source_file
"""

IMPOSSIBLE_VALUES_SQL = f"""
SELECT city, source_file, ts, measure, value
FROM (UNPIVOT weather_hourly ON {MEASURE_LIST} INTO NAME measure VALUE value)
JOIN (VALUES ('temperature_2m', -90, 60), ('rain', 0, 400), ('uv_index', 0, 25), ('sunshine_duration', 0, 3600))
    AS ranges (measure, low, high) USING (measure)
WHERE value NOT BETWEEN low AND high
"""

MISSING_RANGES_SQL = """
WITH missing AS (
    SELECT city, unnest(generate_series(DATE '2023-06-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT city FROM weather_hourly)
    EXCEPT SELECT city, ts::DATE FROM weather_hourly
)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS missing_days,
    'backfill_' || start_date || '_to_' || end_date AS label
FROM (SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS run FROM missing)
GROUP BY city, run
"""

OVERLAP_CONFLICTS_SQL = f"""
WITH days AS (
    SELECT city, ts::DATE AS date, source_file, max(loaded_at) AS arrived, avg(temperature_2m) AS temperature,
        coalesce(sum(rain), 0) AS rainfall
    FROM weather_hourly GROUP BY ALL
)
SELECT city, date, count(*) AS load_count, max(source_file) AS winning_file,
    first(source_file ORDER BY arrived DESC, source_file DESC) AS newest_file,
    {snap_to_zero_sql("max(temperature) - min(temperature)")} AS temperature_spread,
    {snap_to_zero_sql("max(rainfall) - min(rainfall)")} AS rain_spread
FROM days GROUP BY city, date HAVING load_count > 1
"""

SLUG_COVERAGE_SQL = f"""
SELECT city, coalesce(listed, 0) AS catalogue_rows, coalesce(days, 0) AS weather_days,
    coalesce(features, 0)::BIGINT AS feature_count,
    CASE catalogue_rows WHEN 0 THEN 'orphan' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM (SELECT {slug_sql("city")} AS city, count(*) AS listed FROM city_catalogue WHERE city IS NOT NULL GROUP BY 1)
FULL JOIN (SELECT city, count(DISTINCT ts::DATE) AS days FROM weather_hourly GROUP BY city) USING (city)
FULL JOIN (
    SELECT city, sum(feature_count) AS features FROM ({ACTIVITY_DOCUMENT_SUMMARY_SQL}) GROUP BY city
) USING (city)
"""

UNIT_CONFLICTS_SQL = f"""
WITH standard (field, expected_unit) AS (
    VALUES ('time', 'iso8601'), ('temperature_2m', '°C'), ('rain', 'mm'), ('uv_index', ''), ('sunshine_duration', 's')
),
supplied AS (SELECT source_file AS object_key, count(*) AS days FROM ({DOCUMENT_DAYS_SQL}) GROUP BY ALL)
SELECT object_key, city, field, unit, expected_unit, coalesce(days, 0) AS silver_days
FROM ({DECLARED_UNITS_SQL}) JOIN standard USING (field) LEFT JOIN supplied USING (object_key)
WHERE unit != expected_unit
"""

_CLEANED_HOURS_SQL = """
SELECT * REPLACE (
    if(temperature_2m BETWEEN -90 AND 60, temperature_2m, NULL) AS temperature_2m,
    if(rain BETWEEN 0 AND 400, rain, NULL) AS rain,
    if(uv_index BETWEEN 0 AND 25, uv_index, NULL) AS uv_index,
    if(sunshine_duration BETWEEN 0 AND 3600, sunshine_duration, NULL) AS sunshine_duration
) FROM weather_hourly
"""
_MEASURE_PAIRS_SQL = _union_all_sql(f"""
    SELECT city, month_year, '{name}' AS measure, p.{name} AS published_value, c.{name} AS cleaned_value
    FROM published AS p JOIN cleaned AS c USING (city, month_year)
    """ for name in FACT_MEASURES)

IMPOSSIBLE_VALUE_IMPACT_SQL = f"""
WITH published AS MATERIALIZED ({MONTHLY_FACT_SQL}),
cleaned AS MATERIALIZED ({weather_fact_sql(silver_days_sql(_CLEANED_HOURS_SQL), "month_year")})
SELECT * FROM ({_MEASURE_PAIRS_SQL})
WHERE abs(published_value - cleaned_value) > 1e-9 OR (published_value IS NOT NULL AND cleaned_value IS NULL)
"""

FILE_RECONCILIATION_SQL = f"""
WITH held AS (
    SELECT DISTINCT object_key, date, object_key = max(object_key) OVER (PARTITION BY city, date) AS wins
    FROM ({DOCUMENT_HOURS_SQL})
),
read AS (
    SELECT object_key, reason, if(reason IS NULL, any_value(lengths[1]), 0) AS input_rows,
        count(*) FILTER (wins) AS silver_rows, count(*) FILTER (NOT wins) AS superseded_rows
    FROM ({VALIDATED_DOCUMENTS_SQL}) LEFT JOIN held USING (object_key) GROUP BY object_key, reason
    UNION ALL
    SELECT object_key, NULL, json_array_length(try_cast(body AS JSON), '$.features')::BIGINT AS features, features, 0
    FROM activity_files WHERE ends_with(object_key, '.json')
)
SELECT object_key, split_part(object_key, '/', 2) AS source, split_part(object_key, '/', 3) AS city,
    CASE WHEN input_rows IS NULL THEN 'skipped' WHEN reason IS NULL THEN 'read' ELSE 'rejected' END AS outcome, reason,
    coalesce(input_rows, 0) AS input_rows, coalesce(silver_rows, 0) AS silver_rows,
    coalesce(superseded_rows, 0) AS superseded_rows
FROM (FROM weather_files UNION ALL FROM activity_files) LEFT JOIN read USING (object_key)
"""

"""DuckDB reference SQL for the load queries."""

from fairweather.queries.common_sql import (
    BEST_PLACES_SQL,
    MEASURE_LIST,
    TOP_CITIES_SQL,
    WINNING_HOURS_SQL,
    valid_coordinates_sql,
    slug_sql,
)
from fairweather.queries.places_sql import PLACES_AROUND_CITIES_SQL

REQUEST_PLAN_SQL = f"""
WITH periods AS (
    SELECT DISTINCT request_id, {slug_sql("city")} AS slug, load_type = 'backfill' AS is_backfill,
        if(is_backfill, coalesce(start_date, DATE '2023-06-01'),
            date_trunc('month', run_date) - INTERVAL 1 MONTH)::DATE AS first_day,
        if(is_backfill, coalesce(end_date, run_date), last_day(first_day)) AS final_day
    FROM load_requests
),
loads AS (
    SELECT request_id, slug AS city, first_day AS start_date, final_day AS end_date,
        if(is_backfill, 'backfill_' || first_day || '_to_' || final_day, strftime(first_day, '%Y-%m')) AS label,
        'bronze/weather/' || slug || '/' || slug || '_' || label || '.json' AS object_key
    FROM periods
)
SELECT *, object_key IN (SELECT object_key FROM weather_files) AS already_landed FROM loads
"""

REQUESTED_HOURS_SQL = f"""
SELECT request_id, city, ts, {MEASURE_LIST}
FROM ({REQUEST_PLAN_SQL}) JOIN ({WINNING_HOURS_SQL}) USING (city) WHERE date BETWEEN start_date AND end_date
"""

_SELECTED_PLACES_SQL = f"""
SELECT DISTINCT {slug_sql("c.city")} AS city, latitude, longitude
FROM ({TOP_CITIES_SQL}) AS c LEFT JOIN ({BEST_PLACES_SQL}) ON slug = {slug_sql("c.city")} WHERE c.city IS NOT NULL
"""


def _landed_hours_sql(label: str, start: str, end: str) -> str:
    return f"""
    SELECT city, city || '_{label}.json' AS file_name, latitude, longitude, ts, {MEASURE_LIST}
    FROM ({_SELECTED_PLACES_SQL}) JOIN ({WINNING_HOURS_SQL}) USING (city)
    WHERE latitude IS NOT NULL AND date BETWEEN '{start}' AND '{end}'
    """


BACKFILLED_HOURS_SQL = _landed_hours_sql(
    "backfill_2023-06-01_to_2026-06-30", "2023-06-01", "2026-06-30"
)
LAST_MONTH_HOURS_SQL = _landed_hours_sql("2026-12", "2026-12-01", "2026-12-31")

MONTHLY_LOAD_OUTCOMES_SQL = f"""
SELECT city,
    CASE WHEN p.latitude IS NULL THEN 'unresolved' WHEN count(ts) = 0 THEN 'no_data' ELSE 'landed' END AS status,
    min(file_name) AS file_name, p.latitude, p.longitude, count(ts) AS hours, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_SELECTED_PLACES_SQL}) AS p LEFT JOIN ({LAST_MONTH_HOURS_SQL}) USING (city) GROUP BY city, p.latitude, p.longitude
"""

REQUESTED_LOAD_OUTCOMES_SQL = f"""
WITH available AS (SELECT request_id, count(*) AS hour_count FROM ({REQUESTED_HOURS_SQL}) GROUP BY request_id)
SELECT DISTINCT object_key, city,
    CASE WHEN already_landed THEN 'already_landed' WHEN place_id IS NULL THEN 'unresolved'
        WHEN hour_count IS NULL THEN 'no_data' ELSE 'landed' END AS status,
    if(status = 'landed', hour_count, 0) AS hours
FROM ({REQUEST_PLAN_SQL}) LEFT JOIN available USING (request_id) LEFT JOIN ({BEST_PLACES_SQL}) ON slug = city
"""

LANDED_FEATURES_SQL = f"""
WITH searched AS (
    SELECT city_id, {slug_sql("city")} AS slug FROM ({TOP_CITIES_SQL}) WHERE city IS NOT NULL AND {valid_coordinates_sql("lat", "lng")}
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY population DESC NULLS LAST, city_id) = 1
)
SELECT slug AS city, position, xid AS id, name, dist, rate, kinds, lat, lon
FROM searched JOIN ({PLACES_AROUND_CITIES_SQL}) USING (city_id)
"""

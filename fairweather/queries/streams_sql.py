"""DuckDB reference SQL for the final output of the hourly streams. The other streams match their batch jobs."""

from fairweather.queries.common_sql import DAILY_MEASURE_LIST, WINNING_HOURS_SQL

RUNNING_DAYS_SQL = f"""
SELECT city, date, source_file, count(*) AS hour_count, {DAILY_MEASURE_LIST}
FROM ({WINNING_HOURS_SQL}) GROUP BY city, date, source_file
"""

LATEST_HOURS_SQL = """
SELECT * FROM weather_hourly
QUALIFY row_number() OVER (
    PARTITION BY city, ts
    ORDER BY loaded_at DESC, source_file DESC, temperature_2m DESC NULLS LAST, rain DESC NULLS LAST,
        uv_index DESC NULLS LAST, sunshine_duration DESC NULLS LAST
) = 1
"""

DAILY_ARRIVALS_SQL = """
SELECT loaded_at::DATE AS load_date, count(*) AS row_count, count(DISTINCT (city, source_file)) AS load_count,
    count(*) FILTER (loaded_at >= date_trunc('month', ts) + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS late_rows,
    min(ts) AS oldest_ts, max(ts) AS newest_ts
FROM weather_hourly GROUP BY load_date
"""

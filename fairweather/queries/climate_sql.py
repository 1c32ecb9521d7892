"""DuckDB SQL reference implementations of the climate queries."""

from fairweather.queries.common_sql import (
    BEST_PLACES_SQL,
    WINNING_HOURS_SQL,
    round_sql,
    snap_to_zero_sql,
)
from fairweather.queries.weather_sql import (
    DAILY_WEATHER_SQL,
    MONTHLY_FACT_SQL,
    SEASONAL_FACT_SQL,
)

TYPICAL_MONTHS_SQL = f"""
SELECT city, country, country_code, month_year, month, avg(daily_sunshine_hours) AS avg_daily_sunshine_hours,
    avg(daily_avg_temperature) AS avg_temperature, avg(daily_max_temperature) AS avg_max_temperature,
    avg(daily_min_temperature) AS avg_min_temperature, avg(daily_rain) AS avg_daily_rain,
    avg(daily_max_uv) AS avg_uv_index
FROM ({DAILY_WEATHER_SQL}) JOIN ({BEST_PLACES_SQL}) ON slug = city GROUP BY ALL
"""

SEASONAL_HISTORY_SQL = """
WITH runs AS (SELECT unnest(generate_series(DATE '2026-08-05', DATE '2027-01-05', INTERVAL 1 MONTH))::DATE AS run_date),
days AS (
    SELECT run_date, city, ts::DATE AS date, avg(temperature_2m) AS temperature, coalesce(sum(rain), 0) AS rainfall
    FROM runs JOIN weather_hourly ON loaded_at::DATE <= run_date AND ts >= run_date - INTERVAL 3 YEAR
    GROUP BY run_date, city, date, source_file
    QUALIFY source_file = max(source_file) OVER (PARTITION BY run_date, city, date)
)
SELECT run_date, city, month(date)::INTEGER AS month, count(*) AS day_count,
    avg(temperature) AS avg_temperature_celsius, avg(rainfall) AS avg_daily_rainfall_mm
FROM days GROUP BY ALL
"""

MONTHLY_ANOMALIES_SQL = f"""
WITH months AS (SELECT *, strptime(month_year, '%m_%Y') AS first_day FROM ({MONTHLY_FACT_SQL}))
SELECT m.city, m.month_year, m.avg_temperature_celsius, m.avg_daily_rainfall_mm,
    {snap_to_zero_sql("m.avg_temperature_celsius - norm.avg_temperature_celsius")} AS temperature_anomaly,
    {snap_to_zero_sql("m.avg_daily_rainfall_mm - norm.avg_daily_rainfall_mm")} AS rain_anomaly,
    {snap_to_zero_sql("m.avg_temperature_celsius - earlier.avg_temperature_celsius")} AS temperature_change,
    {snap_to_zero_sql("m.avg_daily_rainfall_mm - earlier.avg_daily_rainfall_mm")} AS rain_change
FROM months AS m
JOIN ({SEASONAL_FACT_SQL}) AS norm ON norm.city = m.city AND norm.month = month(m.first_day)
LEFT JOIN months AS earlier ON earlier.city = m.city AND earlier.first_day = m.first_day - INTERVAL 1 YEAR
"""

ROLLING_WEATHER_SQL = f"""
SELECT city, date,
    {snap_to_zero_sql("avg(daily_avg_temperature) OVER last_7")} AS avg_temperature_7d,
    {snap_to_zero_sql("avg(daily_avg_temperature) OVER last_30")} AS avg_temperature_30d,
    {snap_to_zero_sql("sum(daily_rain) OVER last_30")} AS rain_30d,
    (count(*) OVER last_30)::INTEGER AS days_30d
FROM ({DAILY_WEATHER_SQL})
WINDOW last_7 AS (PARTITION BY city ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
    last_30 AS (PARTITION BY city ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)
"""

DRY_SPELLS_SQL = f"""
WITH dry AS (
    SELECT city, date, max(temperature_2m) AS high FROM ({WINNING_HOURS_SQL})
    GROUP BY city, date HAVING {round_sql("sum(rain)", 2)} < 1
),
starts AS (SELECT city, date AS start_date FROM dry EXCEPT SELECT city, date + 1 FROM dry)
SELECT dry.city, start_date, max(date) AS end_date, count(*)::INTEGER AS day_count, max(high) AS max_temperature
FROM dry ASOF JOIN starts ON dry.city = starts.city AND date >= start_date
GROUP BY dry.city, start_date HAVING day_count >= 3
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT city, month(ts)::INTEGER AS month, hour(ts)::INTEGER AS hour, count(*) AS row_count,
    avg(temperature_2m) AS avg_temperature, avg(uv_index) AS avg_uv_index,
    avg(sunshine_duration) AS avg_sunshine_seconds, count(*) FILTER (rain > 0) / nullif(count(rain), 0) AS wet_share
FROM ({WINNING_HOURS_SQL}) WHERE date >= '2024-01-05' GROUP BY ALL
"""

FILLED_GAPS_SQL = f"""
WITH known AS (
    SELECT city, ts AS known_ts, avg(temperature_2m) AS known_value FROM ({WINNING_HOURS_SQL})
    WHERE temperature_2m BETWEEN -90 AND 60 GROUP BY city, ts
),
holes AS (
    SELECT *, lead(known_value) OVER series AS next_value,
        date_diff('hour', known_ts, lead(known_ts) OVER series) AS span
    FROM known WINDOW series AS (PARTITION BY city ORDER BY known_ts) QUALIFY span BETWEEN 2 AND 7
)
SELECT city, known_ts + to_hours(step) AS ts,
    {snap_to_zero_sql("known_value + (next_value - known_value) * step / span")} AS temperature_2m,
    (span - 1)::INTEGER AS gap_hours
FROM (SELECT *, unnest(range(1, span)) AS step FROM holes)
"""

"""Plan weather loads (city, date range and target document) and extract the hourly rows for each."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, when

from fairweather.functions.dates import (
    to_local_date,
    month_index,
    previous_month_bounds,
)
from fairweather.functions.keys import (
    WEATHER_SOURCE,
    backfill_label,
    city_slug,
    monthly_label,
    object_key,
)
from fairweather.operators.joins import lookup_join, prefilter_by_keys
from fairweather.operators.weather_days import (
    select_hours_for_days,
    select_winning_loads,
)
from fairweather.operators.weather_quality import find_missing_ranges
from fairweather.schemas import MEASURES

HISTORY_START = date(2023, 6, 1)


def _build_load_plan(
    df: DataFrame, is_backfill: Column, start: Column, end: Column
) -> DataFrame:
    periods = df.withColumns(
        {"city": city_slug("city"), "start_date": start, "end_date": end}
    )
    label = when(is_backfill, backfill_label("start_date", "end_date")).otherwise(
        monthly_label("start_date")
    )
    return periods.withColumn("label", label).withColumn(
        "object_key", object_key(WEATHER_SOURCE, "city", "label")
    )


def plan_backfill(cities: DataFrame, start: date, end: date) -> DataFrame:
    """Plan one backfill per distinct city slug as (city, start_date, end_date, label, object_key), skipping null names."""
    return _build_load_plan(
        cities.select("city").dropna(), lit(True), lit(start), lit(end)
    ).distinct()


def plan_gap_backfills(
    cities: DataFrame, days: DataFrame, start: date, end: date
) -> DataFrame:
    """Plan a backfill for each date range from ``start`` to ``end`` missing from ``days``, per city with a name."""
    slugs = cities.select(city_slug("city").alias("city")).dropna().distinct()
    existing_days = slugs.join(
        prefilter_by_keys(days, col("city"), slugs), "city", "left"
    ).withColumnRenamed("date", "ts")
    return find_missing_ranges(existing_days, start, end).withColumn(
        "object_key", object_key(WEATHER_SOURCE, "city", "label")
    )


def plan_previous_month(cities: DataFrame, run_date: date) -> DataFrame:
    """Plan loads for the last complete month before ``run_date``, with the same schema as ``plan_backfill``."""
    return _build_load_plan(
        cities.select("city").dropna(),
        lit(False),
        *previous_month_bounds(lit(run_date))
    ).distinct()


def plan_requests(
    requests: DataFrame, history_start: date = HISTORY_START
) -> DataFrame:
    """Plan one load per distinct request. Only backfills use their own date range; all other types are monthly."""
    is_backfill = col("load_type") == "backfill"
    month_start, month_end = previous_month_bounds("run_date")
    start = when(is_backfill, coalesce("start_date", lit(history_start))).otherwise(
        month_start
    )
    end = when(is_backfill, coalesce("end_date", "run_date")).otherwise(month_end)
    loads = _build_load_plan(requests.distinct(), is_backfill, start, end)
    return loads.select(
        "request_id", "city", "start_date", "end_date", "label", "object_key"
    )


def mark_landed(loads: DataFrame, documents: DataFrame) -> DataFrame:
    """Add an ``already_landed`` flag that is true when a document with the load's object_key exists."""
    landed = documents.select("object_key", lit(True).alias("already_landed"))
    flagged = lookup_join(loads, landed, ["object_key"], "left").fillna(
        {"already_landed": False}
    )
    return flagged.select(*loads.columns, "already_landed")


def extract_periods(
    hourly: DataFrame, loads: DataFrame, key: str, dealt: bool = False
) -> DataFrame:
    """Return (key, city, ts, measures, slice) for the non-superseded hours in each load's inclusive date range.

    ``loads`` is read several times, so materialize it if it is expensive. The hourly rows are joined last, with a pure
    equi-join. If ``dealt`` is true, they are then repartitioned by load, with a partition count based on the row count.
    """
    hourly = _prefilter_to_loads(hourly, loads)
    days = _join_days_to_periods(select_winning_loads(hourly), loads, key)
    hours = select_hours_for_days(
        hourly,
        days.select(key, "city", "date", "source_file", "hour_count"),
        key if dealt else None,
    )
    return hours.select(key, "city", "ts", *MEASURES, "slice")


def count_filled_days(loads: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``filled_days``, the count of (city, date) rows in each load's period. Expects one load per object_key."""
    day_counts = (
        _join_days_to_periods(days, loads, "object_key")
        .groupBy("object_key")
        .agg(count("*").alias("filled_days"))
    )
    return loads.join(day_counts, "object_key", "left").fillna({"filled_days": 0})


def _join_days_to_periods(days: DataFrame, loads: DataFrame, key: str) -> DataFrame:
    """Range-join days to load periods, binned by month to avoid comparing each request with a city's full history."""
    months = sequence(month_index("start_date"), month_index("end_date"))
    load_months = loads.filter("start_date <= end_date").select(
        key, "city", "start_date", "end_date", explode(months).alias("month")
    )
    joined = load_months.join(
        days.withColumn("month", month_index("date")), ["city", "month"]
    )
    return joined.filter("date BETWEEN start_date AND end_date")


def _prefilter_to_loads(hourly: DataFrame, loads: DataFrame) -> DataFrame:
    """Limit the scan of ``hourly`` to the overall date range of the loads, and to their cities if there are few."""
    min_date, max_date = loads.agg(F.min("start_date"), F.max("end_date")).first()
    return prefilter_by_keys(
        hourly.filter(to_local_date("ts").between(min_date, max_date)),
        col("city"),
        loads.select("city"),
    )
